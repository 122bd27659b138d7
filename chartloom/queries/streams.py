"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartloom.operators.runs import NO_NOISE
from chartloom.queries import inputs
from chartloom.schemas import SNAPSHOT_COLUMNS
from chartloom.sources import tables
from chartloom.sources.files import stream_table
from chartloom.sources.warehouse import TableSpec, Warehouse
from chartloom.streaming import monitors, sequences
from chartloom.streaming.ingest import ingest_stream


def _run_to_completion(
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
    stream_df: DataFrame,
    output_spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(stream_df.sparkSession)
    job(warehouse, stream_df).awaitTermination()
    return warehouse.table(output_spec).read()


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots, without noise, from responses that may arrive separately, late or twice."""
    job = partial(
        ingest_stream, terms=inputs.terms(spark, data_dir), score_noise=NO_NOISE
    )
    responses_df = stream_table(spark, data_dir, "search_responses")
    return _run_to_completion(job, responses_df, tables.RAW_TRACKS).select(
        *SNAPSHOT_COLUMNS
    )


def stream_hourly_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's message counts and scores per market and hour."""
    messages_df = stream_table(spark, data_dir, "feed_messages")
    stats_df = _run_to_completion(
        monitors.track_hourly_market_stats, messages_df, monitors.HOURLY_MARKET_STATS
    )
    return stats_df.drop("day")


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per track and market from the topic."""
    warehouse = Warehouse.scratch(spark)
    messages_df = stream_table(spark, data_dir, "feed_messages")
    monitors.track_latest_scores(warehouse, messages_df).awaitTermination()
    return monitors.LATEST_SCORES.read(warehouse).select(
        "country",
        "track_id",
        "track_name",
        "artist_name",
        "popularity",
        "sent_at",
        "n_messages",
    )


def stream_daily_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, which is republished hourly, to one row per track, market and day."""
    feed_df = stream_table(spark, data_dir, "live_feed")
    return _run_to_completion(
        monitors.track_daily_sightings, feed_df, monitors.DAILY_SIGHTINGS
    )


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five artists over six-hour sliding windows of the feed."""
    feed_df = stream_table(spark, data_dir, "live_feed")
    return _run_to_completion(
        monitors.track_top_artists, feed_df, monitors.LIVE_TOP_ARTISTS
    ).drop("day")


def stream_live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare artists' feed scores with the previous day's, without waiting for the marts."""
    job = partial(monitors.track_live_momentum, history=inputs.history(spark, data_dir))
    return _run_to_completion(
        job, stream_table(spark, data_dir, "live_feed"), monitors.LIVE_MOMENTUM
    )


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into publish runs to detect incomplete or duplicate deliveries."""
    feed_df = stream_table(spark, data_dir, "live_feed")
    return _run_to_completion(
        sequences.track_publish_bursts, feed_df, sequences.PUBLISH_BURSTS
    ).drop("day")


def stream_score_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed rows whose score changed by more than the scoring noise can explain."""
    feed_df = stream_table(spark, data_dir, "live_feed")
    return _run_to_completion(
        sequences.track_score_jumps, feed_df, sequences.SCORE_JUMPS
    ).drop("day")
