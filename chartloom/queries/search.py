"""Queries over the landed search responses."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import credits, runs, search_insights
from chartloom.operators.responses import explode_credits, explode_hits
from chartloom.plans.ingest import ingest_responses, validate_runs
from chartloom.queries import inputs
from chartloom.schemas import RUN_KEY, SNAPSHOT_COLUMNS
from chartloom.sources import tables
from chartloom.sources.warehouse import Warehouse


def validate_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run as failed, superseded or selected as the daily snapshot."""
    validated_df = validate_runs(
        Warehouse.scratch(spark),
        inputs.responses(spark, data_dir),
        inputs.terms(spark, data_dir),
    )
    return validated_df.select(
        *RUN_KEY, "n_responses", "n_missing", "n_broken", "status"
    )


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed requests that prevent a day's latest run from becoming its snapshot."""
    return runs.refetch_requests(
        inputs.read_search_pages(spark, data_dir), inputs.terms(spark, data_dir)
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into typed hits, with defaults for missing fields."""
    return explode_hits(inputs.read_search_pages(spark, data_dir))


def score_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart of at most 50 tracks per valid run, scored by rank with seeded noise."""
    valid_pages_df = runs.filter_valid_run_pages(
        inputs.read_search_pages(spark, data_dir), inputs.terms(spark, data_dir)
    )
    return runs.build_scored_charts(valid_pages_df).select(
        *RUN_KEY, "arrival_rank", "track_id", "base_score", "popularity"
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each snapshot with its latest valid run, without noise, and return the history."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    ingest_responses(
        warehouse,
        inputs.responses(spark, data_dir),
        inputs.terms(spark, data_dir),
        runs.NO_NOISE,
    )
    return warehouse.table(tables.RAW_TRACKS).read().select(*SNAPSHOT_COLUMNS)


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks each term adds over earlier terms, to assess if it justifies an API call."""
    return search_insights.search_term_yield(
        inputs.read_search_pages(spark, data_dir), inputs.terms(spark, data_dir)
    )


def intraday_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each market's chart churn between runs, which daily snapshots do not capture."""
    return search_insights.intraday_churn(
        inputs.read_search_pages(spark, data_dir), inputs.terms(spark, data_dir)
    )


def credited_artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lead and guest credits per artist; the snapshots keep only a track's first artist."""
    return credits.credited_artist_stats(
        explode_credits(inputs.read_search_pages(spark, data_dir))
    )


def artist_collab_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared track credits."""
    return credits.artist_collab_groups(
        explode_credits(inputs.read_search_pages(spark, data_dir))
    )


def artist_collab_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by their PageRank in the graph of shared track credits."""
    return credits.artist_collab_rank(
        explode_credits(inputs.read_search_pages(spark, data_dir))
    )
