"""Queries for the staging view, the marts and the hourly run that maintains them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import marts
from chartloom.operators.combine import union_by_name
from chartloom.operators.runs import NO_NOISE
from chartloom.operators.selection import get_latest_day
from chartloom.plans import export
from chartloom.plans.hourly import HourlyRun, control_totals
from chartloom.plans.loads import apply_batches
from chartloom.plans.marts import backfill_momentum, rebuild_marts, refresh_marts
from chartloom.queries import inputs
from chartloom.runtime import new_scratch_path
from chartloom.sources import tables
from chartloom.sources.topic import FolderTopic
from chartloom.sources.warehouse import Warehouse


def stg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history: drop rows with no track id, trim names, convert durations to minutes."""
    return inputs.read_cleaned_history(spark, data_dir)


def daily_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks by score for each market and day."""
    return marts.daily_top_tracks(inputs.read_cleaned_history(spark, data_dir))


def artist_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's charting track count and mean score per market and day."""
    return marts.artist_daily_stats(inputs.read_cleaned_history(spark, data_dir))


def artist_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each artist's mean score from yesterday to today, per market."""
    return inputs.compute_latest_momentum(spark, data_dir)


def momentum_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill momentum for all past days, since each hourly run overwrites the momentum mart."""
    warehouse = Warehouse.scratch(spark)
    backfill_momentum(warehouse, inputs.history(spark, data_dir))
    return warehouse.table(tables.MOMENTUM_HISTORY).read()


def _create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    rebuild_marts(warehouse, get_latest_day(inputs.history(spark, data_dir)))
    return warehouse


def _union_marts(mart_dfs: dict[str, DataFrame], *leading_columns: str) -> DataFrame:
    tagged_dfs = (df.withColumn("mart", F.lit(mart)) for mart, df in mart_dfs.items())
    return union_by_name(*tagged_dfs).select(
        "mart",
        *leading_columns,
        "fetch_date",
        "country",
        "artist_name",
        "rank",
        "track_name",
        F.col("nb_tracks_in_top50").alias("n_tracks"),
        F.coalesce("popularity", "avg_popularity", "momentum_score").alias("score"),
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view, rebuild the three marts and union them into a common schema."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)
    mart_dfs = {
        mart: warehouse.table(spec).read() for mart, spec in tables.MARTS.items()
    }
    return _union_marts(mart_dfs)


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts to files in display order; return the rows with their export positions."""
    warehouse = _create_warehouse_with_marts(spark, data_dir)
    export.export_marts(warehouse)
    exported = {mart: export.read_export(warehouse, mart) for mart in tables.MARTS}
    return _union_marts(exported, "position")


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load the batches and refresh changed partitions; return the artist mart."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    today = get_latest_day(inputs.history(spark, data_dir))
    rebuild_marts(warehouse, today)
    changed_days = apply_batches(warehouse, *inputs.batches(spark, data_dir))
    refresh_marts(warehouse, changed_days, max([today, *changed_days]))
    return warehouse.table(tables.MART_TOP_ARTISTS).read()


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline without score noise; return control totals per snapshot."""
    responses = inputs.responses(spark, data_dir)
    run = HourlyRun(
        warehouse=inputs.create_warehouse_with_history(spark, data_dir),
        topic=FolderTopic(new_scratch_path(spark, "topic")),
        responses=responses,
        terms=inputs.terms(spark, data_dir),
        today=get_latest_day(responses, "run_at"),
        run_id="manual",
        score_noise=NO_NOISE,
        retry_seconds=0,
    )
    run.start()
    return control_totals(run)
