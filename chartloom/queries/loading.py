"""Queries that initialize the warehouse and load batches into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import batches, catalog
from chartloom.plans import history, loads
from chartloom.queries import inputs
from chartloom.runtime import run_concurrently
from chartloom.schemas import SNAPSHOT_KEY, SNAPSHOT_COLUMNS
from chartloom.sources import tables
from chartloom.sources.files import read_table
from chartloom.sources.warehouse import Table, Warehouse


def _count_rows_per_day(table: Table) -> DataFrame:
    name = F.lit(table.spec.name)
    day = F.col(table.spec.partition_by)
    return (
        table.read()
        .groupBy(name.alias("table_name"), day.alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both base tables; return their daily row counts.

    Initialization is repeated after the load, as it is on every scheduled run.
    """
    warehouse = Warehouse.scratch(spark)
    history.init_tables(warehouse)
    run_concurrently(
        spark,
        lambda: history.load_history(warehouse, inputs.history(spark, data_dir)),
        lambda: history.load_live_feed(
            warehouse, read_table(spark, data_dir, "live_feed")
        ),
    )
    history.init_tables(warehouse)
    raw = warehouse.table(tables.RAW_TRACKS)
    feed = warehouse.table(tables.LIVE_FEED)
    return _count_rows_per_day(raw).unionByName(_count_rows_per_day(feed))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count and top score for each batch."""
    return batches.ingest_summary(*inputs.batches(spark, data_dir))


def conform_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch row's snapshot key, load timestamp and either an id or an error."""
    staged = loads.stage_rows(
        Warehouse.scratch(spark), *inputs.batches(spark, data_dir)
    )
    return staged.select("row_id", "id", *SNAPSHOT_KEY, "fetched_at", "error")


def load_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the batches would change their snapshots, as a dry run to catch bad loads."""
    return batches.load_impact(
        inputs.history(spark, data_dir), *inputs.batches(spark, data_dir)
    )


def replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each snapshot with its latest valid batch; return the updated history."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    loads.apply_batches(warehouse, *inputs.batches(spark, data_dir))
    return (
        warehouse.table(tables.RAW_TRACKS)
        .read()
        .select(*SNAPSHOT_COLUMNS, "fetched_at")
    )


def insert_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the batch rows whose track is not yet in their snapshot."""
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    inserted = loads.merge_batches(warehouse, *inputs.batches(spark, data_dir))
    return inserted.select("row_id", *SNAPSHOT_COLUMNS)


def track_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog with one current row per track from the history, then upsert the batches."""
    warehouse = Warehouse.scratch(spark)
    loads.build_catalog(warehouse, inputs.history(spark, data_dir))
    loads.update_catalog(warehouse, *inputs.batches(spark, data_dir))
    return catalog.with_action(loads.TRACK_CATALOG.read(warehouse))
