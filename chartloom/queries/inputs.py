"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import marts
from chartloom.operators.responses import parse_pages
from chartloom.operators.selection import get_latest_day, snapshot_slice
from chartloom.plans.history import load_history
from chartloom.sources.files import read_table
from chartloom.sources.warehouse import Warehouse


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw track history."""
    return read_table(spark, data_dir, "raw_tracks")


def read_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history, dropping rows without a track id and trimming names."""
    return marts.stg_tracks(history(spark, data_dir))


def read_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day's raw rows, filtering on a date literal to allow predicate pushdown."""
    raw = history(spark, data_dir)
    return snapshot_slice(raw, get_latest_day(raw))


def compute_latest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum mart for the latest day."""
    raw = history(spark, data_dir)
    return marts.artist_momentum(marts.stg_tracks(raw), get_latest_day(raw))


def batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the load batches and their track rows."""
    return read_table(spark, data_dir, "load_batches"), read_table(
        spark, data_dir, "batch_tracks"
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed search responses."""
    return read_table(spark, data_dir, "search_responses")


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the landed search responses."""
    return parse_pages(responses(spark, data_dir))


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search terms used by every run."""
    return read_table(spark, data_dir, "search_terms")


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse loaded with the raw history."""
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, history(spark, data_dir))
    return warehouse
