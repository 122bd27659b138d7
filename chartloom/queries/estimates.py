"""Approximate queries that trade a small, bounded error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import sketches
from chartloom.plans.marts import summarize_reach
from chartloom.queries import inputs
from chartloom.sources import tables
from chartloom.sources.files import read_table
from chartloom.sources.warehouse import Warehouse


def approx_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and all-time KPI counts in a single scan."""
    return sketches.kpi_history(inputs.history(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-snapshot sketches, then estimate distinct tracks and artists per trailing week."""
    warehouse = Warehouse.scratch(spark)
    summarize_reach(warehouse, inputs.history(spark, data_dir))
    return sketches.trailing_reach(warehouse.table(tables.REACH_SUMMARIES).read())


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of score and track duration, per market and globally."""
    return sketches.quartiles(inputs.history(spark, data_dir))


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter artists (at least 1% of the live feed), with estimated counts."""
    return sketches.heavy_hitter_artists(read_table(spark, data_dir, "live_feed"))
