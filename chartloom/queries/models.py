"""Queries that train models on the history. Results are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.learning import clusters
from chartloom.operators.selection import get_latest_day
from chartloom.plans import models
from chartloom.queries import inputs
from chartloom.sources.warehouse import Warehouse


def forecast_next_day_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast today's score for each of yesterday's entries, using only prior days."""
    raw = inputs.history(spark, data_dir)
    return models.forecast_scores(Warehouse.scratch(spark), raw, get_latest_day(raw))


def predict_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict today's chart exit probability for each of yesterday's entries, using prior days."""
    raw = inputs.history(spark, data_dir)
    return models.predict_exits(Warehouse.scratch(spark), raw, get_latest_day(raw))


def cluster_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the markets into five clusters based on their charting artists."""
    return clusters.cluster_markets(inputs.read_cleaned_history(spark, data_dir))


def recommend_market_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new artists per market and flag those charting in the held-out last week."""
    raw = inputs.history(spark, data_dir)
    return models.recommend_artists(Warehouse.scratch(spark), raw, get_latest_day(raw))
