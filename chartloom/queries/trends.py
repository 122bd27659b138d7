"""Queries on how charts change over time and across markets."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import marts, similarity, trends
from chartloom.operators.selection import get_latest_day
from chartloom.queries import inputs


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each top-ten track's day-over-day movement: up, down, same, new or re-entry."""
    return trends.chart_movement(inputs.read_cleaned_history(spark, data_dir))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive-day chart streaks per track and market, with their length and peak."""
    history_df = inputs.history(spark, data_dir)
    return trends.chart_streaks(
        marts.stg_tracks(history_df), get_latest_day(history_df)
    )


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival of new entries per market, accounting for right-censored streaks."""
    history_df = inputs.history(spark, data_dir)
    return trends.chart_survival(
        marts.stg_tracks(history_df), get_latest_day(history_df)
    )


def chart_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure artist concentration per chart, which using multiple search terms should limit."""
    return trends.chart_concentration(inputs.read_cleaned_history(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day turnover of each market's chart."""
    return trends.chart_turnover(inputs.read_cleaned_history(spark, data_dir))


def weekly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily charts into weekly top tens, per market and globally."""
    return trends.weekly_top_tracks(inputs.read_cleaned_history(spark, data_dir))


def artist_rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean and weekly momentum of each artist's noisy daily score."""
    return trends.artist_rolling_popularity(
        inputs.read_cleaned_history(spark, data_dir)
    )


def track_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each track first charted, and how quickly and widely it spread."""
    return trends.track_market_spread(inputs.read_cleaned_history(spark, data_dir))


def similar_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all market pairs that share at least half of their tracks on the latest day."""
    return similarity.similar_markets(
        marts.stg_tracks(inputs.read_latest_day(spark, data_dir))
    )
