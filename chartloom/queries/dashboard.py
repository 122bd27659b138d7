"""Queries for the dashboard panels. Per-market queries return results for all markets at once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import leaderboards, marts, reports, selection
from chartloom.operators.combine import union_by_name
from chartloom.operators.leaderboards import BY_MARKET
from chartloom.plans.dashboard import refresh_dashboard
from chartloom.queries import inputs
from chartloom.sources.files import read_table
from chartloom.sources.sql import run_query
from chartloom.sources.warehouse import Warehouse

HOME_MARKET = "FR"

# The (label, value) columns for each ranked panel's bar chart.
BAR_COLUMNS = {
    "artists": ("label", "avg_pop"),
    "tracks": ("label", "popularity"),
    "momentum": ("artist_name", "momentum_score"),
    "albums": ("label", "avg_pop"),
}

MARKET_DAYS_SQL = """
    SELECT fetch_date,
           count(*) AS n_rows,
           round(try_divide(CAST(sum(popularity) AS DECIMAL(20)), count(popularity)), 1) AS avg_pop
    FROM IDENTIFIER(:history)
    WHERE country = :country
    GROUP BY fetch_date
"""
MARKET_DAYS_SCHEMA = {"fetch_date": "date", "n_rows": "bigint", "avg_pop": "double"}


def _todays_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_top_tracks(
        marts.stg_tracks(inputs.read_latest_day(spark, data_dir))
    )


def _union_with_call_number(*results: DataFrame) -> DataFrame:
    calls = enumerate(results, start=1)
    return union_by_name(
        *(df.select(F.lit(call_no).alias("call_no"), "*") for call_no, df in calls)
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's distinct titles, artists and markets."""
    return reports.daily_kpis(inputs.read_latest_day(spark, data_dir))


def top_artists_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top five artists by mean score across all markets."""
    return leaderboards.top_artists(inputs.read_latest_day(spark, data_dir))


def top_artists_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top five artists by mean score in each market."""
    return leaderboards.top_artists(inputs.read_latest_day(spark, data_dir), BY_MARKET)


def top_tracks_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine today's top ten tracks from each market into a global top ten."""
    return leaderboards.top_tracks(_todays_top_tracks(spark, data_dir))


def top_tracks_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top ten tracks in each market, with display labels."""
    return leaderboards.top_tracks(_todays_top_tracks(spark, data_dir), BY_MARKET)


def top_momentum_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight artists by day-over-day momentum, averaged across their markets."""
    return leaderboards.top_momentum(inputs.compute_latest_momentum(spark, data_dir))


def top_momentum_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight artists by day-over-day momentum in each market."""
    return leaderboards.top_momentum(
        inputs.compute_latest_momentum(spark, data_dir), BY_MARKET
    )


def top_albums_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top eight albums by mean score across all markets."""
    return leaderboards.top_albums(inputs.read_latest_day(spark, data_dir))


def top_albums_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's top eight albums by mean score in each market."""
    return leaderboards.top_albums(inputs.read_latest_day(spark, data_dir), BY_MARKET)


def country_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's display name and today's mean score for the map panel."""
    markets = read_table(spark, data_dir, "markets")
    return reports.country_popularity(inputs.read_latest_day(spark, data_dir), markets)


def artist_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of today's top ten artists in each market where they chart."""
    return reports.artist_presence(inputs.read_latest_day(spark, data_dir))


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap matrix for today's top ten artists across the national markets."""
    return reports.presence_matrix(inputs.read_latest_day(spark, data_dir))


def popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for today's scores in each monitored market."""
    markets = read_table(spark, data_dir, "markets")
    return reports.popularity_distribution(
        inputs.read_latest_day(spark, data_dir), markets
    )


def artist_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of all artist names in the history for the artist selector."""
    return reports.artist_list(inputs.history(spark, data_dir))


def artist_timeline_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selectable artist's mean score per day and market."""
    return reports.artist_timelines(inputs.history(spark, data_dir))


def artist_timeline_country(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_MARKET,
    artist: str | None = None,
) -> DataFrame:
    """Return an artist's daily mean score in one market, defaulting to the most charted artist."""
    raw = inputs.history(spark, data_dir)
    if artist is None:
        artist = selection.get_most_charted_artist(raw)
    rows = selection.snapshot_slice(raw, country=country, artist=artist)
    return reports.artist_timelines(rows).select("fetch_date", "artist_name", "avg_pop")


def report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dashboard view has data for its momentum and timeline panels."""
    raw = inputs.history(spark, data_dir)
    momentum = inputs.compute_latest_momentum(spark, data_dir)
    return reports.report_readiness(raw, momentum, selection.get_default_artist(raw))


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent live feed rows and the count displayed with them."""
    return reports.latest_feed(read_table(spark, data_dir, "live_feed"))


def snapshot_slice(
    spark: SparkSession, data_dir: str, country: str = HOME_MARKET
) -> DataFrame:
    """Union the rows for today, today in one market, and the most charted artist in that market."""
    raw = inputs.history(spark, data_dir)
    today = selection.get_latest_day(raw)
    artist = selection.get_most_charted_artist(raw)
    # If all artist names are null, artist is None, which disables the third call's artist filter.
    rows_with_artist = raw.filter(F.isnotnull("artist_name"))
    return _union_with_call_number(
        selection.snapshot_slice(raw, today),
        selection.snapshot_slice(raw, today, country),
        selection.snapshot_slice(rows_with_artist, country=country, artist=artist),
    )


def bound_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized report with a valid market, a SQL injection and a missing table."""
    view = f"history_{uuid.uuid4().hex}"
    inputs.history(spark, data_dir).createTempView(view)
    param_sets = (
        {"history": view, "country": HOME_MARKET},
        {"history": view, "country": f"{HOME_MARKET}' OR '1'='1"},
        {"history": f"{view}_not_built", "country": HOME_MARKET},
    )
    try:
        return _union_with_call_number(
            *(
                run_query(spark, MARKET_DAYS_SQL, params, MARKET_DAYS_SCHEMA)
                for params in param_sets
            )
        )
    finally:
        spark.catalog.dropTempView(view)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all global and per-market panels; return the bar chart data for the ranked ones."""
    raw, markets, live_feed = (
        read_table(spark, data_dir, name, missing_ok=True)
        for name in ("raw_tracks", "markets", "live_feed")
    )
    today = selection.get_latest_day(raw)
    panel_tables = refresh_dashboard(
        Warehouse.scratch(spark), raw, markets, live_feed, today
    )
    bars = []
    for panel, (label, score) in BAR_COLUMNS.items():
        columns = (
            F.col(label).alias("label"),
            F.col(score).cast("double").alias("score"),
        )
        rows = panel_tables[panel].read()
        bars.append(
            rows.select(F.lit(panel).alias("panel"), "country", "rank", *columns)
        )
    return union_by_name(*bars)
