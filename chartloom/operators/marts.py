"""The staging view of the history table and the marts built on it."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import momentum, rounded_mean
from chartloom.operators.ranking import score_desc_order, top_n
from chartloom.schemas import SNAPSHOT_KEY

TOP_TRACKS_LIMIT = 10
MARKET_ARTIST_KEY = ("country", "artist_name")

# Written as SQL because the same definition is published as a catalog view.
STG_FILTER = "track_id IS NOT NULL"
STG_COLUMNS = (
    "track_id",
    "trim(track_name) AS track_name",
    "trim(artist_name) AS artist_name",
    "country",
    "CAST(popularity AS INT) AS popularity",
    "(duration_ms + IF(duration_ms < 0, -300L, 300L)) DIV 600 / 100 AS duration_min",
    "fetch_date",
)


def stg_tracks(raw: DataFrame) -> DataFrame:
    """Drop rows with a null track id, trim names and convert durations to minutes.

    A hundredth of a minute is 600 ms, so durations are rounded exactly using integer arithmetic.
    """
    return raw.filter(STG_FILTER).selectExpr(*STG_COLUMNS)


def chart_order() -> list[Column]:
    """Return the sort order of a market's chart: score descending, then title, then artist."""
    return score_desc_order("popularity", "track_name", "artist_name")


def display_order(mart: str) -> list[Column]:
    """Return the display sort order for ``top_tracks``, ``top_artists`` or ``artist_momentum``."""
    return {
        "top_tracks": [F.desc("fetch_date"), F.asc("country"), F.asc("rank")],
        "top_artists": [
            F.desc("fetch_date"),
            *score_desc_order("avg_popularity", *MARKET_ARTIST_KEY),
        ],
        "artist_momentum": score_desc_order("momentum_score", *MARKET_ARTIST_KEY),
    }[mart]


def daily_top_tracks(stg: DataFrame, n: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Return the top ``n`` rows by score per market and day, with their ``rank``."""
    entries = stg.select(
        "fetch_date", "country", "track_name", "artist_name", "popularity"
    )
    return top_n(entries, n, chart_order(), per=SNAPSHOT_KEY)


def artist_daily_stats(stg: DataFrame) -> DataFrame:
    """Compute each artist's distinct track count and mean score per market and day."""
    return stg.groupBy("fetch_date", *MARKET_ARTIST_KEY).agg(
        F.count_distinct("track_id").alias("nb_tracks_in_top50"),
        rounded_mean("popularity").alias("avg_popularity"),
    )


def _with_momentum(means: DataFrame) -> DataFrame:
    """Add ``momentum_score``. Null artists cannot be matched across days, so get no prior score."""
    prev_score_sql = "IF(artist_name IS NULL, NULL, pop_yesterday)"
    return means.withColumns(
        {
            "pop_yesterday": F.expr(prev_score_sql),
            "momentum_score": momentum("pop_today", prev_score_sql),
        }
    )


def artist_momentum(stg: DataFrame, today: date) -> DataFrame:
    """Compute the day-over-day change in mean score for each artist charting ``today``.

    Both calendar days are averaged in a single aggregation to avoid a join.
    """
    day = F.col("fetch_date")
    means = (
        stg.filter(day.between(today - timedelta(days=1), today))
        .withColumn("is_today", day == today)
        .groupBy(*MARKET_ARTIST_KEY)
        .agg(
            F.bool_or("is_today").alias("charts_today"),
            rounded_mean("IF(is_today, popularity, NULL)").alias("pop_today"),
            rounded_mean("IF(is_today, NULL, popularity)").alias("pop_yesterday"),
        )
    )
    return _with_momentum(means.filter("charts_today").drop("charts_today"))


def momentum_history(stg: DataFrame) -> DataFrame:
    """Compute :func:`artist_momentum` for all days. Each window has at most one row per day."""
    artist_window = Window.partitionBy(*MARKET_ARTIST_KEY).orderBy("fetch_date")
    is_consecutive_day = F.lag("fetch_date").over(artist_window) == F.date_sub(
        "fetch_date", 1
    )
    means = (
        stg.groupBy("fetch_date", *MARKET_ARTIST_KEY)
        .agg(rounded_mean("popularity").alias("pop_today"))
        .withColumn(
            "pop_yesterday",
            F.when(is_consecutive_day, F.lag("pop_today").over(artist_window)),
        )
    )
    return _with_momentum(means)
