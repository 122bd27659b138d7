"""Point-in-time features and next-day labels for chart entries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions.numeric import clamp
from chartloom.operators.trends import DAYS_PER_WEEK
from chartloom.runtime import materialize_as_table
from chartloom.schemas import CHART_ENTRY_KEY, MAX_SCORE, MIN_SCORE

# Scores within this margin of either bound saturate and behave differently.
BOUNDARY_MARGIN = 10

TRACK_MARKET_KEYS = ("track_id", "country")

FEATURES = (
    "score",
    "near_floor",
    "near_ceiling",
    "rise",
    "above_recent",
    "above_week",
    "recent_days",
    "week_days",
    "above_elsewhere",
    "local_appeal",
    "rise_elsewhere",
    "reach",
    "reach_growth",
)


def _day_range_window(keys: tuple[str, ...], start: int, end: int) -> WindowSpec:
    """Build a window from ``start`` to ``end`` calendar days relative to the current row."""
    return Window.partitionBy(*keys).orderBy("day_number").rangeBetween(start, end)


def _aggregate_across_markets(entries: DataFrame) -> DataFrame:
    """Aggregate each track's daily score and reach across all markets to average out noise."""
    previous_day = _day_range_window(("track_id",), -1, -1)
    mean_score = F.avg("score")
    n_markets = F.count("*")
    previous_n_markets = F.coalesce(F.max(n_markets).over(previous_day), F.lit(0))
    return entries.groupBy("track_id", "day_number").agg(
        mean_score.alias("mean_elsewhere"),
        (mean_score - F.max(mean_score).over(previous_day)).alias("rise_elsewhere"),
        F.log1p(n_markets).alias("reach"),
        (F.log1p(n_markets) - F.log1p(previous_n_markets)).alias("reach_growth"),
    )


def _market_feature_columns() -> dict[str, Column]:
    score = F.col("score")
    global_mean_diff = score - F.col("mean_elsewhere")
    recent_window = _day_range_window(TRACK_MARKET_KEYS, -2, 0)
    week_window = _day_range_window(TRACK_MARKET_KEYS, 1 - DAYS_PER_WEEK, 0)
    previous_day = _day_range_window(TRACK_MARKET_KEYS, -1, -1)
    next_day = _day_range_window(TRACK_MARKET_KEYS, 1, 1)
    imputed_score = F.coalesce(
        score, F.avg(score).over(week_window), "mean_elsewhere", F.lit(MIN_SCORE)
    )
    return {
        "score": imputed_score,
        "near_floor": F.greatest(MIN_SCORE + BOUNDARY_MARGIN - imputed_score, F.lit(0)),
        "near_ceiling": F.greatest(
            imputed_score - (MAX_SCORE - BOUNDARY_MARGIN), F.lit(0)
        ),
        "rise": score - F.max(score).over(previous_day),
        "above_recent": score - F.avg(score).over(recent_window),
        "above_week": score - F.avg(score).over(week_window),
        "recent_days": F.count("*").over(recent_window),
        "week_days": F.count("*").over(week_window),
        "above_elsewhere": global_mean_diff,
        "local_appeal": F.avg(global_mean_diff).over(week_window),
        "next_change": F.max(score).over(next_day) - score,
        "stays": F.count("*").over(next_day) > 0,
    }


def build_entry_features(stg: DataFrame, today: date) -> DataFrame:
    """Compute ``FEATURES`` for each entry before ``today``, using only data up to its own date.

    ``next_change`` and ``stays`` are next-day labels. They are not meaningful for yesterday's
    entries, because today's rows are dropped first to prevent data leakage.
    """
    popularity = F.col("popularity")
    entries = stg.filter(F.col("fetch_date") < today).withColumns(
        {
            "day_number": F.unix_date("fetch_date"),
            "score": F.when(
                popularity.isNotNull(), clamp(popularity, MIN_SCORE, MAX_SCORE)
            ),
        }
    )
    return (
        entries.join(
            materialize_as_table(_aggregate_across_markets(entries)),
            ["track_id", "day_number"],
        )
        .withColumns(_market_feature_columns())
        .fillna(0, list(FEATURES))
        .select(*CHART_ENTRY_KEY, "popularity", *FEATURES, "next_change", "stays")
    )
