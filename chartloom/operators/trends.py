"""Daily and weekly trends for tracks and artists. All operators take the cleaned history.

Window partitions hold one row per day for a track or artist in a market, so their size is bounded
by the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import momentum, rounded_ratio
from chartloom.functions.text import is_valid_name
from chartloom.operators.marts import MARKET_ARTIST_KEY, TOP_TRACKS_LIMIT, chart_order
from chartloom.operators.ranking import with_group_rank, top_n
from chartloom.runtime import materialize_as_table
from chartloom.schemas import CHART_ENTRY_KEY, SNAPSHOT_KEY

MARKET_TRACK_KEY = ("country", "track_id")
DAYS_PER_WEEK = 7


def _first_peak_date(column: str) -> Column:
    """Return an aggregate for the earliest ``fetch_date`` on which the integer ``column`` peaks."""
    # Pack the ordering (highest value, then earliest date) into a bigint to keep hash aggregation.
    return F.max_by(
        "fetch_date", F.col(column).cast("bigint") * 2**24 - F.unix_date("fetch_date")
    )


def chart_movement(stg: DataFrame, n: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Return the top ``n`` tracks per snapshot with their previous-day rank and movement.

    The previous rank can fall anywhere in an arbitrarily large snapshot, so all rows are ranked.
    """
    entries = stg.select(*CHART_ENTRY_KEY, "popularity", "track_name", "artist_name")
    track_window = Window.partitionBy("track_id", "country").orderBy("day_number")
    rank = F.col("rank")
    prev_rank = F.col("prev_rank")
    movement = (
        F.when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .when(rank == prev_rank, "same")
        .when(F.col("debut") < F.col("fetch_date"), "back")
        .otherwise("new")
    )
    return (
        with_group_rank(entries, SNAPSHOT_KEY, (*chart_order(), "track_id"))
        .withColumn("day_number", F.unix_date("fetch_date"))
        .withColumns(
            {
                "prev_rank": F.min(rank).over(track_window.rangeBetween(-1, -1)),
                "debut": F.min("fetch_date").over(track_window),
            }
        )
        .filter(rank <= n)
        .select(
            "fetch_date",
            "country",
            rank,
            "track_id",
            prev_rank,
            movement.alias("movement"),
        )
    )


def chart_streaks(stg: DataFrame, today: date) -> DataFrame:
    """Find consecutive-day streaks per track and market, with length and peak, in one shuffle."""
    track_window = Window.partitionBy("track_id", "country").orderBy("fetch_date")
    # Gaps and islands: the date minus its rank is constant across consecutive days.
    streak_id = F.unix_date("fetch_date") - F.dense_rank().over(track_window)
    start = F.min("fetch_date")
    end = F.max("fetch_date")
    return (
        stg.withColumn("streak", streak_id)
        .groupBy(*MARKET_TRACK_KEY, "streak")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            (F.datediff(end, start) + 1).alias("n_days"),
            F.max("popularity").alias("peak_popularity"),
            _first_peak_date("popularity").alias("peak_date"),
            (end == today).alias("ongoing"),
        )
        .drop("streak")
    )


def chart_survival(stg: DataFrame, today: date) -> DataFrame:
    """Estimate, per market, the probability that a new entry charts for more than ``n_days``.

    Uses the Kaplan-Meier estimator. Only streaks with an observed start are included. A streak
    counts as an exit only if the market has a chart the next day; otherwise it is right-censored.
    """
    snapshots = materialize_as_table(stg.select(*SNAPSHOT_KEY).distinct())
    observable_starts = snapshots.select(
        "country", F.date_add("fetch_date", 1).alias("start_date")
    )
    observable_ends = snapshots.select(
        "country",
        F.date_sub("fetch_date", 1).alias("end_date"),
        F.lit(True).alias("exited"),
    )
    market_window = Window.partitionBy("country")
    survival_rate = 1 - F.col("n_exited") / F.col("n_at_risk")
    return (
        chart_streaks(stg, today)
        .groupBy("country", "start_date", "end_date", "n_days")
        .count()
        .join(observable_starts, ["country", "start_date"], "left_semi")
        .join(observable_ends, ["country", "end_date"], "left")
        .groupBy("country", "n_days")
        .agg(
            F.sum(F.sum("count"))
            .over(market_window.orderBy(F.desc("n_days")))
            .alias("n_at_risk"),
            F.sum(F.when(F.col("exited"), F.col("count")).otherwise(0)).alias(
                "n_exited"
            ),
        )
        .withColumn(
            "survival", F.product(survival_rate).over(market_window.orderBy("n_days"))
        )
    )


def chart_concentration(stg: DataFrame) -> DataFrame:
    """Compute artist concentration per snapshot, excluding invalid artist names.

    ``concentration`` is the Herfindahl index of the artists' row shares: 1 when a single artist
    has every row, and ``1 / n_artists`` when all shares are equal.
    """
    row_count, total = F.col("count"), F.sum("count")
    return (
        stg.filter(is_valid_name(F.col("artist_name")))
        .groupBy(*SNAPSHOT_KEY, "artist_name")
        .count()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_artists"),
            F.min(F.struct(-row_count, "artist_name"))["artist_name"].alias(
                "top_artist"
            ),
            (F.max(row_count) / total).alias("top_share"),
            (F.sum(F.pow(row_count, 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )


def chart_turnover(stg: DataFrame) -> DataFrame:
    """Count entries, exits and retained tracks between a market's snapshots on consecutive days."""
    in_today = F.col("today")
    in_yesterday = F.col("yesterday")
    age = F.col("age")
    presence = (
        stg.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "country", F.date_add("fetch_date", age).alias("fetch_date"), "track_id"
        )
        .agg(F.bool_or(age == 0).alias("today"), F.bool_or(age == 1).alias("yesterday"))
    )
    n_entered = F.count_if(in_today & ~in_yesterday)
    return (
        presence.groupBy(*SNAPSHOT_KEY)
        .agg(
            n_entered.alias("n_entered"),
            F.count_if(in_yesterday & ~in_today).alias("n_left"),
            F.count_if(in_today & in_yesterday).alias("n_stayed"),
            F.try_divide(n_entered, F.count_if(in_today)).alias("turnover"),
            (F.bool_or(in_today) & F.bool_or(in_yesterday)).alias("has_both_days"),
        )
        .filter("has_both_days")
        .drop("has_both_days")
    )


def weekly_top_tracks(stg: DataFrame, n: int = TOP_TRACKS_LIMIT) -> DataFrame:
    """Build weekly charts ranked by total popularity, per market and globally (null ``country``).

    The days on which a track charts are stored as a weekday bitmask, which can be merged across
    markets without a distinct count.
    """
    weekday = F.weekday("fetch_date")
    scored = stg.filter(F.isnotnull("popularity")).withColumns(
        {
            "week_start": F.date_sub("fetch_date", weekday),
            "day_bit": F.call_function("shiftleft", F.lit(1), weekday),
        }
    )
    group_keys = ["week_start", "country", "track_id"]
    totals = scored.groupingSets(
        [group_keys, ["week_start", "track_id"]], *group_keys
    ).agg(
        F.sum("popularity").alias("points"),
        F.bit_count(F.bit_or("day_bit")).alias("n_days"),
    )
    charts = top_n(
        totals, n, (F.desc("points"), "track_id"), per=("week_start", "country")
    )
    return charts.select(
        "week_start", "country", "rank", "track_id", "points", "n_days"
    )


def artist_rolling_popularity(stg: DataFrame) -> DataFrame:
    """Compute 7-day rolling mean popularity and week-over-week momentum per artist and market."""
    artist_window = Window.partitionBy(*MARKET_ARTIST_KEY).orderBy("day_number")
    week_window = artist_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    prev_week_window = artist_window.rangeBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    total, count = F.sum("total"), F.sum("count")
    return (
        stg.filter(F.isnotnull("artist_name"))
        .groupBy(*MARKET_ARTIST_KEY, "fetch_date")
        .agg(F.sum("popularity").alias("total"), F.count("popularity").alias("count"))
        .withColumn("day_number", F.unix_date("fetch_date"))
        .select(
            *MARKET_ARTIST_KEY,
            "fetch_date",
            total.over(week_window).alias("total"),
            count.over(week_window).alias("n_scores"),
            total.over(prev_week_window).alias("total_before"),
            count.over(prev_week_window).alias("n_before"),
        )
        .select(
            *MARKET_ARTIST_KEY,
            "fetch_date",
            "n_scores",
            rounded_ratio("total", "n_scores").alias("pop_week"),
            rounded_ratio("total_before", "n_before").alias("pop_prev_week"),
        )
        .withColumn("weekly_momentum", momentum("pop_week", "pop_prev_week"))
    )


def track_market_spread(stg: DataFrame) -> DataFrame:
    """Return each track's first market and date, total and peak market counts, and mean lag."""
    debut = F.unix_date("debut").cast("bigint")
    n_markets = F.count("*")
    reach = (
        stg.groupBy(*MARKET_TRACK_KEY)
        .agg(F.min("fetch_date").alias("debut"))
        .groupBy("track_id")
        .agg(
            F.min("debut").alias("first_date"),
            F.min(F.struct("debut", "country"))["country"].alias("first_market"),
            n_markets.alias("n_markets"),
            ((F.sum(debut) - F.min(debut) * n_markets) / n_markets).alias(
                "mean_lag_days"
            ),
        )
    )
    peaks = (
        stg.groupBy("track_id", "fetch_date")
        .agg(F.count_distinct("country").alias("markets"))
        .groupBy("track_id")
        .agg(
            F.max("markets").alias("peak_markets"),
            _first_peak_date("markets").alias("peak_date"),
        )
    )
    return reach.join(peaks, "track_id")
