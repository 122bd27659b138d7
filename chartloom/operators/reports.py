"""Non-leaderboard dashboard panels: KPIs, map, heat map, box plots, timelines and live feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import rounded_mean
from chartloom.functions.text import format_heatmap_cell
from chartloom.operators.combine import union_by_name
from chartloom.operators.leaderboards import (
    BY_MARKET,
    GLOBAL,
    top_artists,
    top_momentum,
)
from chartloom.operators.ranking import with_row_number, top_n
from chartloom.schemas import NATIONAL_MARKETS

PRESENCE_ARTISTS_LIMIT = 10
FEED_ROWS_LIMIT = 15
# Box plot whiskers extend up to this many interquartile ranges beyond the box (Tukey, 1977).
WHISKER_IQR_MULTIPLIER = 1.5


def daily_kpis(raw: DataFrame) -> DataFrame:
    """Compute exact distinct counts of track names, artists and markets for one day's rows."""
    return raw.agg(
        F.count_distinct("track_name").alias("tracks"),
        F.count_distinct("artist_name").alias("artists"),
        F.count_distinct("country").alias("countries"),
    )


def with_country_name(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each market's display name, or null if the market is not in ``markets``."""
    return df.join(markets.select("country", "country_name"), "country", "left")


def country_popularity(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the mean popularity and display name of each market in one day's rows."""
    means = raw.groupBy("country").agg(rounded_mean("popularity").alias("avg_pop"))
    return with_country_name(means, markets).select(
        "country", "country_name", "avg_pop"
    )


def artist_presence(raw: DataFrame, n: int = PRESENCE_ARTISTS_LIMIT) -> DataFrame:
    """Return the mean popularity of the day's top ``n`` artists in each market they chart in."""
    top_artist_names = top_artists(raw, GLOBAL, n).select("artist_name")
    return (
        raw.join(F.broadcast(top_artist_names), "artist_name", "left_semi")
        .groupBy("artist_name", "country")
        .agg(rounded_mean("popularity").alias("avg_pop"))
    )


def presence_matrix(
    raw: DataFrame,
    countries: Collection[str] = NATIONAL_MARKETS,
    n: int = PRESENCE_ARTISTS_LIMIT,
) -> DataFrame:
    """Pivot the top artists in ``countries`` into a heat map with a mean and label per market."""
    presence = artist_presence(raw.filter(F.col("country").isin(list(countries))), n)
    means = {
        code.lower().replace("-", "_"): F.max(
            F.when(F.col("country") == code, F.col("avg_pop"))
        )
        for code in countries
    }
    return presence.groupBy("artist_name").agg(
        *(mean.alias(f"pop_{suffix}") for suffix, mean in means.items()),
        *(
            format_heatmap_cell(mean).alias(f"text_{suffix}")
            for suffix, mean in means.items()
        ),
    )


def popularity_distribution(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of one day's scores for each market in ``markets``.

    Statistics come from a histogram, so work per market is bounded by its distinct score count.
    """
    score = F.col("popularity")
    weight = F.col("count")
    quartiles = F.percentile(score, [0.25, 0.5, 0.75], weight).over(
        Window.partitionBy("country")
    )
    histogram = (
        raw.filter(score.isNotNull())
        .groupBy("country", score)
        .count()
        .withColumn("quartiles", quartiles)
    )
    q1, median, q3 = (F.get("quartiles", index) for index in range(3))
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    within_fences = score.between(q1 - fence_offset, q3 + fence_offset)
    stats = histogram.groupBy("country").agg(
        F.sum(weight).alias("n"),
        F.min(score).alias("min_pop"),
        F.first(q1).alias("q1"),
        F.first(median).alias("median"),
        F.first(q3).alias("q3"),
        F.max(score).alias("max_pop"),
        (F.sum(score * weight) / F.sum(weight)).alias("mean_pop"),
        F.min(F.when(within_fences, score)).alias("whisker_lo"),
        F.max(F.when(within_fences, score)).alias("whisker_hi"),
        F.sum(F.when(~within_fences, weight)).alias("n_outliers"),
    )
    return (
        markets.select("country")
        .join(stats, "country", "left")
        .fillna(0, ["n", "n_outliers"])
    )


def artist_list(raw: DataFrame) -> DataFrame:
    """Return the distinct artist names with their selector ``position``, sorted nulls last."""
    names = (
        raw.select("artist_name").distinct().orderBy(F.asc_nulls_last("artist_name"))
    )
    return with_row_number(names, "position").select("position", "artist_name")


def artist_timelines(raw: DataFrame) -> DataFrame:
    """Return mean popularity per non-null artist, day and market. Date gaps are not filled."""
    return (
        raw.filter(F.isnotnull("artist_name"))
        .groupBy("artist_name", "fetch_date", "country")
        .agg(rounded_mean("popularity").alias("avg_pop"))
    )


def report_readiness(
    raw: DataFrame, momentum: DataFrame, artist: str | None
) -> DataFrame:
    """Flag whether each view has enough data for its momentum panel and ``artist``'s timeline.

    Momentum requires a non-zero score among the displayed rows; a timeline requires at least two
    points. The global view has a null ``country``.
    """
    artist_day = F.when(F.col("artist_name") == artist, F.col("fetch_date"))
    point_counts = raw.groupBy("country").agg(
        F.count_distinct(artist_day).alias("points")
    )
    metrics = union_by_name(
        point_counts,
        point_counts.agg(F.sum("points").alias("points")),
        top_momentum(momentum, BY_MARKET).select("country", "momentum_score"),
        top_momentum(momentum, GLOBAL).select("momentum_score"),
    )
    return metrics.groupBy("country").agg(
        (F.count_if(F.col("momentum_score") != 0) > 0).alias("has_momentum"),
        (F.count_if(F.col("points") > 1) > 0).alias("has_timeline"),
    )


def latest_feed(live_feed: DataFrame, n: int = FEED_ROWS_LIMIT) -> DataFrame:
    """Return the latest ``n`` feed rows with their ``position`` and the number of rows returned."""
    return top_n(live_feed, n, (F.desc("received_at"), F.desc("id"))).select(
        F.col("rank").cast("int").alias("position"),
        "received_at",
        "track_name",
        "artist_name",
        "country",
        "popularity",
        F.count("*").over(Window.partitionBy()).alias("n_messages"),
    )
