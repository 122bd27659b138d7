"""Leaderboards for the dashboard.

Each function takes one day's rows. ``view`` is ``GLOBAL`` for a single overall ranking or
``BY_MARKET`` for one ranking per market. To rank a single market, filter the input first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import mean_of_rounded, rounded_mean
from chartloom.functions.text import momentum_direction, rank_label
from chartloom.operators.marts import TOP_TRACKS_LIMIT, chart_order
from chartloom.operators.ranking import score_desc_order, top_n

View = tuple[str, ...]
Leaderboard = Callable[[DataFrame, View], DataFrame]

GLOBAL: View = ()
BY_MARKET: View = ("country",)

# Maximum length of each name in a panel label, in code points.
ARTIST_LABEL = {"artist_name": 22}
TRACK_LABEL = {"track_name": 20, "artist_name": 16}
ALBUM_LABEL = {"album_name": 18, "artist_name": 16}


def top_artists(raw: DataFrame, view: View = GLOBAL, n: int = 5) -> DataFrame:
    """Return the top ``n`` artists, ranked by unrounded mean score."""
    means = raw.groupBy(*view, "artist_name").agg(
        F.avg("popularity").alias("mean"), rounded_mean("popularity").alias("avg_pop")
    )
    return top_n(means, n, score_desc_order("mean", "artist_name"), view).select(
        *view, "rank", "artist_name", "avg_pop", rank_label(ARTIST_LABEL).alias("label")
    )


def top_tracks(
    daily_top: DataFrame, view: View = GLOBAL, n: int = TOP_TRACKS_LIMIT
) -> DataFrame:
    """Return the top ``n`` tracks with display labels, from one day of the top-tracks mart.

    The per-market view uses the stored ranks. The global view deduplicates across markets by title
    and artist, keeps each pair's maximum score and re-ranks.
    """
    if view:
        ranked = daily_top.filter(F.col("rank") <= n)
    else:
        merged = daily_top.groupBy("track_name", "artist_name").agg(
            F.max("popularity").alias("popularity")
        )
        ranked = top_n(merged, n, chart_order())
    label = rank_label(TRACK_LABEL).alias("label")
    return ranked.select(
        *view, "rank", "track_name", "artist_name", "popularity", label
    )


def top_momentum(momentum: DataFrame, view: View = GLOBAL, n: int = 8) -> DataFrame:
    """Return the top ``n`` artists by momentum score, from the momentum mart.

    The global view weights all of an artist's markets equally, including those where they are new.
    """
    score = F.col("momentum_score")
    if not view:
        global_score = mean_of_rounded("momentum_score").alias("momentum_score")
        momentum = momentum.groupBy("artist_name").agg(global_score)
    return top_n(momentum, n, score_desc_order(score, "artist_name"), view).select(
        *view,
        "rank",
        "artist_name",
        score,
        momentum_direction(score).alias("direction")
    )


def top_albums(raw: DataFrame, view: View = GLOBAL, n: int = 8) -> DataFrame:
    """Return the top ``n`` albums by mean score. Albums with the same title are grouped as one."""
    albums = raw.groupBy(*view, "album_name").agg(
        F.min("artist_name").alias("artist_name"),
        F.avg("popularity").alias("mean"),
        rounded_mean("popularity").alias("avg_pop"),
        F.count_distinct("track_id").alias("nb_tracks"),
    )
    label = rank_label(ALBUM_LABEL).alias("label")
    return top_n(albums, n, score_desc_order("mean", "album_name"), view).select(
        *view, "rank", "album_name", "artist_name", "avg_pop", "nb_tracks", label
    )
