"""Recommend the artists likely to chart next in a market, based on the charts of similar markets.

To avoid pairwise comparisons, MinHash signatures of each market's artists assign it to several LSH
buckets of similar markets (Das, Datar, Garg and Rajaram, "Google News personalization", 2007).
Each bucket contributes its top artists not yet seen in the market as candidates, and their votes
are summed. A global bucket contains all markets, so every market gets the full number of
recommendations as long as enough unseen artists remain.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_divide
from chartloom.functions.text import is_valid_name
from chartloom.operators.combine import salted_join
from chartloom.operators.marts import MARKET_ARTIST_KEY
from chartloom.operators.ranking import with_row_number, top_n
from chartloom.runtime import materialize

NUM_RECOMMENDATIONS = 5
HELD_OUT_DAYS = 7
LSH_BUCKETS_PER_MARKET = 8
HASHES_PER_LSH_BUCKET = 2
# An artist's vote in a market halves for every two days since they last charted there.
HALF_LIFE_DAYS = 2
# Votes are integers, so their totals do not depend on summation order.
MAX_VOTE_WEIGHT = 2**20
# Added to each bucket's market count to down-weight the smallest buckets.
SMOOTHING = 2
RANKS_PER_BLOCK = 32
GLOBAL_BUCKET = 0


def _filter_valid_artists(staging_df: DataFrame) -> DataFrame:
    return staging_df.filter(is_valid_name(F.col("artist_name")))


def _last_training_day(today: date) -> date:
    return today - timedelta(days=HELD_OUT_DAYS)


def get_known_artists(staging_df: DataFrame, today: date) -> DataFrame:
    """Return each market's artists before the holdout period, with a time-decayed ``vote``."""
    cutoff_date = _last_training_day(today)
    age_days = F.datediff(F.lit(cutoff_date), F.max("fetch_date"))
    return materialize(
        _filter_valid_artists(staging_df)
        .filter(F.col("fetch_date") <= cutoff_date)
        .groupBy(*MARKET_ARTIST_KEY)
        .agg(
            F.ceil(F.pow(0.5, age_days / HALF_LIFE_DAYS) * MAX_VOTE_WEIGHT).alias(
                "vote"
            )
        )
    )


def _min_hash(*seed: int) -> Column:
    return F.min(F.xxhash64(F.lit(list(seed)), "artist_name"))


def _assign_lsh_buckets(known_artists: DataFrame, n_circles: int) -> DataFrame:
    """Return one row per market and LSH bucket (``circle``), with the market's artist count."""
    signatures = (
        F.xxhash64(*(_min_hash(band, n) for n in range(HASHES_PER_LSH_BUCKET)))
        for band in range(n_circles)
    )
    markets = known_artists.groupBy("country").agg(
        F.count("*").alias("n_known"),
        F.array(F.lit(GLOBAL_BUCKET), *signatures).alias("circles"),
    )
    return materialize(
        markets.select("country", "n_known", F.explode("circles").alias("circle"))
    )


def _generate_candidates(known_artists: DataFrame, n_circles: int, n: int) -> DataFrame:
    """For each market and bucket, return the bucket's top ``n`` artists unseen in that market.

    For a market with ``m`` known artists, these are always within the bucket's top ``m + n``.
    """
    market_buckets = _assign_lsh_buckets(known_artists, n_circles)
    votes = (
        known_artists.join(market_buckets, "country")
        .groupBy("circle", "artist_name")
        .agg(F.sum("vote").alias("votes"))
    )
    ranked = with_row_number(
        votes.orderBy("circle", F.desc("votes"), "artist_name"), "place"
    )
    bucket_stats = materialize(
        ranked.groupBy("circle")
        .agg(F.min("place").alias("first"))
        .join(
            market_buckets.groupBy("circle").agg(F.count("*").alias("n_markets")),
            "circle",
        )
    )
    first = F.col("first")
    last = F.col("first") + F.col("n_known") + (n - 1)
    blocks = F.sequence(
        int_divide(first, RANKS_PER_BLOCK), int_divide(last, RANKS_PER_BLOCK)
    )
    market_blocks = market_buckets.join(bucket_stats, "circle").withColumn(
        "block", F.explode(blocks)
    )
    ranked_blocks = ranked.withColumn(
        "block", int_divide(F.col("place"), RANKS_PER_BLOCK)
    )
    unseen_artists = (
        salted_join(
            market_blocks, ranked_blocks, ("circle", "block"), spread_by="country"
        )
        .filter(F.col("place") <= last)
        .join(known_artists, list(MARKET_ARTIST_KEY), "left_anti")
    )
    return top_n(unseen_artists, n, ["place"], per=("country", "circle"))


def recommend(known_artists: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each market's top ``n`` unseen artists, ranked by support across its LSH buckets."""
    support = F.sum(int_divide(F.col("votes"), F.col("n_markets") + SMOOTHING)).alias(
        "support"
    )
    candidates = (
        _generate_candidates(known_artists, LSH_BUCKETS_PER_MARKET, n)
        .groupBy(*MARKET_ARTIST_KEY)
        .agg(support)
    )
    top_candidates = top_n(
        candidates, n, (F.desc("support"), "artist_name"), per=["country"]
    )
    return top_candidates.select("country", "rank", "artist_name")


def recommend_most_popular(
    known_artists: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the popularity baseline: each market's top ``n`` unseen artists by market count."""
    candidates = _generate_candidates(
        known_artists.withColumn("vote", F.lit(1)), n_circles=0, n=n
    )
    return candidates.select("country", "rank", "artist_name")


def with_hits(
    recommendations: DataFrame, staging_df: DataFrame, today: date
) -> DataFrame:
    """Add a ``hit`` flag for whether the artist charts in the market in the holdout period."""
    held_out = _filter_valid_artists(staging_df).filter(
        F.col("fetch_date") > _last_training_day(today)
    )
    charted = held_out.select(*MARKET_ARTIST_KEY, F.lit(True).alias("hit")).distinct()
    labeled = recommendations.join(charted, list(MARKET_ARTIST_KEY), "left").fillna(
        False, ["hit"]
    )
    return labeled.select(*recommendations.columns, "hit")


def hit_share(labeled: DataFrame) -> float | None:
    """Return the fraction of recommendations that are hits."""
    return labeled.agg(F.avg(F.col("hit").cast("int"))).first()[0]


def baseline_hit_share(
    known_artists: DataFrame, staging_df: DataFrame, today: date
) -> float | None:
    """Return the hit rate of the popularity baseline."""
    return hit_share(
        with_hits(recommend_most_popular(known_artists), staging_df, today)
    )
