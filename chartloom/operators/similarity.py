"""Set similarity join that finds markets with similar charts without a full cross join.

Prefix filtering orders tracks by ascending frequency. Two charts can only meet the threshold if
their prefixes (their rarest tracks) overlap, so only prefixes are joined and globally popular
tracks generate no candidates. Candidate pairs are then verified exactly, with no false negatives
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008; Wang, Li
and Feng, "Can we beat the prefix filtering?", 2012).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import hash_bucket, int_divide
from chartloom.operators.combine import with_group_aggregates
from chartloom.runtime import materialize_as_table

DEFAULT_JACCARD_THRESHOLD = Fraction(1, 2)
# Prefixes are extended by a few tracks so that this many matches can be required per candidate.
REQUIRED_MATCHES = 4
# Tracks with the same frequency are hashed into this many tiers to break ties.
TIERS_PER_COUNT = 64
MARKETS_PER_SHARD = 1_000


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using exact integer arithmetic."""
    return int_divide(
        size * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def _order_by_rarity(charts: DataFrame) -> DataFrame:
    """Add the chart's ``size`` and ``left``, its track count in the current and later tiers.

    Positions come from a histogram of tiers to avoid sorting a large chart in a single task.
    """
    tier = F.col("n_markets") * TIERS_PER_COUNT + hash_bucket(
        TIERS_PER_COUNT, "track_id"
    )
    with_frequency = with_group_aggregates(
        charts, ["track_id"], F.count("*").alias("n_markets")
    )
    tiered = with_frequency.withColumn("tier", tier)
    market_window = Window.partitionBy("country")
    positions = tiered.groupBy("country", "tier").agg(
        F.sum(F.count("*")).over(market_window).alias("size"),
        F.sum(F.count("*")).over(market_window.orderBy(F.desc("tier"))).alias("left"),
    )
    return tiered.join(positions, ["country", "tier"]).drop("tier")


def _find_candidate_pairs(
    entries: DataFrame, threshold: Fraction, shard_markets: int
) -> DataFrame:
    """Return (``small``, ``large``) chart pairs passing the prefix, size and positional filters."""
    prefix_extension = REQUIRED_MATCHES - 1
    overlap_ratio = threshold / (1 + threshold)
    n_shards = F.ceil(F.col("n_markets") / shard_markets).cast("int")

    def select_prefix(side: str, min_ratio: Fraction, shard: Column) -> DataFrame:
        return entries.filter(
            F.col("left") + prefix_extension >= _ceil_fraction(F.col("size"), min_ratio)
        ).select(
            "track_id",
            shard.alias("shard"),
            F.col("country").alias(side),
            F.col("size").alias(f"{side}_size"),
            F.col("left").alias(f"{side}_left"),
        )

    # Salt the join key with a shard to avoid skew from tracks that chart in many markets.
    large = select_prefix("large", threshold, hash_bucket(n_shards, "country"))
    small = select_prefix(
        "small", 2 * overlap_ratio, F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    min_overlap = _ceil_fraction(
        F.col("small_size") + F.col("large_size"), overlap_ratio
    )
    return (
        large.join(small.hint("merge"), ["track_id", "shard"])
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(F.col("small_size") >= min_overlap)
        .filter(F.least("small_left", "large_left") + prefix_extension >= min_overlap)
        .groupBy("small", "large", "small_size", "large_size")
        .count()
        .filter(F.col("count") >= F.least(min_overlap, F.lit(REQUIRED_MATCHES)))
        .select(
            "small", "large", (F.col("small_size") + F.col("large_size")).alias("sizes")
        )
    )


def similar_markets(
    stg: DataFrame,
    threshold: Fraction = DEFAULT_JACCARD_THRESHOLD,
    shard_markets: int = MARKETS_PER_SHARD,
) -> DataFrame:
    """Return market pairs whose track ID sets have Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    charts = materialize_as_table(stg.select("country", "track_id").distinct())
    entries = materialize_as_table(_order_by_rarity(charts))
    small_tracks, large_tracks = (
        charts.select(F.col("country").alias(side), "track_id")
        for side in ("small", "large")
    )
    intersection_size = F.col("count")
    union_size = F.col("sizes") - F.col("count")
    return (
        _find_candidate_pairs(entries, threshold, shard_markets)
        .join(small_tracks, "small")
        .join(large_tracks, ["large", "track_id"], "left_semi")
        .groupBy("small", "large", "sizes")
        .count()
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            F.least("small", "large").alias("country_a"),
            F.greatest("small", "large").alias("country_b"),
            intersection_size.alias("n_shared"),
            union_size.alias("n_either"),
            (intersection_size / union_size).alias("similarity"),
        )
    )
