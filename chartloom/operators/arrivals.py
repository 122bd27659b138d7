"""Detection of publish bursts and score jumps from the arrival order of feed rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.clock import epoch_micros, micros_between
from chartloom.operators.ranking import with_lag
from chartloom.operators.runs import DEFAULT_NOISE
from chartloom.operators.trends import MARKET_TRACK_KEY

BURST_GAP_SECONDS = 60
# Two scores for an unchanged track can fall at opposite ends of the noise range.
NOISE_TOLERANCE = 2 * DEFAULT_NOISE.spread


def detect_publish_bursts(
    feed: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Sessionize each market's feed into bursts of rows arriving at most ``gap_seconds`` apart.

    Rows are grouped into time buckets as wide as the gap, so a burst can only start at a bucket's
    first row. The window runs over buckets rather than rows, so the time range bounds its size.
    """
    max_gap = gap_seconds * 1_000_000
    micros = epoch_micros(F.col("received_at"))
    # Wrap the country in a struct to make the join key null-safe.
    bucketed = feed.withColumns(
        {"market": F.struct("country"), "cell": micros - F.pmod(micros, max_gap)}
    )
    last_at = F.max("received_at").alias("last_at")
    buckets = bucketed.groupBy("market", "cell").agg(
        F.min("received_at").alias("first_at"), last_at
    )
    track_stats = bucketed.groupBy("market", "cell", "track_id").agg(
        F.count("*").alias("n_messages"), last_at
    )
    window = Window.partitionBy("market").orderBy("cell")
    gap = micros_between(F.lag("last_at").over(window), F.col("first_at"))
    starts = buckets.withColumn(
        "opens", F.when(gap.isNull() | (gap > max_gap), F.col("first_at"))
    )
    bursts = starts.select(
        "market", "cell", F.max("opens").over(window).alias("burst_start")
    )
    return (
        track_stats.join(bursts, ["market", "cell"])
        .groupBy(F.col("market.country").alias("country"), "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("n_messages").alias("n_messages"),
            F.count_distinct("track_id").alias("n_tracks"),
        )
    )


def detect_score_jumps(
    readings: DataFrame, tolerance: int = NOISE_TOLERANCE
) -> DataFrame:
    """Return readings more than ``tolerance`` from the track's previous score in that market."""
    lagged = with_lag(
        readings,
        "prev_popularity",
        "popularity",
        MARKET_TRACK_KEY,
        ("received_at", "id"),
    )
    change = F.col("popularity").cast("bigint") - F.col("prev_popularity")
    return lagged.withColumn("change", change).filter(F.abs("change") > tolerance)
