"""Approximate aggregations that use fixed-size, mergeable sketches to avoid expensive shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.trends import DAYS_PER_WEEK
from chartloom.schemas import SNAPSHOT_KEY

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
HLL_PRECISION = 14
# This KLL sketch size gives a normalized rank error of at most about 0.2%.
QUANTILE_SKETCH_SIZE = 1_600
# This many counters limit the frequency error to 0.04% of the total row count.
FREQUENCY_COUNTERS = 10_000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
KPI_COLUMNS = {"tracks": "track_name", "artists": "artist_name", "countries": "country"}
REACH_COLUMNS = {"tracks": "track_id", "artists": "artist_name"}


def _hll_sketch(column: str) -> Column:
    # Hash values first: HLL sketches ignore empty strings, which must count as names here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def _merged_estimate(sketches: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias(sketches)


def kpi_history(raw: DataFrame) -> DataFrame:
    """Estimate KPI counts per day and over the full history (null ``fetch_date``)."""
    daily_sketches = raw.groupBy("fetch_date").agg(
        F.count("*").alias("n_rows"),
        *(_hll_sketch(column).alias(name) for name, column in KPI_COLUMNS.items()),
    )
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")
    agg_exprs = (n_rows, *map(_merged_estimate, KPI_COLUMNS))
    by_day = daily_sketches.groupBy("fetch_date").agg(*agg_exprs)
    return by_day.unionByName(daily_sketches.agg(*agg_exprs), allowMissingColumns=True)


def build_reach_sketches(stg: DataFrame) -> DataFrame:
    """Build HLL sketches of track IDs and artist names for each market and day."""
    return stg.groupBy(*SNAPSHOT_KEY).agg(
        *(_hll_sketch(column).alias(name) for name, column in REACH_COLUMNS.items())
    )


def trailing_reach(
    reach_sketches: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Estimate distinct tracks and artists over the trailing window ending on each input date.

    Each date has one row per market, plus a global row with a null ``country``.
    """
    global_sketches = reach_sketches.groupBy("fetch_date").agg(
        *(F.hll_union_agg(name).alias(name) for name in REACH_COLUMNS)
    )
    age = F.col("age")
    return (
        reach_sketches.unionByName(global_sketches, allowMissingColumns=True)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("country", F.date_add("fetch_date", age).alias("fetch_date"))
        .agg(
            F.min(age).alias("age"),
            F.count("*").cast("int").alias("n_days"),
            *map(_merged_estimate, REACH_COLUMNS),
        )
        .filter(age == 0)
        .drop("age")
    )


def quartiles(raw: DataFrame) -> DataFrame:
    """Estimate popularity and duration quartiles per market and globally (null ``country``).

    Each row updates only its market's sketches, which are then merged into the global sketches.
    """
    summaries = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.kll_sketch_agg_bigint(measure, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for measure in ("popularity", "duration_ms")
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    estimates = (
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(quantile))
        .cast("int")
        .alias(name)
        for name, quantile in QUARTILES.items()
    )
    return (
        raw.groupBy("country")
        .agg(F.array(*summaries).alias("summaries"))
        .select("country", F.inline("summaries"))
        .filter(F.col("n") > 0)
        .groupingSets([["measure", "country"], ["measure"]], "measure", "country")
        .agg(
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            *estimates,
            F.max("max_value").alias("max_value"),
        )
    )


def heavy_hitter_artists(live_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find artists with roughly ``min_share`` or more of the feed, without shuffling by artist.

    The threshold is 25% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("artist_name"),
        F.lit(int(2 / threshold)),
        F.lit(FREQUENCY_COUNTERS),
    )
    return (
        live_feed.filter(F.isnotnull("artist_name"))
        .agg(top_k.alias("frequent"), F.count("*").alias("n_total"))
        .select(F.inline("frequent").alias("artist_name", "n_messages"), "n_total")
        .filter(F.col("n_messages") >= F.col("n_total") * threshold)
    )
