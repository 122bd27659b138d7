"""Surrogate ids for new history rows.

Each day has a reserved id range, far above database sequence values, so allocating ids only reads
the days being written. Unlike hashes, the ids cannot collide, and they are stable across reruns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.literals import literal_map
from chartloom.functions.numeric import hash_bucket
from chartloom.schemas import SNAPSHOT_KEY

BITS_PER_DAY = 44
# Rows are numbered in parallel across this many hash buckets, whose ids are interleaved.
NUM_ID_BUCKETS = 16_384


def _first_id_of_day() -> Column:
    return F.shiftleft(F.unix_date("fetch_date").cast("bigint"), BITS_PER_DAY)


def get_max_ids(raw: DataFrame) -> DataFrame:
    """Return each snapshot's maximum id within its day's range, or null if it has none."""
    range_start = _first_id_of_day()
    in_range = F.col("id").between(range_start, range_start + (2**BITS_PER_DAY - 1))
    return raw.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.when(in_range, F.col("id"))).alias("last_id")
    )


def with_ids(
    df: DataFrame, keys: Sequence[str], taken: DataFrame | None = None
) -> DataFrame:
    """Assign a unique ``id`` to each row, identified by ``keys``.

    If ``taken`` (from :func:`get_max_ids`) is given, new ids start above each day's maximum.
    """
    base_id = _first_id_of_day()
    if taken is not None:
        max_id_by_day = dict(
            taken.groupBy("fetch_date").agg(F.max("last_id")).collect()
        )
        max_id = F.try_element_at(
            literal_map(max_id_by_day, "date", "bigint"), "fetch_date"
        )
        base_id = F.coalesce(max_id, base_id)
    bucket = hash_bucket(NUM_ID_BUCKETS, *keys)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn("id", base_id + row_number * NUM_ID_BUCKETS + bucket)
