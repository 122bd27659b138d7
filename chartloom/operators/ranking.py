"""Ranking and row numbering that stay parallel on skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_divide
from chartloom.operators.combine import with_group_aggregates
from chartloom.runtime import materialize

Transform = Callable[[DataFrame], DataFrame]

# A group of up to this many rows is never worth splitting.
MAX_ROWS_PER_TASK = 50_000


def score_desc_order(score: Column | str, *tie_breakers: str) -> list[Column]:
    """Return a sort order: score descending (nulls first), tie-breakers ascending (nulls last)."""
    return [F.desc_nulls_first(score), *map(F.asc_nulls_last, tie_breakers)]


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    per: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, overall or per group, with a 1-based ``rank``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so large groups do
    not cause skew.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = F.col("rank")
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.filter(rank <= n).withColumn("rank", rank.cast("bigint"))


def first_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n(df, 1, order_by, keys).drop("rank")


def with_row_number(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order. Sort first if the order matters.

    Each partition is numbered locally, then offset by the row count of the preceding partitions.
    Only per-partition statistics are collected to the driver.
    """
    indexed = materialize(
        df.withColumns(
            {
                "_piece": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_piece").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_piece"] + 1 if partition_stats else 1)
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_piece"
    )
    return indexed.withColumn(output_col, F.col(output_col) + offset).drop("_piece")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame | None:
    """Find keys with more rows than both ``task_rows`` and the average shuffle partition.

    There are therefore fewer hot keys than partitions. Return ``None`` if there are none.
    """
    large_groups = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > task_rows)
    )
    if large_groups.isEmpty():
        return None
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = large_groups.filter(F.col("count") > df.count() / n_partitions)
    return None if hot_keys.isEmpty() else hot_keys


def _transform_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    task_rows: int,
    default_transform: Transform,
    skew_transform: Transform,
) -> DataFrame:
    """Apply ``skew_transform`` to hot keys and the cheaper ``default_transform`` to the rest."""
    hot_keys = _find_hot_keys(df, keys, task_rows)
    if hot_keys is None:
        return default_transform(df)
    regular_rows = df.join(F.broadcast(hot_keys), list(keys), "left_anti")
    skewed_rows = df.join(F.broadcast(hot_keys), list(keys), "left_semi")
    return default_transform(regular_rows).unionByName(skew_transform(skewed_rows))


def with_group_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order_by`` within each group of non-null ``keys``.

    Groups too large for one task are numbered using a distributed sort, and each row's rank is
    derived from its offset from the start of its group.
    """

    def rank_with_window(groups: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return groups.withColumn("rank", rank.cast("bigint"))

    def rank_with_global_sort(groups: DataFrame) -> DataFrame:
        numbered = with_row_number(groups.orderBy(*keys, *order_by), "_row")
        with_start = with_group_aggregates(
            numbered, keys, F.min("_row").alias("_start")
        )
        return with_start.withColumn("rank", F.col("_row") - F.col("_start") + 1).drop(
            "_row", "_start"
        )

    return _transform_with_skew_handling(
        df, keys, task_rows, rank_with_window, rank_with_global_sort
    )


def with_lag(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    keys: Sequence[str],
    order_by: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add the previous row's ``value`` as ``output_col`` within each group of non-null ``keys``.

    Groups too large for one task are sorted in parallel and split into overlapping blocks, each of
    which includes the last row of the previous block.
    """

    def lag_with_window(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            output_col, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def lag_in_blocks(groups: DataFrame) -> DataFrame:
        current_block = int_divide(F.col("_row"), task_rows)
        next_row_block = int_divide(F.col("_row") + 1, task_rows)
        block_window = Window.partitionBy("_block", *keys).orderBy("_row")
        return (
            with_row_number(groups.orderBy(*keys, *order_by), "_row")
            .withColumn("_block", F.explode(F.sequence(current_block, next_row_block)))
            .withColumn(output_col, F.lag(value).over(block_window))
            .filter(F.col("_block") == current_block)
            .drop("_row", "_block")
        )

    return _transform_with_skew_handling(
        df, keys, task_rows, lag_with_window, lag_in_blocks
    )
