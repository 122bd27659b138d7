"""Helpers for unions across different schemas and joins on skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from chartloom.functions.numeric import hash_bucket
from chartloom.runtime import materialize_as_table

NUM_SALT_BUCKETS = 256


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add to each row the ``aggregates`` over all rows with the same non-null ``keys``.

    A window would process each group in a single task. So would joining directly to the
    aggregation, because the join inherits its partitioning. Materializing the aggregates lets Spark
    broadcast them if they are small, or otherwise split the join's skewed partitions.
    """
    return df.join(materialize_as_table(df.groupBy(*keys).agg(*aggregates)), list(keys))


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    n_salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Inner join on salted keys, distributing each key across up to ``n_salts`` tasks.

    Adaptive query execution detects skew by input size, so it misses keys with small input but high
    fan-out. Rows of ``small_df`` are replicated only for the salt values their key actually uses.
    """
    salted = large_df.withColumn("_salt", hash_bucket(n_salts, spread_by))
    replicated = small_df.join(salted.select(*keys, "_salt").distinct(), list(keys))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
