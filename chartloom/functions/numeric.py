"""Score arithmetic.

Published means have one decimal place. They are computed in integer tenths and converted to
doubles only in the last step, because floating-point division rounds exact ties incorrectly. The
mean functions accept column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def _to_tenths(value: str) -> str:
    return f"CAST(rint(10 * ({value})) AS BIGINT)"


def _mean_of_tenths(total: str, count: str) -> Column:
    """Divide to the nearest tenth, rounding ties away from zero; null when ``count`` is 0."""
    numerator = f"2 * {total} + IF({total} < 0, -{count}, {count})"
    return F.expr(f"IF({count} > 0, ({numerator}) DIV (2 * {count}) / 10, NULL)")


def rounded_ratio(total: str, count: str) -> Column:
    """Divide the integer ``total`` by ``count``, rounding to one decimal place."""
    return _mean_of_tenths(f"10 * ({total})", f"({count})")


def rounded_mean(scores: str) -> Column:
    """Aggregate integer scores to their mean, rounded to one decimal place, ignoring nulls."""
    return rounded_ratio(f"sum({scores})", f"count({scores})")


def mean_of_rounded(values: str) -> Column:
    """Aggregate one-decimal values to their mean, rounded to one decimal place, ignoring nulls."""
    return _mean_of_tenths(f"sum({_to_tenths(values)})", f"count({values})")


def sum_of_rounded(values: str) -> Column:
    """Aggregate one-decimal values to their exact sum."""
    return F.expr(f"sum({_to_tenths(values)}) / 10")


def momentum(current: str, previous: str) -> Column:
    """Return the exact change between two one-decimal means, or 0 if ``previous`` is null."""
    change = f"({current}) - coalesce({previous}, {current})"
    return F.expr(f"{_to_tenths(change)} / 10")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.lit(high), F.greatest(F.lit(low), value))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed bucket in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def noise(spread: int, seed: int, *keys: Column | str) -> Column:
    """Return uniform integer noise in ``[-spread, spread]``, stable across reruns and retries."""
    return hash_bucket(2 * spread + 1, F.lit(seed), *keys) - spread
