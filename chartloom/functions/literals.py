"""Literal columns built from small Python values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map column from ``entries`` that has the given types even when empty."""
    return F.map_from_arrays(
        F.lit(list(entries)).cast(f"array<{key_type}>"),
        F.lit(list(entries.values())).cast(f"array<{value_type}>"),
    )
