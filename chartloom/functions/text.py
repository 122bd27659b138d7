"""Validation and display formatting for names."""

from collections.abc import Container, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.schemas import MAX_LENGTH, UNKNOWN

# Label format: "3. Title · Artist".
RANK_SEPARATOR = ". "
NAME_SEPARATOR = " · "


def is_valid_name(name: Column) -> Column:
    """Check that a trimmed name is not null, empty or the ``UNKNOWN`` placeholder."""
    return name.isNotNull() & ~name.isin("", UNKNOWN)


def first_overlong_column(columns: Container[str]) -> Column:
    """Return the name of the first of ``columns`` over its length limit, or null if none is."""
    return F.coalesce(
        *(
            F.when(F.length(name) > limit, name)
            for name, limit in MAX_LENGTH.items()
            if name in columns
        )
    )


def rank_label(widths: Mapping[str, int]) -> Column:
    """Concatenate ``rank`` and the given columns, truncated to ``widths``; null if any is null."""
    parts = []
    for name, width in widths.items():
        parts += [
            F.lit(NAME_SEPARATOR if parts else RANK_SEPARATOR),
            F.substring(name, 1, width),
        ]
    return F.concat(F.col("rank").cast("string"), *parts)


def momentum_direction(score: Column) -> Column:
    """Return ``up`` for non-negative momentum, otherwise ``down``."""
    return F.when(score >= 0, "up").otherwise("down")


def format_heatmap_cell(mean: Column) -> Column:
    """Format ``mean`` as an integer, rounding half to even, or as an empty string if null."""
    return F.coalesce(F.rint(mean).cast("bigint").cast("string"), F.lit(""))
