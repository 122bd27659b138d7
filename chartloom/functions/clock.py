"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

Several built-ins interpret these timestamps in the session time zone, which shifts values that
fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(column: str) -> Column:
    """Return the date of a timestamp column."""
    return F.col(column).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(moment: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), moment)


def ntz_to_timestamp(moment: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, read as UTC, to the ``TIMESTAMP`` type watermarks require."""
    return F.timestamp_micros(epoch_micros(moment))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``; inverse of :func:`ntz_to_timestamp`."""
    seconds = F.unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds)
