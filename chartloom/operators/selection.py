"""Date, market and artist filters for reports, and their default values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_slice(
    rows: DataFrame,
    day: date | None = None,
    country: str | None = None,
    artist: str | None = None,
) -> DataFrame:
    """Apply each filter that is not ``None``. Strings match exactly, without normalization."""
    for column, value in (
        ("fetch_date", day),
        ("country", country),
        ("artist_name", artist),
    ):
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def get_latest_day(rows: DataFrame, column: str = "fetch_date") -> date:
    """Return the latest date in a date or timestamp column, or the system date if there is none."""
    return rows.agg(F.max(column).cast("date")).first()[0] or date.today()


def get_distinct_days(rows: DataFrame, column: str = "fetch_date") -> list[date]:
    """Return the sorted distinct dates in a date or timestamp column.

    Only one row per date is collected to the driver.
    """
    days = rows.select(F.col(column).cast("date")).distinct().collect()
    return sorted(day for (day,) in days)


def get_default_artist(raw: DataFrame) -> str | None:
    """Return the first artist name in sort order, which the selector shows by default."""
    return raw.agg(F.min("artist_name")).first()[0]


def get_most_charted_artist(raw: DataFrame) -> str | None:
    """Return the artist with the most rows, breaking ties by name, or ``None`` if there is none."""
    counts = raw.filter(F.isnotnull("artist_name")).groupBy("artist_name").count()
    top_row = counts.orderBy(F.desc("count"), "artist_name").first()
    return top_row["artist_name"] if top_row else None
