"""Build the track catalog, which holds one current row per track.

Each chart row maps to a catalog entry, and merging entries is order-independent and idempotent.
New loads can therefore be merged incrementally without rescanning the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import first_overlong_column
from chartloom.operators.batches import with_batch_metadata
from chartloom.schemas import BATCH_TRACKS

NAME_COLUMNS = ("track_name", "artist_name", "album_name")
ENTRY_COLUMN_TYPES = {
    "track_id": "string",
    **dict.fromkeys(NAME_COLUMNS, "string"),
    "first_seen": "date",
    "last_seen": "date",
    "peak_popularity": "int",
    "named_by_batch": "boolean",
    "named_by_row": "bigint",
    "in_history": "boolean",
    "in_batches": "boolean",
}

# Written as SQL because the same merge is published as a catalog view.
MERGE_ENTRIES_SQL = """
    SELECT track_id, latest.*, first_seen, peak_popularity, in_history, in_batches
    FROM (
        SELECT track_id,
               max(struct(last_seen, named_by_batch, named_by_row,
                          track_name, artist_name, album_name)) AS latest,
               min(first_seen) AS first_seen,
               max(peak_popularity) AS peak_popularity,
               bool_or(in_history) AS in_history,
               bool_or(in_batches) AS in_batches
        FROM {versions}
        GROUP BY track_id
    )
"""


def _to_catalog_entries(df: DataFrame, row_id_col: str, from_batch: bool) -> DataFrame:
    return df.filter(F.isnotnull("track_id")).select(
        "track_id",
        *NAME_COLUMNS,
        F.col("fetch_date").alias("first_seen"),
        F.col("fetch_date").alias("last_seen"),
        F.col("popularity").alias("peak_popularity"),
        F.lit(from_batch).alias("named_by_batch"),
        F.col(row_id_col).alias("named_by_row"),
        F.lit(not from_batch).alias("in_history"),
        F.lit(from_batch).alias("in_batches"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge to one entry per track with its latest names, preferring batch rows on date ties."""
    return entries.sparkSession.sql(MERGE_ENTRIES_SQL, versions=entries)


def build_history_catalog(raw: DataFrame) -> DataFrame:
    """Build the catalog from the history table."""
    return merge_entries(_to_catalog_entries(raw, "id", from_batch=False))


def build_batch_catalog(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the catalog from the given batches, excluding rows that exceed a length limit."""
    valid_rows = rows.filter(first_overlong_column(BATCH_TRACKS).isNull())
    return merge_entries(
        _to_catalog_entries(
            with_batch_metadata(batches, valid_rows), "row_id", from_batch=True
        )
    )


def with_action(catalog: DataFrame) -> DataFrame:
    """Select the public catalog columns and add each track's upsert outcome as ``action``."""
    action = (
        F.when(~F.col("in_history"), "inserted")
        .when(F.col("in_batches"), "updated")
        .otherwise("kept")
    )
    return catalog.select(
        "track_id",
        *NAME_COLUMNS,
        "first_seen",
        "last_seen",
        "peak_popularity",
        action.alias("action"),
    )
