"""Load scored batches into the history table and the track catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators import catalog
from chartloom.operators.batches import (
    validate_batches,
    conform_rows,
    with_batch_metadata,
    deduplicate_tracks,
    insert_ignore,
    get_latest_valid_batches,
)
from chartloom.operators.ids import get_max_ids, with_ids
from chartloom.operators.selection import get_distinct_days
from chartloom.plans.history import replace_slices
from chartloom.runtime import materialize, run_concurrently
from chartloom.sources import tables
from chartloom.sources.merged import MergedView
from chartloom.sources.warehouse import Warehouse

ROW_KEY = ("row_id",)
LOAD_ORDER = ("fetched_at", "batch_id", "row_id")

TRACK_CATALOG = MergedView(
    "track_catalog",
    catalog.ENTRY_COLUMN_TYPES,
    ("track_id",),
    catalog.MERGE_ENTRIES_SQL,
)


def _quarantine_invalid_rows(warehouse: Warehouse, conformed: DataFrame) -> None:
    warehouse.table(tables.REJECTED_ROWS).upsert(
        conformed.filter(F.isnotnull("error")), ROW_KEY
    )


def stage_rows(warehouse: Warehouse, batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Stage the rows that conform to the history schema and quarantine the rest.

    Returns all rows, each with either an ``id`` or an ``error``.
    """
    conformed = with_ids(conform_rows(batches, rows), ROW_KEY)
    conformed = materialize(
        conformed.withColumn("id", F.when(F.isnull("error"), F.col("id")))
    )
    valid_rows = conformed.filter(F.isnull("error"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(tables.CONFORMED_ROWS).overwrite(valid_rows),
        lambda: _quarantine_invalid_rows(warehouse, conformed),
    )
    return conformed


def apply_batches(
    warehouse: Warehouse, batches: DataFrame, rows: DataFrame
) -> list[date]:
    """Replace each snapshot with its latest valid batch; return the changed days.

    A batch is applied in full or not at all. String lengths are validated before anything is
    deleted, and a batch that exceeds a length limit is quarantined.
    """
    validated = materialize(validate_batches(batches, rows))
    rejected = validated.filter(F.isnotnull("reason"))
    latest_batches = get_latest_valid_batches(validated)
    new_rows = materialize(
        deduplicate_tracks(with_batch_metadata(latest_batches, rows), ROW_KEY)
    )
    changed_days, _ = run_concurrently(
        warehouse.spark,
        lambda: replace_slices(warehouse, latest_batches, new_rows, ROW_KEY),
        lambda: warehouse.table(tables.REJECTED_BATCHES).upsert(rejected, ["batch_id"]),
    )
    return changed_days


def merge_batches(
    warehouse: Warehouse, batches: DataFrame, rows: DataFrame
) -> DataFrame:
    """Append and return the rows whose track is not yet in their snapshot.

    Existing history files are not rewritten. Invalid rows are quarantined individually, without
    rejecting the rest of their batch.
    """
    history = warehouse.table(tables.RAW_TRACKS)
    existing = history.read(get_distinct_days(batches))
    conformed = materialize(conform_rows(batches, rows))
    new_rows = insert_ignore(existing, conformed.filter(F.isnull("error")), LOAD_ORDER)
    inserted = materialize(with_ids(new_rows, ROW_KEY, taken=get_max_ids(existing)))
    run_concurrently(
        warehouse.spark,
        lambda: history.append(inserted),
        lambda: _quarantine_invalid_rows(warehouse, conformed),
    )
    return inserted


def build_catalog(warehouse: Warehouse, raw: DataFrame) -> None:
    """Rebuild the track catalog from the history."""
    TRACK_CATALOG.overwrite(warehouse, catalog.build_history_catalog(raw))


def update_catalog(warehouse: Warehouse, batches: DataFrame, rows: DataFrame) -> None:
    """Upsert batches into the track catalog. The operation is idempotent."""
    TRACK_CATALOG.add(warehouse, catalog.build_batch_catalog(batches, rows))
