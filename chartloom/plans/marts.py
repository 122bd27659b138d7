"""Build and refresh the mart tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators import marts, sketches
from chartloom.runtime import run_concurrently, small_splits
from chartloom.sources import tables
from chartloom.sources.warehouse import Warehouse

ONE_DAY = timedelta(days=1)


def publish_stg_view(warehouse: Warehouse) -> DataFrame:
    """Publish the cleaned history as the view ``analytics.stg_tracks`` and return its rows."""
    history = warehouse.table(tables.RAW_TRACKS)
    query = f"SELECT {', '.join(marts.STG_COLUMNS)} FROM {history.name} WHERE {marts.STG_FILTER}"
    return warehouse.create_view(tables.ANALYTICS, "stg_tracks", query)


def _range_partitioned_artist_stats(stg: DataFrame) -> DataFrame:
    """Build the artist mart, reusing one shuffle for the distinct count, mean and file layout.

    Each range partition holds complete groups and spans few days, while a large day or market is
    split across many partitions.
    """
    return marts.artist_daily_stats(
        stg.repartitionByRange("fetch_date", *marts.MARKET_ARTIST_KEY)
    )


def _write_momentum(warehouse: Warehouse, stg: DataFrame, today: date) -> None:
    warehouse.table(tables.MART_ARTIST_MOMENTUM).overwrite(
        marts.artist_momentum(stg, today)
    )


def rebuild_marts(warehouse: Warehouse, today: date) -> None:
    """Rebuild all three marts from the full history."""
    stg = publish_stg_view(warehouse)
    top_tracks, artists = map(
        warehouse.table, (tables.MART_TOP_TRACKS, tables.MART_TOP_ARTISTS)
    )
    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: top_tracks.overwrite(marts.daily_top_tracks(stg)),
            lambda: artists.overwrite(
                _range_partitioned_artist_stats(stg), arranged=True
            ),
            lambda: _write_momentum(warehouse, stg, today),
        )


def refresh_marts(warehouse: Warehouse, days: Sequence[date], today: date) -> None:
    """Incrementally refresh the marts for the ``days`` that changed in the history.

    The date-partitioned marts have no cross-day dependencies, so recomputing only the changed
    partitions matches a full rebuild. History partitions missing from a mart are also processed.
    """
    stg = publish_stg_view(warehouse)
    top_tracks, artists = map(
        warehouse.table, (tables.MART_TOP_TRACKS, tables.MART_TOP_ARTISTS)
    )
    existing_partitions = top_tracks.partitions() & artists.partitions()
    missing_partitions = (
        warehouse.table(tables.RAW_TRACKS).partitions() - existing_partitions
    )
    days = sorted({*days, *map(date.fromisoformat, missing_partitions)})
    changed = stg.filter(F.col("fetch_date").isin(days))
    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: top_tracks.replace_partitions(
                days, marts.daily_top_tracks(changed)
            ),
            lambda: artists.replace_partitions(
                days, _range_partitioned_artist_stats(changed), arranged=True
            ),
            lambda: _write_momentum(warehouse, stg, today),
        )


def backfill_momentum(
    warehouse: Warehouse, raw: DataFrame, days: Sequence[date] | None = None
) -> None:
    """Backfill the momentum history for ``days`` (all days by default)."""
    table = warehouse.table(tables.MOMENTUM_HISTORY)
    stg = marts.stg_tracks(raw)
    if days is None:
        table.overwrite(marts.momentum_history(stg))
        return
    day = F.col("fetch_date")
    input_rows = stg.filter(day.isin([*days, *(d - ONE_DAY for d in days)]))
    table.replace_partitions(
        days, marts.momentum_history(input_rows).filter(day.isin(list(days)))
    )


def summarize_reach(
    warehouse: Warehouse, raw: DataFrame, days: Sequence[date] | None = None
) -> None:
    """Write track and artist sketches per snapshot for ``days`` (all days by default)."""
    table = warehouse.table(tables.REACH_SUMMARIES)
    summaries = sketches.build_reach_sketches(marts.stg_tracks(raw))
    if days is None:
        table.overwrite(summaries)
    else:
        table.replace_partitions(
            days, summaries.filter(F.col("fetch_date").isin(list(days)))
        )
