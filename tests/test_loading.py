"""Tests for jobs that update the stored history and its downstream marts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chartloom import schemas
from chartloom.operators import marts
from chartloom.plans import loads
from chartloom.plans.ingest import ingest_responses
from chartloom.plans.marts import (
    backfill_momentum,
    rebuild_marts,
    refresh_marts,
    summarize_reach,
)
from chartloom.queries import inputs, loading
from chartloom.sources import tables
from tests.support import (
    DAY,
    NOON,
    assert_matches_sql,
    create_df,
    history,
    make_response_body,
    collect_rows,
    make_run_responses,
    terms,
)

YESTERDAY = DAY - timedelta(days=1)
ENTRY_KEY = ("fetch_date", "country", "track_id")

CONFORMED_ROWS_SQL = """
SELECT row_id, country, fetch_date, loaded_at AS fetched_at,
       CASE WHEN loaded_at IS NULL THEN 'no_batch'
            WHEN length(track_id) > 100 THEN 'track_id'
            WHEN length(track_name) > 300 THEN 'track_name'
            WHEN length(artist_name) > 300 THEN 'artist_name'
            WHEN length(album_name) > 300 THEN 'album_name'
            WHEN length(country) > 10 THEN 'country' END AS error
FROM batch_tracks LEFT JOIN load_batches USING (batch_id)
"""


def make_batches(spark, *batches):
    """Build batch and track DataFrames from ``(country, day, track ids)`` tuples in load order."""
    batch_rows = [
        (batch_id, country, day, NOON)
        for batch_id, (country, day, _) in enumerate(batches)
    ]
    tracks = [
        (batch_id, track_id)
        for batch_id, (*_, ids) in enumerate(batches)
        for track_id in ids
    ]
    track_rows = [
        {
            "row_id": row_id,
            "batch_id": batch_id,
            "track_id": track_id,
            "popularity": 60 + row_id,
        }
        for row_id, (batch_id, track_id) in enumerate(tracks)
    ]
    return create_df(spark, schemas.LOAD_BATCHES, batch_rows), create_df(
        spark, schemas.BATCH_TRACKS, track_rows
    )


def ingest(warehouse, *bodies):
    responses_df = create_df(
        warehouse.spark, schemas.SEARCH_RESPONSES, make_run_responses(*bodies)
    )
    return ingest_responses(
        warehouse, responses_df, terms(warehouse.spark, "first", "second")
    )


def test_completed_run_is_removed_from_failed_runs(warehouse):
    failed_runs = warehouse.table(tables.FAILED_RUNS)
    ingest(warehouse, make_response_body("x"))
    assert collect_rows(failed_runs.read(), "reason") == [("missing_response",)]
    ingest(warehouse, make_response_body("x"), make_response_body("y"))
    assert failed_runs.read().isEmpty()


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_conformed_rows_have_error_or_deterministic_unique_id(
    spark, warehouse, data_dirs, data
):
    result_df = loading.conform_batch_rows(spark, data_dirs[data])
    assert_matches_sql(result_df.drop("id"), data_dirs[data], CONFORMED_ROWS_SQL)
    outcomes = collect_rows(result_df, "row_id", "id", "error")
    assert all((row_id is None) != (error is None) for _, row_id, error in outcomes)
    ids = sorted((row_id,) for _, row_id, error in outcomes if error is None)
    assert len(set(ids)) == len(ids)

    batches_df, tracks_df = inputs.batches(spark, data_dirs[data])
    staged_df = loads.stage_rows(warehouse, batches_df, tracks_df.repartition(3))
    assert collect_rows(staged_df, "row_id", "id", "error") == outcomes
    assert collect_rows(warehouse.table(tables.CONFORMED_ROWS).read(), "id") == ids
    assert warehouse.table(tables.REJECTED_ROWS).read().count() == len(outcomes) - len(
        ids
    )


def test_catalog_is_independent_of_batch_order_and_replays(spark, warehouse, data_dirs):
    raw_df = inputs.history(spark, data_dirs["awkward"])
    batches_df, tracks_df = inputs.batches(spark, data_dirs["awkward"])
    is_even = F.col("batch_id") % 2 == 0
    results = []
    for increments in (
        [batches_df],
        [batches_df.filter(is_even), batches_df.filter(~is_even), batches_df],
    ):
        loads.build_catalog(warehouse, raw_df)
        for increment_df in increments:
            loads.update_catalog(warehouse, increment_df, tracks_df)
        results.append(collect_rows(loads.TRACK_CATALOG.read(warehouse)))
    loads.TRACK_CATALOG.compact(warehouse)
    assert results[0] == results[1] == collect_rows(loads.TRACK_CATALOG.read(warehouse))
    assert loads.TRACK_CATALOG.versions(warehouse).read().count() == len(results[0])
