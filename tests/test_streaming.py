"""Tests that streaming matches batch despite out-of-order data, restarts and micro-batch replays."""

import random
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from chartloom import schemas
from chartloom.operators.runs import NO_NOISE
from chartloom.plans.ingest import ingest_responses
from chartloom.queries import inputs
from chartloom.queries.sql import build_statement
from chartloom.sources import tables
from chartloom.sources.files import read_table, stream_parquet
from chartloom.streaming import monitors, runner, sequences
from chartloom.streaming.consumer import consume_feed
from chartloom.streaming.ingest import ingest_stream
from tests import awkward
from tests.support import (
    NOON,
    create_arrow_table,
    list_data_files,
    create_df,
    land,
    make_message,
    make_response_body,
    collect_rows,
    make_run_responses,
    corrupt_files,
    terms,
)


def ingest_awkward(warehouse, responses):
    terms_df = create_df(warehouse.spark, schemas.SEARCH_TERMS, awkward.SEARCH_TERMS)
    return ingest_stream(warehouse, responses, terms_df, NO_NOISE)


# Query name -> (input table, streaming job, output table).
JOBS = {
    "consume_live_feed": ("feed_messages", consume_feed, tables.LIVE_FEED),
    "stream_ingest_snapshots": ("search_responses", ingest_awkward, tables.RAW_TRACKS),
    "stream_hourly_market_stats": (
        "feed_messages",
        monitors.track_hourly_market_stats,
        monitors.HOURLY_MARKET_STATS,
    ),
    "stream_latest_scores": (
        "feed_messages",
        monitors.track_latest_scores,
        monitors.LATEST_SCORES,
    ),
    "stream_daily_sightings": (
        "live_feed",
        monitors.track_daily_sightings,
        monitors.DAILY_SIGHTINGS,
    ),
    "stream_top_artists": (
        "live_feed",
        monitors.track_top_artists,
        monitors.LIVE_TOP_ARTISTS,
    ),
    "stream_live_momentum": (
        "live_feed",
        monitors.track_live_momentum,
        monitors.LIVE_MOMENTUM,
    ),
    "stream_publish_bursts": (
        "live_feed",
        sequences.track_publish_bursts,
        sequences.PUBLISH_BURSTS,
    ),
    "stream_score_jumps": (
        "live_feed",
        sequences.track_score_jumps,
        sequences.SCORE_JUMPS,
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends input rows and runs a streaming job on the available data."""

    def append_and_run(job, source, rows):
        schema = schemas.INPUT_TABLES[source]
        if rows:
            land(tmp_path / source, create_arrow_table(schema, rows))
        job(
            warehouse, stream_parquet(spark, str(tmp_path / source), schema)
        ).awaitTermination()

    return append_and_run


def inject_crash_before_commit(patch):
    """Make streaming queries fail after writing a micro-batch but before committing it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("crash on purpose")

        return original_foreach_batch(writer, write_and_crash)

    patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)


def make_feed_row(row_id, offset_seconds, popularity=70):
    event_time = NOON + timedelta(seconds=offset_seconds)
    return (row_id, "a", "Alpha", "Ann", "FR", popularity, event_time)


def test_late_row_merges_bursts_across_midnight(warehouse, deliver):
    bursts_table = warehouse.table(sequences.PUBLISH_BURSTS)
    midnight_offset = 12 * 3_600
    initial_rows = [
        make_feed_row(1, 0),
        make_feed_row(2, midnight_offset - 50),
        make_feed_row(3, midnight_offset + 70),
    ]
    deliver(sequences.track_publish_bursts, "live_feed", initial_rows)
    assert collect_rows(bursts_table.read(), "n_messages") == [(1,), (1,), (1,)]
    deliver(
        sequences.track_publish_bursts,
        "live_feed",
        [make_feed_row(4, midnight_offset + 10)],
    )
    assert collect_rows(bursts_table.read(), "n_messages", "n_tracks") == [
        (1, 1),
        (3, 1),
    ]


def test_late_score_retracts_jump_on_later_day(warehouse, deliver):
    jumps_table = warehouse.table(sequences.SCORE_JUMPS)
    seconds_per_day = 24 * 3_600
    deliver(sequences.track_score_jumps, "live_feed", [make_feed_row(1, 0, 70)])
    deliver(
        sequences.track_score_jumps,
        "live_feed",
        [make_feed_row(2, 9 * seconds_per_day, 80)],
    )
    assert collect_rows(jumps_table.read(), "id", "change") == [(2, 10)]
    deliver(
        sequences.track_score_jumps,
        "live_feed",
        [make_feed_row(3, 4 * seconds_per_day, 75)],
    )
    assert jumps_table.read().isEmpty()


def test_snapshot_reflects_latest_complete_valid_run(warehouse, deliver):
    job = partial(ingest_stream, terms=terms(warehouse.spark, "first", "second"))
    earlier = NOON - timedelta(hours=1)

    def ingest_and_get_track_ids(*responses):
        deliver(job, "search_responses", [("FR", *response) for response in responses])
        snapshot_df = warehouse.table(tables.RAW_TRACKS).read()
        return [track_id for (track_id,) in collect_rows(snapshot_df, "track_id")]

    assert ingest_and_get_track_ids((NOON, 1, make_response_body("b"))) == []
    assert ingest_and_get_track_ids(
        (NOON, 0, make_response_body("a")), (NOON, 1, make_response_body("b"))
    ) == ["a", "b"]
    assert ingest_and_get_track_ids(
        (earlier, 0, make_response_body("old")), (earlier, 1, make_response_body())
    ) == ["a", "b"]
    assert ingest_and_get_track_ids((NOON, 9, None)) == ["old"]
    assert ingest_and_get_track_ids((earlier, 9, None)) == []
    assert warehouse.table(tables.INVALID_RESPONSES).read().count() == 2


def test_drops_rows_older_than_watermark(warehouse, deliver):
    job = partial(monitors.track_daily_sightings, lateness="2 days")
    seconds_per_day = 24 * 3_600
    deliver(job, "live_feed", [make_feed_row(1, 10 * seconds_per_day)])
    deliver(
        job, "live_feed", [make_feed_row(2, 9 * seconds_per_day), make_feed_row(3, 0)]
    )
    days = collect_rows(warehouse.table(monitors.DAILY_SIGHTINGS).read(), "day")
    assert days == [(NOON.date() + timedelta(days=n),) for n in (9, 10)]


def test_stream_preserves_newer_and_unchanged_snapshots_and_applies_corrections(
    spark, warehouse, deliver
):
    terms_df = terms(spark, "only")
    history_table = warehouse.table(tables.RAW_TRACKS)
    job = partial(ingest_stream, terms=terms_df)
    three_hours = timedelta(hours=3)
    noon_responses = make_run_responses(make_response_body("noon"))
    ingest_responses(
        warehouse, create_df(spark, schemas.SEARCH_RESPONSES, noon_responses), terms_df
    )
    files_before = list_data_files(history_table)
    deliver(
        job,
        "search_responses",
        make_run_responses(make_response_body("morning"), run_at=NOON - three_hours),
    )
    deliver(
        job,
        "search_responses",
        noon_responses + make_run_responses("<html>", run_at=NOON + three_hours),
    )
    assert list_data_files(history_table) == files_before
    deliver(
        job,
        "search_responses",
        make_run_responses(make_response_body("mended"), run_at=NOON + three_hours),
    )
    assert collect_rows(history_table.read(), "track_id") == [("mended",)]


def test_latest_scores_appends_versions_and_compacts_when_table_doubles(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_UPKEEP", 1)
    versions_table = monitors.LATEST_SCORES.versions(warehouse)
    offsets = count()

    def ingest_and_list_files(track_ids):
        messages = [
            (0, next(offsets), NOON, make_message(track_id=track_id))
            for track_id in track_ids
        ]
        deliver(monitors.track_latest_scores, "feed_messages", messages)
        return list_data_files(versions_table)

    assert ingest_and_list_files("abc") < ingest_and_list_files("a")
    assert len(ingest_and_list_files("abc")) == 1
    scores_df = monitors.LATEST_SCORES.read(warehouse)
    assert collect_rows(scores_df, "track_id", "n_messages") == [
        ("a", 3),
        ("b", 2),
        ("c", 2),
    ]


@pytest.mark.parametrize(
    ("job", "specs"),
    [
        (
            sequences.track_publish_bursts,
            (sequences.ARRIVALS, sequences.PUBLISH_BURSTS),
        ),
        (sequences.track_score_jumps, (sequences.READINGS, sequences.SCORE_JUMPS)),
    ],
)
def test_in_order_rows_do_not_trigger_reads_of_old_partitions(
    warehouse, deliver, job, specs
):
    deliver(job, "live_feed", [make_feed_row(1, 0, 50), make_feed_row(2, 1, 70)])
    for spec in specs:
        corrupt_files(list_data_files(warehouse.table(spec)))
    deliver(job, "live_feed", [make_feed_row(3, 24 * 3_600, 90)])
    assert (
        warehouse.table(specs[1]).read([NOON.date() + timedelta(days=1)]).count() == 1
    )
