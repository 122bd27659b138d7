"""Tests for task ordering, retries and failure recovery in the hourly run."""

from dataclasses import replace
from datetime import timedelta

import pytest

from chartloom import schemas
from chartloom.operators.runs import NO_NOISE
from chartloom.plans import hourly
from chartloom.sources import search, tables
from chartloom.sources.topic import FolderTopic
from tests.support import (
    DAY,
    NOON,
    create_df,
    make_response_body,
    collect_rows,
    make_run_responses,
    terms,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    return hourly.HourlyRun(
        warehouse=warehouse,
        topic=FolderTopic(str(tmp_path / "topic")),
        responses=create_df(
            spark,
            schemas.SEARCH_RESPONSES,
            make_run_responses(make_response_body("a", "b")),
        ),
        terms=terms(spark, "only"),
        today=DAY,
        run_id="noon",
        score_noise=NO_NOISE,
        retry_seconds=0,
    )


def inject_mart_failures(monkeypatch, times):
    original_rebuild = hourly.rebuild_marts
    failures = [OSError("disk full")] * times

    def flaky_rebuild(*args):
        if failures:
            raise failures.pop()
        original_rebuild(*args)

    monkeypatch.setattr(hourly, "rebuild_marts", flaky_rebuild)


def collect_task_outcomes(run):
    return collect_rows(
        run.warehouse.table(tables.RUN_LOG).read(), "task", "attempt", "succeeded"
    )


def n_published(run):
    return run.topic.read(run.warehouse.spark).count()


def test_failed_task_is_retried_twice(run, monkeypatch):
    inject_mart_failures(monkeypatch, times=2)
    run.start()
    assert collect_task_outcomes(run)[:3] == [
        ("build_marts", n, n == 3) for n in (1, 2, 3)
    ]
    assert n_published(run) == 2


def test_failed_run_publishes_nothing_and_resumes_from_failed_task(run, monkeypatch):
    inject_mart_failures(monkeypatch, times=3)
    with pytest.raises(OSError, match="disk full"):
        run.start()
    assert n_published(run) == 0
    run.start()
    run.start()
    assert collect_task_outcomes(run) == [
        *(("build_marts", n, n == 4) for n in (1, 2, 3, 4)),
        ("ingest", 1, True),
        ("publish", 1, True),
    ]
    assert n_published(run) == 2


def test_next_run_leaves_tables_unchanged_and_republishes(run):
    specs = (tables.RAW_TRACKS, tables.MART_TOP_TRACKS, tables.MART_ARTIST_MOMENTUM)
    run.start()
    first_run_rows = [collect_rows(run.warehouse.table(spec).read()) for spec in specs]
    replace(run, run_id="one o'clock").start()
    assert [
        collect_rows(run.warehouse.table(spec).read()) for spec in specs
    ] == first_run_rows
    assert n_published(run) == 4


def test_incremental_run_adds_new_day_to_marts(spark, run):
    run.start()
    next_run_at = NOON + timedelta(days=1)
    responses_df = create_df(
        spark,
        schemas.SEARCH_RESPONSES,
        make_run_responses(make_response_body("b"), run_at=next_run_at),
    )
    replace(
        run, responses=responses_df, today=next_run_at.date(), incremental=True
    ).start()
    artists_df = run.warehouse.table(tables.MART_TOP_ARTISTS).read()
    assert collect_rows(artists_df, "fetch_date", "avg_popularity") == [
        (DAY, 94.5),
        (next_run_at.date(), 95.0),
    ]
    momentum_df = run.warehouse.table(tables.MART_ARTIST_MOMENTUM).read()
    assert collect_rows(momentum_df) == [("FR", "Unknown", 95.0, 94.5, 0.5)]


def test_failed_fetch_is_logged_and_blocks_downstream_tasks(spark, run, tmp_path):
    def failing_client(term, country, limit):
        raise ConnectionError

    requests_df = search.build_requests(
        create_df(spark, schemas.MARKETS, [("FR", None)]), run.terms, NOON
    )
    policy = search.FetchPolicy(max_requests=None, retry_seconds=0)
    fetch_spec = search.Fetch(
        requests_df, lambda: failing_client, str(tmp_path / "landing"), policy
    )
    with pytest.raises(search.FetchError):
        replace(run, responses=fetch_spec).start()
    assert collect_task_outcomes(run) == [("fetch", 1, False)]

    response_body = make_response_body("a")
    replace(
        run,
        responses=replace(fetch_spec, client_factory=lambda: lambda *_: response_body),
    ).start()
    assert ("fetch", 2, True) in collect_task_outcomes(run)
    assert n_published(run) == 1
