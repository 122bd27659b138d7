"""Tests for fetching search responses. Clients and responses are fakes; no network is used."""

import json
import time
import uuid
from bisect import bisect_left
from dataclasses import replace
from unittest.mock import Mock

import pytest

from chartloom import schemas
from chartloom.operators import runs
from chartloom.operators.responses import parse_pages
from chartloom.plans import repair
from chartloom.sources import search, tables
from chartloom.sources.search import (
    FetchPolicy,
    land_responses,
    read_responses,
    build_requests,
)
from tests.support import (
    DAY,
    NOON,
    create_arrow_table,
    create_df,
    land,
    make_response_body,
    collect_rows,
    make_run_responses,
    terms,
)

TERMS = {0: "same", 1: "same", 5: "it's new"}
UNTHROTTLED_POLICY = FetchPolicy(max_requests=None, retry_seconds=0)


def create_requests_df(spark, countries, search_terms=TERMS):
    markets_df = create_df(
        spark, schemas.MARKETS, [(country, None) for country in countries]
    )
    return build_requests(
        markets_df, create_df(spark, schemas.SEARCH_TERMS, search_terms.items()), NOON
    )


def make_recording_client_factory(calls_dir, failures=0):
    """Return a factory of clients that write a file per call. The first ``failures`` calls fail."""
    calls_dir.mkdir(exist_ok=True)

    def client(term, country, limit):
        (calls_dir / uuid.uuid4().hex).touch()
        if len(list(calls_dir.iterdir())) <= failures:
            raise ConnectionError("service unavailable")
        tracks = {"items": [{"id": term}]}
        return {"request": [term, country, limit], "at": time.time(), "tracks": tracks}

    return lambda: client


def n_calls(calls_dir):
    return len(list(calls_dir.iterdir()))


def test_each_market_and_term_is_requested_once(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")
    for countries in (["FR"], ["FR", "US"], ["FR", "US"]):
        land_responses(
            create_requests_df(spark, countries),
            make_recording_client_factory(calls_dir),
            landing_dir,
            UNTHROTTLED_POLICY,
        )
    responses = collect_rows(read_responses(spark, landing_dir))
    assert [row[:4] for row in responses] == [
        (country, NOON, *term) for country in ("FR", "US") for term in TERMS.items()
    ]
    assert all(
        json.loads(body)["request"] == [term, c, 10]
        for c, _, _, term, body in responses
    )
    assert n_calls(calls_dir) == 6


def test_fetch_succeeds_after_two_retries(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")
    requests_df = create_requests_df(spark, ["FR"], {0: "only"})
    land_responses(
        requests_df,
        make_recording_client_factory(calls_dir, failures=2),
        landing_dir,
        UNTHROTTLED_POLICY,
    )
    assert read_responses(spark, landing_dir).count() == 1


def test_exhausted_retries_fail_job_but_keep_successful_responses(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")
    client_factory = make_recording_client_factory(calls_dir, failures=3)
    serial_policy = replace(UNTHROTTLED_POLICY, connections=1)
    with pytest.raises(search.FetchError, match="service unavailable"):
        land_responses(
            create_requests_df(spark, ["FR"]),
            client_factory,
            landing_dir,
            serial_policy,
        )
    assert n_calls(calls_dir) == 3 + 2
    assert read_responses(spark, landing_dir).count() == 2
    assert search.find_unanswered_requests(spark, landing_dir).count() == 1

    land_responses(
        create_requests_df(spark, ["FR"]), client_factory, landing_dir, serial_policy
    )
    assert n_calls(calls_dir) == 6
    assert collect_rows(search.read_call_log(spark, landing_dir), "n_calls") == [
        (1,),
        (1,),
        (1,),
        (3,),
    ]
    assert search.find_unanswered_requests(spark, landing_dir).isEmpty()


def test_large_term_list_is_fetched_validated_and_scored(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    search_terms = dict(enumerate(map(str, range(1_500))))

    def client(term, country, limit):
        is_malformed = (country, term) == ("US", "1499")
        return "<html>" if is_malformed else {"tracks": {"items": [{"id": term}]}}

    land_responses(
        create_requests_df(spark, ["FR", "US"], search_terms),
        lambda: client,
        landing_dir,
        UNTHROTTLED_POLICY,
    )
    pages_df = parse_pages(read_responses(spark, landing_dir))
    terms_df = terms(spark, *search_terms.values())
    run_checks = collect_rows(
        runs.check_runs(pages_df, terms_df), "country", "n_responses", "reason"
    )
    assert run_checks == [("FR", 1_500, None), ("US", 1_500, "broken_response")]
    assert collect_rows(runs.refetch_requests(pages_df, terms_df)) == [
        ("US", NOON, 1_499, "1499", "broken")
    ]
    scored_df = runs.build_scored_charts(
        runs.filter_valid_run_pages(pages_df, terms_df)
    )
    assert collect_rows(scored_df, "arrival_rank", "track_id") == [
        (n, str(n)) for n in range(50)
    ]


def test_repair_refetches_only_failed_searches_and_recovers_from_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    responses = [
        *make_run_responses(make_response_body("kept"), "<html>"),
        *make_run_responses(
            make_response_body(),
            make_response_body(),
            make_response_body(),
            country="US",
        ),
        *make_run_responses(
            make_response_body(), make_response_body(), None, None, country="JP"
        ),
    ]
    calls_dir = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")
    land(landing_dir, create_arrow_table(schemas.SEARCH_RESPONSES, responses))
    repair_args = (
        warehouse,
        landing_dir,
        terms(spark, "a", "b", "c"),
        make_recording_client_factory(calls_dir),
        UNTHROTTLED_POLICY,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "ingest_responses", Mock(side_effect=InterruptedError))
        repair.repair_runs(*repair_args)
    for _ in range(2):
        assert collect_rows(repair.repair_runs(*repair_args, runs.NO_NOISE)) == [
            ("FR", DAY)
        ]
        stored_rows = collect_rows(
            warehouse.table(tables.RAW_TRACKS).read(), "popularity", "track_id"
        )
        assert stored_rows == [(93, "c"), (94, "b"), (95, "kept")]
    assert n_calls(calls_dir) == 3
    assert collect_rows(warehouse.table(tables.FAILED_RUNS).read(), "country") == [
        ("JP",)
    ]


def test_rate_limit_applies_across_all_connections(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    policy = FetchPolicy(max_requests=8, per_seconds=1, connections=4)
    client_factory = make_recording_client_factory(tmp_path / "calls")
    land_responses(
        create_requests_df(spark, "ABCDEFGH"), client_factory, landing_dir, policy
    )
    timestamps = sorted(
        json.loads(row[-1])["at"]
        for row in collect_rows(read_responses(spark, landing_dir))
    )
    assert len(timestamps) == 24
    assert (
        max(
            bisect_left(timestamps, start + 0.95) - i
            for i, start in enumerate(timestamps)
        )
        <= 8
    )
