"""Tests for parsing search responses into scored charts. The corrupt bodies are synthetic."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartloom import schemas
from chartloom.operators import runs
from chartloom.operators.responses import parse_pages
from chartloom.queries import inputs, search
from chartloom.queries.sql import prepend_ctes
from tests.support import (
    NOON,
    assert_matches_sql,
    create_df,
    make_response_body,
    collect_rows,
    make_run_responses,
    terms,
)


def build_scored_lists(spark, *bodies):
    pages_df = parse_pages(
        create_df(spark, schemas.SEARCH_RESPONSES, make_run_responses(*bodies))
    )
    return runs.build_scored_charts(pages_df, runs.NO_NOISE)


def test_defaults_apply_to_missing_fields_but_not_explicit_nulls(spark):
    complete_track = {
        "id": "a",
        "name": " Alpha ",
        "artists": [{"name": "Ann"}, {"name": "Guest"}],
        "album": {"name": "One"},
        "duration_ms": 122_100,
    }
    null_fields = {"name": None, "album": None, "duration_ms": None}
    result_df = build_scored_lists(
        spark,
        make_response_body(
            complete_track, None, {"id": "b", "artists": [], "album": {}}
        ),
        make_response_body(
            {"id": "a", "name": "Later copy"},
            {"id": None, "name": "No id"},
            {"id": None, "name": "No id again"},
            {"id": "c", "artists": [{"name": "Cy"}], **null_fields},
        ),
    )
    assert collect_rows(
        result_df, "arrival_rank", *schemas.SEARCH_HIT, "popularity"
    ) == [
        (0, "a", " Alpha ", "Ann", "One", 122_100, 95),
        (1, "b", "Unknown", "Unknown", "Unknown", 0, 94),
        (2, None, "No id", "Unknown", "Unknown", 0, 93),
        (3, "c", None, "Cy", "Unknown", None, 92),
    ]


def test_chart_is_limited_to_50_tracks_with_min_score_50(spark):
    result_df = build_scored_lists(spark, make_response_body(*map(str, range(60))))
    expected = [(rank, max(95 - rank, 50)) for rank in range(50)]
    assert collect_rows(result_df, "arrival_rank", "popularity") == expected


@given(
    st.lists(
        st.lists(st.none() | st.text("abcdefgh", max_size=2), max_size=30), max_size=5
    )
)
def test_chart_deduplicates_track_ids_in_arrival_order(spark, pages):
    result_df = build_scored_lists(
        spark,
        *(make_response_body(*({"id": track_id} for track_id in ids)) for ids in pages),
    )
    distinct_ids = list(dict.fromkeys(track_id for ids in pages for track_id in ids))
    assert collect_rows(result_df, "arrival_rank", "track_id") == list(
        enumerate(distinct_ids[:50])
    )


def test_parse_pages_classifies_invalid_bodies(spark):
    errors_by_body = {
        None: "no_body",
        "<html>": "malformed",
        make_response_body("a") + " tail": "malformed",
        make_response_body("a").replace('"', "'"): "malformed",
        make_response_body(5): "malformed",
        '{"error": {"status": 429}}': "no_items",
        make_response_body("a", {"name": "No id"}): "missing_key",
        make_response_body({"id": "a", "album": {"id": "x"}}): "missing_key",
        make_response_body({"id": "a", "duration_ms": "3:21"}): "wrong_type",
        make_response_body({"id": "a", "artists": [{"name": "x" * 301}]}): "too_long",
        make_response_body(
            {"id": "a", "artists": [{"name": "x" * 300}, {"name": 5}]}
        ): None,
        '{"note": 1, "note": 2, "tracks": {"items": [null]}}': None,
    }
    pages_df = parse_pages(
        create_df(spark, schemas.SEARCH_RESPONSES, make_run_responses(*errors_by_body))
    )
    assert collect_rows(pages_df, "query_idx", "error") == list(
        enumerate(errors_by_body.values())
    )


def test_latest_successful_run_per_day_is_current(spark):
    hour = timedelta(hours=1)
    responses = [
        *make_run_responses(make_response_body(), make_response_body()) * 2,
        *make_run_responses(
            make_response_body(), make_response_body(), run_at=NOON + hour
        ),
        *make_run_responses(make_response_body(), run_at=NOON + 2 * hour),
        *make_run_responses(make_response_body(), "<html>", run_at=NOON + 3 * hour),
        *make_run_responses(
            make_response_body(), make_response_body(), run_at=NOON + 24 * hour
        ),
    ]
    pages_df = parse_pages(create_df(spark, schemas.SEARCH_RESPONSES, responses))
    status_df = runs.with_status(
        runs.check_runs(pages_df, terms(spark, "first", "second"))
    )
    assert [
        row[1:]
        for row in collect_rows(status_df, "run_at", "n_responses", "status", "reason")
    ] == [
        (2, "superseded", None),
        (2, "current", None),
        (1, "failed", "missing_response"),
        (2, "failed", "broken_response"),
        (2, "current", None),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_noise_changes_only_score_and_stays_in_range(spark, data_dirs, data):
    result_df = search.score_search_runs(spark, data_dirs[data])
    expected_sql = prepend_ctes(
        "-- uses: first_hits\n"
        "SELECT country, run_at, CAST(arrival_rank AS INTEGER) AS arrival_rank, track_id,"
        " CAST(greatest(95 - arrival_rank, 50) AS INTEGER) AS base_score"
        " FROM first_hits WHERE arrival_rank < 50"
    )
    assert_matches_sql(result_df.drop("popularity"), data_dirs[data], expected_sql)
    for base_score, score in collect_rows(result_df, "base_score", "popularity"):
        assert max(base_score - 3, 50) <= score <= base_score + 3


def test_noise_is_uniform_and_deterministic_per_seed(spark, data_dirs):
    responses_df = inputs.responses(spark, data_dirs["sf0.01"])

    def collect_scores(df, seed):
        charts_df = runs.build_scored_charts(parse_pages(df), runs.Noise(seed=seed))
        return collect_rows(
            charts_df, *schemas.RUN_KEY, "arrival_rank", "base_score", "popularity"
        )

    baseline = collect_scores(responses_df, seed=0)
    assert (
        collect_scores(responses_df.union(responses_df).repartition(5), seed=0)
        == baseline
    )
    assert collect_scores(responses_df, seed=1) != baseline
    noise_counts = Counter(
        score - base_score for *_, base_score, score in baseline if base_score > 52
    )
    assert sorted(noise_counts) == [-3, -2, -1, 0, 1, 2, 3]
    assert all(0.12 < n / noise_counts.total() < 0.17 for n in noise_counts.values())


def test_deduplication_prefers_valid_response(spark):
    responses = [
        ("FR", NOON, 0, body) for body in (None, "<html>", make_response_body("a"), "~")
    ]
    pages_df = parse_pages(create_df(spark, schemas.SEARCH_RESPONSES, responses))
    assert collect_rows(pages_df, "error", "hits.track_id") == [(None, ["a"])]
