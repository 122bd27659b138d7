"""Tests for physical plan properties that affect job performance at scale."""

import pytest

from chartloom.operators.selection import snapshot_slice
from chartloom.queries.index import QUERIES
from chartloom.sources import tables
from tests.support import history

DAILY_QUERIES = [
    "daily_kpis",
    "top_artists_global",
    "top_albums_country",
    "country_popularity",
]
TOP_N_PER_GROUP_QUERIES = [
    "daily_top_tracks",
    "top_artists_country",
    "top_momentum_country",
    "weekly_top_tracks",
]
GLOBAL_TOP_N_QUERIES = [
    "top_artists_global",
    "top_tracks_global",
    "top_albums_global",
    "latest_feed",
]
PARSING_QUERIES = [
    "search_hits",
    "score_search_runs",
    "credited_artist_stats",
    "decode_feed_messages",
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, data_dirs, explain):
    return lambda name: explain(QUERIES[name](spark, data_dirs["sf0.001"]))


@pytest.mark.parametrize("name", DAILY_QUERIES)
def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(fetch_date," in plan
    assert "duration_ms" not in plan


@pytest.mark.parametrize("name", TOP_N_PER_GROUP_QUERIES)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "row_number()" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )


@pytest.mark.parametrize("name", GLOBAL_TOP_N_QUERIES)
def test_global_top_n_avoids_full_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_json_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["daily_top_tracks", "artist_momentum", "chart_streaks"]
)
def test_plan_has_single_shuffle(plan_of, name):
    assert plan_of(name).count(") Exchange") == 1


@pytest.mark.parametrize(
    "name", ["snapshot_gaps", "similar_markets", "report_readiness"]
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan
