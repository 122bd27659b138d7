"""Tests for marts and reports against a sample dataset with hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from chartloom import schemas
from chartloom.operators import leaderboards, marts, reports
from chartloom.operators.selection import snapshot_slice
from chartloom.plans.dashboard import refresh_dashboard
from chartloom.queries.dashboard import dashboard_refresh
from chartloom.sources import tables
from chartloom.sources.sql import run_query
from tests.support import DAY, create_df, history, collect_rows

YESTERDAY = DAY - timedelta(days=1)


@pytest.fixture(scope="module")
def raw(spark):
    return history(
        spark,
        "track_id track_name artist_name album_name country popularity fetch_date",
        [
            ("a", "Alpha", "Ann", "One", "FR", 90, DAY),
            ("b", "Beta", "Ann", "One", "FR", 81, DAY),
            ("c", "Gamma", " Ann", "Hits", "FR", 80, DAY),
            ("d", "Alpha", "Bo", "Hits", "FR", 81, DAY),
            (None, "Alpha", "Cy", "Lost", "FR", 98, DAY),
            ("a", "Alpha", "Ann", "One", "US", 70, DAY),
            ("e", "Echo", "Di", "Two", "US", 60, DAY),
            ("a", "Alpha", "Ann", "One", "FR", 81, YESTERDAY),
            ("b", "Beta", "Ann", "One", "FR", 80, YESTERDAY),
            ("c", "Gamma", "Ann", "Hits", "FR", 80, YESTERDAY),
            ("f", "Fade", "Ed", "Two", "FR", 95, YESTERDAY),
            ("e", "Echo", "Di", "Two", "US", 75, YESTERDAY),
            ("d", "Alpha", "Bo", "Hits", "FR", 50, DAY - timedelta(days=2)),
        ],
    )


@pytest.fixture(scope="module")
def today(raw):
    return snapshot_slice(raw, DAY)


@pytest.fixture(scope="module")
def markets(spark):
    return create_df(spark, schemas.MARKETS, [("FR", "France"), ("JP", "Japan")])


def test_daily_kpis_count_distinct_raw_names(today):
    assert collect_rows(reports.daily_kpis(today)) == [(4, 5, 2)]


def test_marts_trim_artist_names_and_drop_null_ids(raw):
    stats_df = marts.artist_daily_stats(
        marts.stg_tracks(snapshot_slice(raw, DAY, "FR"))
    )
    assert collect_rows(stats_df) == [
        (DAY, "FR", "Ann", 3, 83.7),
        (DAY, "FR", "Bo", 1, 81.0),
    ]


def test_momentum_subtracts_rounded_means_of_consecutive_days(raw):
    assert collect_rows(marts.artist_momentum(marts.stg_tracks(raw), DAY)) == [
        ("FR", "Ann", 83.7, 80.3, 3.4),
        ("FR", "Bo", 81.0, None, 0.0),
        ("US", "Ann", 70.0, None, 0.0),
        ("US", "Di", 60.0, 75.0, -15.0),
    ]


def test_global_momentum_includes_zero_for_new_entries(raw):
    momentum_df = marts.artist_momentum(marts.stg_tracks(raw), DAY)
    assert collect_rows(leaderboards.top_momentum(momentum_df)) == [
        (1, "Ann", 1.7, "up"),
        (2, "Bo", 0.0, "up"),
        (3, "Di", -15.0, "down"),
    ]


def test_top_artists_does_not_normalize_names(today):
    assert collect_rows(leaderboards.top_artists(today), "label", "avg_pop") == [
        ("1. Cy", 98.0),
        ("2. Bo", 81.0),
        ("3. Ann", 80.3),
        ("4.  Ann", 80.0),
        ("5. Di", 60.0),
    ]


def test_top_artists_ranks_by_unrounded_mean(spark):
    scores = [("Ann", 70)] * 30 + [("Bo", 70)] * 29 + [("Bo", 71), ("Cy", None)]
    ranked_df = leaderboards.top_artists(
        history(spark, "artist_name popularity", scores)
    )
    assert collect_rows(ranked_df, "label", "avg_pop") == [
        ("1. Cy", None),
        ("2. Bo", 70.0),
        ("3. Ann", 70.0),
    ]


def test_global_top_tracks_uses_max_score_per_title_and_artist(today):
    ranked_df = leaderboards.top_tracks(marts.daily_top_tracks(marts.stg_tracks(today)))
    assert collect_rows(ranked_df, "label", "popularity") == [
        ("1. Alpha · Ann", 90),
        ("2. Alpha · Bo", 81),
        ("3. Beta · Ann", 81),
        ("4. Gamma · Ann", 80),
        ("5. Echo · Di", 60),
    ]


def test_top_albums_groups_by_title(today):
    assert collect_rows(
        leaderboards.top_albums(today), "label", "avg_pop", "nb_tracks"
    ) == [
        ("1. Lost · Cy", 98.0, 0),
        ("2. Hits ·  Ann", 80.5, 2),
        ("3. One · Ann", 80.3, 2),
        ("4. Two · Di", 60.0, 1),
    ]


def test_presence_matrix_has_empty_cell_for_absent_artist(today):
    assert collect_rows(reports.presence_matrix(today, ["FR", "US"])) == [
        (" Ann", 80.0, None, "80", ""),
        ("Ann", 85.5, 70.0, "86", "70"),
        ("Bo", 81.0, None, "81", ""),
        ("Cy", 98.0, None, "98", ""),
        ("Di", None, 60.0, "", "60"),
    ]


def test_distribution_interpolates_quartiles_and_includes_empty_markets(spark, markets):
    scores_df = history(spark, "popularity", zip([10, 70, 71, 72, 74, 75, None]))
    assert collect_rows(reports.popularity_distribution(scores_df, markets)) == [
        ("FR", 6, 10, 70.25, 71.5, 73.5, 75, 62.0, 70, 75, 1),
        ("JP", 0, *[None] * 8, 0),
    ]


def test_timeline_matches_exact_artist_name(raw):
    assert collect_rows(
        reports.artist_timelines(snapshot_slice(raw, artist="Ann"))
    ) == [
        ("Ann", YESTERDAY, "FR", 80.3),
        ("Ann", DAY, "FR", 85.5),
        ("Ann", DAY, "US", 70.0),
    ]


def test_dashboard_refresh_overwrites_all_panels(warehouse, raw, markets):
    empty_feed_df = warehouse.table(tables.LIVE_FEED).read()
    refresh_dashboard(warehouse, raw, markets, empty_feed_df, YESTERDAY)
    panel_tables = refresh_dashboard(warehouse, raw, markets, empty_feed_df, DAY)
    panels = {name: collect_rows(table.read()) for name, table in panel_tables.items()}
    assert panels["kpis"] == [(4, 5, 2)]
    assert panels["market_means"] == [("FR", "France", 86.0), ("US", None, 65.0)]
    assert panels["artist_list"] == list(
        enumerate([" Ann", "Ann", "Bo", "Cy", "Di", "Ed"], 1)
    )
    assert panels["timeline"] == [(" Ann", DAY, "FR", 80.0)]
    assert panels["readiness"] == [
        ("FR", True, False),
        ("US", True, False),
        (None, True, False),
    ]
    assert panels["latest_feed"] == []
    assert [len(panels[name]) for name in ("artists", "presence", "distribution")] == [
        11,
        5,
        2,
    ]


def test_missing_tables_produce_empty_panels(spark, tmp_path):
    assert collect_rows(dashboard_refresh(spark, str(tmp_path))) == []


def test_run_query_suppresses_only_missing_table_errors(spark):
    schema = {"name": "string"}
    result_df = run_query(spark, "SELECT :text AS name", {"text": "it's {1}"}, schema)
    assert collect_rows(result_df) == [("it's {1}",)]
    missing_table_df = run_query(spark, "SELECT name FROM not_built.yet", {}, schema)
    assert (missing_table_df.dtypes, missing_table_df.count()) == (
        [("name", "string")],
        0,
    )
    for invalid_sql in ("SELECT name FROM range(1)", "SELEKT 1"):
        with pytest.raises(AnalysisException):
            run_query(spark, invalid_sql, {}, schema)
