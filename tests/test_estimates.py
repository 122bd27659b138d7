"""Tests that sketch-based estimates stay within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right

import pytest

from chartloom.operators import sketches
from chartloom.queries import estimates
from tests.support import collect_rows, collect_sql_rows

all_inputs = pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])

EXACT_KPIS_SQL = """
SELECT fetch_date, count(*), count(DISTINCT track_name), count(DISTINCT artist_name),
       count(DISTINCT country)
FROM raw_tracks GROUP BY ROLLUP (fetch_date)
"""

EXACT_REACH_SQL = """
WITH entries AS (
    SELECT DISTINCT unnest([country, NULL]) AS view, fetch_date, track_id,
           trim(artist_name, ' ') AS artist
    FROM raw_tracks WHERE track_id IS NOT NULL
)
SELECT d.view, d.fetch_date,
       count(DISTINCT e.fetch_date), count(DISTINCT track_id), count(DISTINCT artist)
FROM (SELECT DISTINCT view, fetch_date FROM entries) d
JOIN entries e ON e.view IS NOT DISTINCT FROM d.view AND d.fetch_date - e.fetch_date BETWEEN 0 AND 6
GROUP BY ALL
"""

SORTED_VALUES_SQL = """
SELECT measure, country, list_sort(list(value))
FROM (UNPIVOT raw_tracks ON popularity, duration_ms INTO NAME measure VALUE value)
GROUP BY measure, ROLLUP (country)
"""


@all_inputs
def test_kpi_counts_are_within_five_percent(spark, data_dirs, data):
    result = collect_rows(estimates.approx_kpi_history(spark, data_dirs[data]))
    for estimated, exact in zip(
        result, collect_sql_rows(data_dirs[data], EXACT_KPIS_SQL), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


@all_inputs
def test_weekly_reach_is_within_five_percent(spark, data_dirs, data):
    result = collect_rows(estimates.approx_weekly_reach(spark, data_dirs[data]))
    for estimated, exact in zip(
        result, collect_sql_rows(data_dirs[data], EXACT_REACH_SQL), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


@all_inputs
def test_quartile_rank_error_is_within_one_percent(spark, data_dirs, data):
    result = collect_rows(estimates.approx_quartiles(spark, data_dirs[data]))
    for estimated, (*key, values) in zip(
        result, collect_sql_rows(data_dirs[data], SORTED_VALUES_SQL), strict=True
    ):
        measure, country, n, min_value, *quartiles, max_value = estimated
        assert ([measure, country], n, min_value, max_value) == (
            key,
            len(values),
            values[0],
            values[-1],
        )
        assert quartiles == sorted(quartiles)
        for p, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (p + 0.01) * n + 1
            assert bisect_right(values, value) >= (p - 0.01) * n - 1


@all_inputs
def test_finds_all_heavy_hitters_with_counts_within_error_bound(spark, data_dirs, data):
    counts_sql = "SELECT artist_name, count(*) FROM live_feed WHERE artist_name NOT NULL GROUP BY 1"
    exact_counts = dict(collect_sql_rows(data_dirs[data], counts_sql))
    total = sum(exact_counts.values())
    result = collect_rows(estimates.approx_heavy_artists(spark, data_dirs[data]))
    assert {name for name, n in exact_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in result
    }
    for name, n_messages, n_total in result:
        assert n_total == total
        assert exact_counts[name] >= 0.005 * total
        assert abs(n_messages - exact_counts[name]) <= math.ceil(0.002 * total)


def test_finds_heavy_hitter_at_threshold_in_long_tailed_data(spark):
    feed_df = spark.range(200_000).selectExpr(
        "IF(id % 100 = 0, 'Ann', string(id)) AS artist_name"
    )
    ((name, n_messages, n_total),) = collect_rows(
        sketches.heavy_hitter_artists(feed_df)
    )
    assert (name, n_total) == ("Ann", 200_000)
    assert n_messages == pytest.approx(2_000, abs=400)
