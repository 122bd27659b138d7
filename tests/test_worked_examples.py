"""Tests for trend, audit and search reports against small datasets with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from chartloom.queries.index import QUERIES
from tests.support import (
    DAY,
    NOON,
    make_chart_rows,
    make_response_body,
    collect_rows,
    make_run_responses,
    write_tables,
)

HOUR = timedelta(hours=1)
ENTRY_COLUMNS = "fetch_date country track_id popularity"


def jan(day):
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


@pytest.fixture
def answer(spark, tmp_path):
    def run_named_query(query_name, columns=ENTRY_COLUMNS, history=(), **tables):
        rows = make_chart_rows(columns, [(jan(day), *rest) for day, *rest in history])
        return collect_rows(
            QUERIES[query_name](
                spark, write_tables(tmp_path, raw_tracks=rows, **tables)
            )
        )

    return run_named_query


# France has no chart on the 4th.
WEEK_ROWS = [
    *[(1, "FR", "a", 90), (1, "FR", "b", 80), (1, "FR", None, 99)],
    *[(2, "FR", "a", 90), (2, "FR", "b", 90), (2, "FR", "c", None)],
    *[(3, "FR", "b", 70), (3, "FR", "a", 60)],
    *[(5, "FR", "a", 50), (5, "US", "a", 95)],
]


def test_chart_movement(answer):
    assert answer("chart_movement", history=WEEK_ROWS) == [
        (jan(1), "FR", 1, "a", None, "new"),
        (jan(1), "FR", 2, "b", None, "new"),
        (jan(2), "FR", 1, "c", None, "new"),
        (jan(2), "FR", 2, "a", 1, "down"),
        (jan(2), "FR", 3, "b", 2, "down"),
        (jan(3), "FR", 1, "b", 3, "up"),
        (jan(3), "FR", 2, "a", 2, "same"),
        (jan(5), "FR", 1, "a", None, "back"),
        (jan(5), "US", 1, "a", None, "new"),
    ]


def test_chart_streaks(answer):
    assert answer("chart_streaks", history=WEEK_ROWS) == [
        ("FR", "a", jan(1), jan(3), 3, 90, jan(1), False),
        ("FR", "a", jan(5), jan(5), 1, 50, jan(5), True),
        ("FR", "b", jan(1), jan(3), 3, 90, jan(2), False),
        ("FR", "c", jan(2), jan(2), 1, None, None, False),
        ("US", "a", jan(5), jan(5), 1, 95, jan(5), True),
    ]


def test_chart_turnover(answer):
    assert answer("chart_turnover", history=WEEK_ROWS) == [
        ("FR", jan(2), 1, 0, 2, 1 / 3),
        ("FR", jan(3), 0, 1, 2, 0),
    ]


def test_weekly_top_tracks(answer):
    assert answer("weekly_top_tracks", history=[*WEEK_ROWS, (8, "US", "b", 51)]) == [
        (jan(1), "FR", 1, "a", 290, 4),
        (jan(1), "FR", 2, "b", 240, 3),
        (jan(1), "US", 1, "a", 95, 1),
        (jan(1), None, 1, "a", 385, 4),
        (jan(1), None, 2, "b", 240, 3),
        (jan(8), "US", 1, "b", 51, 1),
        (jan(8), None, 1, "b", 51, 1),
    ]


def test_chart_survival(answer):
    # With no chart on the 5th, the start of "old" and the end of "cut" are censored (unobserved).
    days_by_track = {
        "old": [1, 2, 3, 4, 6],
        "one": [2],
        "too": [3],
        "two": [2, 3],
        "cut": [3, 4],
    }
    days_by_track[None] = [2]
    history = [
        (day, "FR", track_id, 70)
        for track_id, days in days_by_track.items()
        for day in days
    ]
    assert answer("chart_survival", history=history) == [
        ("FR", 1, 4, 2, 0.5),
        ("FR", 2, 2, 1, 0.25),
    ]


def test_chart_concentration(answer):
    history = [(1, name) for name in ("Bo", "Bo", "Ann", " Ann", "Cy", None, "Unknown")]
    history += [(3, "Cy"), (4, None)]
    assert answer("chart_concentration", "fetch_date artist_name", history) == [
        ("FR", jan(1), 3, "Ann", 2 / 5, 9 / 25),
        ("FR", jan(3), 1, "Cy", 1, 1),
    ]


def test_artist_rolling_popularity(answer):
    scores = [(1, 60), (1, 60), (1, 60), (7, 61), (8, 70), (14, 80), (21, None)]
    history = [*((day, "Ann", score) for day, score in scores), (8, None, 99)]
    assert answer(
        "artist_rolling_popularity", "fetch_date artist_name popularity", history
    ) == [
        ("FR", "Ann", jan(1), 3, 60.0, None, 0),
        ("FR", "Ann", jan(7), 4, 60.3, None, 0),
        ("FR", "Ann", jan(8), 2, 65.5, 60.0, 5.5),
        ("FR", "Ann", jan(14), 2, 75.0, 60.3, 14.7),
        ("FR", "Ann", jan(21), 0, None, 75.0, None),
    ]


def test_track_market_spread(answer):
    appearances = [(2, "US"), (2, "JP"), (5, "FR"), (5, "US")]
    history = [
        *((day, country, "a", None) for day, country in appearances),
        (1, "BR", None, 90),
    ]
    assert answer("track_market_spread", history=history) == [
        ("a", jan(2), "JP", 3, 1, 2, jan(2))
    ]


def test_snapshot_gaps(answer):
    history = [
        (1, "XX", "a", 1),
        (2, "FR", "a", 1),
        (5, "FR", None, 1),
        (6, "XX", "a", 1),
    ]
    assert answer(
        "snapshot_gaps", history=history, markets=[("FR", None), ("US", None)]
    ) == [
        ("FR", jan(1), jan(1), 1),
        ("FR", jan(3), jan(4), 2),
        ("FR", jan(6), jan(6), 1),
        ("US", jan(1), jan(6), 6),
    ]


def test_snapshot_quality_audit(answer):
    history = [
        (30, "FR", "a", 50, "Ann", 1),
        (30, "FR", None, 100, " Unknown", 0),
        (30, "FR", "c", None, "\tAnn", None),
        (29, "fr", "a", 99, None, 5),
    ]
    columns = f"{ENTRY_COLUMNS} artist_name duration_ms"
    assert answer(
        "snapshot_quality_audit", columns, history, markets=[("FR", None)]
    ) == [
        ("FR", jan(30), 3, 1, 1, 1, 2, 2, 0, True),
        ("fr", jan(29), 1, 0, 1, 0, 0, 0, 1, False),
    ]


def test_feed_reconciliation(answer):
    history = [
        (30, "FR", "a"),
        (30, "FR", "b"),
        (30, "FR", None),
        (30, "US", "a"),
        (29, "FR", "c"),
    ]
    feed_keys = [("FR", "a"), ("FR", "a"), ("FR", "c"), ("FR", None), (None, "a")]
    feed_rows = [
        (n, track_id, None, None, country, 70, NOON)
        for n, (country, track_id) in enumerate(feed_keys)
    ]
    assert answer(
        "feed_reconciliation",
        "fetch_date country track_id",
        history,
        live_feed=feed_rows,
    ) == [
        (DAY, "FR", 4, 1, 1, 1),
        (DAY, "US", 0, 0, 1, 0),
        (DAY, None, 1, 0, 0, 1),
    ]


def test_track_name_history(answer):
    titles = [(1, "Old"), (3, " Old"), (4, "Old"), (4, "New"), (5, None), (6, "Old")]
    history = [(day, "a", title) for day, title in titles]
    assert answer("track_name_history", "fetch_date track_id track_name", history) == [
        ("a", 1, "Old", "Ann", jan(1), jan(4)),
        ("a", 2, "New", "Ann", jan(4), jan(6)),
        ("a", 3, "Old", "Ann", jan(6), None),
    ]


def test_top_songs_global(answer):
    history = [
        (1, "FR", "a2", 99, "Alpha"),
        (3, "FR", "a2", 70, "Alpha Live"),
        *[(3, "FR", "a1", 60, "Alpha"), (3, "US", "a1", 50, "Alpha")],
        *[
            (3, "FR", "b", 60, None),
            (3, "US", "b", 60, None),
            (3, "JP", "c", None, "Gamma"),
        ],
    ]
    assert answer("top_songs_global", f"{ENTRY_COLUMNS} track_name", history) == [
        (1, "a1", "Alpha Live", "Ann", 2, 2, 120),
        (2, "b", "Unknown", "Ann", 1, 2, 120),
    ]


BATCH_TABLES = {
    "load_batches": [(1, "FR", DAY, NOON), (2, "FR", DAY, NOON), (3, "US", DAY, NOON)],
    "batch_tracks": [
        {"row_id": n, "batch_id": batch_id, "track_id": track_id, "popularity": score}
        for n, (batch_id, track_id, score) in enumerate(
            [
                (1, "z", None),
                (2, "a", None),
                (2, "b", 61),
                (2, "b", 60),
                (2, "n", 5),
                (2, None, 9),
            ]
            + [(9, "unlisted", 99)]
        )
    ],
}


def test_ingest_summary(answer):
    assert answer("ingest_summary", **BATCH_TABLES) == [
        (1, "FR", DAY, 1, 0),
        (2, "FR", DAY, 5, 61),
        (3, "US", DAY, 0, 0),
    ]


def test_load_impact_preview(answer):
    history = [
        (30, "FR", "a", None),
        (30, "FR", "b", 60),
        (30, "FR", "c", 1),
        (30, "US", "a", 1),
    ]
    assert answer(
        "load_impact_preview", history=[*history, (29, "FR", "n", 5)], **BATCH_TABLES
    ) == [
        (2, "FR", DAY, 1, 1, 1, 1),
        (3, "US", DAY, 0, 1, 0, 0),
    ]


# The 13:00 run is missing a response, and the 15:00 run has a malformed one.
SEARCH_TABLES = {
    "search_terms": [(0, "pop"), (1, "rock")],
    "search_responses": [
        *make_run_responses(
            make_response_body("a", None, "b"), make_response_body("a", "c")
        )
        * 2,
        *make_run_responses(make_response_body("z"), run_at=NOON + HOUR),
        *make_run_responses(
            make_response_body({"id": None}, "c", "d", "a"),
            make_response_body(),
            run_at=NOON + 2 * HOUR,
        ),
        *make_run_responses("<html>", run_at=NOON + 3 * HOUR),
    ],
}


def test_search_term_yield(answer):
    assert answer("search_term_yield", **SEARCH_TABLES) == [
        (DAY, 0, "pop", 2, 6, 6, 6),
        (DAY, 1, "rock", 2, 2, 1, 1),
    ]


def test_intraday_churn(answer):
    assert answer("intraday_churn", **SEARCH_TABLES) == [
        ("FR", NOON + 2 * HOUR, NOON, 1, 1, 2, 4)
    ]


def test_refetch_requests(answer):
    midnight = datetime(2024, 1, 31)
    responses = [
        *SEARCH_TABLES["search_responses"],
        *make_run_responses(make_response_body(), None, run_at=midnight),
    ]
    assert answer(
        "refetch_requests", **SEARCH_TABLES | {"search_responses": responses}
    ) == [
        ("FR", NOON + 3 * HOUR, 0, "pop", "broken"),
        ("FR", NOON + 3 * HOUR, 1, "rock", "missing"),
        ("FR", midnight, 1, "rock", "broken"),
    ]


def test_credited_artist_stats(answer):
    def make_item(track_id, *artist_names):
        return {"id": track_id, "artists": [{"name": name} for name in artist_names]}

    fr_body = make_response_body(
        make_item("a", "Ann", " Bo", 5, ""),
        make_item("b", None, "Bo"),
        make_item(None, "Cy"),
    )
    responses = [
        *make_run_responses(fr_body),
        *make_run_responses(
            make_response_body(make_item("a", "Bo", "Ann"), make_item("a", "Bo")),
            country="US",
        ),
    ]
    assert answer("credited_artist_stats", search_responses=responses) == [
        ("Ann", 1, 1, 2),
        ("Bo", 1, 2, 2),
    ]
