"""Precompute all dashboard panels so that each can be served with a simple lookup."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators import leaderboards, marts, reports
from chartloom.operators.combine import union_by_name
from chartloom.operators.selection import get_default_artist, snapshot_slice
from chartloom.runtime import materialize, run_concurrently
from chartloom.sources.tables import ANALYTICS
from chartloom.sources.warehouse import Table, TableSpec, Warehouse


def _build_leaderboard_views(
    leaderboard: leaderboards.Leaderboard, rows: DataFrame
) -> DataFrame:
    """Union the per-market leaderboards with the global one (null ``country``)."""
    return leaderboard(rows, leaderboards.BY_MARKET).unionByName(
        leaderboard(rows, leaderboards.GLOBAL), allowMissingColumns=True
    )


def _materialize_panel_inputs(
    raw: DataFrame, today: date
) -> tuple[DataFrame, DataFrame, DataFrame, str | None]:
    """Materialize the last two days, distinct market-artist pairs and the default artist's rows.

    The panels need nothing else from the history. Retries if a concurrent load changes the input
    files, so that all three results reflect the same version of the history.
    """
    while True:
        input_files = set(raw.inputFiles())
        last_two_days = raw.filter(
            F.col("fetch_date").between(today - timedelta(days=1), today)
        )
        recent, market_artists = run_concurrently(
            raw.sparkSession,
            partial(materialize, last_two_days),
            partial(materialize, raw.select(*marts.MARKET_ARTIST_KEY).distinct()),
        )
        artist = get_default_artist(market_artists)
        artist_rows = materialize(raw.filter(F.col("artist_name") == artist))
        if set(raw.inputFiles()) == input_files:
            return recent, market_artists, artist_rows, artist


def build_dashboard_panels(
    raw: DataFrame, markets: DataFrame, live_feed: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Build all panels, keyed by name, from two full history scans and one of the last two days."""
    recent, market_artists, artist_rows, artist = _materialize_panel_inputs(raw, today)
    today_rows = snapshot_slice(recent, today)
    daily_top = marts.daily_top_tracks(marts.stg_tracks(today_rows))
    momentum = materialize(marts.artist_momentum(marts.stg_tracks(recent), today))
    readiness_input = union_by_name(artist_rows, market_artists.select("country"))
    return {
        "artists": _build_leaderboard_views(leaderboards.top_artists, today_rows),
        "tracks": _build_leaderboard_views(leaderboards.top_tracks, daily_top),
        "momentum": _build_leaderboard_views(leaderboards.top_momentum, momentum),
        "albums": _build_leaderboard_views(leaderboards.top_albums, today_rows),
        "kpis": reports.daily_kpis(today_rows),
        "market_means": reports.country_popularity(today_rows, markets),
        "presence": reports.presence_matrix(today_rows),
        "distribution": reports.popularity_distribution(today_rows, markets),
        "artist_list": reports.artist_list(market_artists),
        "timeline": reports.artist_timelines(artist_rows),
        "readiness": reports.report_readiness(readiness_input, momentum, artist),
        "latest_feed": reports.latest_feed(live_feed),
    }


def _write_panel(warehouse: Warehouse, name: str, rows: DataFrame) -> Table:
    sort_by = ("country",) if "country" in rows.columns else ()
    table = warehouse.table(
        TableSpec(ANALYTICS, f"panel_{name}", dict(rows.dtypes), None, sort_by)
    )
    table.overwrite(rows)
    return table


def refresh_dashboard(
    warehouse: Warehouse,
    raw: DataFrame,
    markets: DataFrame,
    live_feed: DataFrame,
    today: date,
) -> dict[str, Table]:
    """Overwrite each ``analytics.panel_<name>`` table and return the tables keyed by panel name."""
    panels = build_dashboard_panels(raw, markets, live_feed, today)
    writes = (partial(_write_panel, warehouse, name, df) for name, df in panels.items())
    return dict(zip(panels, run_concurrently(warehouse.spark, *writes), strict=True))
