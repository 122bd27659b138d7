"""Ingest landed search responses into daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.clock import day_of
from chartloom.operators.responses import parse_pages
from chartloom.operators.runs import (
    DEFAULT_NOISE,
    Noise,
    check_runs,
    get_latest_valid_runs,
    build_scored_charts,
    with_status,
)
from chartloom.plans.history import replace_slices
from chartloom.runtime import materialize, run_concurrently
from chartloom.schemas import RESPONSE_KEY, RUN_KEY
from chartloom.sources import tables
from chartloom.sources.warehouse import Warehouse

CHART_ROW_KEY = (*RUN_KEY, "arrival_rank")


def quarantine_invalid_responses(warehouse: Warehouse, pages: DataFrame) -> None:
    """Quarantine invalid responses with their body and error, skipping any already stored."""
    invalid = pages.filter(F.isnotnull("error")).withColumn(
        "fetch_date", day_of("run_at")
    )
    warehouse.table(tables.INVALID_RESPONSES).append_missing(invalid, RESPONSE_KEY)


def record_failed_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Record the ``runs`` that failed validation and delete entries for those that now pass."""
    warehouse.table(tables.FAILED_RUNS).replace_groups(
        runs.select(*RUN_KEY, "fetch_date"), runs.filter(F.isnotnull("reason"))
    )


def validate_runs(
    warehouse: Warehouse, responses: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return each run's status and quarantine invalid responses, leaving snapshots unchanged."""
    pages = materialize(parse_pages(responses).drop("hits", "credits"))
    quarantine_invalid_responses(warehouse, pages)
    return with_status(check_runs(pages, terms))


def build_snapshot_rows(
    pages: DataFrame, runs: DataFrame, score_noise: Noise
) -> DataFrame:
    """Build the scored charts for ``runs`` as history rows keyed by ``CHART_ROW_KEY``.

    The run's start time is used as the load timestamp, so reruns produce identical rows.
    """
    run_pages = pages.join(runs, list(RUN_KEY), "left_semi")
    time_columns = {"fetch_date": day_of("run_at"), "fetched_at": F.col("run_at")}
    return materialize(
        build_scored_charts(run_pages, score_noise).withColumns(time_columns)
    )


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    terms: DataFrame,
    score_noise: Noise = DEFAULT_NOISE,
) -> list[date]:
    """Write the chart from the latest valid run per market and day; return the changed days.

    Failed runs are recorded but not loaded, so an invalid response cannot empty a snapshot.
    """
    pages = materialize(parse_pages(responses).drop("credits"))
    runs = materialize(check_runs(pages, terms))
    latest_runs = get_latest_valid_runs(runs)
    changed_days, _, _ = run_concurrently(
        warehouse.spark,
        lambda: replace_slices(
            warehouse,
            latest_runs,
            build_snapshot_rows(pages, latest_runs, score_noise),
            CHART_ROW_KEY,
        ),
        lambda: quarantine_invalid_responses(warehouse, pages),
        lambda: record_failed_runs(warehouse, runs),
    )
    return changed_days
