"""Repair failed search runs by retrying only the failed requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartloom.operators.responses import parse_pages
from chartloom.operators.runs import (
    DEFAULT_NOISE,
    Noise,
    get_latest_runs,
    refetch_requests,
)
from chartloom.plans.ingest import ingest_responses
from chartloom.runtime import materialize
from chartloom.schemas import RUN_KEY, SNAPSHOT_KEY
from chartloom.sources import search, tables
from chartloom.sources.files import read_parquet
from chartloom.sources.warehouse import Warehouse


def repair_runs(
    warehouse: Warehouse,
    path: str,
    terms: DataFrame,
    client_factory: Callable[[], search.SearchClient],
    policy: search.FetchPolicy = search.DEFAULT_POLICY,
    score_noise: Noise = DEFAULT_NOISE,
) -> DataFrame:
    """Repair each snapshot's latest run in ``path``; return the keys of the repaired snapshots.

    New responses land alongside the existing ones. Runs that now pass validation replace their
    snapshots, and the rest are recorded as failed. Requests are logged before they are retried,
    so the next call resumes an interrupted repair and fetches only what is still missing.
    """
    spark = warehouse.spark
    log_path = f"{path}/_state/repairs"
    existing = search.read_responses(spark, path)
    requests = materialize(
        refetch_requests(parse_pages(existing), terms).select(*search.REQUEST_SCHEMA)
    )
    requests.write.mode("append").parquet(log_path)
    search.land_responses(requests, client_factory, path, policy)

    repair_log = read_parquet(spark, log_path, search.REQUEST_SCHEMA)
    retried = materialize(
        get_latest_runs(existing).join(repair_log, list(RUN_KEY), "left_semi")
    )
    responses = search.read_responses(spark, path).join(
        retried, list(RUN_KEY), "left_semi"
    )
    ingest_responses(warehouse, responses, terms, score_noise)
    still_failed = warehouse.table(tables.FAILED_RUNS).read()
    return materialize(
        retried.join(still_failed, list(RUN_KEY), "left_anti").select(*SNAPSHOT_KEY)
    )
