"""Streaming ingestion of search responses into snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.clock import day_of
from chartloom.operators.responses import deduplicate_pages, parse_pages
from chartloom.operators.runs import DEFAULT_NOISE, Noise, check_runs
from chartloom.operators.selection import get_distinct_days
from chartloom.plans.history import replace_slices
from chartloom.plans.ingest import (
    CHART_ROW_KEY,
    build_snapshot_rows,
    quarantine_invalid_responses,
)
from chartloom.runtime import materialize, run_concurrently
from chartloom.schemas import (
    RESPONSE_KEY,
    RUN_KEY,
    SEARCH_HIT,
    SNAPSHOT_KEY,
    SNAPSHOT_COLUMNS,
    to_ddl,
)
from chartloom.sources import tables
from chartloom.sources.warehouse import TableSpec, Warehouse
from chartloom.streaming.runner import start_stream

SEARCH_PAGES = TableSpec(
    tables.STAGING,
    "search_pages",
    {
        "country": "string",
        "run_at": "timestamp_ntz",
        "query_idx": "bigint",
        "error": "string",
        "hits": f"array<struct<{to_ddl(SEARCH_HIT)}>>",
        "fetch_date": "date",
    },
    partition_by="fetch_date",
    sort_by=RUN_KEY,
)


def _find_snapshots_to_update(runs_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the snapshots to update, each with its latest valid run, if any.

    An existing snapshot newer than that run, possibly written by another job, is skipped. However,
    a complete run can still be invalidated by a malformed response for an unlisted term, in which
    case its existing snapshot is retracted.
    """
    latest_fetches_df = existing_df.groupBy(*SNAPSHOT_KEY).agg(
        F.max("fetched_at").alias("stored_at")
    )
    run_at = F.col("run_at")
    stored_at = F.col("stored_at")
    is_valid = F.isnull("reason")
    supersedes_existing = is_valid & (stored_at.isNull() | (run_at >= stored_at))
    is_retracted = (
        (run_at == stored_at) & (F.col("n_missing") == 0) & (F.col("n_broken") > 0)
    )
    return (
        runs_df.join(latest_fetches_df, list(SNAPSHOT_KEY), "left")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(F.when(is_valid, run_at)).alias("run_at"),
            F.bool_or(supersedes_existing | is_retracted).alias("due"),
        )
        .filter("due")
    )


def _find_changed_snapshots(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    columns = (*SNAPSHOT_COLUMNS, "fetched_at")
    signed_df = new_df.select(*columns, F.lit(1).alias("sign")).union(
        old_df.select(*columns, F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("n"))
        .filter(F.col("n") != 0)
    )
    return materialize(diff_df.select(*SNAPSHOT_KEY).distinct())


def ingest_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    terms: DataFrame,
    score_noise: Noise = DEFAULT_NOISE,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each snapshot from its latest valid run, regardless of response arrival order.

    Parsed pages are staged in a table until their run is complete. Each micro-batch re-evaluates
    only the snapshots it has responses for, across all their runs, so a late-arriving older run
    never overwrites a newer one. Only date partitions with a changed snapshot are rewritten.
    """
    pages_table = warehouse.table(SEARCH_PAGES)
    history_table = warehouse.table(tables.RAW_TRACKS)

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return (
            parse_pages(batch_df)
            .drop("credits")
            .withColumn("fetch_date", day_of("run_at"))
        )

    def write_batch(batch_df: DataFrame) -> None:
        affected_keys_df, _, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(batch_df.select(*SNAPSHOT_KEY).distinct()),
            lambda: pages_table.append_missing(batch_df, (*RESPONSE_KEY, "error")),
            lambda: quarantine_invalid_responses(warehouse, batch_df),
        )
        days = get_distinct_days(affected_keys_df)
        pages_df = deduplicate_pages(
            pages_table.read(days).join(
                affected_keys_df, list(SNAPSHOT_KEY), "left_semi"
            )
        )
        existing_df = materialize(
            history_table.read(days).join(
                affected_keys_df, list(SNAPSHOT_KEY), "left_semi"
            )
        )
        latest_runs_df = materialize(
            _find_snapshots_to_update(check_runs(pages_df, terms), existing_df)
        )
        snapshots_df = build_snapshot_rows(pages_df, latest_runs_df, score_noise)
        changed_keys_df = _find_changed_snapshots(
            snapshots_df,
            existing_df.join(latest_runs_df, list(SNAPSHOT_KEY), "left_semi"),
        )
        replace_slices(
            warehouse,
            changed_keys_df,
            snapshots_df.join(changed_keys_df, list(SNAPSHOT_KEY), "left_semi"),
            CHART_ROW_KEY,
        )

    job = history_table.spec.name
    return start_stream(
        warehouse, job, responses, write_batch, interval=interval, prepare=parse_batch
    )
