"""Hourly search metrics that daily snapshots do not capture: term yield and intraday churn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.clock import day_of
from chartloom.operators import runs
from chartloom.operators.ranking import with_lag
from chartloom.operators.responses import explode_hits
from chartloom.runtime import materialize
from chartloom.schemas import RESPONSE_KEY, RUN_KEY, SNAPSHOT_KEY


def _materialize_valid_hit_ids(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Materialize the pages of valid runs to avoid reparsing, pruning each hit to its track ID."""
    ids = F.transform(
        "hits",
        lambda hit: F.when(
            hit.isNotNull(), F.struct(hit["track_id"].alias("track_id"))
        ),
    )
    return materialize(
        runs.filter_valid_run_pages(
            pages.select(*RESPONSE_KEY, "error", ids.alias("hits")), terms
        )
    )


def search_term_yield(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the total, deduplicated and charted hits of valid runs per day and search term."""
    valid_pages = _materialize_valid_hit_ids(pages, terms)
    group_keys = (day_of("run_at").alias("fetch_date"), "query_idx")
    total_counts = valid_pages.groupBy(*group_keys).agg(
        F.count("*").alias("n_runs"),
        F.sum(F.size(F.array_compact("hits"))).alias("n_hits"),
    )
    deduplicated_counts = (
        runs.arrival_rank(runs.deduplicate_hits(explode_hits(valid_pages)))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_new"),
            F.count_if(F.col("arrival_rank") < runs.MAX_CHART_SIZE).alias("n_kept"),
        )
    )
    return (
        total_counts.join(deduplicated_counts, ["fetch_date", "query_idx"], "left")
        .fillna(0)
        .join(terms, "query_idx")
        .select(
            "fetch_date", "query_idx", "term", "n_runs", "n_hits", "n_new", "n_kept"
        )
    )


def _collect_chart_ids(valid_pages: DataFrame) -> DataFrame:
    """Collect each run's ranked track IDs into ``ids``, an array bounded by the chart size."""
    chart_hits = runs.limit_per_market(
        runs.arrival_rank(runs.deduplicate_hits(explode_hits(valid_pages)))
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("arrival_rank", "track_id")))[
        "track_id"
    ]
    charts = chart_hits.groupBy(*RUN_KEY).agg(ranked_ids.alias("ids"))
    return (
        valid_pages.select(*RUN_KEY)
        .distinct()
        .join(charts, list(RUN_KEY), "left")
        .withColumns(
            {"ids": F.coalesce("ids", F.array()), "fetch_date": day_of("run_at")}
        )
    )


def intraday_churn(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute chart churn between consecutive valid runs within each market and day."""
    charts = materialize(_collect_chart_ids(_materialize_valid_hit_ids(pages, terms)))
    lagged = with_lag(
        charts, "previous", F.struct("run_at", "ids"), SNAPSHOT_KEY, ["run_at"]
    )
    curr_ids = F.col("ids")
    prev_ids = F.col("previous.ids")
    retained_ids = F.array_compact(F.array_intersect(curr_ids, prev_ids))

    def count_set_difference(ids: Column, other_ids: Column) -> Column:
        return F.size(F.array_compact(F.array_except(ids, other_ids))).cast("bigint")

    def add_rank_shift(acc: Column, track_id: Column) -> Column:
        return acc + F.abs(
            F.array_position(curr_ids, track_id) - F.array_position(prev_ids, track_id)
        )

    return lagged.filter(F.isnotnull("previous")).select(
        *RUN_KEY,
        F.col("previous.run_at").alias("prev_run_at"),
        count_set_difference(curr_ids, prev_ids).alias("n_entered"),
        count_set_difference(prev_ids, curr_ids).alias("n_left"),
        F.size(retained_ids).cast("bigint").alias("n_stayed"),
        F.aggregate(retained_ids, F.lit(0).cast("bigint"), add_rank_shift).alias(
            "total_shift"
        ),
    )
