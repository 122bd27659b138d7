"""Validate search runs, select the run for each daily snapshot, and build each run's chart.

Pages are already deduplicated, so a run has one page per search term and per-run windows are small.
``terms`` is an arbitrarily large table with columns ``query_idx`` and ``term``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.clock import day_of
from chartloom.functions.numeric import clamp, hash_bucket, noise
from chartloom.operators.ranking import first_row_per_key
from chartloom.operators.responses import explode_hits
from chartloom.runtime import materialize
from chartloom.schemas import (
    MAX_SCORE,
    MIN_SCORE,
    RESPONSE_KEY,
    RUN_KEY,
    SEARCH_TERMS,
    SNAPSHOT_KEY,
)

TERMS_PER_BLOCK = 1_000
MAX_CHART_SIZE = 50
TOP_BASE_SCORE = 95
ARRIVAL_ORDER = ("query_idx", "pos")


@dataclass(frozen=True)
class Noise:
    """Settings for deterministic score noise in ``[-spread, spread]``, seeded by ``seed``."""

    spread: int = 3
    seed: int = 0


DEFAULT_NOISE = Noise()
NO_NOISE = Noise(spread=0)


def cross_join_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``terms``, batching terms into blocks to keep row size bounded."""
    n_blocks = terms.count() // TERMS_PER_BLOCK + 1
    blocks = terms.groupBy(hash_bucket(n_blocks, "query_idx").alias("_block")).agg(
        F.collect_list(F.struct(*SEARCH_TERMS)).alias("_terms")
    )
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return replicated.join(blocks, "_block").select(*df.columns, F.inline("_terms"))


def _with_known_term_flag(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``listed``: true if the page's ``query_idx`` is in ``terms``, otherwise null."""
    known_terms = terms.select("query_idx", F.lit(True).alias("listed"))
    return pages.join(known_terms, "query_idx", "left").select(*pages.columns, "listed")


def check_runs(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per run with its page counts and failure ``reason`` (null if valid)."""
    by_run = _with_known_term_flag(pages, terms).groupBy(*RUN_KEY)
    page_counts = by_run.agg(
        F.count("*").alias("n_responses"),
        (terms.count() - F.count("listed")).alias("n_missing"),
        F.count("error").alias("n_broken"),
    )
    reason = F.when(F.col("n_broken") > 0, "broken_response").when(
        F.col("n_missing") > 0, "missing_response"
    )
    return page_counts.withColumns({"fetch_date": day_of("run_at"), "reason": reason})


def get_latest_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the latest valid ``run_at`` per market and day from the output of ``check_runs``."""
    return (
        runs.filter(F.isnull("reason"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("run_at").alias("run_at"))
    )


def with_status(runs: DataFrame) -> DataFrame:
    """Mark each checked run as ``failed``, ``current`` or ``superseded``."""
    current = get_latest_valid_runs(runs).select(
        *RUN_KEY, F.lit(True).alias("is_current")
    )
    status = (
        F.when(F.isnotnull("reason"), "failed")
        .when(F.col("is_current"), "current")
        .otherwise("superseded")
    )
    return (
        runs.join(current, list(RUN_KEY), "left")
        .withColumn("status", status)
        .drop("is_current")
    )


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the latest ``run_at`` per market and day, whether or not that run is valid."""
    by_snapshot = df.groupBy("country", day_of("run_at").alias("fetch_date"))
    return by_snapshot.agg(F.max("run_at").alias("run_at"))


def refetch_requests(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the requests without a valid response in the latest run of each market and day.

    A snapshot stays stale until these are refetched. ``reason`` is ``missing`` or ``broken``.
    """
    outcome = F.when(F.isnull("error"), "sound").otherwise("broken").alias("outcome")
    page_outcomes = materialize(pages.select(*RESPONSE_KEY, outcome))
    return (
        cross_join_terms(get_latest_runs(page_outcomes), terms)
        .join(page_outcomes, list(RESPONSE_KEY), "left")
        .select(
            *RESPONSE_KEY,
            "term",
            F.coalesce("outcome", F.lit("missing")).alias("reason"),
        )
        .filter(F.col("reason") != "sound")
    )


def filter_valid_run_pages(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep pages from runs that cover every term and have no errors, in a single pass."""
    run_window = Window.partitionBy(*RUN_KEY)
    is_valid = (F.count("listed").over(run_window) == terms.count()) & (
        F.count("error").over(run_window) == 0
    )
    return (
        _with_known_term_flag(pages, terms)
        .withColumn("good", is_valid)
        .filter("good")
        .drop("listed", "good")
    )


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the first hit per run and track ID. Null IDs are treated as equal."""
    return first_row_per_key(hits, (*RUN_KEY, "track_id"), ARRIVAL_ORDER)


def arrival_rank(hits: DataFrame) -> DataFrame:
    """Add a zero-based ``arrival_rank`` per run, ordered by term index and then page position."""
    arrival_window = Window.partitionBy(*RUN_KEY).orderBy(*ARRIVAL_ORDER)
    return hits.withColumn("arrival_rank", F.row_number().over(arrival_window) - 1)


def limit_per_market(ranked: DataFrame, limit: int = MAX_CHART_SIZE) -> DataFrame:
    """Keep the first ``limit`` hits of each market's run by arrival rank, regardless of score."""
    return ranked.filter(F.col("arrival_rank") < limit)


def score_by_rank(ranked: DataFrame, score_noise: Noise = DEFAULT_NOISE) -> DataFrame:
    """Add ``base_score``, which decreases by one per rank, and ``popularity``, which adds noise."""
    base_score = F.greatest(TOP_BASE_SCORE - F.col("arrival_rank"), F.lit(MIN_SCORE))
    noisy_score = base_score + noise(
        score_noise.spread, score_noise.seed, *RUN_KEY, "arrival_rank"
    )
    return ranked.withColumns(
        {
            "base_score": base_score,
            "popularity": clamp(noisy_score, MIN_SCORE, MAX_SCORE),
        }
    )


def build_scored_charts(
    pages: DataFrame, score_noise: Noise = DEFAULT_NOISE
) -> DataFrame:
    """Build each run's chart by deduplicating, ranking, limiting and scoring its hits."""
    ranked = arrival_rank(deduplicate_hits(explode_hits(pages)))
    return score_by_rank(limit_per_market(ranked), score_noise)
