"""Call the search service from the executors and write its responses to a landing directory."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.responses import parse_pages
from chartloom.operators.runs import cross_join_terms
from chartloom.runtime import (
    delete_materialized,
    materialize_as_table,
    register_module_by_value,
)
from chartloom.schemas import RESPONSE_KEY, to_ddl
from chartloom.sources.files import read_parquet

register_module_by_value(__name__)

# A client takes a term, a market and a page size, and returns the response as text or parsed JSON.
SearchClient = Callable[[str, str, int], str | Mapping]

REQUEST_SCHEMA = {
    "country": "string",
    "run_at": "timestamp_ntz",
    "query_idx": "bigint",
    "term": "string",
}
LANDED_RESPONSE_SCHEMA = {**REQUEST_SCHEMA, "body": "string"}
CALL_LOG_SCHEMA = {**REQUEST_SCHEMA, "n_calls": "bigint", "failure": "string"}


class FetchError(RuntimeError):
    """Some requests exhausted their retries. All other responses have been written."""


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, retry and concurrency settings for the search service.

    All ``connections`` share a limit of ``max_requests`` calls per ``per_seconds``, including
    retries; ``max_requests=None`` disables the limit. The default is one connection per core.
    """

    page_size: int = 10
    max_requests: int | None = 180
    per_seconds: float = 30.0
    retries: int = 2
    retry_seconds: float = 1.0
    connections: int | None = None


DEFAULT_POLICY = FetchPolicy()


class _RateLimitedClient:
    """Per-task client that enforces its share of the rate limit and retries with backoff."""

    def __init__(
        self, client: SearchClient, policy: FetchPolicy, interval: float
    ) -> None:
        self._client = client
        self._policy = policy
        self._interval = interval
        # Delay the first call too, so the rate limit holds when tasks run back to back.
        self._next_call = time.monotonic() + interval

    def search(self, term: str, country: str) -> tuple[int, str | None, str | None]:
        """Return ``(n_calls, failure, body)``, with either the last error or the response set.

        Errors are returned rather than raised, because Spark would retry the whole task and
        repeat the calls that had already succeeded.
        """
        for attempt in range(self._policy.retries + 1):
            if attempt:
                time.sleep(self._policy.retry_seconds * 2 ** (attempt - 1))
            try:
                return attempt + 1, None, self._call(term, country)
            except Exception as error:
                failure = f"{type(error).__name__}: {error}"
        return attempt + 1, failure, None

    def _call(self, term: str, country: str) -> str:
        wait_seconds = self._next_call - time.monotonic()
        if wait_seconds > 0:
            time.sleep(wait_seconds)
        self._next_call = time.monotonic() + self._interval
        response = self._client(term, country, self._policy.page_size)
        return response if isinstance(response, str) else json.dumps(response)


def _fetch_partition(
    client_factory: Callable[[], SearchClient],
    policy: FetchPolicy,
    interval: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    client = _RateLimitedClient(client_factory(), policy, interval)
    for batch in batches:
        requests = zip(
            batch["term"].to_pylist(), batch["country"].to_pylist(), strict=True
        )
        n_calls, failures, bodies = zip(*starmap(client.search, requests), strict=True)
        yield (
            batch.append_column("n_calls", pa.array(n_calls, pa.int64()))
            .append_column("failure", pa.array(failures, pa.string()))
            .append_column("body", pa.array(bodies, pa.string()))
        )


def build_requests(markets: DataFrame, terms: DataFrame, run_at: datetime) -> DataFrame:
    """Build one request per market and search term for the run starting at ``run_at``."""
    run_at_col = F.lit(run_at.isoformat()).cast("timestamp_ntz").alias("run_at")
    return cross_join_terms(markets.select("country", run_at_col), terms)


def land_responses(
    requests: DataFrame,
    client_factory: Callable[[], SearchClient],
    path: str,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> None:
    """Send every request that has no valid response in ``path`` and append the new responses.

    Each task creates one client with ``client_factory``. Requests that exhaust their retries raise
    :class:`FetchError`, but only after the other responses are written, so a rerun sends only the
    remaining requests. Downstream steps read the files and never call the service.
    """
    spark = requests.sparkSession
    landed_df = read_responses(spark, path, missing_ok=True)
    valid_df = parse_pages(
        landed_df.join(requests, list(RESPONSE_KEY), "left_semi")
    ).filter(F.isnull("error"))
    requests = requests.join(valid_df, list(RESPONSE_KEY), "left_anti")
    connections = policy.connections or spark.sparkContext.defaultParallelism
    interval = 0.0
    if policy.max_requests:
        connections = min(connections, policy.max_requests)
        interval = policy.per_seconds / (policy.max_requests // connections)
    partitioned_df = requests.select(*REQUEST_SCHEMA).repartition(
        connections, "country", "query_idx"
    )
    fetch = partial(_fetch_partition, client_factory, policy, interval)
    results_df = materialize_as_table(
        partitioned_df.mapInArrow(fetch, to_ddl({**CALL_LOG_SCHEMA, "body": "string"}))
    )

    results_df.select(*CALL_LOG_SCHEMA).write.mode("append").parquet(
        f"{path}/_state/calls"
    )
    succeeded_df = results_df.filter(F.isnull("failure"))
    succeeded_df.select(*LANDED_RESPONSE_SCHEMA).write.mode("append").parquet(path)
    n_failed, sample_failure = results_df.agg(
        F.count("failure"), F.min("failure")
    ).first()
    delete_materialized(results_df)
    if n_failed:
        raise FetchError(
            f"{n_failed} requests failed on every try, for example with {sample_failure}"
        )


def read_responses(
    spark: SparkSession, path: str, missing_ok: bool = False
) -> DataFrame:
    """Read the responses landed in ``path``, including their request columns."""
    return read_parquet(spark, path, LANDED_RESPONSE_SCHEMA, missing_ok)


def read_call_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the call count and any final error for each request of every fetch into ``path``."""
    return read_parquet(spark, f"{path}/_state/calls", CALL_LOG_SCHEMA, missing_ok=True)


def find_unanswered_requests(spark: SparkSession, path: str) -> DataFrame:
    """Return the requests that were attempted but have no response in ``path``."""
    attempted_df = read_call_log(spark, path).select(*REQUEST_SCHEMA).distinct()
    return attempted_df.join(
        read_responses(spark, path, missing_ok=True), list(RESPONSE_KEY), "left_anti"
    )


@dataclass(frozen=True)
class Fetch:
    """Arguments for a deferred call to :func:`land_responses`."""

    requests: DataFrame
    client_factory: Callable[[], SearchClient]
    path: str
    policy: FetchPolicy = DEFAULT_POLICY

    def land(self) -> None:
        """Fetch and write the responses that are still missing or invalid."""
        land_responses(self.requests, self.client_factory, self.path, self.policy)

    def landed(self) -> DataFrame:
        """Read the responses currently in the landing directory."""
        return read_responses(self.requests.sparkSession, self.path)
