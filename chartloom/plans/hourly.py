"""Hourly pipeline: fetch, ingest, build the marts and publish."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import sum_of_rounded
from chartloom.operators.combine import union_by_name
from chartloom.operators.messages import preview_messages
from chartloom.operators.runs import DEFAULT_NOISE, Noise
from chartloom.operators.selection import get_distinct_days
from chartloom.plans.feed import publish_day
from chartloom.plans.history import init_tables
from chartloom.plans.ingest import ingest_responses
from chartloom.plans.marts import rebuild_marts, refresh_marts
from chartloom.schemas import SNAPSHOT_KEY
from chartloom.sources import tables
from chartloom.sources.search import Fetch
from chartloom.sources.topic import Topic
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HourlyRun:
    """A scheduled pipeline run, identified in the run log by ``today`` and ``run_id``.

    ``responses`` is either a DataFrame of landed responses or a :class:`Fetch`, which adds
    fetch as the first task. A failed task is retried up to ``retries`` times, except for fetch,
    which has its own per-request retries. If retries are exhausted or the process crashes,
    restarting the same run resumes at that task. An ``incremental`` run avoids a full mart rebuild
    by refreshing only the days present in its responses.
    """

    warehouse: Warehouse
    topic: Topic
    responses: DataFrame | Fetch
    terms: DataFrame
    today: date
    run_id: str
    score_noise: Noise = DEFAULT_NOISE
    incremental: bool = False
    retries: int = 2
    retry_seconds: float = 300.0

    def start(self) -> None:
        """Run the tasks in order, skipping completed ones and stopping if one fails."""
        init_tables(self.warehouse)
        attempts, completed_tasks = self._progress()
        tasks = {self.fetch: 0} if isinstance(self.responses, Fetch) else {}
        tasks |= dict.fromkeys(
            (self.ingest, self.build_marts, self.publish), self.retries
        )
        for task, retries in tasks.items():
            if task.__name__ in completed_tasks:
                log.info("Run %s, %s: already done", self.run_id, task.__name__)
            else:
                self._run_task(task, attempts.get(task.__name__, 0) + 1, retries)

    def fetch(self) -> None:
        """Fetch and land a response for each request that does not have one yet."""
        self.responses.land()

    def ingest(self) -> None:
        """Ingest the responses, replacing the affected snapshots."""
        ingest_responses(self.warehouse, self._landed(), self.terms, self.score_noise)

    def build_marts(self) -> None:
        """Update the staging view and the marts, computing momentum for ``today``."""
        if self.incremental:
            refresh_marts(
                self.warehouse, get_distinct_days(self._landed(), "run_at"), self.today
            )
        else:
            rebuild_marts(self.warehouse, self.today)

    def publish(self) -> None:
        """Publish today's raw rows to the topic."""
        publish_day(
            self.warehouse.table(tables.RAW_TRACKS).read(), self.today, self.topic
        )

    def _landed(self) -> DataFrame:
        return (
            self.responses.landed()
            if isinstance(self.responses, Fetch)
            else self.responses
        )

    def _run_task(
        self, task: Callable[[], None], first_attempt: int, retries: int
    ) -> None:
        last_attempt = first_attempt + retries
        for attempt in range(first_attempt, last_attempt + 1):
            try:
                task()
            except Exception as error:
                self._record(task.__name__, attempt, f"{type(error).__name__}: {error}")
                if attempt == last_attempt:
                    raise
                time.sleep(self.retry_seconds)
            else:
                self._record(task.__name__, attempt, None)
                return

    def _progress(self) -> tuple[dict[str, int], set[str]]:
        """Return the attempt count per task and the set of tasks that have succeeded."""
        run_log = self.warehouse.table(tables.RUN_LOG).read([self.today])
        tasks = (
            run_log.filter(F.col("run_id") == self.run_id)
            .groupBy("task")
            .agg(
                F.max("attempt").alias("attempts"), F.bool_or("succeeded").alias("done")
            )
            .collect()
        )
        return {row.task: row.attempts for row in tasks}, {
            row.task for row in tasks if row.done
        }

    def _record(self, task: str, attempt: int, error: str | None) -> None:
        log.info(
            "Run %s, %s, attempt %d: %s",
            self.run_id,
            task,
            attempt,
            error or "succeeded",
        )
        entry = self.warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.run_id).alias("run_id"),
            F.lit(task).alias("task"),
            F.lit(attempt).alias("attempt"),
            F.lit(error is None).alias("succeeded"),
            F.lit(error).cast("string").alias("error"),
            F.localtimestamp().alias("finished_at"),
            F.lit(self.today).alias("run_date"),
        )
        self.warehouse.table(tables.RUN_LOG).append(entry)


def control_totals(run: HourlyRun) -> DataFrame:
    """Return control totals per stored snapshot for the history, each mart and the topic."""
    top_tracks, artists, momentum = (
        run.warehouse.table(t).read() for t in tables.MARTS.values()
    )
    raw = run.warehouse.table(tables.RAW_TRACKS).read()
    published = preview_messages(run.topic.read(run.warehouse.spark))
    today = F.lit(run.today).alias("fetch_date")
    one = F.lit(1)
    return (
        union_by_name(
            raw.select(*SNAPSHOT_KEY, one.alias("row"), "popularity"),
            top_tracks.select(*SNAPSHOT_KEY, F.col("popularity").alias("top_score")),
            artists.select(*SNAPSHOT_KEY, one.alias("artist")),
            momentum.select("country", today, "momentum_score"),
            published.select("country", today, one.alias("message")),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("row").alias("n_rows"),
            F.sum("popularity").alias("score_sum"),
            F.sum("top_score").alias("top_score_sum"),
            F.count("artist").alias("n_artists"),
            sum_of_rounded("momentum_score").alias("momentum_sum"),
            F.count("message").alias("n_published"),
        )
        .filter(F.col("n_rows") > 0)
        .fillna(0)
    )
