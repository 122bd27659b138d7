"""Helpers for streaming queries that write micro-batches to warehouse tables.

Spark checkpoints a stream's offsets after each micro-batch and replays an uncommitted batch after
a restart, so every job's writes must be idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chartloom.runtime import materialize
from chartloom.sources.files import empty_frame
from chartloom.sources.warehouse import Table, Warehouse

BATCHES_PER_UPKEEP = 32


def start_stream(
    warehouse: Warehouse,
    job: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    upkeep: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``write_batch``, resuming from ``job``'s checkpoint.

    Each batch is transformed by ``prepare`` and materialized, so it is computed only once. With a
    trigger ``interval`` such as ``"10 seconds"`` the query runs until stopped; without one it
    processes all available data and terminates. The ``upkeep`` maintenance callback runs after
    every ``BATCHES_PER_UPKEEP`` micro-batches, counted across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = materialize(prepare(batch_df))
        # Adaptive query execution is disabled in a stateful stream's session. The union rebinds the
        # batch to the warehouse's session, so merges into its tables still get skew handling.
        write_batch(
            empty_frame(warehouse.spark, dict(prepared_df.dtypes)).union(prepared_df)
        )
        if upkeep and (batch_id + 1) % BATCHES_PER_UPKEEP == 0:
            upkeep()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(warehouse.prefix + job)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_position(job))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


class IdempotentAppender:
    """Appends a stream's rows to a table exactly once.

    Only the first micro-batch after startup can be a replay, so only that batch is deduplicated
    against the table on ``keys``.
    """

    def __init__(self, table: Table, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = keys
        self._may_repeat = True

    def append(self, rows: DataFrame) -> None:
        """Append one micro-batch."""
        if self._may_repeat:
            self._table.append_missing(rows, self._keys)
        else:
            self._table.append(rows)
        self._may_repeat = False
