"""Streaming consumer that loads the track topic into the live feed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartloom.functions.clock import day_of
from chartloom.operators.messages import decode_feed, decode_valid_messages
from chartloom.runtime import run_concurrently
from chartloom.schemas import MESSAGE_OFFSET_KEY, MESSAGE
from chartloom.sources import tables
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.runner import IdempotentAppender, start_stream

PARTITION_BITS = 14
OFFSET_BITS = 48


def _message_id() -> Column:
    """Pack a message's partition and offset into a single ID that increases with the offset.

    IDs are greater than those of rows loaded from a database. The encoding supports 16,384
    partitions of 2**48 messages each; out-of-range values yield null to avoid ID collisions.
    """
    offset = F.col("msg_offset")
    partition = F.col("partition_no")
    is_in_range = offset.between(0, 2**OFFSET_BITS - 1) & partition.between(
        0, 2**PARTITION_BITS - 1
    )
    return F.when(
        is_in_range, F.shiftleft(offset + 2**OFFSET_BITS, PARTITION_BITS) + partition
    )


def to_feed_rows(messages: DataFrame) -> DataFrame:
    """Convert valid messages to live feed rows, using the topic timestamp as ``received_at``.

    This lets a job that reads the feed subscribe directly to the topic, alongside the consumer.
    Such jobs identify rows by ID, so they fail if a partition and offset cannot be encoded as one.
    """
    missing_id_error = F.raise_error(
        F.format_string("Partition %d, offset %d has no feed id.", *MESSAGE_OFFSET_KEY)
    )
    row_id = F.coalesce(_message_id(), missing_id_error).alias("id")
    return decode_valid_messages(messages).select(
        row_id, *MESSAGE, F.col("sent_at").alias("received_at")
    )


def consume_feed(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write each message exactly once: to the live feed if valid, otherwise to the rejects table.

    Identical payloads at different partitions or offsets are distinct messages. The arrival time
    is stored in the checkpoint, so a replayed micro-batch produces the same rows.
    """
    feed_appender = IdempotentAppender(
        warehouse.table(tables.LIVE_FEED), MESSAGE_OFFSET_KEY
    )
    rejects_appender = IdempotentAppender(
        warehouse.table(tables.REJECTED_MESSAGES), MESSAGE_OFFSET_KEY
    )
    is_rejected = F.isnotnull("error")
    decoded_df = (
        decode_feed(messages)
        .withColumns(
            {
                "id": _message_id(),
                "received_at": F.localtimestamp(),
                "payload": F.when(is_rejected, F.col("payload")),
            }
        )
        .withColumn("day", day_of("received_at"))
    )

    def write_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: feed_appender.append(batch_df.filter(~is_rejected)),
            lambda: rejects_appender.append(batch_df.filter(is_rejected)),
        )

    return start_stream(
        warehouse, tables.LIVE_FEED.name, decoded_df, write_batch, interval=interval
    )
