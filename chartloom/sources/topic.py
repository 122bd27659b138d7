"""The track topic, backed by Kafka or a shared directory.

Both backends return the columns ``partition_no``, ``msg_offset``, ``sent_at`` and ``payload``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.numeric import int_divide
from chartloom.operators.ranking import with_row_number
from chartloom.schemas import FEED_MESSAGES
from chartloom.sources.files import read_parquet, stream_parquet

_OFFSET_RESERVATION_SCHEMA = {"partition_no": "bigint", "n_messages": "bigint"}


class Topic(Protocol):
    """An append-only log of unkeyed messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append one message per ``payload``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the log from the earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in ``path``. Concurrent publishers are not supported."""

    path: str
    partitions: int = 6

    def publish(self, messages: DataFrame) -> None:
        """Distribute messages round-robin across partitions, continuing each partition's offsets.

        A topic partition is only a column, so multiple tasks can write to it concurrently.
        """
        numbered_df = with_row_number(messages.select("payload"), "turn", start=0)
        start_offsets = F.lit(
            self._claim_offsets(messages.sparkSession, numbered_df.count())
        )
        row_idx = F.col("turn")
        partition = row_idx % self.partitions
        offset = F.get(start_offsets, partition.cast("int")) + int_divide(
            row_idx, self.partitions
        )
        numbered_df.select(
            partition.alias("partition_no"),
            offset.alias("msg_offset"),
            F.localtimestamp().alias("sent_at"),
            "payload",
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log; the result is empty before the first publish."""
        return read_parquet(spark, self.path, FEED_MESSAGES, missing_ok=True)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the log from the earliest file."""
        return stream_parquet(spark, self.path, FEED_MESSAGES)

    def _claim_offsets(self, spark: SparkSession, n_messages: int) -> list[int]:
        """Reserve offsets for ``n_messages`` and return each partition's starting offset.

        Reservations are stored in a subdirectory hidden from readers, so publishing does not scan
        the log. A publish that fails after reserving leaves a gap; offsets are never reused.
        """
        path = f"{self.path}/_state/claims"
        reservations_df = read_parquet(
            spark, path, _OFFSET_RESERVATION_SCHEMA, missing_ok=True
        )
        start_offsets = dict(
            reservations_df.groupBy("partition_no").sum("n_messages").collect()
        )
        partition = F.col("id")
        partition_size = int_divide(
            n_messages + self.partitions - 1 - partition, self.partitions
        )
        new_reservations_df = spark.range(self.partitions, numPartitions=1).select(
            partition, partition_size
        )
        new_reservations_df.toDF(*_OFFSET_RESERVATION_SCHEMA).write.mode(
            "append"
        ).parquet(path)
        return [
            start_offsets.get(partition_no, 0)
            for partition_no in range(self.partitions)
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector and passes it ``options``."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame) -> None:
        """Publish with at-least-once delivery: a retried task resends its messages."""
        writer = messages.select(F.col("payload").alias("value")).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the brokers still retain."""
        reader = spark.read.format("kafka").options(
            **self._options(subscribe=self.name)
        )
        return from_kafka_records(reader.load())

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. Offsets are tracked in the checkpoint instead of a consumer group."""
        options = self._options(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the feed message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("value").alias("payload"),
    )
