"""Queries that publish to and consume from the track topic and maintain the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.combine import union_by_name
from chartloom.operators.messages import decode_feed, preview_messages
from chartloom.operators.selection import get_latest_day
from chartloom.plans.feed import archive_feed, publish_day
from chartloom.plans.history import load_live_feed
from chartloom.queries import inputs
from chartloom.runtime import new_scratch_path
from chartloom.schemas import LIVE_FEED, MESSAGE_OFFSET_KEY, MESSAGE
from chartloom.sources import tables
from chartloom.sources.files import read_table, stream_table
from chartloom.sources.topic import FolderTopic
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.consumer import consume_feed


def _create_warehouse_with_feed(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_live_feed(warehouse, read_table(spark, data_dir, "live_feed"))
    return warehouse


def publish_daily_feed(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Publish today's raw rows ``runs`` times to simulate hourly runs; return all messages."""
    raw = inputs.history(spark, data_dir)
    today = get_latest_day(raw)
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    for _ in range(runs):
        publish_day(raw, today, topic)
    return preview_messages(topic.read(spark))


def decode_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full topic log, setting ``error`` on each invalid message."""
    decoded = decode_feed(read_table(spark, data_dir, "feed_messages"))
    return decoded.select(*MESSAGE_OFFSET_KEY, *MESSAGE, "error")


def consume_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the live feed table and return its rows."""
    warehouse = _create_warehouse_with_feed(spark, data_dir)
    consume_feed(
        warehouse, stream_table(spark, data_dir, "feed_messages")
    ).awaitTermination()
    return (
        warehouse.table(tables.LIVE_FEED).read().select(*MESSAGE_OFFSET_KEY, *MESSAGE)
    )


def archive_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed's completed days; return all rows tagged with their storage location."""
    warehouse = _create_warehouse_with_feed(spark, data_dir)
    archive_feed(warehouse)
    table_specs = {"archive": tables.FEED_ARCHIVE, "feed": tables.LIVE_FEED}
    return union_by_name(
        *(
            warehouse.table(spec)
            .read()
            .select(*LIVE_FEED, F.lit(location).alias("stored_in"))
            for location, spec in table_specs.items()
        )
    )
