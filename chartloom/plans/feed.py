"""Publish daily rows to the topic and archive the feed partitions written by the consumer."""

from datetime import date

from pyspark.sql import DataFrame

from chartloom.operators.messages import encode_feed
from chartloom.operators.selection import snapshot_slice
from chartloom.plans.history import RowCountError
from chartloom.schemas import MESSAGE_OFFSET_KEY
from chartloom.sources import tables
from chartloom.sources.topic import Topic
from chartloom.sources.warehouse import Warehouse


def publish_day(raw: DataFrame, day: date, topic: Topic) -> None:
    """Publish one message per raw row of ``day``. Not idempotent: each call sends the whole day."""
    topic.publish(encode_feed(snapshot_slice(raw, day)))


def read_latest_feed_days(warehouse: Warehouse, min_rows: int) -> DataFrame:
    """Read only as many of the latest daily feed partitions as needed to reach ``min_rows``."""
    feed, days = warehouse.table(tables.LIVE_FEED), []
    for day in sorted(map(date.fromisoformat, feed.partitions()), reverse=True):
        days.append(day)
        if feed.read(days).limit(min_rows).count() == min_rows:
            break
    return feed.read(days)


def archive_feed(warehouse: Warehouse, before: date | None = None) -> list[date]:
    """Archive feed partitions older than ``before`` (default: latest day) and return their dates.

    The consumer writes one file per micro-batch; archiving compacts them into a few large files
    per day. Only missing rows are copied, and feed rows are deleted only after they are verified
    in the archive, so the job is idempotent and safe to rerun after an interruption.
    """
    feed = warehouse.table(tables.LIVE_FEED)
    archive = warehouse.table(tables.FEED_ARCHIVE)
    days = sorted(map(date.fromisoformat, feed.partitions()))
    days_to_archive = [day for day in days if day < (before or days[-1])]
    if not days_to_archive:
        return []
    df = feed.read(days_to_archive)
    key_columns = ["day", "id", *MESSAGE_OFFSET_KEY]
    archive.append_missing(df, key_columns)
    n_expected = df.count()
    n_archived = n_expected - archive.missing(df, key_columns).count()
    if n_archived != n_expected:
        raise RowCountError(
            f"The archive holds {n_archived} of {n_expected} rows; none was removed."
        )
    feed.clear_partitions(days_to_archive)
    return days_to_archive
