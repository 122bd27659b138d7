"""Tests for the feed topic, consumer and archive. The corrupt payloads are synthetic."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from chartloom import schemas
from chartloom.operators.messages import decode_feed, encode_feed
from chartloom.operators.reports import latest_feed
from chartloom.plans.feed import archive_feed, publish_day
from chartloom.sources import tables
from chartloom.sources.topic import FolderTopic, from_kafka_records
from chartloom.sources.warehouse import Table
from chartloom.streaming.consumer import consume_feed, to_feed_rows
from tests.support import (
    DAY,
    NOON,
    create_arrow_table,
    create_df,
    history,
    land,
    make_message,
    collect_rows,
)

short_text = st.none() | st.text(max_size=10)
scores = st.none() | st.integers(-(2**31), 2**31 - 1)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"), partitions=3)


def consume(warehouse, topic):
    consume_feed(warehouse, topic.subscribe(warehouse.spark)).awaitTermination()
    return warehouse.table(tables.LIVE_FEED).read()


@given(
    st.lists(
        st.tuples(short_text, short_text, short_text, short_text, scores), max_size=30
    )
)
def test_encode_decode_round_trip(spark, values):
    df = create_df(spark, schemas.MESSAGE, values)
    decoded_df = decode_feed(encode_feed(df))
    assert collect_rows(decoded_df, *schemas.MESSAGE, "error") == [
        (*row, None) for row in collect_rows(df)
    ]


def test_decode_reports_first_matching_error(spark):
    expected_errors = {
        None: "malformed",
        b"": "malformed",
        b"null": "malformed",
        b"[" + make_message() + b"]": "malformed",
        make_message() + b"}": "malformed",
        make_message().replace(b"Ann", b"Zo\xe9"): "malformed",
        make_message(popularity=float("nan")): "malformed",
        make_message(track_id=5).replace(b"country", b"Country"): "missing_key",
        make_message(popularity="77", country="x" * 11): "wrong_type",
        make_message(popularity=77.0): "wrong_type",
        make_message().replace(b"90", b"9e1"): "wrong_type",
        make_message(popularity=2**31): "wrong_type",
        make_message(popularity=10**30): "wrong_type",
        make_message(country="x" * 11): "too_long",
        make_message(
            country="🎵" * 10, track_name="1999", extra={"popularity": "x"}
        ): None,
    }
    df = create_df(
        spark, {"n": "int", "payload": "binary"}, list(enumerate(expected_errors))
    )
    assert collect_rows(decode_feed(df), "n", "error") == list(
        enumerate(expected_errors.values())
    )


def test_partition_offsets_are_contiguous_across_publishes(spark, topic):
    raw_df = history(spark, "fetch_date", [(DAY,)] * 7 + [(DAY - timedelta(days=1),)])
    for _ in range(2):
        publish_day(raw_df.repartition(4), DAY, topic)
    assert collect_rows(topic.read(spark), *schemas.MESSAGE_OFFSET_KEY) == [
        (partition, offset)
        for partition, n in enumerate([6, 4, 4])
        for offset in range(n)
    ]


def test_restart_is_idempotent_and_each_publish_appends_rows(spark, warehouse, topic):
    raw_df = history(spark, "track_id", zip([*"abcdef", None]))
    assert consume(warehouse, topic).count() == 0
    publish_day(raw_df, DAY, topic)
    assert collect_rows(consume(warehouse, topic), *schemas.MESSAGE) == collect_rows(
        raw_df, *schemas.MESSAGE
    )
    assert consume(warehouse, topic).count() == 7
    publish_day(raw_df, DAY, topic)
    publish_day(raw_df, DAY, topic)
    feed_df = consume(warehouse, topic)
    assert len(set(collect_rows(feed_df, "id"))) == 21
    assert collect_rows(latest_feed(feed_df), "position", "n_messages") == [
        (n + 1, 15) for n in range(15)
    ]


def test_rejected_messages_retain_offset_payload_and_error(warehouse, topic):
    messages = [
        (0, 7, NOON, b"{"),
        (0, 8, NOON, make_message(track_name="Old")),
        (0, 9, NOON, make_message()),
    ]
    land(topic.path, create_arrow_table(schemas.FEED_MESSAGES, messages))
    newest_first = collect_rows(
        latest_feed(consume(warehouse, topic)), "position", "track_name"
    )
    assert newest_first == [(1, "Alpha"), (2, "Old")]
    rejected_df = warehouse.table(tables.REJECTED_MESSAGES).read()
    assert collect_rows(rejected_df, *schemas.FEED_MESSAGES, "error") == [
        (*messages[0], "malformed")
    ]


def test_running_consumer_processes_new_messages(spark, warehouse, topic):
    consumer = consume_feed(
        warehouse, topic.subscribe(spark), interval="100 milliseconds"
    )
    try:
        for publish_count in (1, 2):
            publish_day(history(spark, "track_id", ["a", "b"]).coalesce(1), DAY, topic)
            consumer.processAllAvailable()
            assert warehouse.table(tables.LIVE_FEED).read().count() == 2 * publish_count
    finally:
        consumer.stop()


def test_kafka_records_map_to_feed_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'00' AS key, X'7B' AS value, 2 AS partition, 9L AS offset, now() AS timestamp"
    )
    messages_df = from_kafka_records(kafka_df)
    assert dict(messages_df.dtypes) == schemas.FEED_MESSAGES
    assert collect_rows(messages_df.drop("sent_at")) == [(2, 9, b"{")]


def collect_ids(table):
    return [row_id for (row_id,) in collect_rows(table.read(), "id")]


def test_out_of_range_partition_or_offset_is_archived_with_null_id(
    spark, warehouse, topic
):
    messages = [
        (0, 5, NOON, make_message()),
        (2**14, 5, NOON, make_message()),
        (0, 2**48 + 5, NOON, make_message()),
    ]
    for message in messages:
        land(topic.path, create_arrow_table(schemas.FEED_MESSAGES, [message]))
        consume(warehouse, topic)
        archive_feed(warehouse, before=date.max)
    assert collect_ids(warehouse.table(tables.FEED_ARCHIVE))[1:] == [None, None]
    with pytest.raises(PySparkException, match="has no feed id"):
        to_feed_rows(topic.read(spark)).collect()
