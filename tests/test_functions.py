"""Tests for column expressions, checked against exact arithmetic in plain Python."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.functions import clock, numeric, text
from chartloom.functions.spelling import folded
from chartloom.operators.marts import stg_tracks
from tests.support import create_df, history, collect_rows

int32 = st.integers(-(2**31), 2**31 - 1)


def divide_half_up(dividend, divisor, precision):
    return float(
        (Decimal(dividend) / divisor).quantize(Decimal(precision), ROUND_HALF_UP)
    )


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, {"n": "int", "value": data_type}, list(enumerate(values)))
    return [result for _, result in collect_rows(df, "n", expression(F.col("value")))]


@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**6)), max_size=200
    )
)
@example([(1401, 20), (-1401, 20), (7_004_996, 100_000), (-1, 30)])
def test_rounded_ratio_rounds_once_half_away_from_zero(spark, ratios):
    df = create_df(spark, {"total": "bigint", "count": "bigint"}, ratios)
    mean = numeric.rounded_ratio("total", "count")
    for total, count, actual in collect_rows(df, "total", "count", mean):
        assert actual == divide_half_up(total, count, "0.1")


def test_mean_of_two_rounded_values_is_exact(spark):
    pairs_df = spark.range(201 * 201).selectExpr(
        "id DIV 201 - 100 AS a", "id % 201 - 100 AS b"
    )
    values_df = pairs_df.withColumn(
        "value", F.explode(F.array(F.col("a") / 10, F.col("b") / 10))
    )
    means_df = values_df.groupBy("a", "b").agg(numeric.mean_of_rounded("value"))
    assert all(
        actual == divide_half_up(a + b, 20, "0.1")
        for a, b, actual in collect_rows(means_df)
    )


@given(st.lists(int32, max_size=200))
@example([122_100, 300, 299, -300, 2**31 - 1, -(2**31)])
def test_duration_in_minutes_is_exact(spark, durations):
    minutes = collect_rows(
        stg_tracks(history(spark, "duration_ms", zip(durations))), "duration_min"
    )
    assert minutes == sorted(
        (divide_half_up(duration, 60_000, "0.01"),) for duration in durations
    )


@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), max_size=50))
@example([datetime(2024, 3, 31, 2, 30, 0, 1), datetime(2024, 10, 27, 2, 30)])
def test_timestamp_conversions_ignore_session_time_zone(spark, timestamps):
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, clock.epoch_micros) == micros
    assert timestamps == evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda value: clock.timestamp_to_ntz(clock.ntz_to_timestamp(value)),
    )


def test_heatmap_cells_round_half_to_even(spark):
    tenths = [725, 735, 726, None]
    labels = evaluate(
        spark, "int", tenths, lambda value: text.format_heatmap_cell(value / 10)
    )
    assert labels == ["72", "74", "73", ""]


def test_rank_label_truncates_by_code_point_and_propagates_null(spark):
    df = create_df(
        spark,
        {"rank": "bigint", "title": "string", "artist": "string"},
        [(1, "🎵🎶🎵🎶", "Ann"), (2, "Beta", None)],
    )
    label = text.rank_label({"title": 3, "artist": 2})
    assert collect_rows(df, label) == [("1. 🎵🎶🎵 · An",), (None,)]


def test_folded_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    raw_name = "\tZOE\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}Ray\r\n"
    names = [raw_name, "Zoe Ray", "ΟΔΟΣ", "\N{NO-BREAK SPACE}", None]
    assert evaluate(spark, "string", names, folded) == [
        "zoé ray",
        "zoe ray",
        "οδος",
        "",
        None,
    ]
