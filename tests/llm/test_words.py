"""Tests for word splitting, hashing and packed shuffles against pure-Python references."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.llm import parcels, words
from chartloom.llm.tasks import BATCH_BYTES, map_batches, split_by_size
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of
from tests.support import collect_rows

TEXTS = st.lists(st.text("ab \t\n\x0b\x0c\r\x00\x1c\u00a0é😀", max_size=40), min_size=1)


def split_by_text(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


@settings(max_examples=200)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts += EDGE_CASE_TEXTS[1:8]
    hashes, offsets = words.word_hashes(pa.array(["cut off", *texts])[1:])
    assert list(np.diff(offsets)) == [len(words_of(text)) for text in texts]
    all_words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


@settings(max_examples=200)
@given(TEXTS)
def test_distinct_words_dictionary_encoding_round_trips(texts):
    vocabulary, (indices, offsets) = words.distinct_words(pa.array(texts))
    assert split_by_text(vocabulary.take(indices).to_pylist(), offsets) == list(
        map(words_of, texts)
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = (letter * 8 for letter in "abc")
    hashes, _ = words.word_hashes(pa.array([a + b + c, a + c + b]))
    assert hashes[0] != hashes[1]


@settings(max_examples=200)
@given(st.lists(st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_hashes_is_stable(values):
    hashes = np.array(values, np.int64).view(np.uint64)
    assert list(words.argsort_hashes(hashes)) == list(np.argsort(hashes, kind="stable"))


def test_split_by_size_covers_all_items_and_splits_after_oversized_item():
    assert list(split_by_size(np.array([4, 4, 50, 1, 1]), 10)) == [(0, 3), (3, 5)]
    assert list(split_by_size(np.array([], int), 10)) == []


def test_map_batches_limits_batch_bytes(spark):
    def get_batch_sizes(batches):
        return ([[batch.nbytes]] for batch in batches)

    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000)"
    )
    assert max(collect_rows(map_batches(texts_df, get_batch_sizes, "size long"))) < (
        1.1 * BATCH_BYTES,
    )


@pytest.mark.parametrize("n_buckets, fan_out_bits", [(1, 9), (7, 9), (11, 1)])
def test_single_and_multi_stage_shuffles_route_records_to_correct_bucket(
    spark, n_buckets, fan_out_bits
):
    def emit_records(batches):
        for batch in batches:
            yield [batch["id"].to_numpy(), batch["id"].to_numpy() ** 5]

    def get_partition_keys(records):
        return words.mix64(records[0].view(np.uint64))

    input_df = spark.range(-500, 500)
    shuffled_df = parcels.shuffle_records(
        input_df, emit_records, get_partition_keys, n_buckets, fan_out_bits=fan_out_bits
    )
    unpacked_df = map_batches(shuffled_df, parcels.received, "id long, power long")
    keys = get_partition_keys([np.arange(-500, 500)]).tolist()
    assert collect_rows(unpacked_df.withColumn("bucket", F.spark_partition_id())) == [
        (n, n**5, (key >> 32) * n_buckets >> 32)
        for n, key in enumerate(keys, start=-500)
    ]
