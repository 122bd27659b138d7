"""Tests comparing bottom-k fingerprint estimates with exact shingle set metrics."""

import random

import pytest
from pyspark.sql import functions as F

from chartloom.llm import fingerprints as fp
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    shingles_of,
)
from tests.support import create_df, collect_rows


def estimate_set_metrics(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_df(
        spark, {"n": "int", "a": "string", "b": "string"}, indexed_pairs
    )
    fingerprints_df = pairs_df.withColumns(
        {name: fp.fingerprint(name) for name in "ab"}
    )
    metrics = (
        fp.estimate_jaccard("a", "b"),
        fp.estimate_containment("a", "b"),
        fp.estimate_distinct_shingles("a"),
    )
    return [row[1:] for row in collect_rows(fingerprints_df.select("n", *metrics))]


def compute_exact_set_metrics(a, b):
    a, b = shingles_of(a), shingles_of(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    rng = random.Random(1)
    text = random_text(rng, 50)
    texts = [*EDGE_CASE_TEXTS, text, apply_random_edits(rng, text, 2), text[:150]]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_set_metrics(spark, pairs) == [
        pytest.approx(compute_exact_set_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_unbiased_for_long_texts(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 3_000) for _ in range(60)]
    pairs = [
        (text[: len(text) // 2], apply_random_edits(rng, text, 5 * n))
        for n, text in enumerate(texts)
    ]
    errors = [
        (estimated[0] - exact[0], estimated[1] - exact[1], estimated[2] / exact[2] - 1)
        for estimated, exact in zip(
            estimate_set_metrics(spark, pairs),
            (compute_exact_set_metrics(*p) for p in pairs),
            strict=True,
        )
    ]
    for metric_errors, tolerance in zip(
        zip(*errors, strict=True), (0.15, 0.2, 0.3), strict=True
    ):
        assert max(map(abs, metric_errors)) < tolerance
        assert abs(sum(metric_errors) / len(metric_errors)) < 0.03


def test_containment_is_null_for_tiny_excerpt_of_long_text(spark):
    full_text = random_text(random.Random(3), 100_000)
    assert (
        estimate_set_metrics(spark, [(" ".join(full_text.split()[:5]), full_text)])[0][
            1
        ]
        is None
    )


def test_merged_overlapping_chunks_match_full_text_fingerprint(spark):
    words = random_text(random.Random(4), 2_000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2_000, 100)
    ]
    edge_case_rows = [(2, None), (None, "a b c d e f")]

    def create_fingerprints_df(rows):
        return create_documents_df(spark, rows).withColumn(
            "fingerprint", fp.fingerprint("text")
        )

    expected_df = create_fingerprints_df([(1, " ".join(words)), *edge_case_rows])
    merged_df = fp.merge_fingerprints(
        create_fingerprints_df(2 * (chunks + edge_case_rows)), ["doc_id"]
    )
    assert collect_rows(merged_df) == collect_rows(expected_df, "doc_id", "fingerprint")


def test_hex_encoding_includes_every_hash(spark):
    fingerprint = F.array(F.lit(10).cast("long"), F.lit(2**63 - 1))
    assert (
        spark.range(1).select(fp.fingerprint_to_hex(fingerprint)).first()[0]
        == "0" * 15 + "A7" + "F" * 15
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert create_documents_df(spark, []).select(fp.fingerprint("text")).isEmpty()
