"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from chartloom.llm import jaccard_join
from chartloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    shingles_of,
)
from tests.support import collect_rows


def brute_force_jaccard_join(texts, threshold=0.8):
    def is_similar(a, b):
        return a == b or len(a & b) / len(a | b) >= threshold

    shingle_sets = list(enumerate(map(shingles_of, texts)))
    neighbors = [
        [m for m, b in shingle_sets if m != n and is_similar(a, b)]
        for n, a in shingle_sets
    ]
    classes = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (n := stack.pop()) not in classes:
                classes[n] = root
                stack += neighbors[n]
    return [(n, classes[n], len(neighbors[n])) for n in range(len(shingle_sets))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    original = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(120)
    ]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    shared_prefix = random_text(rng, 60)
    partial_matches = [
        f"{shared_prefix} {random_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    long_text = random_text(rng, 20_000)
    threshold_pair = ["a b c d e f g h", "a b c d e f g h i"]
    all_texts = [
        *near_duplicates,
        *chain,
        *partial_matches,
        long_text,
        apply_random_edits(rng, long_text, 300),
        *threshold_pair,
    ]
    all_texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize("block_shingles", [12_000, jaccard_join.BLOCK_SHINGLES])
def test_finds_all_similar_pairs_regardless_of_block_size(spark, texts, block_shingles):
    classes_df = jaccard_classes(
        create_documents_df(spark, enumerate(texts)), block_shingles=block_shingles
    )
    assert collect_rows(classes_df) == brute_force_jaccard_join(texts)


@pytest.mark.parametrize("block_shingles", [4_000, 12_000])
def test_duplicate_classes_match_brute_force_without_edge_counts(
    spark, texts, block_shingles
):
    docs = create_documents_df(spark, enumerate(texts))
    classes_df = jaccard_join.duplicate_classes(docs, block_shingles=block_shingles)
    assert collect_rows(classes_df) == [
        row[:2] for row in brute_force_jaccard_join(texts)
    ]


def test_large_near_duplicate_group_shuffles_at_most_two_rows_per_text(
    spark, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    find_links = jaccard_join._links
    original = random_text(rng, 200)
    texts = [f"{original} {n}" for n in range(600)]

    def find_links_spy(texts, candidates, similarity):
        row_counts.append(candidates.count())
        return find_links(texts, candidates, similarity)

    monkeypatch.setattr(jaccard_join, "_links", find_links_spy)
    classes_df = jaccard_join.duplicate_classes(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(), 16_000
    )
    assert collect_rows(classes_df) == [(n, 0) for n in range(600)]
    assert sum(row_counts) <= 2 * len(texts)


def test_custom_threshold_matches_brute_force(spark, texts):
    classes_df = jaccard_classes(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(0.5, 5, 64, 2)
    )
    assert collect_rows(classes_df) == brute_force_jaccard_join(texts, 0.5)


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    likelihood = grid**20 * (1 - grid) ** 12
    expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert SimilarityConfig().posterior(20, 32) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("similarity, least, most", [(0.8, 5_000, 5_000), (0.4, 0, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    mismatches = np.random.default_rng(0).random((5_000, 160)) >= similarity
    min_hashes = np.vstack([np.zeros((1, 160)), mismatches])
    remaining_candidates, _ = jaccard_join.prune_candidate_pairs(
        min_hashes,
        np.arange(1, 5_001),
        np.zeros(5_000, int),
        SimilarityConfig().looks(),
    )
    assert least <= len(remaining_candidates) <= most


def test_keeps_one_row_per_class_with_edge_case_ids(spark):
    text = random_text(random.Random(2), 100)
    rows = [
        (-5, text),
        (-5, text),
        (2**62, text + " more"),
        (3, "x"),
        (3, "y"),
        (None, "z"),
    ]
    docs = create_documents_df(spark, rows)
    assert collect_rows(jaccard_classes(docs)) == [
        (-5, -5, 1),
        (3, 3, 0),
        (2**62, -5, 1),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(-5,), (3,)]


def test_empty_input_returns_no_classes(spark):
    assert jaccard_classes(create_documents_df(spark, [])).isEmpty()
