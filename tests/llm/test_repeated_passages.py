"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest

from chartloom.llm import queries
from chartloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
    run_corpus_sql,
    words_of,
)
from tests.support import collect_rows


def brute_force_strip_passages(texts, width):
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append(
            (doc_id, len(words), len(removed), deduplicated_text, sorted(removed))
        )
    return results


def run_strip_passages(spark, texts, *args):
    rows = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), *args
    ).collect()
    return sorted(
        (*row[:4], [n for span in row.removed for n in range(*span)]) for row in rows
    )


@pytest.mark.parametrize("shard_bytes", [1, 10**6])
def test_matches_brute_force_on_near_duplicates_and_shared_passages(spark, shard_bytes):
    rng = random.Random(1)
    original = random_text(rng, 300)
    passage = random_text(rng, 60).split()
    texts = [apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(60)]
    for _ in range(150):
        start = rng.randrange(40)
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + rng.randint(18, 25)]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(30))} {excerpt} {random_text(rng, rng.randrange(9))}"
        )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 25, 'ял')} " * 3,
        *[random_text(rng, 30_000)] * 2,
    ]
    rng.shuffle(texts)
    assert run_strip_passages(
        spark, texts, 20, shard_bytes
    ) == brute_force_strip_passages(texts, 20)


@pytest.mark.parametrize("width", [1, 4, 11])
def test_matches_brute_force_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices(["a", "aa"], k=rng.randrange(40))) for _ in range(80)]
    assert run_strip_passages(spark, texts, width) == brute_force_strip_passages(
        texts, width
    )


def test_removes_repeats_within_a_document(spark):
    rng = random.Random(2)
    texts = [
        " ".join((random_text(rng, n).split() * 40)[: 20 + n]) for n in range(1, 25)
    ]
    assert run_strip_passages(spark, texts) == brute_force_strip_passages(texts, 20)


def test_handles_very_long_word_in_repeated_passage(spark):
    context = random_text(random.Random(3), 25)
    long_word = "é" * 600_000
    texts = [
        f"{context} {word} {context[::-1]}"
        for word in (long_word, long_word, f"{long_word}!")
    ]
    assert run_strip_passages(spark, texts) == brute_force_strip_passages(texts, 20)


def test_deduplicates_a_million_identical_words_to_one(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, [(1, "again " * 10**6)])
    )
    assert collect_rows(result_df, "n_removed", "text") == [(10**6 - 1, "again")]


def test_duplicate_rows_get_same_result_and_null_ids_are_dropped(spark):
    rows = [
        (None, "a b c"),
        (-1, "a b c"),
        (-1, "a b c"),
        (2**62, "a b c d"),
        (2**62, "x"),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    assert collect_rows(result_df, "doc_id", "text") == [
        *rows[1:3],
        (2**62, "d"),
        (2**62, "x"),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_removes_nothing_when_corpus_has_no_full_window(spark, texts):
    assert run_strip_passages(spark, texts) == brute_force_strip_passages(texts, 20)


def test_query_matches_reference_sql(spark, data_dirs):
    result_df = queries.words_left_after_repeats(spark, data_dirs["sf0.01"])
    expected = run_corpus_sql(data_dirs["sf0.01"], queries.WORDS_LEFT_AFTER_REPEATS_SQL)
    assert collect_rows(result_df) == sorted(expected)
