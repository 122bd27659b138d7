"""Tests comparing the distributed n-gram model with a recursive, in-memory Kneser-Ney reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from chartloom.llm import hash_arrays
from chartloom.llm.hash_arrays import HashArrays
from chartloom.llm.kneser_ney import NgramModel, score_texts, train_ngram_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    words_of,
)
from tests.support import collect_rows

START, END = "start of text", "end of text"


def reference_tokenize(text):
    return [*(word.encode().lower().decode() for word in words_of(text)), END]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(t for text in texts for t in reference_tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.after, self.discounts = defaultdict(dict), {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            count_of_counts, estimates = Counter(counts.values()), [0]
            if count_of_counts[1] and count_of_counts[2] and count_of_counts[3]:
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.after.items()
        }

    def grams(self, text):
        padded = [START] * (self.order - 1) + reference_tokenize(text)
        return [
            tuple(padded[n : n + self.order])
            for n in range(len(padded) - self.order + 1)
        ]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[context], self.after[context].get(
            word, 0
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def row(self, doc_id, text):
        counts = [self.words[token] for token in reference_tokenize(text)]
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.grams(text)
        )
        perplexity = 10 ** (-score / len(counts))
        return (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            perplexity,
        )


def generate_phrase_texts(rng, n_texts):
    phrases = [random_text(random.Random(n), 4) for n in range(60)]
    return [
        " ".join([*rng.choices(phrases, k=8), random_text(rng, 5).upper()])
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_implementation(spark, order):
    rng = random.Random(order)
    training = [
        *generate_phrase_texts(rng, 150),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
    ]
    texts = [*training[100:], *generate_phrase_texts(rng, 30), "never seen É"]
    model = train_ngram_model(
        create_documents_df(spark, enumerate(training)), order=order
    )
    reference = ReferenceKneserNey(training, order)
    assert (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    actual = collect_rows(
        score_texts(create_documents_df(spark, enumerate(texts)), model)
    )
    assert actual == [
        pytest.approx(reference.row(*row), rel=1e-9) for row in enumerate(texts)
    ]
    context = reference.grams(training[0])[3][:-1]
    vocabulary = [*reference.words, "any unknown word"]
    assert sum(
        reference.probability(context, word) for word in vocabulary
    ) == pytest.approx(1)


def test_saved_model_scores_unseen_text_higher_than_shuffled_text(spark, tmp_path):
    rng = random.Random(0)
    model = train_ngram_model(
        create_documents_df(spark, enumerate(generate_phrase_texts(rng, 200))),
        str(tmp_path),
    )
    assert NgramModel.load(str(tmp_path)) == model
    words = generate_phrase_texts(rng, 1)[0].split()
    rows = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (None, " ".join(rng.sample(words, 37))),
    ]
    scored_df = score_texts(
        create_documents_df(spark, rows), NgramModel.load(f"file://{tmp_path}")
    )
    original, duplicate, shuffled = collect_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    assert original == duplicate
    assert shuffled[1] == pytest.approx(original[1])
    assert shuffled[2] < original[1] < original[2]


def test_scores_remote_model_from_executor_local_copies(spark, monkeypatch):
    texts = generate_phrase_texts(random.Random(0), 50)
    docs = create_documents_df(spark, enumerate(texts))

    # Simulate a remote store: these paths resolve only through their file system object.
    def open_store(folder):
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), folder.lstrip("/")

    monkeypatch.setattr(hash_arrays, "open_folder", open_store)
    actual = collect_rows(score_texts(docs, train_ngram_model(docs)))
    reference = ReferenceKneserNey(texts, 3)
    assert actual == [
        pytest.approx(reference.row(*row), rel=1e-9) for row in enumerate(texts)
    ]


@pytest.mark.parametrize("training", [[], [None]])
def test_model_trained_on_empty_corpus_can_score(spark, training):
    model = train_ngram_model(create_documents_df(spark, enumerate(training)))
    actual = collect_rows(score_texts(create_documents_df(spark, [(1, "a b")]), model))
    assert actual == [pytest.approx(ReferenceKneserNey(training, 3).row(1, "a b"))]
    assert score_texts(create_documents_df(spark, []), model).isEmpty()


def test_lookup_supports_more_shards_than_mmap_cache_holds(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "KEPT_MAPPINGS", 1)
    table = HashArrays(str(tmp_path), 2, 1)
    hashes = np.array([1, 3], np.uint64) << 62
    for shard in range(2):
        table.write_shard(shard, hashes[[shard]], [np.array([shard + 7])])
    rows, row_indices = table.look_up(hashes)
    assert rows[row_indices, 0].tolist() == [7, 8]
    assert table.shard(0) is table.shard(0) and table.shard(1) is not table.shard(1)


def test_shards_are_memory_mapped_and_missing_shard_raises(tmp_path):
    table = HashArrays(str(tmp_path), n_shards=2, n_columns=1)
    table.write_shard(0, np.array([3, 8], np.uint64) << 8, [np.array([30, 2**40])])
    rows, row_indices = table.look_up(np.array([8, 9, 3, 8], np.uint64) << 8)
    assert rows[row_indices, 0].tolist() == [2**40, 0, 30, 2**40]
    assert not table.shard(0).entries.flags.owndata
    with pytest.raises(FileNotFoundError):
        table.look_up(np.array([2**63], np.uint64))
