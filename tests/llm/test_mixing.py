"""Tests for raking (iterative proportional fitting) of token weights and for mixture sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartloom.llm import mixing
from chartloom.llm.mixing import DIMENSIONS, MixtureConfig
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, words_of
from tests.support import collect_rows

WEIGHTS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"general": 0.5, "legal": 0.3, "music": 0.2},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(6_000):
        (source,) = rng.choices(["web", "books", "news"], [6, 2, 2])
        (lang,) = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])
        (word,) = rng.choices(
            ["plain", "License", "song"], [3, 3 if lang == "fr" else 1, 1]
        )
        rows.append((doc_id, word + " x" * rng.randrange(20), lang, source))
    return create_documents_df(spark, rows)


def compute_token_shares(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_column]
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_all_three_marginals_meet_their_targets(corpus):
    rows = mixing.sample_mixture(
        corpus, MixtureConfig(WEIGHTS, keep_share=0.4)
    ).collect()
    for dimension, weights in WEIGHTS.items():
        targets = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            targets, abs=1e-3
        )
        assert compute_token_shares(rows, dimension, "selected") == pytest.approx(
            targets, abs=0.03
        )
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row.n_tokens for row in rows), rel=1e-3
    )


@pytest.mark.parametrize("task_cells", [0, mixing.MAX_CELLS_PER_TASK])
def test_raking_matches_reference_regardless_of_task_cell_limit(corpus, task_cells):
    config = MixtureConfig(keep_share=0.3, smoothing=0.5)
    cells = mixing.rake(mixing.profile_documents(corpus), config, task_cells).collect()
    target_tokens = {cell: 0.3 * cell.tokens for cell in cells}
    budget = sum(target_tokens.values())
    for dimension in DIMENSIONS * 50:
        available, sampled = Counter(), Counter()
        for cell in cells:
            available[cell[dimension]] += cell.tokens
            sampled[cell[dimension]] += target_tokens[cell]
        tokens_per_weight = budget / sum(tokens**0.5 for tokens in available.values())
        for cell in cells:
            value = cell[dimension]
            target_tokens[cell] *= (
                tokens_per_weight * available[value] ** 0.5 / sampled[value]
            )
    for cell in cells:
        assert cell.probability == pytest.approx(
            target_tokens[cell] / cell.tokens, abs=1e-4
        )


def test_keeps_all_of_undersized_source_and_drops_unlisted_source(corpus):
    sampled_df = mixing.mix_to_targets(
        corpus, MixtureConfig({"source": {"web": 1, "books": 1}}, 0.6)
    )
    assert sampled_df.columns == corpus.columns
    counts_before, counts_after = (
        dict(df.groupBy("source").count().collect()) for df in (corpus, sampled_df)
    )
    assert counts_after["books"] == counts_before["books"]
    assert "news" not in counts_after


def test_redistributes_shortfall_to_other_sources(corpus):
    config = MixtureConfig({"source": {"web": 2, "books": 9, "news": 1}}, 0.5)
    cells = mixing.rake(mixing.profile_documents(corpus), config).collect()
    available, sampled = Counter(), Counter()
    for cell in cells:
        available[cell.source] += cell.tokens
        sampled[cell.source] += cell.tokens * cell.probability
    assert sampled["books"] == pytest.approx(available["books"], rel=1e-2)
    assert sampled["web"] == pytest.approx(2 * sampled["news"], rel=1e-2)
    assert sampled.total() == pytest.approx(0.5 * available.total(), rel=1e-2)


def test_keeps_all_of_listed_sources_when_budget_exceeds_their_size(corpus):
    config = MixtureConfig({"source": {"books": 9, "news": 1}}, 0.9)
    cells = mixing.rake(mixing.profile_documents(corpus), config)
    assert set(collect_rows(cells, "source", "probability")) == {
        ("books", 1),
        ("news", 1),
        ("web", 0),
    }


def test_warns_when_raking_does_not_converge(corpus):
    with pytest.warns(UserWarning, match="not settled"):
        mixing.rake(
            mixing.profile_documents(corpus),
            MixtureConfig(WEIGHTS, tolerance=0, max_sweeps=1),
        )


def test_profiles_and_samples_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "song court"),
        (20, "song court"),
        (None, "no id"),
    ]
    actual = collect_rows(
        mixing.sample_mixture(
            create_documents_df(spark, rows), MixtureConfig(keep_share=1, smoothing=1)
        )
    )
    token_counts = [len(words_of(text)) for text in EDGE_CASE_TEXTS]
    unknown_labels = ("unknown", "unknown")
    assert actual == [
        *(
            (n, *unknown_labels, "general", count, count > 0, count > 0)
            for n, count in enumerate(token_counts)
        ),
        *[(20, *unknown_labels, "legal", 2, 1, True)] * 2,
    ]


def test_topic_column_overrides_keyword_classification(corpus):
    profiles = mixing.profile_documents(corpus, F.col("topic"))
    assert collect_rows(profiles.select("topic").distinct()) == [("extra",)]


def test_empty_input_returns_empty_sample(spark):
    assert mixing.mix_to_targets(create_documents_df(spark, [])).isEmpty()
