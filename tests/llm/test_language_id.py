"""Tests for the GRU's gradients and for language identification on unseen texts."""

import random

import numpy as np
import pytest

from chartloom.llm import language_id
from chartloom.llm.byte_gru import PADDING, ByteGru
from chartloom.llm.queries import language_predictions, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    random_text,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["ka"] * 300 + ["zü"] * 30 + ["ял"] * 5
    rows = [(n, random_text(rng, 60, lang), lang) for n, lang in enumerate(langs)]
    rows += [
        (None, random_text(rng, 9), "ka"),
        (0, "kato", None),
        (1, None, "xx"),
        (2, "12", "yy"),
    ]
    return language_id.train_language_model(
        create_documents_df(spark, rows), max_examples=60, steps=150
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(p.astype(float) for p in ByteGru.untrained(4, 3, rng).parameters)
    )
    sequences = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    sequences[4:, 0] = PADDING

    def compute_loss():
        true_class_probs = network.probabilities(sequences)[labels, :, np.arange(5)].T
        return -np.log(true_class_probs[sequences != PADDING]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(sequences, labels), strict=True
    ):
        nonzero_indices = np.flatnonzero(gradient)
        assert len(nonzero_indices) >= min(weights.size, 72)
        for index in nonzero_indices:
            base_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            )
            weights.flat[index] -= 1e-7


def test_padding_does_not_affect_predictions():
    network = ByteGru.untrained(4, 3, np.random.default_rng(0))
    padded = np.array([[5], [6], [7], [PADDING], [PADDING]])
    assert network.probabilities(padded)[:, :3] == pytest.approx(
        network.probabilities(padded[:3])
    )


def test_identifies_underrepresented_languages(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rng, langs = random.Random(2), [*SYLLABLES] * 20
    docs = create_documents_df(
        spark,
        [(n, random_text(rng, 3 + n, lang), "xx") for n, lang in enumerate(langs)],
    )
    predictions = collect_rows(language_id.identify_languages(docs, model))
    assert [lang for _, lang, _ in predictions] == langs
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_excerpt_length_limits_training_text(spark):
    docs = create_documents_df(spark, [(1, "0" * 5_000 + "k", "ka")])
    assert language_id.train_language_model(docs, steps=1).languages == ("und",)
    full_text_model = language_id.train_language_model(
        docs, steps=1, excerpt_characters=5_001
    )
    assert full_text_model.languages == ("ka",)
    with pytest.raises(ValueError, match="excerpt"):
        language_id.train_language_model(docs, excerpt_characters=0)


def test_predictions_are_case_insensitive(spark, model):
    text = random_text(random.Random(5), 30)
    docs = create_documents_df(spark, [(1, text), (1, text.upper())])
    lowercase_result, uppercase_result = collect_rows(
        language_id.identify_languages(docs, model)
    )
    assert uppercase_result == lowercase_result


def test_score_and_spans_cover_full_text(spark, model):
    rng = random.Random(3)
    prefix = random_text(rng, 8_000, "ka") + " "
    suffix = random_text(rng, 16_000, "zü")
    docs = create_documents_df(spark, [(1, prefix + suffix), (2, None)])
    n_bytes = len((prefix + suffix).encode())
    _, lang, score = collect_rows(language_id.identify_languages(docs, model))[0]
    assert (lang, score) == ("zü", pytest.approx(1 - len(prefix) / n_bytes, abs=0.03))
    spans = dict(language_id.language_spans(docs, model).collect())
    correct_spans = [
        s for s in spans[1] if (s.lang == "ka") == (s.start + s.end < 2 * len(prefix))
    ]
    assert sum(span.end - span.start for span in correct_spans) > 0.98 * n_bytes
    assert spans[1][-1].end == n_bytes and spans[2] == []


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "12 + 3 😀"]), (3, "one"), (None, "one")]
    predictions = collect_rows(
        language_id.identify_languages(create_documents_df(spark, rows), model)
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0) for n in (0, 1, 2, 10)
    ]
    assert len({row[1:] for row in predictions if row[0] in (3, None)}) == 1


def test_filter_drops_mixed_language_and_letterless_texts(spark, model):
    rng = random.Random(4)
    segments = (random_text(rng, 500, lang).encode()[:900] for lang in SYLLABLES)
    mixed_text = b" ".join(segments).decode(errors="ignore")
    docs = create_documents_df(
        spark, enumerate([random_text(rng, 9), mixed_text, None, "42"])
    )
    filtered_df = language_id.filter_by_language_score(docs, model)
    assert collect_rows(filtered_df) == collect_rows(docs.filter("doc_id = 0"))


def test_filter_preserves_columns_of_any_type(spark, model):
    extra_columns = [
        "timestamp'2024-01-30' AS t",
        "map('a', array(1.5BD)) AS m",
        "struct(1) AS `a.b`",
    ]
    docs = create_documents_df(
        spark, [(1, random_text(random.Random(6), 30))]
    ).selectExpr("*", *extra_columns)
    assert language_id.filter_by_language_score(docs, model).collect() == docs.collect()


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language_id.train_language_model(create_documents_df(spark, []))
    assert language_id.identify_languages(
        create_documents_df(spark, []), model
    ).isEmpty()
    predictions_df = language_id.identify_languages(
        create_documents_df(spark, [(1, "kato")]), model
    )
    assert collect_rows(predictions_df) == [(1, "und", 0)]


def test_accuracy_on_held_out_documents(spark, data_dirs):
    docs = read_corpus_table(spark, data_dirs["sf0.1"])
    held_out_df = (
        language_predictions(spark, data_dirs["sf0.1"])
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
