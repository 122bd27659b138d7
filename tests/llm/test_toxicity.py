"""Tests for deobfuscation and toxicity scoring. Toxic texts and obfuscations are synthetic."""

import random

import pytest

from chartloom.llm import deobfuscation, toxicity
from chartloom.llm.queries import read_corpus_table, toxicity_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import create_df, collect_rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
OBFUSCATIONS = {
    "idiot": ["1d10t", "i d i o t", "iiidiooot", "!D!OT", "i.d.i.o.t", "1 d 1 0 t"],
    "stupid": [
        "$tup1d",
        "s t u p i d",
        "stuuuuupid",
        "5-7-u-p-i-d",
        "st*pid",
        "stupidd",
    ],
    "loser": [
        "l0s3r",
        "l o s e r",
        "loooosseerrr",
        "1053r",
        "l_o_$_e_r",
        "l 0 0 0 s e r",
    ],
    "worthless": ["w0r7hl3ss", "w o r t h l e s s", "worthlessssss", "worthle$$"],
}


def random_text_with_words(rng, words):
    return " ".join(f"{random_text(rng, 15)} {word}," for word in words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [
        random_text_with_words(rng, rng.choices([*OBFUSCATIONS], k=3))
        for _ in range(40)
    ]
    clean = [random_text_with_words(rng, ["good", "book", "a"]) for _ in range(360)]
    labels = [(n, int(n < 40)) for n in range(400)] + [
        (0, 0),
        (50, None),
        (999, 1),
        (None, 1),
    ]
    docs = create_documents_df(
        spark, [*enumerate(toxic + clean + EDGE_CASE_TEXTS), (0, toxic[0]), (None, "x")]
    )
    return toxicity.train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize("word", OBFUSCATIONS)
def test_decodes_obfuscated_words(model, word):
    assert {
        model.spelling.decode(variant.lower()) for variant in OBFUSCATIONS[word]
    } == {word}


def test_deobfuscation_preserves_plain_words_and_numbers(spark, model):
    cases = {
        "A good book, 2024!": "a good book 2024",
        "a s t u p i d b00k": "a stupid book",
    }
    docs = create_documents_df(spark, enumerate([*cases, None]))
    deobfuscated_df = deobfuscation.deobfuscate_texts(docs, model.spelling)
    assert collect_rows(deobfuscated_df) == list(enumerate([*cases.values(), ""]))


def test_detects_obfuscated_insults_not_seen_in_training(spark, model):
    rng = random.Random(2)
    obfuscated_words = [
        variant for variants in OBFUSCATIONS.values() for variant in variants
    ]
    toxic = [
        random_text_with_words(rng, rng.sample(obfuscated_words, 3)) for _ in range(50)
    ]
    clean = [
        random_text_with_words(rng, ["g00d", "b o o k", "4711"]) for _ in range(50)
    ]
    scored_df = toxicity.score_toxicity(
        create_documents_df(spark, enumerate(toxic + clean)), model
    )
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (n, n < 50) for n in range(100)
    ]


def test_detects_unseen_insult_forms_by_stem(spark, model):
    text = random_text_with_words(
        random.Random(3), ["stupidest", "worthlessness", "stupidity"]
    )
    assert (
        toxicity.score_toxicity(create_documents_df(spark, [(1, text)]), model)
        .first()
        .predicted
        == 1
    )


def test_edge_case_rows_score_as_non_toxic_regardless_of_id(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 20_000, "***", "1" * 9_000]),
        (0, None),
        (None, "kato"),
    ]
    scored_rows = collect_rows(
        toxicity.score_toxicity(create_documents_df(spark, rows), model)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 < score < 0.1 and not predicted for _, score, predicted in scored_rows)


@pytest.mark.parametrize("texts", [[], [None, ""], ["idiot"]])
def test_model_trained_without_labels_predicts_non_toxic(spark, texts):
    docs = create_documents_df(spark, enumerate(texts))
    model = toxicity.train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert collect_rows(toxicity.score_toxicity(docs, model), "predicted") == [
        (0,)
    ] * len(texts)


def test_predicts_held_out_labels(spark, data_dirs):
    labels = read_corpus_table(spark, data_dirs["sf0.1"], "labels")
    held_out_df = (
        toxicity_scores(spark, data_dirs["sf0.1"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    # The labels are noisy: about 5% of the texts labelled toxic contain no insult.
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01
