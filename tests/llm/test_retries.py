"""Tests that results are unchanged when tasks fail after finishing their work and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chartloom.llm import (
    jaccard_join,
    kneser_ney,
    language_id,
    repeated_passages,
    tasks,
    toxicity,
)
from chartloom.llm.corpus import materialize_and_clean_shuffles
from chartloom.llm.queries import export_tokens
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def corpus(spark):
    rng, langs = random.Random(1), [*SYLLABLES] * 20
    rows = [(n, random_text(rng, 120, lang), lang) for n, lang in enumerate(langs)]
    # Add near-duplicates with an insult appended as synthetic toxic examples.
    rows += [
        (100 + n, f"{apply_random_edits(rng, text, 1)} idiot", lang)
        for n, text, lang in rows[:12]
    ]
    return materialize_and_clean_shuffles(
        create_documents_df(spark, [*rows, (200, *rows[0][1:]), (201, None, None)])
    )


def token_checksums(docs):
    return export_tokens(docs).drop("folder")


def ngram_scores(docs):
    return kneser_ney.score_texts(docs, kneser_ney.train_ngram_model(docs))


def languages(docs):
    return language_id.identify_languages(
        docs, language_id.train_language_model(docs, steps=20)
    )


def toxicity_scores(docs):
    labels = docs.select("doc_id", F.col("text").endswith("idiot").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))


@pytest.mark.parametrize(
    "job",
    [
        token_checksums,
        ngram_scores,
        languages,
        toxicity_scores,
        jaccard_join.jaccard_classes,
        repeated_passages.remove_repeated_passages,
    ],
)
def test_task_retry_produces_same_rows(corpus, tmp_path, monkeypatch, job):
    expected = collect_rows(job(corpus))
    failure_marker = tmp_path / "failed"

    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("This attempt is lost.")

    # Inject the failure in the task's last step, after it has emitted all rows and written its files.
    monkeypatch.setattr(tasks, "_release_freed_memory", fail_first_attempt)
    assert collect_rows(job(corpus)) == expected
    assert failure_marker.exists()
