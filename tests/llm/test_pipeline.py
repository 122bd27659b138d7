"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import random

import pytest

import corpus_pipeline
from chartloom.llm import queries
from chartloom.llm.corpus import materialize_and_clean_shuffles
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.support import create_df, collect_rows


def write_corpus(spark, data_dir, rows, benchmark_items):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_df(
        spark, {"item_id": "bigint", "text": "string"}, enumerate(benchmark_items)
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng, langs = random.Random(1), [*SYLLABLES] * 40
    rows = [
        (n, random_text(rng, 100, lang), lang, f"site{n % 4}")
        for n, lang in enumerate(langs)
    ]
    benchmark_item = random_text(rng, 20)
    rows += [
        (200, None, "ka", "site0"),
        (201, "12 34", None, None),
        (202, *rows[0][1:]),
        (203, apply_random_edits(rng, rows[3][1], 1), "ka", "site1"),
        (204, f"{random_text(rng, 50)} {benchmark_item}", "ka", "site2"),
        (205, random_text(rng, 90), None, None),
        (None, random_text(rng, 90), "ka", "site0"),
        rows[7],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [benchmark_item])
    docs, ids_by_stage = queries.read_corpus_table(spark, data_dir), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_and_clean_shuffles(stage(spark, docs, data_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]
    assert set(ids_by_stage["language_id"]) == {*range(120), 202, 203, 204, 205, None}
    assert ids_by_stage["near_duplicates"] == [*range(120), 204, 205]
    assert ids_by_stage["decontamination"] == [*range(120), 205]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and 40 < len(ids_by_stage["mixing"]) < 80
    )
    assert ids_by_stage["token_ids"] == ids_by_stage["mixing"]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.source_mixture, queries.benchmark_contamination],
)
def test_sql_operator_plans_have_no_python_udfs_or_cartesian_joins(
    spark, data_dirs, capsys, query
):
    query(spark, data_dirs["sf0.001"]).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "UDF", "Cartesian")
    )
