"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Every stage except the last returns a subset of ``docs`` with its columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm import decontamination, jaccard_join, language_id, mixing
from chartloom.llm.corpus import materialize_and_clean_shuffles
from chartloom.llm.queries import export_tokens, read_corpus_table
from chartloom.runtime import delete_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages labelled in ``docs``.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not
    exclude a document, but if no document is labelled, no language is known and the result is empty.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, and drop null IDs."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; a no-op if it is empty."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to smoothed weights by source, language and topic; null is its own category."""
    return mixing.mix_to_targets(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage and return each document's location and checksum."""
    return export_tokens(docs).drop("folder")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Each intermediate result is deleted as soon as the next stage's output is materialized.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
