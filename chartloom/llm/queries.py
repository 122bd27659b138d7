"""Queries that run the corpus operators on a data directory with their production settings.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``NAME.parquet``.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm import (
    decontamination,
    jaccard_join,
    kneser_ney,
    language_id,
    mixing,
    repeated_passages,
    token_files,
    toxicity,
    url_filter,
)
from chartloom.llm.words import sizes_to_bounds
from chartloom.runtime import new_scratch_path

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

WORDS_LEFT_AFTER_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM words
), repeats AS (
    SELECT *, place + 19 <= n
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM phrases
), judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold, using a CRC32 of the id that other tools can reproduce."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by site rules, falling back to a tree model on lexical features."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.label_by_host_words(pages))
    return url_filter.classify_urls(pages, model, URL_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting small sources, languages and topics."""
    return mixing.sample_mixture(read_corpus_table(spark, data_dir))


def _id_checksums(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<u4")
    bounds = sizes_to_bounds(pc.list_value_length(lists).to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], pa.int64()
    )


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files and read back each document's offset, length and checksum.

    Files are written to ``path``, by default a new shared scratch directory, which is returned in
    the ``folder`` column. The tokenizer is read from ``tokenizer_dir``, by default
    ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "token-files")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    metadata_cols = [name for name in ("source", "lang") if name in docs.columns]
    token_files.write_token_files(docs, path, tokenizer_file, END_ID, metadata_cols)
    checksum = F.arrow_udf(_id_checksums, "bigint")("token_ids").alias("ids_crc32")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum, F.lit(path).alias("folder")
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every document as token ids and return its offset, token count and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir)).drop("folder")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out, "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(5, 0)
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.8 on five-word shingles, and count links."""
    return jaccard_join.jaccard_classes(read_corpus_table(spark, data_dir))


def words_left_after_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a hash of each remaining text."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(10, 0)
    model = kneser_ney.train_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_corpus_table(spark, data_dir), benchmark
    )
