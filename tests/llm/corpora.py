"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb

from tests.support import create_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ku ta ti to na ni no mi mo ra ri".split(),
    "zü": "sch ü ber ung keit lich ß pf ge ver ach tz".split(),
    "ял": "да ли но ст ов пре ка ни то ра ш ь".split(),
}

# Edge cases for tokenization, hashing and batching.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\twords\n",
    "no\u00a0break\u2003space\x1cand\x85controls",
    "nul\x00byte nul\x00 nul",
    "e\u0301 é 😀 İ ΟΔΟΣ",
    "x" * 70_000,
    "again " * 3_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "count score size key tokens template start block digest topic words n_tokens row shard"


def random_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = words_of(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame with shuffled rows and conflicting extra columns.

    Each row supplies values for the leading columns of ``DOCUMENTS_SCHEMA``.
    """
    rows = [dict(zip(DOCUMENTS_SCHEMA, row, strict=False)) for row in rows]
    random.Random(0).shuffle(rows)
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS.split())
    return (
        create_df(spark, DOCUMENTS_SCHEMA, rows)
        .selectExpr("*", *extra_columns)
        .repartition(partitions)
    )


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(statement).fetchall()
