"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.runtime import materialize_as_table

# Row limit for broadcasting a table of ids, about 30 MB.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast ``col_name`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.filter(F.col("doc_id").isNotNull())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row so that only empty input gives 0."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes from a materialized table.

    ``keys`` must uniquely identify a row. Rows are pre-filtered by hash, so the final single-task
    step receives roughly the sample size.
    """
    threshold = (1.1 * max_rows + 1_000) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(*keys) < threshold)
        .orderBy(deterministic_uniform(*keys), *keys)
        .limit(max_rows)
    )


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its upstream shuffle files.

    Otherwise those files remain until the next garbage collection, and a job that shuffles the
    texts several times would keep every copy on disk at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if a materialized, fixed-width table has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def keep_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``ids``."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(
        materialize_and_clean_shuffles(ids.select("doc_id"))
    )
    return docs.join(lookup_ids, docs["doc_id"] == lookup_ids["doc_id"], how)
