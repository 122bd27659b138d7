"""Helpers for running NumPy code over texts in Spark tasks, in chunks of bounded size."""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.corpus import text_or_empty

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 64
# Spark defaults to 64 MB Arrow batches, and both the JVM and the Python worker hold copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, end)`` ranges that exceed ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of text. The text must be the last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy() + _ROW_BYTES
        for start, end in split_by_size(sizes, chunk_bytes):
            yield batch.slice(start, end - start)


def _release_freed_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = rows.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``columns`` that ``func`` computes from its text."""

    def process_chunks(batches: Batches) -> Iterator[list]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield [chunk["doc_id"], *func(chunk["text"])]

    texts = docs.select(docs["doc_id"].cast("bigint"), text_or_empty())
    return map_batches(texts, process_chunks, f"doc_id bigint, {columns}")


class _PickledWithClass:
    """Wrapper that pickles a value with its class, so executors do not need the package."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model once per Python worker; its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickledWithClass(model))
