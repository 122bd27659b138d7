"""Storage of token ids as Parquet list columns, optimized for selective reads during training.

A dataset is a directory with two tables. ``tokens`` has one file per shard and one row per
document, sorted by ``doc_id`` across files. ``shards`` records each shard's start offset in the
global token stream. Row groups and pages are small and indexed, so lookups by id or stream position
and metadata-only reads skip unrelated data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.llm.corpus import broadcast_if_small, text_or_empty
from chartloom.llm.tasks import Batches, map_batches, share, text_chunks
from chartloom.llm.token_encoder import TokenEncoder
from chartloom.llm.words import sizes_to_bounds

_TOKEN_COLUMNS = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARD_COLUMNS = (
    "shard int, shard_start bigint, shard_tokens bigint, shard_documents bigint"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding (``dictionary`` or ``delta``), row group and page sizes, and compression."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout. Page indexes are always written."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("The encoding must be 'dictionary' or 'delta'.")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Row sizes vary widely, so check the size limits often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _encode_shard(encoder: Broadcast, end_id: int, batches: Batches) -> Iterator[list]:
    shard_id = TaskContext.get().partitionId()
    offset = 0
    for chunk in text_chunks(batches):
        doc_ids, *metadata, texts = chunk.columns
        ids, bounds = encoder.value.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        token_ids = pa.ListArray.from_arrays(bounds, ids)
        shard_ids = np.full(len(chunk), shard_id, np.int32)
        yield [
            doc_ids,
            shard_ids,
            offset + bounds[:-1],
            np.diff(bounds),
            token_ids,
            *metadata,
        ]
        offset += len(ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
    n_shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id`` and write the dataset to the new directory ``path``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library; no special tokens are added
    and nothing is truncated. The ``metadata`` columns are stored in a struct of that name. If
    ``n_shards`` is not set, Spark chooses the number of shards.

    Every row is written, and an empty text encodes to just ``end_id``. Null ids sort first, and
    duplicate ids are ordered by text. ``shards`` is written last, so a failed write cannot be read.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = share(
        spark, TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    metadata_cols = [F.struct(*metadata).alias("metadata")] if metadata else []
    rows = docs.select(F.col("doc_id").cast("bigint"), *metadata_cols, text_or_empty())
    schema = StructType([*StructType.fromDDL(_TOKEN_COLUMNS), *rows.schema[1:-1]])
    partitioned = rows.repartitionByRange(*([n_shards] if n_shards else []), "doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    encoded = map_batches(ordered, partial(_encode_shard, encoder, end_id), schema)
    encoded.write.options(**options).parquet(f"{path}/tokens")

    by_shard = spark.read.parquet(f"{path}/tokens").groupBy("shard")
    sizes = sorted(by_shard.agg(F.sum("n_tokens"), F.count("*")).collect())
    starts = sizes_to_bounds([n_tokens for _, n_tokens, _ in sizes]).tolist()
    shards = [
        (shard, start, *size)
        for (shard, *size), start in zip(sizes, starts, strict=False)
    ]
    spark.createDataFrame(shards, _SHARD_COLUMNS).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens``, ``token_ids``, position and any ``metadata``.

    ``start`` is the offset in the global token stream, and ``offset`` is relative to the ``shard``.
    Filters on ``doc_id`` are pushed down to the page indexes; token ids are read only if selected.
    """
    tokens = spark.read.parquet(f"{path}/tokens")
    shards = broadcast_if_small(spark.read.parquet(f"{path}/shards"))
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return tokens.join(shards, "shard").select(*tokens.columns, start)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read documents whose first token is in ``start:stop`` of the stream, skipping other pages.

    Adjacent ranges therefore partition the documents among the readers of a training job.
    """
    shard_start = F.col("shard_start")
    overlaps_range = (shard_start < stop) & (
        shard_start + F.col("shard_tokens") > start
    )
    shard_position = F.struct("shard", "shard_start")
    shards = spark.read.parquet(f"{path}/shards").filter(overlaps_range)
    first, last = shards.agg(F.min(shard_position), F.max(shard_position)).first()
    documents = read_token_files(spark, path)
    if first is None:
        return documents.filter(F.lit(False))
    shard, offset = F.col("shard"), F.col("offset")
    return documents.filter(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (offset >= start - first.shard_start))
        & ((shard < last.shard) | (offset < stop - last.shard_start))
    )
