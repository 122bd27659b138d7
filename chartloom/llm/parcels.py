"""Batched shuffle for small per-word records, avoiding the overhead of one Spark row per word.

Each task packs its records by destination into compressed binary blocks (parcels), which Spark
then shuffles. Records are parallel arrays of 64-bit integers, and a bucket is a range of their hash
keys. Each parcel is sorted by its first column, which is delta-encoded.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.corpus import materialize_and_clean_shuffles
from chartloom.llm.tasks import Batches, map_batches
from chartloom.llm.words import sizes_to_bounds, argsort_hashes, run_start_mask

Records = list[np.ndarray]
Emit = Callable[[Batches], Iterable[Records]]
KeyFunc = Callable[[Records], np.ndarray]

# Each task writes to at most 2**FAN_OUT_BITS partitions, which keeps parcels large.
FAN_OUT_BITS = 9


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int) -> int:
    """Return enough buckets to limit each to ``bucket_bytes`` and match the shuffle parallelism."""
    return max(
        -(-total_bytes // bucket_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket by range, so bucket order follows hash order."""
    return (keys >> 32) * np.uint64(n_buckets) >> 32


def run_slices(values: np.ndarray) -> list[tuple[int, slice]]:
    """Return a ``(value, slice)`` pair for each run of consecutive equal values."""
    runs = pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])
    return [(int(values[start]), slice(start, end)) for start, end in runs]


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into one array per byte position, dropping all-zero high-order planes."""
    width = max((int(column.view(np.uint64).max()).bit_length() + 7) // 8, 1)
    return np.ascontiguousarray(column.view(np.uint8).reshape(-1, 8)[:, :width].T)


def _pack(
    compressor: zstandard.ZstdCompressor, planes: list[np.ndarray], rows: slice
) -> bytes:
    widths = [len(column) for column in planes]
    stream = compressor.compressobj(sum(widths) * (rows.stop - rows.start))
    parts = [bytes([len(widths), *widths])]
    for column in planes:
        for plane in column:
            # Flush a block per plane so that each is entropy-coded with its own byte frequencies.
            parts += [
                stream.compress(plane[rows]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _unpack(decompressor: zstandard.ZstdDecompressor, parcel: bytes) -> Records:
    widths = list(parcel[1 : 1 + parcel[0]])
    body = parcel[1 + parcel[0] :]
    planes = np.frombuffer(decompressor.decompress(body), np.uint8).reshape(
        sum(widths), -1
    )
    columns = []
    for start, end in pairwise(sizes_to_bounds(widths)):
        column = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_idx, plane in enumerate(planes[start:end]):
            column[:, byte_idx] = plane
        columns.append(column.view(np.int64).ravel())
    return [columns[0].cumsum(), *columns[1:]]


def received(batches: Batches) -> Iterator[Records]:
    """Decode a partition's parcels into a single set of records; yield nothing if it is empty."""
    decompressor = zstandard.ZstdDecompressor()
    parcels = (parcel for batch in batches for parcel in batch["parcel"].to_pylist())
    column_chunks = list(
        zip(*(_unpack(decompressor, parcel) for parcel in parcels), strict=True)
    )
    if column_chunks:
        yield [np.concatenate(column_chunks.pop(0)) for _ in range(len(column_chunks))]


def _parcel_sort_order(groups: np.ndarray, first_column: np.ndarray) -> np.ndarray:
    """Return the indices that sort by group, then by the first column treated as a hash."""
    unsigned = first_column.view(np.uint64)
    order = argsort_hashes(unsigned << min(64 - int(unsigned.max()).bit_length(), 63))
    groups_uint16 = (groups - groups.min()).astype(np.uint16)
    return order[np.argsort(groups_uint16[order], kind="stable")]


def _route_records(
    emit: Emit, key_of: KeyFunc, n_buckets: int, span: int, batches: Batches
) -> Iterator[list]:
    """Route each record to one of the ``span`` adjacent partitions that include its bucket."""
    compressor = zstandard.ZstdCompressor(level=1)
    partition_id = TaskContext.get().partitionId()
    for records in emit(batches):
        if not len(records[0]):
            continue
        groups = bucket_of(key_of(records), n_buckets) // span
        order = _parcel_sort_order(groups, records[0])
        groups, first_column = groups[order], records[0][order]
        deltas = np.where(
            run_start_mask(groups), first_column, np.diff(first_column, prepend=0)
        )
        planes = [
            _byte_planes(deltas),
            *(_byte_planes(column[order]) for column in records[1:]),
        ]
        runs = [(group * span, rows) for group, rows in run_slices(groups)]
        yield [
            [start + partition_id % min(span, n_buckets - start) for start, _ in runs],
            [_pack(compressor, planes, rows) for _, rows in runs],
        ]


def shuffle_records(
    df: DataFrame,
    emit: Emit,
    key_of: KeyFunc,
    n_buckets: int,
    stored: bool = False,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Shuffle the records ``emit`` produces from ``df`` so partition ``i`` holds bucket ``i``.

    Decode a partition's parcels with :func:`received`. If ``n_buckets`` exceeds the fan-out limit,
    the shuffle takes several rounds, each narrowing the range of partitions a record can be in.
    With ``stored``, the parcels are materialized first, which frees the shuffle files of ``df``.
    """
    bits_left = max((n_buckets - 1).bit_length(), 1)
    while bits_left:
        bits_left = max(bits_left - fan_out_bits, 0)
        route = partial(_route_records, emit, key_of, n_buckets, 2**bits_left)
        parcels = map_batches(df, route, "destination int, parcel binary")
        df = (
            materialize_and_clean_shuffles(parcels) if stored else parcels
        ).repartitionById(n_buckets, "destination")
        emit, stored = received, False
    return df
