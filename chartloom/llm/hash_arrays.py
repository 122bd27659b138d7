"""Counts keyed by 64-bit hash, stored as sorted arrays that workers memory-map.

Each shard is a file covering one hash range. There are few distinct rows of counts, so they are
dictionary-encoded (Pauls and Klein, "Faster and smaller n-gram language models", 2011). Each entry
takes eight bytes: the hash's position within the range, with its row index in the low bits.
Workers on the same machine share the mapped pages, which stay off-heap.
"""

import posixpath
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from chartloom.llm.parcels import bucket_of, run_slices
from chartloom.llm.words import argsort_hashes, hash_rows, mix64, run_start_mask

# Linux allows 65,530 mappings per process. Shards beyond this per-table limit are remapped on use.
KEPT_MAPPINGS = 8_192


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder path or URI to a PyArrow file system and path."""
    if "://" not in folder or folder.startswith("file:"):
        return fs.LocalFileSystem(), posixpath.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class Shard(NamedTuple):
    """The sorted entries of one shard file and the count rows they reference."""

    entries: np.ndarray
    rows: np.ndarray

    @property
    def row_bits(self) -> np.uint64:
        """The bitmask that extracts the row index from an entry."""
        return np.uint64(2 ** len(self.rows).bit_length() - 1)

    def row_numbers(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the row indices of the entries at ``positions``."""
        return (self.entries[positions] & self.row_bits).view(np.int64)


class HashArrays:
    """A table of ``n_columns`` counts per hash, in ``n_shards`` files under a shared ``folder``."""

    def __init__(self, folder: str, n_shards: int, n_columns: int):
        self.folder = folder
        self.n_shards = n_shards
        self.n_columns = n_columns
        self._copied = False
        self._mapped: dict[int, Shard] = {}

    def _within_range(self, hashes: np.ndarray, shard: Shard) -> np.ndarray:
        """Convert hashes to shard-local keys, using overflow to drop their common leading bits."""
        return (hashes * np.uint64(self.n_shards)) & ~shard.row_bits

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, columns: list[np.ndarray]
    ) -> None:
        """Write distinct ``hashes`` and their counts to a shard file. The write is idempotent."""
        row_hashes = hash_rows([mix64(column.view(np.uint64)) for column in columns])
        encoded = pa.array(row_hashes).dictionary_encode()
        row_indices = encoded.indices.to_numpy()
        source_indices = np.zeros(len(encoded.dictionary), np.int64)
        source_indices[row_indices] = np.arange(len(row_indices))
        shard = Shard(
            hashes, np.column_stack([column[source_indices] for column in columns])
        )
        entries = np.sort(
            self._within_range(hashes, shard) | row_indices.astype(np.uint64)
        )

        filesystem, folder = open_folder(self.folder)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            for section in (np.array([len(entries)], np.uint64), entries, shard.rows):
                file.write(section.tobytes())
        filesystem.move(temp_path, f"{folder}/{shard_id}.bin")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the written shard files to each executor, unless they are mounted locally."""
        if not isinstance(open_folder(self.folder)[0], fs.LocalFileSystem):
            spark.sparkContext.addFile(self.folder, recursive=True)
            self._copied = True

    def shard(self, shard_id: int) -> Shard:
        """Return a shard, memory-mapping it on first access."""
        if shard_id in self._mapped:
            return self._mapped[shard_id]
        name = posixpath.basename(self.folder)
        folder = SparkFiles.get(name) if self._copied else open_folder(self.folder)[1]
        with pa.memory_map(f"{folder}/{shard_id}.bin") as file:
            data = np.frombuffer(file.read_buffer(), np.uint64)
        entries, rows = np.split(data[1:], [int(data[0])])
        shard = Shard(entries, rows.view(np.int64).reshape(-1, self.n_columns))
        if len(self._mapped) < KEPT_MAPPINGS:
            self._mapped[shard_id] = shard
        return shard

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return count rows (all zeros for unknown hashes) and the row index of each input hash.

        Hashes are deduplicated and searched in ascending order, so file access moves forward.
        """
        order = argsort_hashes(hashes)
        sorted_hashes = hashes[order]
        is_run_start = run_start_mask(sorted_hashes)
        unique_hashes = sorted_hashes[is_run_start]
        counts = np.zeros((len(unique_hashes), self.n_columns), np.int64)
        for shard_id, run in (
            run_slices(bucket_of(unique_hashes, self.n_shards)) if self.n_shards else ()
        ):
            shard = self.shard(shard_id)
            if len(shard.entries):
                keys = self._within_range(unique_hashes[run], shard)
                positions = np.minimum(
                    shard.entries.searchsorted(keys), len(shard.entries) - 1
                )
                hits = np.flatnonzero(
                    (shard.entries[positions] ^ keys) <= shard.row_bits
                )
                counts[run.start + hits] = shard.rows[
                    shard.row_numbers(positions[hits])
                ]
        row_indices = np.empty(len(hashes), np.int64)
        row_indices[order] = np.cumsum(is_run_start) - 1
        return counts, row_indices
