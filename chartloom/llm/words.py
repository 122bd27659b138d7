"""Vectorized word splitting, and hashing of words and word n-grams.

A word is a run of characters other than the space and the ASCII controls from tab to carriage
return. Hashes are 64-bit and deterministic across processes.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Ragged array with one value per word; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    combined = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        combined *= _GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks; most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_blocks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    if len(long_idx):
        n_extra = (sizes[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
        extra_hashes = hash_blocks(
            starts[span_idx] + offsets, sizes[span_idx] - offsets
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(extra_hashes, sizes_to_bounds(n_extra)[:-1])
        )
    return hashes


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return one hash per string."""
    data, bounds = utf8_bytes(strings)
    return _hash_spans(data, bounds[:-1], np.diff(bounds))


def word_hashes(texts: pa.Array) -> Words:
    """Split each text into words and hash each word."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_bounds = utf8_bytes(pc.binary_join_element_wise(texts, empty, space))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[0::2].copy(), edges[1::2]
    return Words(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_bounds)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in order of start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    return hash_rows([hashes[shift : shift + n_windows] for shift in range(width)])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A shorter text produces a single shingle of all its words, and a text without words has none.
    """
    words = word_hashes(texts)
    windows = window_hashes(words.values, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(window_hashes(words.values[start:end], max(end - start, 1)))
        else:
            shingles = np.sort(windows[start : end - width + 1])
            sets.append(shingles[run_start_mask(shingles)])
    return sets


def distinct_words(texts: pa.Array) -> tuple[pa.Array, Words]:
    """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    bounds = sizes_to_bounds(pc.list_value_length(split).to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty = np.flatnonzero(indices == pc.index(encoded.dictionary, "").as_py())
    return encoded.dictionary, Words(
        np.delete(indices, empty), bounds - empty.searchsorted(bounds)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of hashes using a value sort, which is several times faster.

    The low bits of each hash are replaced with its index. A second sort is needed only if two
    hashes differ in those bits alone.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )
