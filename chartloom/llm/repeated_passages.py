"""Passage-level deduplication that keeps only the first occurrence of a word sequence in a corpus.

A *window* is a fixed number of consecutive words. The job narrows down candidates in four passes:

1. Select an anchor for each window, the minimum hash of its shorter n-grams (Schleimer, Wilkerson
   and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and anchors are sparse.
2. Hash the full windows whose anchor is duplicated, to confirm which windows are duplicates.
3. Extract runs of duplicate windows from their earlier occurrence as passages, and send them to the
   document shards in which they recur.
4. Compile each shard's passages into an Aho-Corasick automaton and scan its documents with it. Only
   text matched by the automaton is removed.

This bounds the size of each automaton, and documents are scanned only by the relevant automata.
"""

from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    select_texts_with_id,
    materialize_and_clean_shuffles,
    total_text_bytes,
)
from chartloom.llm.parcels import Emit, Records, bucket_count, received, shuffle_records
from chartloom.llm.tasks import Batches, map_batches, split_by_size, text_chunks
from chartloom.llm.words import (
    Words,
    argsort_hashes,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
    word_hashes,
)

WINDOW_WORDS = 20
# Size limit for a shard of documents, and for the passages in one automaton.
SHARD_BYTES = 2**18

# These limits bound the automaton's depth, because the library frees its nodes recursively.
_PASSAGE_WINDOWS, _LONG_WORD_BYTES = 2_048, 32
# This byte never occurs in valid UTF-8.
_DIGEST_PREFIX = b"\xff"
_ANCHOR_WORDS = 8
_CHUNK_BYTES = 4 * 2**20
_BUCKET_TEXT_BYTES = 12 * 2**20

_PER_DOCUMENT_SCHEMA = "doc_id bigint, numbers array<bigint>"
_PASSAGES_SCHEMA = "doc_id bigint, source bigint, source_offset bigint, passage binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string, "
_RESULT_SCHEMA += "removed array<struct<start: bigint, end: bigint>>"


def _select_anchors(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start position, its anchor hash and whether it starts an anchor span.

    An anchor span is a run of windows anchored on the same n-gram occurrence (the rightmost on
    ties), and is identified by its first window. Identical windows therefore never share a span.
    """
    ngram_size = min(_ANCHOR_WORDS, width)
    ngram_hashes = window_hashes(words.values, ngram_size)
    n_ngrams = width - ngram_size + 1
    rolling_min, covered = ngram_hashes, 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - width + 1, 0)
    )
    anchors = rolling_min[starts]
    is_last_ngram = anchors == ngram_hashes[starts + (n_ngrams - 1)]
    is_span_start = is_last_ngram | run_start_mask(
        anchors, starts - np.arange(len(starts))
    )
    return starts, anchors, is_span_start


def _salted_occurrences(
    chunk: pa.RecordBatch, words: Words, positions: np.ndarray, keys: np.ndarray
) -> Records:
    """Build ``(key, doc_id, position)`` records, salting duplicate keys to avoid bucket skew.

    When a key repeats within the chunk, all its occurrences get the same chunk-specific salted key.
    Only the first is also emitted with the original key, to match occurrences in other chunks.
    """
    order = argsort_hashes(keys)
    keys, positions = keys[order], positions[order]
    is_first = run_start_mask(keys)
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    doc_ids = chunk["doc_id"].to_numpy()
    salt = mix64(~doc_ids[:1].view(np.uint64))
    keys = np.concatenate([keys[is_first], mix64(keys[is_repeated] ^ salt)])
    positions = np.concatenate([positions[is_first], positions[is_repeated]])
    doc_idx = words.owners()[positions]
    return [keys.view(np.int64), doc_ids[doc_idx], positions - words.bounds[doc_idx]]


def _occurrence_key(sites: Records) -> np.ndarray:
    return sites[0].view(np.uint64)


def _filter_repeated_keys(sites: Records) -> Records:
    """Return the occurrences with a non-unique key, sorted by key, document and position."""
    order = argsort_hashes(_occurrence_key(sites))
    is_first = run_start_mask(sites[0][order])
    order = order[~(is_first & np.append(is_first[1:], True))]
    order = order[np.lexsort([column[order] for column in reversed(sites)])]
    return [column[order] for column in sites]


def _document_key(records: Records) -> np.ndarray:
    return mix64(records[0].view(np.uint64))


def _group_by_document(batches: Batches) -> Iterator[list]:
    """Flatten each document's records into one row, with at most a few integers per word."""
    for records in received(batches):
        order = argsort_hashes(_document_key(records))
        doc_ids, *columns = (column[order] for column in records)
        starts = np.flatnonzero(run_start_mask(doc_ids))
        bounds = np.append(starts, len(order)) * len(columns)
        yield [
            doc_ids[starts],
            pa.ListArray.from_arrays(bounds, np.column_stack(columns).ravel()),
        ]


def _emit_anchor_occurrences(width: int, batches: Batches) -> Iterator[Records]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = word_hashes(chunk["text"])
        starts, anchors, is_span_start = _select_anchors(words, width)
        # Rehash the anchors, since minimum hashes are skewed towards the low buckets.
        yield _salted_occurrences(
            chunk, words, starts[is_span_start], mix64(anchors[is_span_start])
        )


def _find_candidate_spans(batches: Batches) -> Iterator[Records]:
    for occurrences in received(batches):
        yield _filter_repeated_keys(occurrences)[1:]


def _emit_window_occurrences(width: int, batches: Batches) -> Iterator[Records]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = word_hashes(chunk["text"])
        starts, _, is_span_start = _select_anchors(words, width)
        doc_offsets = np.repeat(
            words.bounds[:-1], pc.list_value_length(chunk["numbers"])
        )
        is_candidate = np.isin(
            starts[is_span_start], doc_offsets + chunk["numbers"].flatten().to_numpy()
        )
        starts = starts[is_candidate[np.cumsum(is_span_start) - 1]]
        yield _salted_occurrences(
            chunk, words, starts, window_hashes(words.values, width)[starts]
        )


def _link_next_occurrences(batches: Batches) -> Iterator[Records]:
    """Yield the document and position of each duplicate window and of its next occurrence.

    Linking only consecutive occurrences, rather than the first to all others, keeps the work per
    document proportional to its length.
    """
    for occurrences in received(batches):
        keys, doc_ids, positions = _filter_repeated_keys(occurrences)
        next_idx = np.flatnonzero(
            ~run_start_mask(keys) & run_start_mask(doc_ids, positions)
        )
        prev_idx = next_idx - 1
        yield [
            doc_ids[prev_idx],
            positions[prev_idx],
            doc_ids[next_idx],
            positions[next_idx],
        ]


def _digest_word(word: bytes) -> bytes:
    if len(word) <= _LONG_WORD_BYTES:
        return word
    return _DIGEST_PREFIX + xxhash.xxh3_128_hexdigest(word).encode()


def _normalize_for_matching(text: bytes) -> bytes:
    """Join words with single spaces and pad both ends, so matches align with word boundaries.

    Very long words, such as encoded images, are replaced by their digest.
    """
    words = text.split()
    if max(map(len, words), default=0) > _LONG_WORD_BYTES:
        words = map(_digest_word, words)
    return b" ".join([b"", *words, b""])


def _restore_long_words(deduplicated: bytes, text: bytes) -> bytes:
    if _DIGEST_PREFIX not in deduplicated:
        return deduplicated
    words_by_digest = {_digest_word(word): word for word in text.split()}
    return b" ".join(words_by_digest[word] for word in deduplicated.split())


def _extract_document_passages(
    width: int, doc_id: int, text: bytes, links: np.ndarray
) -> Iterator[tuple]:
    """Extract a passage for each run of consecutive windows that recur together.

    Long runs are split. A run that overlaps its next occurrence is split by its period, since the
    automaton is slow on periodic passages. Identical passages for the same target document are
    deduplicated, keeping the earliest.
    """
    line = _normalize_for_matching(text)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    position, target, target_position = links[links[:, 0] + width < len(spaces)].T
    shift = target_position - position
    order = np.lexsort([position, shift, target])
    position = position[order]
    target = target[order]
    shift = shift[order]
    period = np.where(target == doc_id, shift, _PASSAGE_WINDOWS)
    segment = position // np.minimum(period, _PASSAGE_WINDOWS)
    is_first = run_start_mask(target, shift, segment) | (
        np.diff(position, prepend=0) > 1
    )
    first_idx = np.flatnonzero(is_first)
    last_idx = np.flatnonzero(np.roll(is_first, -1))
    spans = [
        target[first_idx],
        spaces[position[first_idx]],
        spaces[position[last_idx] + width],
    ]
    min_offsets = {}
    for target_id, start, end in zip(*spans, strict=True):
        key = target_id, line[start : end + 1]
        min_offsets[key] = min(start, min_offsets.get(key, start))
    return (
        (target_id, doc_id, start, passage)
        for (target_id, passage), start in min_offsets.items()
    )


def _extract_passages(width: int, batches: Batches) -> Iterator[list]:
    for chunk in text_chunks(batches):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        passages = []
        for doc_id, links, text in zip(
            chunk["doc_id"].to_pylist(), chunk["numbers"], texts, strict=True
        ):
            passages += _extract_document_passages(
                width, doc_id, text, links.values.to_numpy().reshape(-1, 3)
            )
        if passages:
            yield list(map(list, zip(*passages, strict=True)))


def _build_automaton(passages: pa.StructArray) -> ahocorasick.Automaton:
    """Build an automaton that maps each passage to its earliest known location and its length."""
    automaton = ahocorasick.Automaton()
    rows = zip(*(field.to_pylist() for field in passages.flatten()), strict=True)
    first_locations = {
        passage: location for *location, passage in sorted(rows, reverse=True)
    }
    for passage, location in first_locations.items():
        # Latin-1 maps bytes to characters one to one, so match positions are byte offsets.
        automaton.add_word(
            passage.decode("latin-1"), (tuple(location), len(passage) - 1)
        )
    automaton.make_automaton()
    return automaton


def _find_duplicate_spans(
    automaton: ahocorasick.Automaton, doc_id: int, line: bytes
) -> list[tuple]:
    """Return matched spans of normalized text, skipping matches at or before a passage's source."""
    spans = []
    for end, (source_location, size) in automaton.iter(line.decode("latin-1")):
        start = end - size
        if source_location < (doc_id, start):
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
    return spans


def _strip_document(doc_id: int, text: bytes, line: bytes, cuts: list[tuple]) -> tuple:
    """Remove the byte spans ``cuts`` from the normalized text ``line`` and build the result row."""
    kept_parts = []
    removed = []
    cursor = 0
    n_words = 0
    for start, end in sorted(cuts):
        if start > cursor or not removed:
            kept_parts.append(line[cursor:start])
            cursor = start
            n_words = n_words + kept_parts[-1].count(b" ")
            removed.append({"start": n_words, "end": n_words})
        if end > cursor:
            cursor, n_words = end, n_words + line.count(b" ", cursor, end)
            removed[-1]["end"] = n_words
    kept_parts.append(line[cursor:-1])
    n_removed = sum(span["end"] - span["start"] for span in removed)
    deduplicated = _restore_long_words(b"".join(kept_parts)[1:], text)
    return (
        doc_id,
        n_words + kept_parts[-1].count(b" "),
        n_removed,
        deduplicated,
        removed,
    )


def _strip_shard(shard: pa.RecordBatch, shard_bytes: int) -> Iterator[tuple]:
    doc_ids = shard["doc_id"].to_pylist()
    passages = shard["passages"].flatten()
    texts = shard["text"].cast(pa.binary()).to_pylist()
    lines = list(map(_normalize_for_matching, texts))
    spans_by_doc = [[] for _ in texts]
    sizes = pc.binary_length(passages.field("passage")).to_numpy()
    # Only very long documents have more passages than fit in one automaton.
    for start, end in split_by_size(sizes, shard_bytes):
        automaton = _build_automaton(passages[start:end])
        for doc_id, line, spans in zip(doc_ids, lines, spans_by_doc, strict=True):
            spans += _find_duplicate_spans(automaton, doc_id, line)
    return map(_strip_document, doc_ids, texts, lines, spans_by_doc)


def _strip_shards(shard_bytes: int, batches: Batches) -> Iterator[list]:
    for batch in batches:
        for start, end in split_by_size(batch["size"].to_numpy(), shard_bytes):
            rows = _strip_shard(batch.slice(start, end - start), shard_bytes)
            yield list(map(list, zip(*rows, strict=True)))


def _find_repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``passage`` with its source location and a ``doc_id`` in which it recurs."""
    n_buckets = bucket_count(
        texts.sparkSession, total_text_bytes(texts), _BUCKET_TEXT_BYTES
    )

    def match_by_key(
        df: DataFrame, emit_occurrences: Callable, find_matches: Emit
    ) -> DataFrame:
        """Shuffle occurrences by key, find matches and join them back to their documents."""
        # Sort so that a key's first occurrence in a chunk is its earliest, even on task retries.
        df = df.sortWithinPartitions("doc_id", "text")
        by_key = shuffle_records(
            df, partial(emit_occurrences, width), _occurrence_key, n_buckets
        )
        by_document = shuffle_records(by_key, find_matches, _document_key, n_buckets)
        return materialize_and_clean_shuffles(
            map_batches(by_document, _group_by_document, _PER_DOCUMENT_SCHEMA)
        ).join(texts, "doc_id")

    candidates = match_by_key(texts, _emit_anchor_occurrences, _find_candidate_spans)
    sources = match_by_key(candidates, _emit_window_occurrences, _link_next_occurrences)
    return materialize_and_clean_shuffles(
        map_batches(sources, partial(_extract_passages, width), _PASSAGES_SCHEMA)
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window that also occurs earlier in the same document or in a lower ``doc_id``.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single
    spaces as ``text``, and the ``removed`` spans as zero-based, end-exclusive word offsets. Words
    are compared exactly, and duplicates are detected on the original input, before any removal.

    Texts shorter than a window keep all their words. Rows with a null id cannot be ordered and are
    dropped. Duplicate rows get the same result, since neither is earlier. If different texts share
    an id, only true duplicates are removed, but some may be missed.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_texts_with_id(docs)
    by_document = _find_repeated_passages(texts, window_words).groupBy("doc_id")
    doc_passages = by_document.agg(
        F.collect_list(F.struct("source", "source_offset", "passage")).alias(
            "passages"
        ),
        F.sum(F.length("passage")).alias("size"),
    )
    size = F.coalesce("size", F.lit(0)) + F.octet_length("text") + 1
    shards = texts.join(doc_passages, "doc_id", "left").withColumn("size", size)
    return map_batches(shards, partial(_strip_shards, shard_bytes), _RESULT_SCHEMA)
