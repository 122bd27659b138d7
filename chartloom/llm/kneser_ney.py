"""Perplexity under an interpolated, modified Kneser-Ney model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. Each order is derived from the
next higher one. Counts are stored as sorted hash arrays, which are memory-mapped so that scoring
requires no shuffle.

Texts are tokenized into ASCII-lowercased words followed by one end token.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.corpus import (
    materialize_and_clean_shuffles,
    total_text_bytes,
    text_or_empty,
)
from chartloom.llm.hash_arrays import HashArrays, open_folder
from chartloom.llm.parcels import Records, bucket_count, received, shuffle_records
from chartloom.llm.tasks import Batches, map_texts, map_batches, share, text_chunks
from chartloom.llm.words import (
    Words,
    argsort_hashes,
    hash_rows,
    mix64,
    run_start_mask,
    word_hashes,
)
from chartloom.runtime import new_scratch_path

SHARD_TEXT_BYTES = 5 * 2**20
_CHUNK_BYTES = 4 * 2**20
# Limit a word to one occurrence per this many text bytes in a shard, about an eighth of its load.
_TEXT_BYTES_PER_USE = 48

# The end token is treated as a word with this hash. Vocabulary ids follow the two reserved ids.
_END_HASH = 1
_START_ID, _UNKNOWN_ID, _FIRST_WORD_ID = range(3)

# Column layout. Each n-gram has a count: its frequency or, below the highest order, its
# continuation count (distinct preceding words). As a context, it also stores the total count of
# the n-grams that extend it, and how many of those have a count of 1, 2 and 3+.
_COUNT = 0
_TOTAL = 1
_EXTENSIONS = slice(2, 5)
_CONTEXT_COLUMNS = 5
# Discounts for counts of 1, 2 and 3+ when the corpus is too small or too regular to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramModel:
    """Metadata for an n-gram model stored in ``folder``. The counts stay in the shard files."""

    folder: str
    tag: str
    order: int
    n_shards: int
    n_tokens: int = 0
    n_words: int = 0
    # (word id, number of shards to salt it across) for each word too frequent for a single shard.
    spreads: tuple = ()
    # Counts of counts for each order from 1: the total count (empty context), then the number of
    # n-grams with a count of 1, 2, 3, 4 and 5+.
    spectra: tuple = ()

    def save(self) -> None:
        """Write the metadata alongside the counts to finalize the model."""
        filesystem, path = open_folder(self.folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/model.json") as file:
            file.write(json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        """Load a trained model from ``folder``."""
        filesystem, path = open_folder(folder)
        with filesystem.open_input_stream(f"{path}/model.json") as file:
            metadata = json.loads(file.read())
        tuple_fields = {
            name: tuple(map(tuple, metadata[name])) for name in ("spreads", "spectra")
        }
        return cls(**{**metadata, **tuple_fields, "folder": folder})

    def vocabulary(self) -> HashArrays:
        """Return the lookup table of word counts and ids."""
        return HashArrays(f"{self.folder}/words-{self.tag}", self.n_shards, 2)

    def ngrams(self, n: int) -> HashArrays:
        """Return the lookup table of ``n``-gram counts."""
        n_columns = 1 if n == self.order else _CONTEXT_COLUMNS
        return HashArrays(
            f"{self.folder}/{n}-grams-{self.tag}", self.n_shards, n_columns
        )

    def ngram_keys(self, n: int, records: Records) -> np.ndarray:
        """Compute n-gram hash keys from the word ids in the first ``n`` columns.

        Keys are partitioned by the second-to-last word. This colocates n-grams that share a context
        or suffix, so they can be pre-aggregated before the shuffle for the next lower order.
        Frequent words are salted across as many shards as needed.
        """
        hashes = hash_rows([mix64(ids.view(np.uint64)) for ids in records[:n]])
        if n == 1 or not self.n_shards:
            return hashes
        hot_ids, salt_counts = np.array(self.spreads).T
        salt_count_by_id = np.ones(hot_ids.max() + 2, np.uint64)
        salt_count_by_id[hot_ids] = salt_counts
        partition_keys = records[n - 2]
        salts = (hashes & 0xFFFFFFFF) * salt_count_by_id.take(
            partition_keys, mode="clip"
        ) >> 32
        shard_ids = (partition_keys.view(np.uint64) + salts) % self.n_shards
        return (
            shard_ids * np.uint64((2**64 - 1) // self.n_shards)
            + hashes // self.n_shards
        )

    def discounts(self, n: int) -> list[float]:
        """Return the discounts for ``n``-grams with a count of 1, 2 and 3+."""
        _, n1, n2, n3, n4, _ = self.spectra[n - 1]
        if not (n1 and n2 and n3):
            return _FALLBACK_DISCOUNTS
        y = n1 / (n1 + 2 * n2)
        estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Tokenize texts, returning the distinct token hashes and each token's index into them."""
    hashes, bounds = word_hashes(pc.ascii_lower(texts))
    encoded = pa.array(np.insert(hashes, bounds[1:], _END_HASH)).dictionary_encode()
    tokens = Words(encoded.indices.to_numpy(), bounds + np.arange(len(bounds)))
    return encoded.dictionary.to_numpy(), tokens


def _pad_with_start_tokens(
    tokens: Words, start_token: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens with ``order - 1`` start tokens before each text, and non-padding positions."""
    padded = np.insert(
        tokens.values, np.repeat(tokens.bounds[:-1], order - 1), start_token
    )
    return padded, np.flatnonzero(padded != start_token)


def _word_key(records: Records) -> np.ndarray:
    return records[0].view(np.uint64)


def _sum_by_key(
    keys: np.ndarray, records: Records, n_key_columns: int
) -> tuple[np.ndarray, Records]:
    """Aggregate in ascending key order, keeping the first ``n_key_columns`` and summing the rest."""
    order = argsort_hashes(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    first_rows = order[run_starts]
    run_ends = np.append(run_starts[1:], len(keys))[: len(run_starts)] - 1
    sums = [
        np.diff(column[order].cumsum()[run_ends], prepend=0)
        for column in records[n_key_columns:]
    ]
    return keys[first_rows], [
        *(column[first_rows] for column in records[:n_key_columns]),
        *sums,
    ]


def _read_shard_records(batches: Batches, n_columns: int) -> Records:
    return next(received(batches), [np.zeros(0, np.int64)] * n_columns)


def _count_words(batches: Batches) -> Iterator[Records]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        unique_hashes, tokens = _tokens(chunk["text"])
        yield [unique_hashes.view(np.int64), np.bincount(tokens.values)]


def _write_vocabulary(
    model: NgramModel, uses_per_shard: int, batches: Batches
) -> Iterator[list]:
    """Write a vocabulary shard, giving frequent words low ids to reduce the n-gram shuffle size."""
    shard_id = TaskContext.get().partitionId()
    records = _read_shard_records(batches, 2)
    hashes, (_, counts) = _sum_by_key(_word_key(records), records, 1)
    ids = np.empty_like(counts)
    ids[np.argsort(-counts, kind="stable")] = np.arange(len(ids)) * model.n_shards
    ids += shard_id + _FIRST_WORD_ID
    model.vocabulary().write_shard(shard_id, hashes, [counts, ids])
    salt_counts = np.column_stack(
        [ids, np.minimum(-(-counts // uses_per_shard), model.n_shards)]
    )
    yield [
        [counts.sum()],
        [len(counts)],
        [salt_counts[counts > uses_per_shard].tolist()],
    ]


def _with_vocabulary(
    model: NgramModel, texts: DataFrame, text_bytes: int
) -> NgramModel:
    """Write the vocabulary. The driver collects only hot words, at most a few dozen per shard."""
    uses_per_shard = text_bytes // (model.n_shards * _TEXT_BYTES_PER_USE) + 1
    word_counts = shuffle_records(texts, _count_words, _word_key, model.n_shards)
    write_shard = partial(_write_vocabulary, model, uses_per_shard)
    shard_stats = materialize_and_clean_shuffles(
        map_batches(
            word_counts,
            write_shard,
            "tokens long, words long, spreads array<array<long>>",
        )
    )
    n_tokens, n_words = shard_stats.agg(F.sum("tokens"), F.sum("words")).first()
    salt_counts = sorted(
        tuple(pair) for (pair,) in shard_stats.select(F.explode("spreads")).collect()
    )
    salt_counts = ((_START_ID, model.n_shards), *salt_counts)
    return replace(model, n_tokens=n_tokens, n_words=n_words, spreads=salt_counts)


def _count_ngrams(
    vocabulary: Broadcast, model: NgramModel, batches: Batches
) -> Iterator[Records]:
    order = model.order
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        unique_hashes, tokens = _tokens(chunk["text"])
        entries, entry_idx = vocabulary.value.look_up(unique_hashes)
        ids = Words(entries[entry_idx, 1][tokens.values], tokens.bounds)
        padded, positions = _pad_with_start_tokens(ids, _START_ID, order)
        ngrams = [padded[positions - lag] for lag in reversed(range(order))]
        yield _sum_by_key(
            model.ngram_keys(order, ngrams), [*ngrams, np.ones_like(positions)], order
        )[1]


def _write_ngrams(model: NgramModel, n: int, batches: Batches) -> Records:
    """Write this task's ``n``-gram shard and return the word ids and counts of observed n-grams."""
    table = model.ngrams(n)
    records = _read_shard_records(batches, n + table.n_columns)
    keys, records = _sum_by_key(model.ngram_keys(n, records), records, n)
    table.write_shard(TaskContext.get().partitionId(), keys, records[n:])
    is_observed = records[n] > 0
    return [column[is_observed] for column in records[: n + 1]]


def _write_and_emit_lower_order(
    model: NgramModel, n: int, batches: Batches
) -> Iterator[Records]:
    """Write an ``n``-gram shard and yield continuation and context counts for order ``n - 1``."""
    *ids, counts = _write_ngrams(model, n, batches)
    lower_order_keys = partial(model.ngram_keys, n - 1)
    _, suffixes = _sum_by_key(
        lower_order_keys(ids[1:]), [*ids[1:], np.ones_like(counts)], n - 1
    )
    yield [*suffixes, *[np.zeros_like(suffixes[0])] * (_CONTEXT_COLUMNS - 1)]
    extensions = [counts, counts == 1, counts == 2, counts > 2]
    _, contexts = _sum_by_key(
        lower_order_keys(ids[:-1]), [*ids[:-1], *extensions], n - 1
    )
    yield [*contexts[: n - 1], np.zeros_like(contexts[0]), *contexts[n - 1 :]]


def _write_unigrams(model: NgramModel, batches: Batches) -> Iterator[list]:
    yield [[len(_write_ngrams(model, 1, batches)[0])]]


def _compute_counts_of_counts(spark: SparkSession, tables: list[HashArrays]) -> tuple:
    def count_per_shard(batches: Batches) -> Iterator[list]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for n, table in enumerate(tables):
                shard = table.shard(shard_id)
                row_freqs, counts = (
                    np.bincount(shard.row_numbers()),
                    shard.rows[:, _COUNT],
                )
                histogram = [
                    row_freqs[np.minimum(counts, 5) == count].sum()
                    for count in range(1, 6)
                ]
                yield [[n] * 6, np.arange(6), [row_freqs @ counts, *histogram]]

    partial_counts = map_batches(
        spark.range(tables[0].n_shards), count_per_shard, "n int, at int, value bigint"
    )
    counts_of_counts = np.zeros((len(tables), 6), np.int64)
    for n, index, value in partial_counts.groupBy("n", "at").sum("value").collect():
        counts_of_counts[n, index] = value
    return tuple(map(tuple, counts_of_counts.tolist()))


def _ensure_readable(spark: SparkSession, table: HashArrays) -> HashArrays:
    if table.n_shards:
        table.distribute(spark)
    return table


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Train an n-gram model on ``text`` and save it to ``folder`` (default: new shared scratch).

    All rows are counted, including duplicates, and an empty text contributes only its end token.
    The files take about ten bytes per distinct n-gram. Workers memory-map them in place if
    ``folder`` is mounted on all machines; for other stores, Spark copies them to executor disks.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty())
    text_bytes = total_text_bytes(texts)
    n_shards = bucket_count(spark, text_bytes, shard_text_bytes) if text_bytes else 0
    model = NgramModel(
        folder or new_scratch_path(spark, "ngrams"), uuid.uuid4().hex, order, n_shards
    )
    if n_shards:
        model = _with_vocabulary(model, texts, text_bytes)
        vocabulary = share(spark, _ensure_readable(spark, model.vocabulary()))
        df = texts
        map_fn = partial(_count_ngrams, vocabulary, model)
        for n in range(order, 0, -1):
            key_fn = partial(model.ngram_keys, n)
            df = shuffle_records(df, map_fn, key_fn, n_shards, stored=n < order)
            map_fn = partial(_write_and_emit_lower_order, model, n)
        materialize_and_clean_shuffles(
            map_batches(df, partial(_write_unigrams, model), "unigrams long")
        )

    tables = [_ensure_readable(spark, model.ngrams(n)) for n in range(1, order + 1)]
    model = replace(model, spectra=_compute_counts_of_counts(spark, tables))
    model.save()
    return model


class _Scorer:
    """Worker-side scorer that holds a model and its lookup tables."""

    def __init__(self, spark: SparkSession, model: NgramModel, base_smoothing: float):
        self._model = model
        self._base_smoothing = base_smoothing
        self._vocabulary = _ensure_readable(spark, model.vocabulary())
        self._tables = [
            _ensure_readable(spark, model.ngrams(n)) for n in range(1, model.order + 1)
        ]

    def _probabilities(self, ids: np.ndarray, tokens: Words) -> np.ndarray:
        """Compute each token's conditional probability, interpolating from the lowest order up."""
        model = self._model
        padded, positions = _pad_with_start_tokens(tokens, len(ids), model.order)
        ids = np.append(ids, _START_ID)
        # Out-of-vocabulary words share a single entry in the uniform base distribution.
        probabilities = np.full(len(positions), 1 / (model.n_words + 1))
        total, n1, n2, *n3_plus = model.spectra[0]
        contexts = np.array([[0, total, n1, n2, sum(n3_plus)]])
        context_idx = 0
        token_ids = ids[padded]
        for n, table in enumerate(self._tables, start=1):
            if n == 1:
                entries, entry_idx = table.look_up(model.ngram_keys(1, [ids]))
                entry_idx = entry_idx[padded]
            else:
                ngrams = [np.roll(token_ids, lag) for lag in reversed(range(n))]
                entries, entry_idx = table.look_up(model.ngram_keys(n, ngrams))
            discounts = np.array([0.0, *model.discounts(n)])
            counts = entries[:, _COUNT]
            totals = contexts[:, _TOTAL]
            discounted_counts = (counts - discounts[np.minimum(counts, 3)])[
                entry_idx[positions]
            ]
            # Unseen contexts back off to the lower-order probability unchanged.
            backoff_mass = np.where(
                totals > 0, contexts[:, _EXTENSIONS] @ discounts[1:], 1.0
            )
            probabilities = (
                discounted_counts + backoff_mass[context_idx] * probabilities
            )
            probabilities /= np.maximum(totals, 1)[context_idx]
            contexts = entries
            context_idx = entry_idx[positions - 1]
        return probabilities

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the model-dependent output columns of :func:`score_texts`."""
        model = self._model
        smoothing = self._base_smoothing
        unique_hashes, tokens = _tokens(texts)
        entries, entry_idx = self._vocabulary.look_up(unique_hashes)
        counts, ids = entries[entry_idx].T
        base_log_probs = np.log10(
            (counts + smoothing) / (model.n_tokens + smoothing * (model.n_words + 1))
        )
        log_probs = np.log10(
            self._probabilities(np.where(counts > 0, ids, _UNKNOWN_ID), tokens)
        )
        per_token = [
            np.minimum(counts, 1)[tokens.values],
            base_log_probs[tokens.values],
            log_probs,
        ]
        sums = [np.add.reduceat(values, tokens.bounds[:-1]) for values in per_token]
        return [np.diff(tokens.bounds), *sums]


def score_texts(
    docs: DataFrame, model: NgramModel, base_smoothing: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is each text's log10 probability under the model. ``base_score`` is the same under a
    unigram model with additive smoothing of ``base_smoothing``, and ``n_known`` counts the tokens
    seen in training. An empty text is scored as its end token, and a model trained on an empty
    corpus scores every text 0. Rows with a null or duplicate id are scored normally.
    """
    scorer = share(docs.sparkSession, _Scorer(docs.sparkSession, model, base_smoothing))
    schema = "n_tokens bigint, n_known bigint, base_score double, score double"
    scored = map_texts(
        docs, lambda texts: scorer.value.score(texts), schema, _CHUNK_BYTES
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
