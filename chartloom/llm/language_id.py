"""Language identification with a byte-level recurrent network.

The network (:mod:`chartloom.llm.byte_gru`) predicts language probabilities for every byte, which
are mean-pooled over the text. The score therefore also reflects how much of a text is in its main
language. Texts are split into fixed-length sequences, so texts of any length can share a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm import adam
from chartloom.llm.byte_gru import PADDING, ByteGru
from chartloom.llm.corpus import (
    materialize_and_clean_shuffles,
    deterministic_uniform,
    text_or_empty,
)
from chartloom.llm.tasks import Batches, map_texts, map_batches, share, text_chunks
from chartloom.llm.words import (
    sizes_to_bounds,
    concat_ranges,
    run_start_mask,
    utf8_bytes,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LANE_BYTES, _LANES_AT_ONCE = 192, 512
_TRAINING_LANE_BYTES, _TRAINING_LANES = 48, 128


def _lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and text offsets, with A-Z lowercased so predictions ignore ASCII case."""
    return utf8_bytes(pc.ascii_lower(texts))


def _pad_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return the given byte ranges padded to ``length``, indexed by ``(position, sequence)``."""
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def _label_bytes(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, a non-padding mask and probabilities for each batch of sequences."""
        data, bounds = _lowercase_bytes(texts)
        n_seqs = -(-np.diff(bounds) // _LANE_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), n_seqs)
        starts = bounds[text_idx] + _LANE_BYTES * concat_ranges(
            np.zeros_like(n_seqs), n_seqs
        )
        for offset in range(0, len(text_idx), _LANES_AT_ONCE):
            batch = slice(offset, offset + _LANES_AT_ONCE)
            seqs = _pad_sequences(
                data, starts[batch], bounds[text_idx[batch] + 1], _LANE_BYTES
            )
            yield text_idx[batch], seqs != PADDING, self.network.probabilities(seqs)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its mean-pooled probability."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_idx, mask, probabilities in self._label_bytes(texts):
            np.add.at(sums, text_idx, (probabilities * mask).sum(1).T)
        pooled = sums.max(1) / np.maximum(sums.sum(1), 1e-9)
        best = np.array(self.languages, object)[sums.argmax(1)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        determined = has_letter & (best != UNDETERMINED)
        return pa.array(np.where(determined, best, UNDETERMINED)), (
            pooled * determined
        ).round(6)

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        """Split each text into contiguous byte spans with the same predicted language."""
        batch_labels = [
            probabilities.argmax(0).T[mask.T]
            for _, mask, probabilities in self._label_bytes(texts)
        ]
        all_labels = np.concatenate([np.zeros(0, np.int64), *batch_labels])
        spans = []
        for start, end in pairwise(utf8_bytes(texts)[1]):
            labels = all_labels[start:end]
            runs = pairwise(
                [*np.flatnonzero(run_start_mask(labels)).tolist(), len(labels)]
            )
            spans.append(
                [
                    {"start": a, "end": b, "lang": self.languages[labels[a]]}
                    for a, b in runs
                ]
            )
        return spans


def _sample_examples(
    docs: DataFrame, max_examples: int, excerpt_characters: int
) -> pa.Table:
    """Sample up to ``max_examples`` documents, balanced by language, one random excerpt each."""
    labelled = docs.select("doc_id", F.col("lang").cast("string"), text_or_empty())
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang_counts = materialize_and_clean_shuffles(labelled.groupBy("lang").count())
    # A uniform value times the language's document count approximates a random rank within that
    # language. The lowest ranks form a balanced sample, so high ranks can be filtered out early.
    rank = (deterministic_uniform(F.lit("example"), "doc_id") * F.col("count")).alias(
        "turn"
    )
    sampled = labelled.join(lang_counts, "lang").filter(rank < 2 * max_examples)
    max_offset = F.greatest(F.length("text") - excerpt_characters, F.lit(0))
    start = (deterministic_uniform(F.lit("excerpt"), "doc_id") * max_offset).cast(
        "int"
    ) + 1
    excerpt = F.substring("text", start, excerpt_characters).alias("text")
    with_letters = sampled.select(rank, "lang", excerpt).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples = (
        with_letters.orderBy("turn", "lang", "text").limit(max_examples).toArrow()
    )
    return examples.sort_by([("lang", "ascending"), ("text", "ascending")])


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4_096,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
    excerpt_characters: int = 400,
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of at most ``max_examples`` documents.

    Each document contributes one excerpt of ``excerpt_characters``, at an offset derived from its
    id, or its whole text if it fits. These two limits bound the training sample held in memory;
    prediction reads every byte of a text.

    ``hidden_size`` is the state size per direction. The default suits a few languages; increase it
    and ``steps`` for more. Without any labelled text the model always predicts ``und``.
    """
    if excerpt_characters < 1:
        raise ValueError("An excerpt needs at least one character.")
    examples = _sample_examples(docs, max_examples, excerpt_characters)
    rng = np.random.default_rng(seed)
    if not examples.num_rows:
        return LanguageModel((UNDETERMINED,), ByteGru.untrained(hidden_size, 1, rng))
    encoded = examples["lang"].combine_chunks().dictionary_encode()
    class_bounds = sizes_to_bounds(np.bincount(encoded.indices.to_numpy()))
    data, bounds = _lowercase_bytes(examples["text"].combine_chunks())
    network = ByteGru.untrained(hidden_size, len(encoded.dictionary), rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        classes = rng.integers(len(encoded.dictionary), size=_TRAINING_LANES)
        example_idx = rng.integers(class_bounds[classes], class_bounds[classes + 1])
        offsets = bounds[example_idx]
        ends = bounds[example_idx + 1]
        starts = rng.integers(
            offsets, np.maximum(ends - _TRAINING_LANE_BYTES, offsets) + 1
        )
        # Truncate some sequences so that the network also learns to classify one or two words.
        ends = np.minimum(
            ends, starts + rng.integers(4, 4 * _TRAINING_LANE_BYTES, len(ends))
        )
        return network.gradients(
            _pad_sequences(data, starts, ends, _TRAINING_LANE_BYTES), classes
        )

    adam.minimize(network.parameters, compute_batch_gradients, steps, rate=0.04)
    return LanguageModel(tuple(encoded.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` from 0 to 1.

    Texts without letters get ``und`` with score 0, and ties are broken alphabetically by language.
    Predictions depend only on the text, so rows with a null or duplicate id are handled normally.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_texts(docs, lambda texts: shared_model.value.predict(texts), schema)


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: UTF-8 byte ranges with a predicted language."""
    shared_model = share(docs.sparkSession, model)
    schema = "spans array<struct<start: bigint, end: bigint, lang: string>>"
    return map_texts(docs, lambda texts: [shared_model.value.spans(texts)], schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with a detected language scoring at least ``min_score``, preserving all columns."""
    shared_model = share(docs.sparkSession, model)

    def filter_batches(batches: Batches) -> Iterator[list]:
        for chunk in text_chunks(batches):
            _, scores = shared_model.value.predict(chunk["text"])
            yield [chunk["row"].filter((scores > 0) & (scores >= min_score))]

    # Pack the input columns into a struct to support arbitrary column names.
    packed = docs.select(F.struct("*").alias("row"), text_or_empty())
    return map_batches(packed, filter_batches, packed.schema[:1]).select("row.*")
