"""Toxicity scoring for texts that may contain obfuscated insults.

Texts are first deobfuscated (see :mod:`chartloom.llm.deobfuscation`). Words and stems associated
with toxic examples then form the lexicon of a logistic regression. Each weight has a prior that
reflects the confidence in that association, so a few dozen toxic examples give usable scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm import adam
from chartloom.llm.corpus import (
    hash_sample,
    select_texts_with_id,
    materialize_and_clean_shuffles,
)
from chartloom.llm.deobfuscation import CHUNK_BYTES, Deobfuscator, train_deobfuscator
from chartloom.llm.tasks import Batches, map_texts, map_batches, share, text_chunks
from chartloom.llm.words import Words, run_start_mask

THRESHOLD = 0.7

# Priors: about 1 word in 500 is an insult, and an insult adds this effect to a text's log odds.
_INSULT_LOG_ODDS = math.log(1 / 500)
_INSULT_EFFECT = 4.0
# The prior log odds of a text without any insult.
_CLEAN_LOG_ODDS = -4.0
# Length normalization: beyond about this many words, a single insult is increasingly discounted.
_DILUTION_WORDS = 400
# Longer words are stemmed to a prefix of this length, so inflected forms share a term.
_STEM_LETTERS = 5
_TERMS_PER_WORD = 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _extract_deobfuscated_terms(
    spelling: Deobfuscator, texts: pa.Array
) -> tuple[pa.Array, Words]:
    """Return the term vocabulary of the deobfuscated texts and each occurrence's index into it.

    Each run of letters produces two terms: itself and its stem, which is empty for short runs.
    """
    restored, words = spelling.restore_words(texts)
    split = pc.split_pattern_regex(restored, r"[^\pL\pM]+")
    runs = split.flatten()
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(runs, 0, _STEM_LETTERS), "", "-"
    )
    stems = pc.if_else(pc.greater(pc.utf8_length(runs), _STEM_LETTERS), prefixes, "")
    terms = pa.concat_arrays([runs, stems]).dictionary_encode()
    terms_by_run = terms.indices.to_numpy().reshape(_TERMS_PER_WORD, -1).T.ravel()
    offsets = _TERMS_PER_WORD * split.offsets.to_numpy()
    terms_by_word = pa.ListArray.from_arrays(offsets, terms_by_run).take(words.values)
    bounds = terms_by_word.offsets.to_numpy()[words.bounds]
    return terms.dictionary, Words(terms_by_word.values.to_numpy(), bounds)


def _compute_term_features(terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, term index, value) arrays, skipping negative terms."""
    is_valid = terms.values >= 0
    keys = np.sort((terms.owners()[is_valid] << 32) | terms.values[is_valid])
    starts = np.flatnonzero(run_start_mask(keys))
    text_idx = keys[starts] >> 32
    term_idx = keys[starts] % 2**32
    counts = np.diff(starts, append=len(keys))
    length_norm = np.sqrt(
        1 + np.diff(terms.bounds) / (_TERMS_PER_WORD * _DILUTION_WORDS)
    )
    return text_idx, term_idx, np.log2(1 + counts) / length_norm[text_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """A character-level deobfuscation model and logistic regression weights over a lexicon."""

    spelling: Deobfuscator
    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vocabulary, terms = _extract_deobfuscated_terms(self.spelling, texts)
        lookup = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        text_idx, term_idx, values = _compute_term_features(
            Words(lookup[terms.values], terms.bounds)
        )
        return _sigmoid(
            self.bias
            + np.bincount(text_idx, values * self.weights[term_idx], len(texts))
        )


def _featurize_examples(spelling: Broadcast, batches: Batches) -> Iterator[list]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        vocabulary, terms = _extract_deobfuscated_terms(spelling.value, chunk["text"])
        text_idx, term_idx, values = _compute_term_features(terms)
        bounds = text_idx.searchsorted(np.arange(len(chunk) + 1)).astype(np.int32)
        features = pa.MapArray.from_arrays(bounds, vocabulary.take(term_idx), values)
        yield [chunk["example"], chunk["toxic"], features]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, adding a hash key as ``example``."""
    texts = select_texts_with_id(docs)
    toxic = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    valid_labels = (
        labels.groupBy("doc_id").agg(toxic).dropna().join(texts, "doc_id", "left_semi")
    )
    sample = hash_sample(
        materialize_and_clean_shuffles(valid_labels), max_examples, "doc_id"
    )
    examples = (
        texts.join(F.broadcast(sample), "doc_id").select("toxic", "text").distinct()
    )
    return examples.select(
        F.xxhash64("toxic", "text").alias("example"), "toxic", "text"
    )


def _choose_lexicon(features: DataFrame, size: int) -> DataFrame:
    """Select the words and stems most likely to be insults, with their ``log_odds``."""
    features = features.filter(F.col("word") != "")
    toxic = F.col("toxic")
    n_toxic, n_clean = features.agg(
        F.count_if(toxic == 1), F.count_if(toxic == 0)
    ).first()
    odds = (n_toxic + 1) / (n_clean + 1)
    effect = F.col("strength") * _INSULT_EFFECT
    # Log-likelihood ratio of a text's label: the term raises the log odds vs. it has no effect.
    log_likelihood_ratio = (
        toxic * effect + math.log1p(odds) - F.log1p(odds * F.exp(effect))
    )
    evidence = F.round(F.sum(log_likelihood_ratio), 6).alias("evidence")
    term_stats = features.groupBy("word").agg(F.sum(toxic).alias("n_toxic"), evidence)
    candidates = term_stats.filter((F.col("n_toxic") > 1) & (F.col("evidence") > 0))
    scored = candidates.select(
        "word", (F.col("evidence") + _INSULT_LOG_ODDS).alias("log_odds")
    )
    return scored.orderBy(F.desc("log_odds"), "word").limit(size)


def _fit(
    examples: pa.Table, lexicon: pa.Table, matches: pa.Table
) -> tuple[np.ndarray, float]:
    """Return MAP estimates of the non-negative weights and the bias under Gaussian priors."""
    toxic = examples["toxic"].to_numpy()
    values = matches["strength"].to_numpy()
    example_idx = pc.index_in(matches["example"], examples["example"]).to_numpy()
    term_idx = pc.index_in(matches["word"], lexicon["word"]).to_numpy()
    confidence = _sigmoid(lexicon["log_odds"].to_numpy())
    prior_mean = _INSULT_EFFECT * confidence
    prior_var = 0.02 + 2 * confidence
    weights = prior_mean.copy()
    bias = np.array([_CLEAN_LOG_ODDS])

    def compute_gradients() -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        log_odds = bias + np.bincount(
            example_idx, values * weights[term_idx], len(toxic)
        )
        errors = _sigmoid(log_odds) - toxic
        loss_grad = np.bincount(term_idx, values * errors[example_idx], len(weights))
        return [
            loss_grad + (weights - prior_mean) / prior_var,
            errors.sum() + bias - _CLEAN_LOG_ODDS,
        ]

    adam.minimize([weights, bias], compute_gradients, steps=400, rate=0.1)
    return np.maximum(weights, 0), float(bias[0])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    lexicon_size: int = 2_000,
) -> ToxicityModel:
    """Train a deobfuscator on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is fitted on the ``max_examples`` labelled documents with the smallest hashes;
    only features for the ``lexicon_size`` selected terms are collected to the driver. Null labels
    and labels without a document are ignored, a document is toxic if any of its labels is, and
    duplicate texts count once. Without toxic examples, every text gets the same low score.
    """
    spelling = train_deobfuscator(docs)
    featurize = partial(_featurize_examples, share(docs.sparkSession, spelling))
    schema = "example bigint, toxic int, features map<string, double>"
    examples = materialize_and_clean_shuffles(
        map_batches(_sample_examples(docs, labels, max_examples), featurize, schema)
    )
    features = examples.select(
        "example", "toxic", F.explode("features").alias("word", "strength")
    )
    top_terms = materialize_and_clean_shuffles(_choose_lexicon(features, lexicon_size))
    matches = features.join(F.broadcast(top_terms), "word").select(
        "example", "word", "strength"
    )
    lexicon = top_terms.toArrow().sort_by("word")
    weights, bias = _fit(
        examples.select("example", "toxic").toArrow().sort_by("example"),
        lexicon,
        matches.toArrow().sort_by([("example", "ascending"), ("word", "ascending")]),
    )
    return ToxicityModel(spelling, lexicon["word"].combine_chunks(), weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if >= ``threshold``).

    The score depends only on the text, so rows with a null or duplicate id are scored like any
    other. An empty text gets the same score as a text without insults.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        return [broadcast_model.value.scores(texts)]

    scored = map_texts(docs, score_texts, "score double", CHUNK_BYTES)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
