"""Deobfuscate leetspeak, spaced-out letters and elongated words with noisy-channel decoding.

Each character of a possibly obfuscated word may decode to one of several letters, a word boundary
or nothing. These candidates form a lattice, and the Viterbi algorithm finds the most likely path
given a character n-gram model of the corpus and the cost of each obfuscation. Costs are negative
log probabilities.
"""

import re
from array import array
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.corpus import text_or_empty
from chartloom.llm.tasks import Batches, map_texts, map_batches, share, text_chunks
from chartloom.llm.words import Words, distinct_words, concat_ranges, run_start_mask

# Maps each digit or symbol to the letters it commonly replaces.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
    },
    **{"8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"},
    **{"€": "e", "#": "h", "*": "aeiou"},
}
_LOOKALIKE_COST = 2.0
_LITERAL_DIGIT_COST = 4.0
_SPACER_COST = 1.0
# Double letters are common in normal words, so dropping the first repeat costs more than later ones.
_DOUBLING_COST, _STRETCHING_COST = 4.0, 0.5
# Minimum number of consecutive single characters to treat as a possible spaced-out word.
_MIN_SPACED_RUN = 3

# Leading and trailing punctuation that cannot represent a letter in that position.
_OPENERS = "\"'[{<*.,;:-"
_CLOSERS = "\"')]}>*.,;:-!?"

# The model predicts a symbol from the previous three in the word. Symbol 0 is the word boundary,
# 1 to 26 are a to z, and all other letters hash to the remaining ids, so the table size is fixed.
_ORDER, _SYMBOLS = 4, 32
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

CHUNK_BYTES = 4 * 2**20
_CACHED_WORDS = 300_000
_DOUBLED_CHAR_PATTERN = re.compile(r"(.)\1")
_TRIPLED_LETTER_PATTERN = "|".join(3 * letter for letter in ascii_lowercase)


def _symbol_id(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % (_SYMBOLS - 27) if character.isalpha() else 0


def _distinct_normalized_words(texts: pa.Array) -> tuple[pa.Array, Words]:
    """Like :func:`distinct_words`, but lowercase the words and strip surrounding punctuation."""
    vocab, words = distinct_words(texts)
    trimmed = pc.utf8_rtrim(pc.utf8_ltrim(pc.utf8_lower(vocab), _OPENERS), _CLOSERS)
    encoded = trimmed.dictionary_encode()
    return encoded.dictionary, Words(
        encoded.indices.to_numpy()[words.values], words.bounds
    )


def _count_character_ngrams(batches: Batches) -> Iterator[list]:
    """Count character n-grams in clean words only, so the model does not learn obfuscations."""
    counts = np.zeros(_SYMBOLS**_ORDER)
    for chunk in text_chunks(batches, CHUNK_BYTES):
        vocab, words = _distinct_normalized_words(chunk["text"])
        is_clean = pc.and_not(
            pc.utf8_is_alpha(vocab),
            pc.match_substring_regex(vocab, _TRIPLED_LETTER_PATTERN),
        )
        word_counts = pc.filter(
            np.bincount(words.values, minlength=len(vocab)), is_clean
        ).to_numpy()
        vocab = vocab.filter(is_clean)
        padding = " " * (_ORDER - 1)
        padded_text = padding.join(["", *vocab.to_pylist(), ""])
        code_points = pa.array(
            np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        ).dictionary_encode()
        symbol_lookup = np.array(
            [
                _symbol_id(chr(code_point))
                for code_point in code_points.dictionary.to_pylist()
            ]
        )
        symbols = symbol_lookup[code_points.indices.to_numpy()]
        ngrams = np.zeros(len(symbols) - len(padding), np.int64)
        for offset in range(_ORDER):
            ngrams = ngrams * _SYMBOLS + symbols[offset : offset + len(ngrams)]
        weights = np.repeat(
            word_counts, pc.utf8_length(vocab).to_numpy() + len(padding)
        )
        counts += np.bincount(ngrams, weights * (ngrams % _SYMBOLS**2 > 0), len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield [observed_ngrams, counts[observed_ngrams]]


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute the cost of each symbol given each context, using Witten-Bell interpolation."""
    counts = counts.reshape((_SYMBOLS,) * _ORDER)
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_dropped in reversed(range(_ORDER)):
        order_counts = counts.sum(tuple(range(n_dropped)))
        n_types = np.maximum((order_counts > 0).sum(-1, keepdims=True), 1)
        probabilities = (order_counts + n_types * probabilities) / (
            order_counts.sum(-1, keepdims=True) + n_types
        )
    # The probability floor caps the cost, so foreign words do not force arbitrarily costly edits.
    return -np.log(np.maximum(probabilities, 1e-6)).ravel()


def _lattice_arcs(character: str) -> list[tuple[str, int, float]]:
    """Return the lattice arcs for a character as ``(decoded text, symbol id, cost)`` tuples."""
    if character.isalpha():
        return [(character, _symbol_id(character), 0.0)]
    letters = LOOKALIKES.get(character, "")
    substitutions = [
        (letter, _symbol_id(letter), _LOOKALIKE_COST) for letter in letters
    ]
    if character.isdigit():
        return [(character, 0, _LITERAL_DIGIT_COST), *substitutions]
    return [(character, 0, 0.0), ("", 0, _SPACER_COST), *substitutions]


def _join_spaced_letters(vocab: list[str], words: Words) -> Words:
    """Merge each run of single characters into one word, appending it to ``vocab`` in place."""
    is_single_char = (np.fromiter(map(len, vocab), np.int64, len(vocab)) == 1)[
        words.values
    ]
    starts = np.flatnonzero(run_start_mask(is_single_char, words.owners()))
    sizes = np.diff(starts, append=len(is_single_char))
    is_spaced_run = is_single_char[starts] & (sizes >= _MIN_SPACED_RUN)
    starts = starts[is_spaced_run]
    sizes = sizes[is_spaced_run]
    word_ids = words.values.copy()
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        vocab.append(
            " ".join(vocab[word_id] for word_id in word_ids[start : start + size])
        )
        word_ids[start] = len(vocab) - 1
    drop_indices = concat_ranges(starts + 1, sizes - 1)
    return Words(
        np.delete(word_ids, drop_indices),
        words.bounds - drop_indices.searchsorted(words.bounds),
    )


class Deobfuscator:
    """Restores obfuscated words using a character n-gram model; see :func:`train_deobfuscator`."""

    def __init__(self, ngram_counts: np.ndarray):
        self._costs = array(
            "f", _smoothed_costs(ngram_counts).astype(np.float32).tobytes()
        )
        self._restored: dict[str, str] = {}

    def decode(self, observed: str) -> str:
        """Return the most likely original text for the lowercase string ``observed``."""
        costs = self._costs
        # Lowest-cost path so far for each context, as (cost, last letter, output linked list).
        paths = {0: (0.0, "", ())}
        for i, character in enumerate(observed):
            is_elongated = character * 3 in observed[max(i - 2, 0) : i + 2]
            repeat_cost = _STRETCHING_COST if is_elongated else _DOUBLING_COST
            candidates = []
            for decoded, symbol, arc_cost in _lattice_arcs(character):
                for context, (cost, last_letter, output) in paths.items():
                    cost += arc_cost
                    if not decoded:
                        candidates.append((context, cost, last_letter, output))
                    elif not symbol:
                        boundary_cost = costs[context * _SYMBOLS] if context else 0.0
                        candidates.append(
                            (0, cost + boundary_cost, "", (output, decoded))
                        )
                    else:
                        ngram = context * _SYMBOLS + symbol
                        candidates.append(
                            (
                                ngram % _NUM_CONTEXTS,
                                cost + costs[ngram],
                                decoded,
                                (output, decoded),
                            )
                        )
                        if decoded == last_letter:
                            candidates.append(
                                (context, cost + repeat_cost, last_letter, output)
                            )
            paths = {}
            for context, cost, last_letter, output in candidates:
                if context not in paths or cost < paths[context][0]:
                    paths[context] = (cost, last_letter, output)

        best_context = min(
            paths,
            key=lambda ctx: paths[ctx][0] + (costs[ctx * _SYMBOLS] if ctx else 0.0),
        )
        output = paths[best_context][2]
        reversed_chars = []
        while output:
            output, decoded = output
            reversed_chars.append(decoded)
        return "".join(reversed(reversed_chars))

    def _restore(self, word: str) -> str:
        if word.isalpha() and not _DOUBLED_CHAR_PATTERN.search(word):
            return word
        restored = self._restored.get(word)
        if restored is None:
            restored = self.decode(word) if any(map(str.isalpha, word)) else word
            if len(self._restored) < _CACHED_WORDS and len(word) <= 32:
                self._restored[word] = restored
        return restored

    def restore_words(self, texts: pa.Array) -> tuple[pa.Array, Words]:
        """Return the deobfuscated vocabulary and the words of ``texts`` as indices into it."""
        vocab, words = _distinct_normalized_words(texts)
        vocab_list = vocab.to_pylist()
        words = _join_spaced_letters(vocab_list, words)
        return pa.array(map(self._restore, vocab_list), pa.string()), words


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a character n-gram model on all texts in ``docs``; no labels are required."""
    partial_counts = map_batches(
        docs.select(text_or_empty()), _count_character_ngrams, "gram long, n double"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return Deobfuscator(counts)


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return each row's ``doc_id`` and its deobfuscated text as ``restored``.

    Words are lowercased, stripped of surrounding punctuation and joined with single spaces.
    """
    shared_model = share(docs.sparkSession, deobfuscator)

    def restore_batch(texts: pa.Array) -> list[pa.Array]:
        vocab, words = shared_model.value.restore_words(texts)
        word_lists = pa.ListArray.from_arrays(words.bounds, vocab.take(words.values))
        single_spaced = pc.replace_substring_regex(
            pc.binary_join(word_lists, " "), "  +", " "
        )
        return [pc.utf8_trim(single_spaced, " ")]

    return map_texts(docs, restore_batch, "restored string", CHUNK_BYTES)
