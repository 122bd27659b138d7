"""Faster batch encoding for ``tokenizers`` tokenizers, with identical output.

Many tokenizers encode a text as the concatenation of its words' token ids. For those, each worker
caches ids per word and calls the library only on a cache miss. Other tokenizers encode whole texts.
"""

import json
from functools import cached_property, partial
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chartloom.llm.tasks import split_by_size
from chartloom.llm.words import (
    sizes_to_bounds,
    distinct_words,
    string_hashes,
    utf8_bytes,
)

# Per-worker cache capacity and maximum token ids per entry. The cache takes about 25 MB.
_CACHED_WORDS, _IDS_PER_CACHED_WORD = 2**20, 8
# The library uses about 100x its input size in memory, so keep each call small.
_BYTES_PER_CALL = 2**14
_ID_LIST_TYPE = pa.list_(pa.int32())

# Normalizers whose output for a word does not depend on its context.
_WORDWISE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase", "StripAccents")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizers that split on whitespace, drop it, and split between a letter and ``_PUNCTUATION``.
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
# End of the Latin, Greek and Cyrillic blocks, whose letters the steps above normalize independently.
_SIMPLE_SCRIPTS_END = 0x530
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(s.encode())) for s in (_PUNCTUATION, ascii_letters)
)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation, so punctuated forms share a cache entry."""
    data, bounds = utf8_bytes(texts)
    positions = np.flatnonzero(_IS_MARK.take(data))
    positions = positions[_IS_LETTER[data[positions - 1]]]
    buffers = (
        bounds + positions.searchsorted(bounds),
        np.insert(data, positions, ord(" ")),
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def encodes_word_by_word(definition: str) -> bool:
    """Return whether the tokenizer is known to encode each word of a text independently."""
    config = json.loads(definition)

    def get_steps(name: str, steps_key: str) -> list[dict]:
        return config[name].get(steps_key, [config[name]]) if config.get(name) else []

    splitter, *later_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    separated = _separate_punctuation(pa.array(added_tokens, pa.string())).to_pylist()
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in later_steps)
        and [token.split() for token in separated]
        == [[token] for token in added_tokens]
        and not config["model"].get("dropout")
    )


def _letter_spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that does not split a word to its normalized, pre-tokenized form.

    Words made of these letters can be translated and passed directly to the tokenizer's model.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(set(token.content).isdisjoint(punctuation) for token in added_tokens):
        return {}
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
        (piece, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(
            normalize(f"a{letter}a")
        )
        if not rest and piece[0] == piece[-1] == "a":
            translation_table[ord(letter)] = piece[1:-1]
    return translation_table


def _interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    indices = np.where(mask, mask.cumsum(), len(if_true) + (~mask).cumsum()) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids by word hash. Collisions evict the old entry."""

    def __init__(self, id_type: np.dtype):
        fields = [
            ("hash", np.uint64),
            ("size", np.uint8),
            ("ids", id_type, _IDS_PER_CACHED_WORD),
        ]
        self._slots = np.zeros(_CACHED_WORDS, fields)

    @staticmethod
    def _in_use(entries: np.ndarray) -> np.ndarray:
        return np.arange(_IDS_PER_CACHED_WORD) < entries["size"][:, None]

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token ids for those hits."""
        entries = self._slots.take((hashes % _CACHED_WORDS).view(np.int64))
        is_cached = entries["hash"] == hashes
        entries = entries.compress(is_cached)
        ids = entries["ids"][self._in_use(entries)].astype(np.int32)
        return is_cached, pa.ListArray.from_arrays(
            sizes_to_bounds(entries["size"]), ids
        )

    def remember(self, hashes: np.ndarray, ids: pa.ListArray) -> None:
        """Cache the words whose token ids fit in a slot."""
        sizes = pc.list_value_length(ids).to_numpy()
        fits = sizes <= _IDS_PER_CACHED_WORD
        entries = np.zeros(fits.sum(), self._slots.dtype)
        entries["hash"], entries["size"] = hashes[fits], sizes[fits]
        entries["ids"][self._in_use(entries)] = ids.filter(fits).flatten().to_numpy()
        self._slots.put((hashes[fits] % _CACHED_WORDS).view(np.int64), entries)


class TokenEncoder:
    """Tokenizer built from a JSON ``definition``. Never adds special tokens or truncates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = encodes_word_by_word(definition)
        self._spellings = (
            _letter_spellings(self._tokenizer) if self._word_by_word else {}
        )
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    @cached_property
    def _cache(self) -> _WordCache:
        """The word cache, created lazily on the worker to keep it out of the broadcast."""
        return _WordCache(self._id_type)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ranges = split_by_size(pc.binary_length(texts).to_numpy() + 1, _BYTES_PER_CALL)
        encodings = (
            e for start, end in ranges for e in encode(texts[start:end].to_pylist())
        )
        return pa.array((encoding.ids for encoding in encodings), _ID_LIST_TYPE)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        remainder = pc.utf8_ltrim(words, "".join(map(chr, self._spellings)))
        mappable = pc.and_not(pc.equal(remainder, ""), pc.equal(words, ""))
        mappable = mappable.to_numpy(zero_copy_only=False)
        mapped = (
            word.translate(self._spellings)
            for word in words.filter(mappable).to_pylist()
        )
        tokens = map(self._tokenizer.model.tokenize, mapped)
        fast_path_ids = pa.array(
            ([token.id for token in word] for word in tokens), _ID_LIST_TYPE
        )
        return _interleave(
            mappable, fast_path_ids, self._tokenize(words.filter(~mappable))
        )

    def _recall_words(self, words: pa.Array) -> pa.ListArray:
        hashes = string_hashes(words)
        is_cached, cached_ids = self._cache.recall(hashes)
        new_ids = self._tokenize_words(words.filter(~is_cached))
        self._cache.remember(hashes[~is_cached], new_ids)
        return _interleave(is_cached, cached_ids, new_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._word_by_word:
            ids_by_text = self._tokenize(texts)
            return ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()
        vocabulary, words = distinct_words(_separate_punctuation(texts))
        ids_by_word = self._recall_words(vocabulary).take(words.values)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.bounds],
        )
