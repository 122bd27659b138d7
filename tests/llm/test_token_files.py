"""Tests for token file contents against the reference tokenizer, and for their storage layout."""

import json
import os
import random
import struct
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartloom.llm import token_encoder, token_files
from chartloom.llm.queries import export_tokens
from chartloom.llm.token_encoder import encodes_word_by_word
from chartloom.llm.token_files import StorageLayout, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    random_text,
)
from tests.support import collect_rows

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
FRAGMENTS = [*" \t\n\x0b\u00a0\u2003\x85\x1c\u0301'sT1ΣİÉ😀!.=\u0338"]
FRAGMENTS += ["'ll", "<|endoftext|>", "word"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fuzzed_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *(random_text(rng, 300, lang) for lang in [*SYLLABLES] * 30),
    ]


@pytest.mark.parametrize("name, by_word", [(BY_WORD, True), (BY_BYTE, False)])
def test_files_contain_reference_token_ids_in_order(
    spark, tmp_path, texts, name, by_word
):
    assert encodes_word_by_word(Path(get_tokenizer_path(name)).read_text()) == by_word
    docs = create_documents_df(
        spark, [(7 * n - 50, text) for n, text in enumerate(texts)]
    )
    write_token_files(docs, str(tmp_path), get_tokenizer_path(name), 2, n_shards=4)
    expected = reference_encode(name, texts)
    files = sorted(tmp_path.glob("tokens/*.parquet"))
    assert len(files) == 4
    assert [
        ids for f in files for ids in pq.read_table(f)["token_ids"].to_pylist()
    ] == expected
    token_spans = collect_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    sizes = list(map(len, expected))
    assert token_spans == [
        (7 * n - 50, sum(sizes[:n]), size) for n, size in enumerate(sizes)
    ]


@pytest.mark.parametrize("cached_words", [7, 2**16])
def test_token_ids_are_stable_across_cache_hits_and_evictions(
    monkeypatch, texts, cached_words
):
    monkeypatch.setattr(token_encoder, "_CACHED_WORDS", cached_words)
    encoder = token_encoder.TokenEncoder(Path(get_tokenizer_path(BY_WORD)).read_text())
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts).fill_null(""))
        actual = pa.ListArray.from_arrays(offsets, ids).to_pylist()
        assert actual == [ids[:-1] for ids in reference_encode(BY_WORD, texts)]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_storage_layout_is_applied_to_parquet_files(
    spark, tmp_path, encoding, stored_as
):
    rng = random.Random(2)
    docs = create_documents_df(spark, [(n, random_text(rng, 300)) for n in range(300)])
    layout = StorageLayout(encoding, row_group_bytes=40_000, page_bytes=8_000)
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(BY_WORD), 2, layout=layout, n_shards=1
    )
    (footer,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    assert footer.num_row_groups > 1
    doc_id_column, *_, token_ids_column = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert stored_as in token_ids_column.encodings
    assert token_ids_column.total_compressed_size < 60_000
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index


def test_range_reads_filter_by_start_and_metadata_reads_prune_token_ids(
    spark, tmp_path, texts, capsys
):
    docs = create_documents_df(spark, [(n, text, "ka") for n, text in enumerate(texts)])
    path = str(tmp_path)
    write_token_files(
        docs, path, get_tokenizer_path(BY_WORD), 2, ["lang", "start"], n_shards=5
    )
    all_rows = collect_rows(read_token_files(spark, path), "start", "doc_id")
    for start, stop in [
        (0, 3),
        (3, all_rows[200][0]),
        (all_rows[200][0], 10**9),
        (-5, 0),
    ]:
        range_df = token_files.read_token_range(spark, path, start, stop)
        assert collect_rows(range_df, "start", "doc_id") == [
            r for r in all_rows if start <= r[0] < stop
        ]
    metadata_df = (
        read_token_files(spark, path).filter("doc_id = 5").select("metadata.*")
    )
    assert collect_rows(metadata_df) == [("ka", "extra")]
    metadata_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,5)" in plan and "token_ids" not in plan


def test_sorts_null_ids_first_and_breaks_ties_by_text(spark):
    rows = [(None, "z"), (1, "a"), (1, "a"), (1, "b")]
    actual = collect_rows(
        export_tokens(create_documents_df(spark, rows)), "start", "doc_id", "ids_crc32"
    )
    checksums = [
        zlib.crc32(struct.pack("<2I", *ids))
        for ids in reference_encode(BY_WORD, "zaab")
    ]
    assert actual == [
        (2 * n, rows[n][0], checksum) for n, checksum in enumerate(checksums)
    ]


def test_empty_input_produces_empty_dataset(spark):
    assert export_tokens(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("splitter", [None, "Whitespace", "BertPreTokenizer"])
@pytest.mark.parametrize(
    "steps", ["", "NFC Lowercase", "Lowercase NFC", "NFD", "NFD StripAccents"]
)
def test_normalized_words_match_reference_token_ids(splitter, steps):
    config = json.loads(Path(get_tokenizer_path(BY_WORD)).read_text())
    normalizers = [{"type": step} for step in steps.split()]
    config["normalizer"] = (
        {"type": "Sequence", "normalizers": normalizers} if steps else None
    )
    config["pre_tokenizer"] = (
        {"type": splitter} if splitter else config["pre_tokenizer"]
    )
    rng = random.Random(1)
    characters = [*map(chr, range(0x600)), *"\u1100\u1161漢😀"]
    words = [
        *characters,
        *("".join(rng.choices(characters, k=3)) for _ in range(20_000)),
        "ΟΔΟΣ",
    ]

    tokenizer_json = json.dumps(config)
    ids, offsets = token_encoder.TokenEncoder(tokenizer_json).encode(pa.array(words))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        words, add_special_tokens=False
    )
    assert encodes_word_by_word(tokenizer_json)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]
