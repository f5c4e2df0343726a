"""Test Huffman codes against optimal code lengths, and token files against the reference tokenizer's ids."""

from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm import queries, tokenizing
from quoteflow.llm.huffman import HuffmanCode, code_lengths
from quoteflow.llm.token_files import read_token_files, write_token_files
from quoteflow.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    stored,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"aZÉßÿİΣ.,!' \n\x1c\x85\u0301", "'S", "<|endoftext|>"]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_bytes(
    tokenizer_path: str, texts: list[str | None], end_id: int
) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"), "H")


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and 1 <= lengths[1:].min()
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    codes = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = (
        np.dot(code, sorted(counts, reverse=True))
        for code in codes
        if sum(0.5**bits for bits in code) <= 1
    )
    assert np.dot(lengths[1:], counts) == min(costs)


def test_code_is_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]), block_ids=2)
    data, offsets, checkpoints = code.encode(np.array([0, 1, 3, 4, 1]), np.array([5]))
    assert data.tolist() == [0b110_0_111_1, 0b0_0_000000] and checkpoints.tolist() == [
        0,
        4,
        9,
    ]
    assert code.decode(data, offsets, checkpoints[1:2], np.array([2])).tolist() == [
        3,
        4,
    ]


@pytest.mark.parametrize("max_bits", [6, 11, 25])
def test_encode_decode_round_trip(max_bits):
    counts = np.array([0, 1, 7, 8, 9, 0, 1000, 1])
    token_ids = np.random.default_rng(max_bits).integers(0, 40, counts.sum())
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits), block_ids=8)
    assert code.longest == max_bits
    assert np.array_equal(
        code.decode(*code.encode(token_ids, counts), counts), token_ids
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.text(max_size=3) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.goes_by_word and encoder.encode(pa.array(texts)).to_pylist() == list(
        map(encoder.whole, texts)
    )


def test_word_cache_size_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 100)
    encoder.clear()
    text = ", ".join(generate_words(random.Random(11), 1000))
    assert (
        encoder.encode(pa.array([text])).to_pylist() == [encoder.whole(text)]
        and len(encoder) <= 100
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_files_contain_reference_tokens_in_doc_id_order(
    strained, tmp_path, name, end_id
):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in (*range(100), 60_000)),
    ]
    doc_ids = sorted(rng.sample(range(-(2**40), 2**40), len(texts)))
    rows = [*zip(doc_ids, texts), (doc_ids[9], texts[9]), (None, "no id")]
    docs = with_conflicting_columns(documents(strained, rng.sample(rows, len(rows))))
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file(name),
        end_id,
        parts=4,
        max_bits=13,
        block_ids=16,
    )

    expected = reference_token_bytes(tokenizer_file(name), texts, end_id)
    counts = [len(packed) // 4 for packed in expected]
    result = sorted(read_token_files(strained, str(tmp_path)).collect())
    assert result == list(zip(doc_ids, accumulate(counts, initial=0), counts, expected))
    tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert (
        len(tables) == 4
        and [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()]
        == doc_ids
    )
    assert sum(
        len(bits) for table in tables for bits in table["bits"].to_pylist()
    ) < 1.5 * sum(counts)
    assert read_token_files(
        strained, str(tmp_path), F.col("doc_id") == doc_ids[50]
    ).collect() == [result[50]]


@pytest.mark.parametrize("rows", [[], [(5, None)]])
def test_round_trip_with_empty_input_or_single_token(spark, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_file(), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (5, 0, 1, b"\x01\0\0\0")
    ] * len(rows)


def test_sample_index_matches_reference_tokenizer(spark, small_dir):
    docs = sorted(stored(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    result = collect_by_doc_id(queries.token_file_index(spark, small_dir))
    offset = 0
    for doc, packed in zip(
        docs, reference_token_bytes(tokenizer_file(), [doc["text"] for doc in docs], 1)
    ):
        assert list(result[doc["doc_id"]].values())[1:] == [
            offset,
            len(packed) // 4,
            zlib.crc32(packed),
        ]
        offset += len(packed) // 4
