"""Tests for BPE: parity with the tokenizers library and lossless round trips."""

from __future__ import annotations

import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millwright.llm.bpe import (
    Vocabulary,
    decode,
    decode_ids,
    encode,
    encode_texts,
    round_trip,
)
from millwright.llm.queries import token_round_trip
from tests.compare import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    make_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"a =0\n\t'é😀\xa0\x85\x1c\u3000",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_tokenizers_library_and_round_trips(
    vocabulary, library_ids, texts
):
    encoded = encode_texts(vocabulary, pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert decode_ids(vocabulary, encoded).to_pylist() == texts


def test_edge_cases_round_trip_across_multiple_indexes(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        "=" * 777,
        random_text(0, 50_000),
        "x\u0558's 1\u088f",
        "one",
    ]
    docs = with_clashing_columns(make_documents(spark, texts), "token_ids", "decoded")
    decoded = decode(encode(docs.coalesce(1), vocabulary, index_bytes=100), vocabulary)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("apply(") == 2, "one encoding and one decoding"
    expected = [
        (doc_id, library_ids(text), text or "") for doc_id, text in enumerate(texts)
    ]
    for result in (decoded, round_trip(docs.coalesce(1), vocabulary, index_bytes=100)):
        assert_rows(result.select("doc_id", "token_ids", "decoded"), expected)
        assert_clashing_columns_intact(result)
    assert decode(encode(make_documents(spark, []), vocabulary), vocabulary).isEmpty()


def test_decode_handles_invalid_token_sequences(spark, vocabulary, library_ids):
    partial_emoji_ids = library_ids("😀")[:1]
    rows = [(None,), ([None, -1, 10**6, *library_ids("ok")],), (partial_emoji_ids,)]
    decoded = decode(make_df(spark, "token_ids array<int>", rows), vocabulary)
    assert_rows(
        decoded.select("decoded"), [("",), ("ok",), ("\N{REPLACEMENT CHARACTER}",)]
    )


def test_round_trip_query_returns_expected_digests(spark, data_dir, library_ids):
    folder = str(data_dir / "sf0.01")
    expected = []
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library_ids(doc.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        expected.append(
            (doc.doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert_rows(token_round_trip(spark, folder), expected)


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(path.with_name("word_bpe_49k.json"))
