"""Tests for byte-level BPE, using tiktoken as the reference. All texts are synthetic."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from listpanel.llm import bpe, queries
from listpanel.llm.bpe import (
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    Vocabulary,
    encode_pretoken,
)
from listpanel.llm.tables import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_words

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "",
    "It's   spaced\n\n\tout ",
    "<|endoftext|> 𠮷野家 👩\u200d👩\u200d👧 e\u0301\x00\x1c\x1f \x85\u00a0\u2028x \ufeff",
    "a" * 30_001,
    "ab" * 10_000 + "0" * 5_000,
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def test_rank_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(), []
    for rank, position in [(70_000, 1), (256, 9), (256, 2), (255, 5)]:
        queue.push(rank, position)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 7)
    assert popped == [(255, 5), (256, 2), (0, 7), (256, 9), (70_000, 1)]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 100 * n for n, token in enumerate(tokens)
    }
    assert encode_pretoken(text.encode(), ranks) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_unicode_splitting_matches_tiktoken(ranks):
    texts = [
        f"a{chr(codepoint)}  {chr(codepoint)}1"
        for codepoint in [*range(0x800), *range(0x2000, 0x3100)]
    ]
    expected = make_tiktoken_encoding(ranks).encode_ordinary_batch(texts, num_threads=1)
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_rare_words_do_not_accumulate_python_objects():
    vocabulary = Vocabulary(BYTE_RANKS)
    first, second = (" ".join(map(str, range(n, n + 70_000))) for n in (0, 70_000))
    vocabulary.encode(pa.array([first]))
    blocks_before = sys.getallocatedblocks()
    vocabulary.encode(pa.array([second]))
    assert sys.getallocatedblocks() - blocks_before < 5_000


@pytest.mark.parametrize(
    ("slots", "room"), [(4096, 1 << 20), (64, 1 << 20), (4096, 500)]
)
def test_token_ids_are_independent_of_cache_size(ranks, monkeypatch, slots, room):
    monkeypatch.setattr(bpe, "_DICT_PIECES", 5)
    monkeypatch.setattr(bpe, "_RECORD_SLOTS", slots)
    monkeypatch.setattr(bpe, "_RECORD_BYTES", room)
    words = random_words(random.Random(3), 2_000, "abé𠮷")
    texts = [*EDGE_CASE_TEXTS[:3], "𠮷" * 32, " ".join(words)] * 2
    expected = make_tiktoken_encoding(ranks).encode_ordinary_batch(texts, num_threads=1)
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_long_texts_are_encoded_in_single_row_batches(spark):
    class BatchSizeVocabulary(Vocabulary):
        def encode(self, texts):
            return pa.array([[len(texts)]] * len(texts), pa.list_(pa.int32()))

    docs = spark.range(0, 6, 1, 1).selectExpr("repeat(string(id), 500000) AS text")
    result = docs.select(
        Tokenizer(spark, BatchSizeVocabulary(BYTE_RANKS)).round_trip("text")[
            "token_ids"
        ]
    )
    assert [ids for (ids,) in result.collect()] == [[1]] * 6


def test_edge_case_texts_round_trip(spark, ranks):
    tokenizer = queries.load_production_tokenizer(spark)
    encoding = make_tiktoken_encoding(ranks)
    docs = documents(
        spark, [(None, text) for text in [None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:2]]]
    )
    encoded = docs.select("text", tokenizer.encode("text").alias("ids"))
    for text, ids, decoded in collect_rows(
        encoded.withColumn("bytes", tokenizer.decode("ids"))
    ):
        assert ids == encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_unknown_ids_decode_to_null(spark):
    ids = make_df(
        spark, "ids ARRAY<INT>", [([0],), (None,), ([0, None],), ([-1],), ([10**6],)]
    )
    decoded = ids.select(queries.load_production_tokenizer(spark).decode("ids"))
    assert collect_rows(decoded) == [(b"!",), (b"",), (None,), (None,), (None,)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_hashes_ids_and_decoded_text(spark, small_data, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = encoding.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(queries.token_round_trip(spark, small_data), expected)
