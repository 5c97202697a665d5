"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of merge ranks.

Encoding and decoding are both column functions, so neither needs a shuffle. The vocabulary is a
static file and is broadcast once. Each row is processed in full regardless of its length, and
independently of other columns and rows.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from listpanel.llm.columns import text_or_empty
from listpanel.llm.shipping import broadcast_model
from listpanel.llm.words import build_list_array, iter_chunk_bounds

# Standard pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 1 << 18
_ID_BYTES = 4

_MAX_CACHED_PRETOKEN_LENGTH = 32
_DICT_PIECES = 1 << 16
_RECORD_BYTES = 24 << 20
_RECORD_SLOTS = 1 << 20

# This byte never occurs in UTF-8, so a cache key cannot match the prefix of a longer pre-token.
_PRETOKEN_SEPARATOR = b"\xff"


class RankQueue:
    """Priority queue of positions, ordered by ascending merge rank and then by position.

    Each active rank has a bucket of positions and a bit in a 256-bit leaf bitmap. A summary bitmap
    has a bit for each non-zero leaf, so two find-first-set operations locate the lowest rank.
    """

    __slots__ = ("_buckets", "_leaves", "_summary")

    def __init__(self) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._leaves: dict[int, int] = {}
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position. Safe to call while the queue is being drained."""
        if rank in self._buckets:
            heapq.heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            leaf = rank >> 8
            self._leaves[leaf] = self._leaves.get(leaf, 0) | 1 << (rank & 255)
            self._summary |= 1 << leaf

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` until the queue is empty."""
        buckets, leaves = self._buckets, self._leaves
        while summary := self._summary:
            leaf = (summary & -summary).bit_length() - 1
            bits = leaves[leaf]
            rank = (leaf << 8) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            position = heapq.heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    self._summary = summary & (summary - 1)
            yield rank, position


def encode_pretoken(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token as token ids, in time nearly linear in its length.

    Tokens form a doubly linked list indexed by start offset. A merge changes both adjacent pairs;
    their stale queue entries are skipped because they no longer match ``pair_ranks``.
    """
    if pretoken in ranks:
        return [ranks[pretoken]]
    size = len(pretoken)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pair_ranks: list[int | None] = [None] * size
    queue = RankQueue()

    def enqueue_pair(start: int, end: int) -> None:
        rank = pair_ranks[start] = ranks.get(pretoken[start:end])
        if rank is not None:
            queue.push(rank, start)

    for start in range(size - 1):
        enqueue_pair(start, start + 2)
    for rank, start in queue.drain():
        if pair_ranks[start] == rank:
            right_start = next_start[start]
            end = next_start[start] = next_start[right_start]
            prev_start[end] = start
            pair_ranks[start] = pair_ranks[right_start] = None
            if end < size:
                enqueue_pair(start, next_start[end])
            if start:
                enqueue_pair(prev_start[start], end)
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return token_ids


class _PretokenCache(dict):
    """Cache that maps pre-tokens to packed token ids, encoding them on a miss.

    Python objects cost about 200 bytes per pre-token, so the dict holds only the first ones seen,
    which include the frequent ones. Later ones are stored as records in a single bounded buffer and
    looked up by linear probing. A record holds the bytes, a separator, the id count and the ids.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        # Offset 0 is reserved to mark an empty slot.
        self._records = bytearray(1)
        self._starts = memoryview(np.zeros(_RECORD_SLOTS, np.uint32))
        self._spare_slots = _RECORD_SLOTS * 3 // 4

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks,)

    def __missing__(self, pretoken: str) -> bytes:
        if len(pretoken) > _MAX_CACHED_PRETOKEN_LENGTH:
            return self._pack(pretoken)
        if len(self) < _DICT_PIECES:
            return self.setdefault(pretoken, self._pack(pretoken))
        records, starts = self._records, self._starts
        key = pretoken.encode() + _PRETOKEN_SEPARATOR
        slot = hash(pretoken) % _RECORD_SLOTS
        while start := starts[slot]:
            if records.startswith(key, start):
                ids_start = start + len(key) + 1
                return records[
                    ids_start : ids_start + _ID_BYTES * records[ids_start - 1]
                ]
            slot = (slot + 1) % _RECORD_SLOTS
        packed = self._pack(pretoken)
        if self._spare_slots and len(records) < _RECORD_BYTES:
            self._spare_slots -= 1
            starts[slot] = len(records)
            records += b"%b%c%b" % (key, len(packed) // _ID_BYTES, packed)
        return packed

    def _pack(self, pretoken: str) -> bytes:
        return array("i", encode_pretoken(pretoken.encode(), self._ranks)).tobytes()


class Vocabulary:
    """Tokens indexed by rank, with the regex that splits text into separately encoded pre-tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())
        self._pattern = regex.compile(pattern)
        self._pieces = _PretokenCache(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a batch as a list of token ids."""
        pretokenized = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        packed = [
            b"".join(map(self._pieces.__getitem__, pretokens))
            for pretokens in pretokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return build_list_array(ids, [len(row) // ids.itemsize for row in packed])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list in a batch to bytes, or to null if it has a null or unknown id."""
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        return pc.binary_join(
            build_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text in a batch and the bytes decoded from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


class Tokenizer:
    """BPE tokenizer backed by a broadcast vocabulary, which caches pre-tokens across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._shared = broadcast_model(spark, vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array.

        Special tokens are not recognized and are encoded as ordinary text. Rows are encoded
        independently, so duplicate rows get identical ids and empty input produces empty output.
        """
        return self._apply(Vocabulary.encode, "array<int>", text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, which may contain incomplete UTF-8 sequences.

        A null array returns empty bytes. An array with a null or unknown id returns null.
        """
        return self._apply(Vocabulary.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's ``token_ids`` and the bytes ``decoded`` from them in a single UDF call."""
        result_type = "token_ids array<int>, decoded binary"
        return self._apply(Vocabulary.round_trip, result_type, text_or_empty(text))

    def _apply(
        self, method: Callable, result_type: str, column: Column | str
    ) -> Column:
        broadcast_vocab = self._shared

        @arrow_udf(result_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start, stop in iter_chunk_bounds(_row_bytes(batch), _SLICE_BYTES):
                    yield method(broadcast_vocab.value, batch[start:stop])

        return tokenize(column)


def _row_bytes(batch: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text or id list."""
    if pa.types.is_nested(batch.type):
        return batch.value_lengths().fill_null(0).to_numpy() * _ID_BYTES
    return pc.binary_length(batch).to_numpy()
