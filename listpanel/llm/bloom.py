"""A Bloom filter for detecting hashes that may be duplicated in a table.

Each hash sets one bit in each of the four lanes of a single 64-bit word. Every task tracks the bits
set at least once (``seen``) and more than once (``twice``). When two partial filters are merged,
bits seen in both are also added to ``twice``. A duplicate hash always has all its bits in
``twice``, so there are no false negatives. The false positive rate is about 0.5%.

The merged filter grows with the table, so it is partitioned across tasks by word range. Only words
that can produce a match are collected, folded into an array of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col

from listpanel.llm.terms import run_starts
from listpanel.llm.words import build_list_array

_LANES = np.arange(4)
_LANE_BITS = 16
_HASHES_PER_WORD = 4
_WORDS_PER_RANGE = 1 << 20
_BATCHES_PER_CHUNK = 64


def build_duplicate_filter(
    hashes: DataFrame, row_count: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a predicate that is true for every duplicate hash in a single-column DataFrame.

    The filter is sized for ``row_count`` rows, and at most ``max_bytes`` are broadcast. The false
    positive rate rises if the duplicates exceed that capacity.
    """
    num_words = 1 << (row_count // _HASHES_PER_WORD).bit_length()
    folded_filter = np.zeros(
        min(num_words, 1 << max(max_bytes.bit_length() - 4, 0)), np.int64
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch[0].to_numpy() for batch in islice(batches, _BATCHES_PER_CHUNK)
        ]:
            yield _build_partial_filter(np.concatenate(chunk), num_words)

    schema = "range long, words array<long>, seen array<long>, twice array<long>"
    candidate_words = (
        hashes.mapInArrow(build_partial_filters, schema)
        .groupBy("range")
        .applyInArrow(_merge_partial_filters, "word long, twice long")
        .groupBy(col("word") % len(folded_filter))
        .agg(bit_or("twice"))
    )
    word_indices, masks = (column.to_numpy() for column in candidate_words.toArrow())
    folded_filter[word_indices] = masks
    broadcast_filter = hashes.sparkSession.sparkContext.broadcast(folded_filter)

    @arrow_udf("boolean")
    def may_repeat(query_hashes: pa.Array) -> pa.Array:
        positions = _bit_positions(query_hashes.to_numpy(), len(broadcast_filter.value))
        return pa.array(
            (broadcast_filter.value[positions >> 6] >> (positions & 63) & 1).all(axis=1)
        )

    return may_repeat


def _bit_positions(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Return the four bit positions for each hash. ``num_words`` must be a power of two."""
    lane_offsets = hashes[:, None] >> (4 * _LANES) & (_LANE_BITS - 1)
    word_indices = hashes[:, None] >> _LANE_BITS & (num_words - 1)
    return word_indices * 64 + _LANES * _LANE_BITS + lane_offsets


def _build_partial_filter(hashes: np.ndarray, num_words: int) -> pa.RecordBatch:
    """Build a sparse partial filter from the given hashes, with one row per word range."""
    positions, counts = np.unique(_bit_positions(hashes, num_words), return_counts=True)
    word_starts = run_starts(positions >> 6)
    masks = 1 << (positions & 63)
    word_indices = positions[word_starts] >> 6
    columns = {
        "words": word_indices,
        "seen": np.bitwise_or.reduceat(masks, word_starts),
        "twice": np.bitwise_or.reduceat(masks * (counts > 1), word_starts),
    }
    range_ids, sizes = np.unique(word_indices // _WORDS_PER_RANGE, return_counts=True)
    list_columns = {
        name: build_list_array(values, sizes) for name, values in columns.items()
    }
    return pa.record_batch({"range": range_ids, **list_columns})


def _merge_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a range's partial filters, keeping only words with a ``twice`` bit in every lane."""
    seen, twice = np.zeros((2, _WORDS_PER_RANGE), np.int64)
    for batch in batches:
        range_start = batch["range"][0].as_py() * _WORDS_PER_RANGE
        word_indices, batch_seen, batch_twice = (
            batch[name].flatten().to_numpy() for name in ("words", "seen", "twice")
        )
        for start, stop in pairwise(
            [0, *np.cumsum(batch["words"].value_lengths()).tolist()]
        ):
            offsets = word_indices[start:stop] - range_start
            twice[offsets] |= (
                batch_twice[start:stop] | seen[offsets] & batch_seen[start:stop]
            )
            seen[offsets] |= batch_seen[start:stop]
    candidate_offsets = np.flatnonzero(
        twice.view(np.uint16).reshape(-1, len(_LANES)).all(axis=1)
    )
    yield pa.record_batch(
        {"word": range_start + candidate_offsets, "twice": twice[candidate_offsets]}
    )
