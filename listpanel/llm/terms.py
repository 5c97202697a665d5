"""Term tokenization and batched term frequency counting within a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from listpanel.llm.words import tokenize_texts, iter_chunk_bounds

# Spark's default Arrow batches take up to 64 MB in both the JVM and the Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_SPLIT_BYTES = 1 << 20


class TermCounts(NamedTuple):
    """Term frequencies per text, sorted by term code and then by text index (``owners``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TermTokenizer:
    """Splits text into maximal runs of letters, non-ASCII characters and, optionally, digits.

    Only ASCII letters are lowercased.
    """

    digits: bool = True

    @property
    def _characters(self) -> str:
        return string.ascii_lowercase + (string.digits if self.digits else "")

    def terms(self, text: Column) -> Column:
        """Extract the terms of a text in order, including duplicates."""
        lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        pattern = rf"[{self._characters}\x{{80}}-\x{{10FFFF}}]++"
        return regexp_extract_all(lowercased, lit(pattern), 0)

    def count(self, texts: pa.Array) -> TermCounts:
        """Count terms, as defined by ``terms``, in a non-empty array of non-null texts.

        Tokenizing takes about 20 times the input size in memory, so it runs one slice at a time.
        """
        slices = iter_chunk_bounds(pc.binary_length(texts).to_numpy(), _SPLIT_BYTES)
        partial_counts = [
            self._count_slice(texts[start:stop], start) for start, stop in slices
        ]
        vocabularies, codes, text_indices, counts = zip(*partial_counts)
        merged_vocab = pc.dictionary_encode(pa.concat_arrays(vocabularies))
        code_maps = np.split(
            merged_vocab.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
        )
        codes = np.concatenate(
            [code_map[local_codes] for code_map, local_codes in zip(code_maps, codes)]
        )
        order = np.argsort(codes, kind="stable")
        columns = codes, np.concatenate(text_indices), np.concatenate(counts)
        return TermCounts(
            merged_vocab.dictionary, *(column[order] for column in columns)
        )

    def _count_slice(self, texts: pa.Array, text_offset: int) -> TermCounts:
        term_bytes = self._characters.encode() + bytes(range(0x80, 0x100))
        translation_table = bytes(
            byte if byte in term_bytes else ord(" ")
            for byte in bytes(range(0x100)).lower()
        )
        compacted = pa.concat_arrays([texts])
        _, offsets, data = compacted.buffers()
        buffers = [
            None,
            offsets,
            pa.py_buffer(data.to_pybytes().translate(translation_table)),
        ]
        normalized = pa.Array.from_buffers(
            texts.type, len(texts), buffers, offset=compacted.offset
        )
        words = tokenize_texts(normalized, lambda tokens: tokens)
        keys = words.codes.astype(np.int64) << 32 | words.owners
        keys, counts = np.unique(keys, return_counts=True)
        columns = keys >> 32, (keys & 0xFFFFFFFF) + text_offset, counts
        return TermCounts(
            words.vocabulary, *(column.astype(np.int32) for column in columns)
        )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches to at most ``max_rows`` rows and about ``target_bytes`` of ``text`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), -(-target_bytes // max_rows)
        )
        while len(batch):
            cumulative_bytes = buffered_bytes + np.cumsum(row_sizes)
            num_rows = min(
                np.searchsorted(cumulative_bytes, target_bytes) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            buffered_bytes = cumulative_bytes[num_rows - 1]
            batch = batch[num_rows:]
            row_sizes = row_sizes[num_rows:]
            if buffered_bytes >= target_bytes:
                chunk = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield chunk
    if buffer:
        yield pa.concat_batches(buffer)
    # The worker outlives its task, so release this memory for the executor's later stages.
    pa.default_memory_pool().release_unused()


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
