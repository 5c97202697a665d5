"""Words and character n-grams of a batch of texts, as arrays. For use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_in_slices(
    texts: pa.Array,
    work: Callable[[pa.Array], pa.Array],
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``work`` to about ``slice_bytes`` of whole texts at a time, which bounds its memory.

    Texts of similar length share a slice. The results come back in the order of the texts.
    """
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    breaks = np.flatnonzero(np.diff(np.cumsum(sizes[order]) // slice_bytes)) + 1
    results = [work(texts.take(rows)) for rows in np.split(order, breaks)]
    return pa.concat_arrays(results).take(np.argsort(order))


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """The start and stop of consecutive items whose sizes add up to about a limit."""
    breaks = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return pairwise([0, *breaks.tolist(), len(sizes)])


def build_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values gathered into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class TokenizedTexts(NamedTuple):
    """All words of some texts in order, as ``codes`` into their distinct ``vocabulary``.

    ``owners`` has the number of each word's text, and ``counts`` the number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def tokenize_texts(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]
) -> TokenizedTexts:
    """Split at ASCII white space and normalise each distinct word. Empty words are left out."""
    pieces = pc.ascii_split_whitespace(texts)
    written = pc.dictionary_encode(pieces.flatten())
    normal = pc.dictionary_encode(normalize(written.dictionary))
    codes = normal.indices.to_numpy()[written.indices.to_numpy()]
    owners = np.repeat(
        np.arange(len(texts), dtype=np.int32), pieces.value_lengths().to_numpy()
    )
    present = codes != normal.dictionary.index("").as_py()
    owners = owners[present]
    counts = np.bincount(owners, minlength=len(texts))
    return TokenizedTexts(normal.dictionary, codes[present], owners, counts)


class VocabularyChars:
    """The characters of a vocabulary end to end, each word between two boundary marks."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self.lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        words = build_list_array(vocabulary.cast(pa.string()), [len(vocabulary)])
        joined = (
            f" {pc.binary_join(words, '  ')[0].as_py()} " if len(vocabulary) else ""
        )
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    def ngrams(self, sizes: range, bits: int) -> Iterator[np.ndarray]:
        """For each size, the hash bucket of the n-gram that starts at every character.

        Buckets are below ``2**bits``. That number itself marks an n-gram that overruns its word.
        """
        room = np.repeat(self.ends, self.lengths) - np.arange(len(self._points))
        hashes = np.full(len(self._points), GOLDEN_RATIO_64)
        for size in range(1, sizes.stop):
            last = self._points[size - 1 :]
            hashes[: len(last)] ^= last
            hashes *= GOLDEN_RATIO_64
            if size in sizes:
                buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
                yield np.where(room >= size, buckets, 1 << bits)

    def sum_by_word(self, value_at_character: np.ndarray) -> np.ndarray:
        """For each word, the sum of the values or rows at its characters."""
        return np.add.reduceat(value_at_character, self.starts)


def spans_to_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
