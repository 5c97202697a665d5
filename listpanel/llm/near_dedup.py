"""Near-duplicate document detection using fast similarity sketching (Dahlgaard et al. 2017).

Each round hashes every shingle of a text to one sketch bin, and each bin keeps the minimum value
from the earliest round that hit it. Long texts fill the sketch in one round. Short texts continue
until it is full, which the final rounds guarantee by visiting the bins sequentially. Bins match
with probability equal to the Jaccard similarity and have the same concentration as independent
MinHashes, so LSH banding finds the candidates. Every link is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, first, lit, nullif, xxhash64

from listpanel.llm.columns import (
    MAX_ID,
    document_key,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from listpanel.llm.linking import SMALL_ROW_GROUP_OPTIONS, find_similar_components
from listpanel.llm.tables import saved
from listpanel.llm.terms import SMALL_ARROW_BATCH_CONF
from listpanel.llm.words import (
    GOLDEN_RATIO_64,
    map_in_slices,
    build_list_array,
    tokenize_texts,
    iter_chunk_bounds,
)
from listpanel.operators.skew import find_hot_keys
from listpanel.session import settings
from listpanel.sources.scratch import materialize, materialize_counted

_EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_SKETCH_SLICE_BYTES = 2 << 20


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO_64
    values ^= values >> _HALF_BITS
    values *= GOLDEN_RATIO_64
    values ^= values >> _HALF_BITS
    return values


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with at least one word but fewer than ``width`` forms a single shingle.
    """
    tokens = tokenize_texts(texts, pc.ascii_lower)
    vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        tokens.codes
    ]
    end_offsets = np.cumsum(tokens.counts)
    remaining_words = end_offsets[tokens.owners] - np.arange(len(word_hashes))
    shingle_hashes = word_hashes
    for offset in range(1, width):
        shingle_hashes = _mix_hashes(shingle_hashes) ^ (
            np.roll(word_hashes, -offset) * (remaining_words > offset)
        )
    shingle_sets = []
    for count, end in zip(tokens.counts.tolist(), end_offsets.tolist()):
        hashes = np.sort(shingle_hashes[end - count : end][: max(count - width + 1, 1)])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def compute_similarity_sketches(
    shingle_sets: list[np.ndarray], bins: int
) -> np.ndarray:
    """Return one sketch of ``bins`` values per shingle set. Only empty sets leave empty bins."""
    sketches = np.full((len(shingle_sets), bins), _EMPTY_BIN)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    shingles, active_rows = np.concatenate(
        [np.empty(0, np.uint64), *shingle_sets]
    ), np.flatnonzero(sizes)
    for round_idx in range(2 * bins):
        if not len(active_rows):
            break
        hashes = _mix_hashes(shingles + np.uint64(round_idx))
        bin_indices = ((hashes >> _HALF_BITS) * np.uint64(bins) >> _HALF_BITS).view(
            np.int64
        )
        flat_indices = np.repeat(active_rows * bins, sizes[active_rows])
        flat_indices += bin_indices if round_idx < bins else round_idx - bins
        np.minimum.at(
            sketches.ravel(),
            flat_indices,
            (hashes & _LOW_HALF_MASK) | np.uint64(round_idx << 32),
        )
        has_empty_bin = sketches[active_rows].max(axis=1) == _EMPTY_BIN
        shingles, active_rows = (
            shingles[np.repeat(has_empty_bin, sizes[active_rows])],
            active_rows[has_empty_bin],
        )
    return sketches


@dataclass(frozen=True)
class DocumentSimilarity:
    """Match texts whose sets of word shingles reach a Jaccard ``threshold``.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. With the default
    banding, the false negative rate for a pair at the threshold is about one in a million.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 48
    band_rows: int = 6

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's shingle count (``n_shingles``) and LSH ``bands``."""

        def sketch_slice(texts: pa.Array) -> pa.Array:
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            sketches = compute_similarity_sketches(
                shingle_sets, self.bands * self.band_rows
            )
            band_hashes = np.tile(
                np.arange(self.bands, dtype=np.uint64), len(shingle_sets)
            )
            for row in sketches.reshape(-1, self.band_rows).T:
                band_hashes = _mix_hashes(band_hashes) ^ row
            bands = build_list_array(
                band_hashes.view(np.int64), np.full(len(shingle_sets), self.bands)
            )
            shingle_counts = pa.array(map(len, shingle_sets), pa.int64())
            return pa.StructArray.from_arrays(
                [shingle_counts, bands], ["n_shingles", "bands"]
            )

        @arrow_udf("n_shingles long, bands array<long>")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return map_in_slices(texts, sketch_slice, _SKETCH_SLICE_BYTES)

        return sketch_texts(text)

    def prepare(self, text: Column) -> Column:
        """Return the text unchanged, since :meth:`contrast` shingles both sides of each pair."""
        return text

    def contrast(self, pairs: DataFrame) -> DataFrame:
        """Diff each ``text`` against its pivot, adding ``size``, ``extra`` and ``missing``."""

        @arrow_udf("size long, extra array<long>, missing array<long>")
        def diff_texts(pivots: pa.Array, texts: pa.Array) -> pa.Array:
            pair_bytes = (
                pc.binary_length(pivots).to_numpy() + pc.binary_length(texts).to_numpy()
            )
            slices = (
                slice(*bounds)
                for bounds in iter_chunk_bounds(pair_bytes, _SKETCH_SLICE_BYTES)
            )
            return pa.concat_arrays(
                [self._contrast(pivots[rows], texts[rows]) for rows in slices]
            )

        with_diffs = pairs.withColumn("contrast", diff_texts("prepared", "text"))
        return with_diffs.select("*", "contrast.*")

    def _contrast(self, pivots: pa.Array, texts: pa.Array) -> pa.StructArray:
        encoded = pc.dictionary_encode(pa.concat_arrays([pivots, texts]))
        shingle_sets = compute_shingle_sets(encoded.dictionary, self.shingle_words)
        shingle_sets = [shingle_sets[code] for code in encoded.indices.to_pylist()]
        pivot_sets = shingle_sets[: len(pivots)]
        text_sets = shingle_sets[len(pivots) :]

        def subtract(
            left_sets: list[np.ndarray], right_sets: list[np.ndarray]
        ) -> pa.Array:
            diffs = [
                a[b.take(b.searchsorted(a), mode="clip") != a]
                for a, b in zip(left_sets, right_sets)
            ]
            return build_list_array(
                np.concatenate(diffs).view(np.int64), list(map(len, diffs))
            )

        columns = (
            pa.array(map(len, text_sets), pa.int64()),
            subtract(text_sets, pivot_sets),
            subtract(pivot_sets, text_sets),
        )
        return pa.StructArray.from_arrays(columns, ["size", "extra", "missing"])


def find_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is kept. Null texts and texts without words have no shingles and never match. Rows with the same
    id are linked only through their texts, and a null id sorts last. Texts are never truncated.
    Other columns are ignored, and empty input gives empty output.
    """
    return _find_components(docs, similarity).select(
        "doc_id",
        "n_shingles",
        nullif(col("root.doc_id"), lit(MAX_ID)).alias("component_id"),
        (col("key.doc_id") == col("root.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicates` component, even if rows repeat."""
    root_keys = (
        _find_components(docs, similarity).filter("key = root").select("key").distinct()
    )
    unique_docs = stash_input_columns(docs, key=document_key()).dropDuplicates(["key"])
    return restore_input_columns(unique_docs.join(root_keys, "key", "left_semi"), docs)


def _find_components(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    with settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        return _rooted_rows(docs, similarity)


@saved
def _rooted_rows(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``n_shingles`` and component ``root`` key."""
    docs = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    text_hash_cols = ["node", "second_hash"]
    sketched_docs, doc_count = materialize_counted(
        docs.withColumn("sketch", similarity.sketch(col("text"))).select(
            "doc_id",
            "key",
            xxhash64("text").alias("node"),
            xxhash64(lit(1), "text").alias("second_hash"),
            "sketch.*",
        )
    )
    with settings(docs.sparkSession, SMALL_ROW_GROUP_OPTIONS):
        signatures = materialize(
            sketched_docs.filter("n_shingles > 0")
            .groupBy(*text_hash_cols)
            .agg(F.min("key").alias("name"), first("bands").alias("bands"))
        )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        keyed_texts = docs.select(col("key").alias("name"), "text")
        matched_texts = keyed_texts.join(candidates.select("node", "name"), "name")
        return matched_texts.dropDuplicates(["name"])

    roots = signatures.join(
        find_similar_components(signatures, fetch_texts, similarity), "name", "left"
    ).select(*text_hash_cols, coalesce("root", "name").alias("root"))
    members = sketched_docs.drop("bands")
    with_roots = find_hot_keys(members, text_hash_cols, doc_count).lookup(
        members, roots, "left"
    )
    return with_roots.select(
        "doc_id", "key", "n_shingles", coalesce("root", "key").alias("root")
    )
