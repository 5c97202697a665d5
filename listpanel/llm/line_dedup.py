"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Exact duplicates are identified by a 128-bit hash and reduced to their first occurrence. Each
distinct line gets a MinHash signature of its character shingles, lines that share an LSH band are
verified by exact Jaccard similarity, and union-find keeps the first line of each component.
"""

from __future__ import annotations

import codecs
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from listpanel.llm.columns import (
    BYTES_PER_CODE_POINT,
    bind_once,
    encode_utf32,
    document_key,
    get_stashed_column,
    restore_input_columns,
    stash_input_columns,
)
from listpanel.llm.linking import SMALL_ROW_GROUP_OPTIONS, find_similar_components
from listpanel.llm.tables import saved
from listpanel.session import settings, get_shuffle_partitions
from listpanel.sources.scratch import materialize

# As in one-permutation hashing, shingles are hashed into bins and each bin supplies a subset of the
# MinHashes. Every shingle still contributes, but only to a few of the min aggregations.
_BINS = 8
_BIN_PAIRS = _BINS // 2
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

_UTF16_UNIT_BYTES = 2

# Hash shingles in batches to take advantage of instruction-level parallelism.
_SHINGLES_PER_BATCH = 8

# MinHash values take more memory than their input lines. With smaller tasks and a larger
# first-level map, Spark's hash aggregation keeps all of them in its code-generated fast hash map.
_SIGNATURE_TASKS_PER_PARTITION = 4
_SIGNATURE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    **SMALL_ROW_GROUP_OPTIONS,
}

_LINKING_SETTINGS = {
    # Line keys are structs, which are slow to sort. Let AQE use a shuffled hash join instead when
    # every partition on the build side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # The materialized tables are mostly hashes, which gain nothing from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose sets of ``shingle_chars``-grams reach a Jaccard ``threshold``.

    With the default banding, the false negative rate is about 0.2% for a pair at the threshold and
    about one in a million at a similarity of 0.9. Shingles are compared by their 64-bit hashes.
    """

    shingle_chars: int = 8
    threshold: Fraction = Fraction(4, 5)
    bands: int = 16
    band_rows: int = 5

    def offsets(self, encoded: Column, char_width: Column) -> Column:
        """Return the 1-based byte offset of each shingle. A short line forms a single shingle."""
        return sequence(lit(1), self.last_offset(encoded, char_width), char_width)

    def last_offset(self, encoded: Column, char_width: Column) -> Column:
        """Return the 1-based byte offset of a line's last shingle."""
        return greatest(length(encoded) - char_width * self.shingle_chars + 1, lit(1))

    def shingle_at(self, encoded: Column, char_width: int, offset: Column) -> Column:
        """Hash the shingle at ``offset`` as UTF-16, regardless of the line's ``char_width``."""
        shingle = substring(encoded, offset, char_width * self.shingle_chars)
        if char_width == BYTES_PER_CODE_POINT:
            with_bom = concat(lit(codecs.BOM_UTF32_BE), shingle)
            shingle = _encode_fixed_width(decode(with_bom, "UTF-32"), _UTF16_UNIT_BYTES)
        return xxhash64(shingle)

    def prepare(self, line: Column) -> Column:
        """Return the distinct shingle hashes of a line."""
        return array_distinct(self._hashes(line))

    def contrast(self, pairs: DataFrame) -> DataFrame:
        """Diff each ``text`` against its pivot, adding ``size``, ``extra`` and ``missing``."""
        diff_cols = {
            "extra": array_except("own", "prepared"),
            "missing": array_except("prepared", "own"),
        }
        shingle_count = size("prepared").cast("long") + size("extra") - size("missing")
        hashed = pairs.withColumn("own", self._hashes(col("text")))
        return hashed.withColumns(diff_cols).withColumn("size", shingle_count)

    def _hashes(self, line: Column) -> Column:
        def hash_encoded(encoded: Column, char_width: int) -> Column:
            offsets = self.offsets(encoded, lit(char_width))
            return transform(
                offsets, lambda offset: self.shingle_at(encoded, char_width, offset)
            )

        def compute_hashes(utf16: Column) -> Column:
            utf32_hashes = bind_once(
                encode_utf32(line),
                lambda utf32: hash_encoded(utf32, BYTES_PER_CODE_POINT),
            )
            return when(
                _is_bmp_only(line, utf16), hash_encoded(utf16, _UTF16_UNIT_BYTES)
            ).otherwise(utf32_hashes)

        return bind_once(_encode_fixed_width(line, _UTF16_UNIT_BYTES), compute_hashes)


def _encode_fixed_width(line: Column, char_width: int) -> Column:
    """Encode a line with ``char_width`` bytes per character for constant-time shingle slicing."""
    return (
        encode(line, "UTF-16BE")
        if char_width == _UTF16_UNIT_BYTES
        else encode_utf32(line)
    )


def _is_bmp_only(line: Column, utf16: Column) -> Column:
    """Check if each character is one UTF-16 code unit, which halves the bytes to copy and hash."""
    return length(utf16) == _UTF16_UNIT_BYTES * length(line)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines in ``text``, adding ``n_lines`` (the original count) and ``n_removed``.

    Lines are split on line feeds and compared with leading and trailing spaces trimmed. In each
    connected component of similar lines, within and across documents, the first by ``doc_id`` and
    position is kept verbatim. Blank lines are always kept. Null and empty texts pass through with a
    line count of 0. Null ids sort last. Rows with the same id and text are treated as one document
    and all get the same result. Lines are never truncated. Other columns are preserved, and empty
    input gives empty output.
    """
    keyed_docs = stash_input_columns(docs, key=document_key())
    text = get_stashed_column(docs, "text")
    with settings(docs.sparkSession, _LINKING_SETTINGS):
        lines_to_keep = _kept_lines(
            keyed_docs.select("key", text.alias("text")), similarity
        )

    lines = col("lines")
    n_lines = col("n_lines")
    remaining_lines = col("left")
    blank_positions = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )
    keep_positions = sort_array(concat(coalesce("kept", array()), blank_positions))
    may_have_duplicates = coalesce(array_size("kept"), lit(0)) < n_lines
    filtered_lines = when(
        may_have_duplicates, transform(keep_positions, lambda i: lines[i])
    )
    # Wrap the rewrite in a generator so that a downstream filter does not re-evaluate it.
    deduplicated = (
        keyed_docs.join(lines_to_keep, "key", "left")
        .withColumn("lines", split(text, "\n"))
        .withColumn("n_lines", when(text != "", size(lines)).otherwise(0))
        .withColumn("left", explode(array(filtered_lines)))
    )
    output_cols = {
        "text": coalesce(array_join(remaining_lines, "\n"), text),
        "n_lines": n_lines,
        "n_removed": coalesce(n_lines - array_size(remaining_lines), lit(0)),
    }
    return restore_input_columns(deduplicated, docs, **output_cols)


def _is_blank(line: Column) -> Column:
    """Check if a line is blank. Testing the first character avoids decoding nearly all lines."""
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")


@saved
def _kept_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the positions of the non-blank lines to keep, as ``kept``, per document ``key``."""
    num_partitions = _SIGNATURE_TASKS_PER_PARTITION * get_shuffle_partitions(
        docs.sparkSession
    )
    signature_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        **_SIGNATURE_SETTINGS,
    }
    with settings(docs.sparkSession, signature_conf):
        signatures = materialize(
            _compute_signatures(_get_distinct_lines(docs), similarity)
        )
    line_key = struct(struct("doc_id", "text_hash").alias("key"), "line").alias("name")
    bands = array(*(f"band_{i}" for i in range(similarity.bands))).alias("bands")

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        def extract_lines(doc_lines: Column) -> Column:
            return transform(
                "wanted",
                lambda line: line.withField(
                    "text", _normalise_line(doc_lines[line["name"]["line"]])
                ),
            )

        candidates_by_doc = candidates.groupBy("name.key").agg(
            collect_list(struct("node", "name"))
        )
        matched_docs = docs.join(candidates_by_doc.toDF("key", "wanted"), "key")
        return matched_docs.select(
            inline(bind_once(split("text", "\n"), extract_lines))
        ).distinct()

    duplicates = find_similar_components(
        signatures.select("node", line_key, bands), fetch_texts, similarity
    )
    duplicate_positions = duplicates.selectExpr("name.key.*", "name.line AS lost")
    # Repartition first: each task holds few lines per document, so map-side aggregation is wasted.
    return (
        signatures.select("doc_id", "text_hash", "line")
        .unionByName(duplicate_positions, allowMissingColumns=True)
        .repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(array_except(collect_list("line"), collect_list("lost")).alias("kept"))
        .select(struct("doc_id", "text_hash").alias("key"), "kept")
    )


def _normalise_line(line: Column) -> Column:
    return make_valid_utf8(trim(line))


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's hash, text and first occurrence as flat columns."""
    return (
        docs.select("key.*", posexplode(split("text", "\n")).alias("line", "text"))
        .filter(~_is_blank(col("text")))
        .withColumn("text", trim("text"))
        .groupBy(
            xxhash64("text").alias("node"), xxhash64(lit(1), "text").alias("check")
        )
        .agg(F.min(struct("doc_id", "text_hash", "line", "text")).alias("first"))
        .select("node", "check", "first.*")
        .withColumn("units", _encode_fixed_width(col("text"), _UTF16_UNIT_BYTES))
    )


def _hash_shingles(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Explode lines into one row per ``shingle`` hash, with the ``offset`` of its batch.

    The last batch is padded with the last shingle. Lines with non-BMP characters use batches of 1.
    """
    text = col("text")
    encoded = col("points")
    is_bmp = col("is_narrow")
    offset = col("offset")
    last_offset = col("last")
    char_width = when(is_bmp, _UTF16_UNIT_BYTES).otherwise(BYTES_PER_CODE_POINT)
    stride = when(is_bmp, _UTF16_UNIT_BYTES * _SHINGLES_PER_BATCH).otherwise(
        BYTES_PER_CODE_POINT
    )
    starts = (
        least(offset + i * _UTF16_UNIT_BYTES, last_offset)
        for i in range(_SHINGLES_PER_BATCH)
    )
    utf16_hashes = array(
        *(similarity.shingle_at(encoded, _UTF16_UNIT_BYTES, start) for start in starts)
    )
    utf32_hashes = array(similarity.shingle_at(encoded, BYTES_PER_CODE_POINT, offset))
    return (
        lines.withColumn("is_narrow", _is_bmp_only(text, col("units")))
        .withColumn("points", when(is_bmp, col("units")).otherwise(encode_utf32(text)))
        .withColumn("last", similarity.last_offset(encoded, char_width))
        .withColumn("offset", explode(sequence(lit(1), last_offset, stride)))
        .withColumn(
            "shingle", explode(when(is_bmp, utf16_hashes).otherwise(utf32_hashes))
        )
    )


def _compute_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's ``node``, its first occurrence, and one hash column per LSH band.

    The input is already partitioned by the grouping keys, so shingles are never shuffled. Those
    keys are hashed and compared for every shingle, so they exclude the line's location, which is
    aggregated from its first batch of shingles only.
    """
    key_cols = ["node", "check"]
    location_cols = ["doc_id", "text_hash", "line"]
    band_rows = similarity.band_rows
    num_rounds = math.ceil(similarity.bands / _BIN_PAIRS)
    # XOR with a mask permutes the hashes. Widely spaced masks tend to select different shingles.
    masks = [
        int(i * _GOLDEN_RATIO % 1 * 2**62)
        for i in range(math.ceil(num_rounds * band_rows / 2))
    ]
    minhashes = [F.min(col("shingle").bitwiseXOR(mask)) for mask in masks]
    location_aggs = [
        expr(f"min({name}) FILTER (WHERE offset = 1) AS {name}")
        for name in location_cols
    ]
    minhashes_by_bin = (
        _hash_shingles(lines, similarity)
        .withColumn("shingle", shiftrightunsigned("shingle", 2))
        .groupBy(*key_cols, col("shingle").bitwiseAND(_BINS - 1).alias("bin"))
        .agg(
            *location_aggs,
            *(minhash.alias(f"least_{i}") for i, minhash in enumerate(minhashes)),
        )
    )

    def hash_partial_band(round_idx: int) -> Column:
        """Hash one bin's part of a band.

        Band rows alternate between two bins, so a short line's band rarely depends on one shingle.
        """
        row_indices = range(round_idx * band_rows, (round_idx + 1) * band_rows)
        cols_by_parity = (
            [f"least_{i // 2}" for i in row_indices if i % 2 == parity]
            for parity in (0, 1)
        )
        even_hash, odd_hash = (
            xxhash64(lit(round_idx), *cols) for cols in cols_by_parity
        )
        return (
            when(col("bin").bitwiseAND(1) == 0, even_hash)
            .otherwise(odd_hash)
            .alias(f"share_{round_idx}")
        )

    def aggregate_band(band_idx: int) -> Column:
        round_idx, bin_pair = divmod(band_idx, _BIN_PAIRS)
        return expr(
            f"bit_xor(share_{round_idx}) FILTER (WHERE bin >> 1 = {bin_pair}) AS band_{band_idx}"
        )

    partial_bands = minhashes_by_bin.select(
        *key_cols, *location_cols, "bin", *map(hash_partial_band, range(num_rounds))
    )
    location = (F.min(name).alias(name) for name in location_cols)
    return (
        partial_bands.groupBy(*key_cols)
        .agg(*location, *map(aggregate_band, range(similarity.bands)))
        .drop("check")
    )
