"""Exact document deduplication, ignoring whitespace, using two-pass Bloom filtering.

The first pass hashes every text and builds a Bloom filter of potentially duplicated digests. The
second pass shuffles only the rows that match the filter and groups them by their full SHA-256
digest. All other rows are guaranteed to be unique and skip the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    nullif,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from listpanel.llm.bloom import build_duplicate_filter
from listpanel.llm.columns import MAX_ID, restore_input_columns, stash_input_columns
from listpanel.llm.tables import saved
from listpanel.operators.skew import lookup_join
from listpanel.sources.scratch import materialize, materialize_counted

WHITE_SPACE = " \t\n\v\f\r"
FILTER_BYTES = 32 << 20


@saved
def exact_duplicates(docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Full texts are compared with ASCII whitespace removed, so null, empty and blank texts form one
    group. Each group keeps the text with the most characters, with ties broken by smallest id.
    Null ids sort last. Identical rows all count toward ``group_size`` and get the same result.
    Other columns are ignored, and empty input produces empty output. ``filter_bytes`` caps the size
    of the broadcast filter; it affects how many rows are shuffled, but never the result.
    """
    fingerprints, is_candidate, groups = _find_duplicate_candidates(docs, filter_bytes)
    singleton_columns = {"group_size": lit(1).cast("long"), "keeper": col("claim")}
    singletons = fingerprints.filter(~is_candidate).withColumns(singleton_columns)
    candidates = lookup_join(fingerprints.filter(is_candidate), groups, ["digest"])
    return singletons.unionByName(candidates).select(
        "doc_id",
        nullif(col("keeper.doc_id"), lit(MAX_ID)).alias("keep_id"),
        "group_size",
        (col("claim") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


@saved
def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Keep one unmodified row per :func:`exact_duplicates` group, even if rows are identical."""
    _, is_candidate, groups = _find_duplicate_candidates(docs, filter_bytes)
    df = stash_input_columns(docs, **_fingerprint_columns())
    retained_keys = groups.select("digest", col("keeper").alias("claim"))
    retained = df.filter(is_candidate).join(
        retained_keys, ["digest", "claim"], "left_semi"
    )
    return restore_input_columns(
        df.filter(~is_candidate).unionByName(retained.dropDuplicates(["digest"])), docs
    )


def _fingerprint_columns() -> dict[str, Column]:
    """Build the ``digest`` and the ``claim`` sort key. Each group keeps the row that sorts first."""
    text = coalesce("text", lit(""))
    normalized_text = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc_id")
    return {
        "digest": unhex(sha2(normalized_text, 256)),
        "claim": struct((-length(text)).alias("shortness"), doc_id),
    }


def _find_duplicate_candidates(
    docs: DataFrame, filter_bytes: int
) -> tuple[DataFrame, Column, DataFrame]:
    """Return the fingerprints, the duplicate-candidate predicate and the candidates grouped by digest."""
    columns = (column.alias(name) for name, column in _fingerprint_columns().items())
    fingerprints, row_count = materialize_counted(docs.select("doc_id", *columns))
    digest_hash = xxhash64("digest")
    is_candidate = build_duplicate_filter(
        fingerprints.select(digest_hash), row_count, filter_bytes
    )(digest_hash)
    aggs = count("*").alias("group_size"), F.min("claim").alias("keeper")
    return (
        fingerprints,
        is_candidate,
        materialize(fingerprints.filter(is_candidate).groupBy("digest").agg(*aggs)),
    )
