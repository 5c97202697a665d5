"""Pipeline that turns raw documents into the token ids of a training mix.

The stages filter toxic documents, deduplicate lines, drop near-duplicate documents, resample the
sources to their target weights, and tokenize the result. Each stage is materialized before the
next one runs.

Texts are never truncated, and an empty corpus produces empty output. Any column may contain nulls:
null ids sort last and a null source is treated as a separate source. Duplicate rows are removed in
the third stage. The first four stages pass through all extra columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from listpanel.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from listpanel.llm.line_dedup import dedup_lines
from listpanel.llm.mixing import mix_sources
from listpanel.llm.near_dedup import drop_near_duplicates
from listpanel.llm.queries import PRODUCTION_MIX, load_production_tokenizer
from listpanel.llm.tables import read_table, saved
from listpanel.llm.terms import SMALL_ARROW_BATCH_CONF
from listpanel.llm.toxicity import drop_toxic, fit_toxicity_model
from listpanel.session import settings
from listpanel.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the ``labels`` table.

    If there are no labels, all documents are kept. Null and empty texts are scored using only the
    classifier's bias term.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines and recompute ``n_chars``.

    Documents left blank by this are dropped. Documents that were already null or blank are kept.
    """
    deduped_df = dedup_lines(
        stash_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    filtered_df = deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return restore_input_columns(
        filtered_df, docs, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the production mix weights. Texts with no words are excluded."""
    return mix_sources(docs, **PRODUCTION_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and ``n_tokens``, and flag whether it round-trips.

    Null text is treated as empty. This stage runs eagerly because the Arrow batch size for the
    Python workers only takes effect if it is set while the job executes.
    """
    round_trip = load_production_tokenizer(spark).round_trip("text").alias("round_trip")
    encoded_df = docs.select("doc_id", "source", "text", round_trip).select(
        "doc_id",
        "source",
        "round_trip.token_ids",
        size("round_trip.token_ids").cast("long").alias("n_tokens"),
        (col("round_trip.decoded") == text_or_empty().cast("binary")).alias(
            "round_trips"
        ),
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        return materialize(encoded_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""

    # Each stage runs the previous one inside its own scope, so intermediate tables are cleaned up
    # as soon as they have been consumed.
    @saved
    def run_stages(docs: DataFrame, stage_count: int) -> DataFrame:
        input_df = run_stages(docs, stage_count - 1) if stage_count > 1 else docs
        _, stage = STAGES[stage_count - 1]
        return stage(spark, input_df, sf_dir)

    return run_stages(read_table(spark, sf_dir, "documents"), len(STAGES))
