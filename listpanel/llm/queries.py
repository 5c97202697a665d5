"""Queries that run each operator on the full tables of a data directory with production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from listpanel.llm.bpe import Tokenizer, Vocabulary
from listpanel.llm.chat import ChatTemplate, format_chats
from listpanel.llm.divergence import source_divergence
from listpanel.llm.exact_dedup import exact_duplicates
from listpanel.llm.graph_search import find_nearest_neighbours
from listpanel.llm.impact_search import quantize, top_inner_products
from listpanel.llm.language import fit_language_model, identify_languages
from listpanel.llm.lexical_search import build_index, search
from listpanel.llm.line_dedup import dedup_lines
from listpanel.llm.mixing import plan_mix
from listpanel.llm.near_dedup import DocumentSimilarity, find_near_duplicates
from listpanel.llm.pii import PII_KINDS, detect_pii
from listpanel.llm.reply_trees import turns_to_messages
from listpanel.llm.tables import read_table
from listpanel.llm.toxicity import fit_toxicity_model, score_toxicity

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PRODUCTION_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

_QUERY_VECTOR_FILTER = "vec_id % 100 = 0"


def load_production_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50,000-token tokenizer from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Tokenizer(spark, Vocabulary.from_file(path))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, DocumentSimilarity(shingle_words=2))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(read_table(spark, data_dir, "benchmark"), index)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence between sources per language, and their overrepresented terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(_QUERY_VECTOR_FILTER))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner products for every hundredth embedding, quantized to 1/1024 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize(col("embedding"), 1024))
    return top_inner_products(vectors, vectors.filter(_QUERY_VECTOR_FILTER))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    # Spark chains this UDF with the tokenizer in one worker, so the ids never pass through the JVM.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, decoded in map(pa.StructArray.flatten, batches):
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            packed_ids = np.split(
                ids.flatten().to_numpy().astype("<u4"), np.cumsum(counts)[:-1]
            )
            digests = {
                "n_tokens": counts,
                "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed_ids],
                "decoded_sha256": [
                    hashlib.sha256(row).hexdigest() for row in decoded.to_pylist()
                ],
            }
            yield pa.record_batch(digests).to_struct_array()

    digest_col = compute_digests(
        load_production_tokenizer(spark).round_trip("text")
    ).alias("digest")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digest_col).select("doc_id", "digest.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the production mix, and its source's target."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), **PRODUCTION_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a third of them for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: ~span["learned"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and the masked text parsed from the output."""
    formatted = col("formatted")
    parsed_chats = format_chats(turns_to_messages(turns), template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        array_join(template.masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
