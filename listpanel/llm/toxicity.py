"""A bag-of-subwords toxicity classifier (Joulin et al. 2016, Bojanowski et al. 2017).

A word vector is the sum of its character n-gram embeddings, so an unseen misspelling shares most
embeddings with the original word. A text vector is the mean of its word vectors, and a linear
softmax layer turns it into a score. The embeddings and the softmax layer are trained jointly.

Toxic texts often have only a few abusive words. To avoid overfitting a small sample on the benign
ones, training penalizes each n-gram's effect on the score, and each embedding has a learned gain
that lets the few informative ones grow larger than the rest.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from listpanel.llm.columns import text_or_empty
from listpanel.llm.learning import Adagrad, RowAdagrad, sample_per_class
from listpanel.llm.terms import SMALL_ARROW_BATCH_CONF, run_starts
from listpanel.llm.words import (
    VocabularyChars,
    TokenizedTexts,
    map_in_slices,
    build_list_array,
    tokenize_texts,
)
from listpanel.session import settings
from listpanel.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 20

_EDGE_PUNCTUATION = string.punctuation + "«»“”‘’„¿¡…"
_CLASS_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The defaults were tuned on splits of the training data only.

    Each class contributes at most ``examples_per_class`` documents, whose n-gram bags must fit in
    ``bytes_per_class``. A bag takes at most 8 MB regardless of text length. A batch ends once it
    reaches ``batch_rows`` bags or ``batch_ngrams`` entries. With the defaults, training uses less
    than 250 MB of driver memory for any corpus.

    The L1 penalty on an n-gram's effect is ``sparsity`` per step, plus ``noise_penalty`` times the
    L2 norm of its weighted frequencies in the batch. A bag whose norm exceeds ``full_weight_norm``
    (a short or repetitive text) is noisy, so its loss is weighted by its inverse squared norm.
    """

    examples_per_class: int = 1_500
    bytes_per_class: int = 32 << 20
    batch_rows: int = 32
    batch_ngrams: int = 1 << 18
    dimensions: int = 8
    steps: int = 500
    sparsity: float = 3e-6
    noise_penalty: float = 0.04
    full_weight_norm: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the n-gram hash ``buckets`` seen in training, and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Example(NamedTuple):
    """A labelled text: its distinct n-gram ``buckets`` and their per-word frequency (``shares``)."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray


class Batch(NamedTuple):
    """A minibatch of n-gram bags in sparse coordinate (COO) format.

    Each entry has a text index (``owners``), embedding row (``rows``) and frequency (``shares``).
    """

    labels: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    rows: np.ndarray
    shares: np.ndarray


class Parameters(NamedTuple):
    """Trainable parameters or their gradients. An embedding is ``vector * exp(log_gain)``."""

    vectors: np.ndarray
    log_gains: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a hash-based sample of the labelled documents, bounded in bytes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored,
    conflicting labels resolve to toxic, and duplicate texts count once. Executors reduce each full
    text to an n-gram bag, and every n-gram in the sample gets an embedding. If either class has no
    examples, the model predicts the smoothed toxic rate for every text.
    """
    with scratch_scope(docs.sparkSession), settings(
        docs.sparkSession, SMALL_ARROW_BATCH_CONF
    ):
        doc_labels, class_sizes = materialize_with_metric(
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label")),
            array(*(count_if(col("label") == label) for label in (0, 1))),
        )
        examples = _sample_training_examples(docs, doc_labels, config)
    return train(examples, np.array(class_sizes, float), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full text.

    Null texts and texts without words are scored from the model's bias, and identical texts get
    identical scores. Other columns are preserved, and empty input gives empty output.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def train(
    examples: list[Example], class_sizes: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize the regularized cross-entropy, reweighting classes to match ``class_sizes``."""
    is_seen = np.zeros(1 << BUCKET_BITS, bool)
    for example in examples:
        is_seen[example.buckets] = True
    buckets = np.flatnonzero(is_seen)
    rng = np.random.default_rng(config.seed)
    direction = rng.normal(size=config.dimensions)
    params = Parameters(
        vectors=np.zeros((len(buckets), config.dimensions), np.float32),
        log_gains=np.zeros(len(buckets), np.float32),
        output=np.outer(direction / np.linalg.norm(direction), [-0.5, 0.5]).astype(
            np.float32
        ),
        bias=np.log(class_sizes + [1.0, 0.5]),
    )
    sample_sizes = np.bincount([example.label for example in examples], minlength=2)
    if len(buckets) and sample_sizes.all():
        class_weights = (class_sizes / class_sizes.sum()) / (
            sample_sizes / sample_sizes.sum()
        )
        _descend(
            params,
            buckets,
            _iter_minibatches(examples, class_weights, config, rng),
            config,
        )
    embeddings = np.multiply(
        params.vectors, np.exp(params.log_gains)[:, None], out=params.vectors
    )
    return ToxicityModel(buckets, embeddings, params.output, params.bias)


def compute_gradient(
    params: Parameters, batch: Batch, l1_penalties: np.ndarray
) -> Parameters:
    """Compute the gradient of a batch's weighted cross-entropy plus L1 on each n-gram's effect."""
    direction = params.output @ _CLASS_SIGNS
    gains = np.exp(params.log_gains)
    effects = np.einsum("ij,j->i", params.vectors, direction) * gains
    logits = np.bincount(
        batch.owners, effects[batch.rows] * batch.shares, len(batch.labels)
    )
    errors = (
        _sigmoid(logits + params.bias @ _CLASS_SIGNS) - batch.labels
    ) * batch.weights
    effect_grads = np.bincount(
        batch.rows, errors[batch.owners] * batch.shares, len(effects)
    )
    effect_grads = (effect_grads + l1_penalties * np.sign(effects)).astype(
        effects.dtype
    )
    return Parameters(
        vectors=np.outer(effect_grads * gains, direction),
        log_gains=effect_grads * effects,
        output=np.outer(
            np.einsum("i,ij->j", effect_grads * gains, params.vectors), _CLASS_SIGNS
        ),
        bias=errors.sum() * _CLASS_SIGNS,
    )


def extract_ngram_features(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct n-gram ``buckets`` and their occurrences per word (``shares``)."""
    buckets = [np.empty(0, np.int32)]
    frequencies = [np.empty(0, np.float32)]
    bucket_counts = np.zeros((1 << BUCKET_BITS) + 1, np.int32)
    for i in range(len(texts)):
        words = _tokenize(texts[i : i + 1])
        vocab_chars = VocabularyChars(words.vocabulary)
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(
            np.int32
        )
        for ngram_buckets in vocab_chars.ngrams(NGRAM_SIZES, BUCKET_BITS):
            np.add.at(
                bucket_counts,
                ngram_buckets,
                np.repeat(word_counts, vocab_chars.lengths),
            )
        buckets.append(np.flatnonzero(bucket_counts[:-1] > 0).astype(np.int32))
        frequencies.append(
            (bucket_counts[buckets[-1]] / max(len(words.codes), 1)).astype(np.float32)
        )
        bucket_counts[buckets[-1]] = 0
    sizes = [len(text_buckets) for text_buckets in buckets[1:]]
    columns = [
        build_list_array(np.concatenate(values), sizes)
        for values in (buckets, frequencies)
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "shares"])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return tokenize_texts(
        texts, lambda tokens: pc.utf8_trim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    # The output layer is linear, so each embedding can be projected before averaging.
    effects = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    effects[model.buckets] = model.embeddings @ (model.output @ _CLASS_SIGNS)
    broadcast_effects = docs.sparkSession.sparkContext.broadcast(effects)
    intercept = model.bias @ _CLASS_SIGNS

    def score_slice(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        vocab_chars = VocabularyChars(words.vocabulary)
        char_effects = sum(
            broadcast_effects.value[buckets]
            for buckets in vocab_chars.ngrams(NGRAM_SIZES, BUCKET_BITS)
        )
        word_effects = vocab_chars.sum_by_word(char_effects)
        totals = np.bincount(words.owners, word_effects[words.codes], len(texts))
        return pa.array(_sigmoid(totals / np.maximum(words.counts, 1) + intercept))

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return map_in_slices(texts, score_slice, slice_bytes=2 << 20)

    return toxicity_udf(text_or_empty())


def _sample_training_examples(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> list[Example]:
    """Collect the n-gram bags of sampled documents, in an order independent of partitioning."""

    @arrow_udf("buckets array<int>, shares array<float>")
    def ngram_features_udf(texts: pa.Array) -> pa.Array:
        return extract_ngram_features(texts)

    sample_key = xxhash64(lit(config.seed), "doc_id")
    sampled_labels = sample_per_class(doc_labels, sample_key, config.examples_per_class)
    bags = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "label",
            xxhash64("text", "label").alias("draw"),
            ngram_features_udf("text").alias("bag"),
        )
        .selectExpr("label", "draw", "bag.*", "8L * size(bag.buckets) AS bytes")
        .withColumn("row", monotonically_increasing_id())
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    within_budget = (
        bags.groupBy("label", "draw", "bytes")
        .agg(F.min("row").alias("row"))
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= config.bytes_per_class)
    )
    table = bags.join(broadcast(within_budget), "row", "left_semi").toArrow()
    examples = [
        Example(label.as_py(), buckets.values.to_numpy(), frequencies.values.to_numpy())
        for label, buckets, frequencies in zip(
            table["label"], table["buckets"], table["shares"]
        )
    ]
    return [examples[i] for i in np.argsort(table["draw"].to_numpy())]


def _iter_minibatches(
    examples: list[Example],
    class_weights: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, Batch]]:
    """Yield minibatches indefinitely, reshuffling every epoch.

    Each batch is paired with the distinct buckets that its ``rows`` index into.
    """
    squared_norms = np.array([np.square(example.shares).sum() for example in examples])
    labels = np.array([example.label for example in examples])
    weights = class_weights[labels] / np.maximum(
        squared_norms / config.full_weight_norm**2, 1
    )
    bucket_to_row = np.zeros(1 << BUCKET_BITS, np.int32)
    batch_indices, num_entries = [], 0
    while True:
        for i in rng.permutation(len(examples)):
            batch_indices.append(i)
            num_entries += len(examples[i].buckets)
            if (
                len(batch_indices) < config.batch_rows
                and num_entries < config.batch_ngrams
            ):
                continue
            _, buckets, frequencies = zip(*(examples[i] for i in batch_indices))
            text_indices = np.repeat(
                np.arange(len(batch_indices)), list(map(len, buckets))
            )
            buckets = np.concatenate(buckets)
            frequencies = np.concatenate(frequencies)
            sorted_buckets = np.sort(buckets)
            unique_buckets = sorted_buckets[run_starts(sorted_buckets)]
            bucket_to_row[unique_buckets] = np.arange(len(unique_buckets))
            batch_weights = weights[batch_indices] / len(batch_indices)
            yield unique_buckets, Batch(
                labels[batch_indices],
                batch_weights,
                text_indices,
                bucket_to_row[buckets],
                frequencies,
            )
            batch_indices, num_entries = [], 0


def _descend(
    params: Parameters,
    buckets: np.ndarray,
    batches: Iterator[tuple[np.ndarray, Batch]],
    config: TrainingConfig,
) -> None:
    """Update ``params`` in place with Adagrad.

    Regularization is lazy: an n-gram's penalty for skipped steps is applied when it next appears.
    """
    vector_opt = RowAdagrad(params.vectors, 0.1, 1e-8)
    gain_opt = Adagrad(params.log_gains, 0.3, 1e-10)
    output_opt = Adagrad(params.output, 0.01)
    bias_opt = Adagrad(params.bias, 0.15)
    bucket_to_row = np.zeros(1 << BUCKET_BITS, np.int32)
    last_used = np.zeros(len(buckets), np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    for step, (unique_buckets, batch) in enumerate(islice(batches, config.steps)):
        rows = bucket_to_row[unique_buckets]
        squared_norms = np.bincount(
            batch.rows, np.square(batch.weights[batch.owners] * batch.shares)
        )
        l1_penalties = config.sparsity * (step - last_used[rows])
        l1_penalties += config.noise_penalty * np.sqrt(squared_norms)
        last_used[rows] = step
        batch_params = params._replace(
            vectors=params.vectors.take(rows, axis=0), log_gains=params.log_gains[rows]
        )
        gradient = compute_gradient(batch_params, batch, l1_penalties)
        vector_opt.descend(gradient.vectors, rows)
        gain_opt.descend(gradient.log_gains, rows)
        output_opt.descend(gradient.output)
        bias_opt.descend(gradient.bias)
