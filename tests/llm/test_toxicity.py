"""Tests for the toxicity classifier. All texts, including the insults, are synthetic."""

from __future__ import annotations

import itertools
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from listpanel.llm import queries, toxicity
from listpanel.llm.learning import sample_per_class, softmax
from listpanel.llm.tables import read_table
from listpanel.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    random_words,
    ngram_bucket,
)

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def make_text(seed: int, *insults: str) -> str:
    return " ".join([*random_words(random.Random(seed), 30), *insults])


@pytest.fixture(scope="module")
def training(spark):
    insults = [(), (), ("zwurstyvox",), (), ("Quyxtrurvz!",)]
    docs = [(n, make_text(n, *insults[n % 5])) for n in range(200)] + [
        (None, "x"),
        (200, None),
    ]
    labels = [(n, int(bool(insults[n % 5]))) for n in range(201)] + [
        (None, 1),
        (0, None),
        (2, 0),
    ]
    return documents(spark, docs + docs[:5]), make_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_subword_embeddings_detect_unseen_misspellings(spark, model):
    texts = [
        make_text(900),
        make_text(901, "zwurstyv0x"),
        make_text(902, "QQUYXTRURVZZ"),
        make_text(903, "zyx"),
    ]
    assert collect_rows(
        drop_toxic(documents(spark, enumerate(texts)), model), "doc_id"
    ) == [(0,), (3,)]


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    chunk = make_text(904) + " "
    texts = [
        None,
        "",
        " \n",
        "!!",
        chunk * 3_000,
        chunk * 3_000 + "zwurstyvox " * 3_000,
    ]
    docs = documents(spark, [(None, text, "old") for text in texts], ", score STRING")
    scored = score_toxicity(docs, model)
    scores = [score for (score,) in collect_rows(scored, "score")]
    assert len(set(scores[:4])) == 1 and 0 <= max(scores[:5]) < 0.5 < scores[5] <= 1
    assert_extra_columns_preserved(scored)


def reference_score(model, text: str) -> float:
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    embedding_sum = np.zeros(len(model.output))
    words = [
        f" {word} " for token in text.lower().split() if (word := token.strip("!,."))
    ]
    for word, size in itertools.product(words, toxicity.NGRAM_SIZES):
        for start in range(len(word) - size + 1):
            bucket = ngram_bucket(word[start : start + size], toxicity.BUCKET_BITS)
            embedding_sum += embedding_by_bucket.get(bucket, 0)
    exp_logits = np.exp(embedding_sum / max(len(words), 1) @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_score_is_softmax_of_mean_embedding_including_repeated_words(spark, model):
    texts = [make_text(905, *["zwurst"] * repeats) for repeats in range(5)]
    texts += ["", "Abc, abc. é𠮷 !", f"{texts[1]} " * 200]
    scores = collect_rows(
        score_toxicity(documents(spark, enumerate(texts)), model), "score"
    )
    scores = [score for (score,) in scores]
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-4
    )
    assert scores[:5] == sorted(set(scores[:5])) and scores[-1] == pytest.approx(
        scores[1]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(7)
    params = toxicity.Parameters(
        *(rng.normal(size=shape) for shape in [(5, 3), 5, (3, 2), 2])
    )
    features = rng.random((4, 5))
    labels = np.array([0, 1, 1, 0])
    weights = rng.random(4)
    batch = toxicity.Batch(labels, weights, *np.nonzero(features), features.ravel())
    l1_penalties = rng.random(5)

    def compute_loss() -> float:
        bucket_logits = (
            params.vectors * np.exp(params.log_gains)[:, None] @ params.output
        )
        likelihoods = softmax(features @ bucket_logits + params.bias)[
            np.arange(4), labels
        ]
        return l1_penalties @ abs(
            bucket_logits[:, 1] - bucket_logits[:, 0]
        ) - weights @ np.log(likelihoods)

    for values, gradient in zip(
        params, toxicity.compute_gradient(params, batch, l1_penalties)
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], rel=1e-4, abs=1e-5
            )
            values[index] -= 1e-7


def test_training_memory_is_bounded_for_long_texts_with_large_vocabulary(spark):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz   ", np.uint8)
    texts = np.random.default_rng(8).choice(letters, (24, 500_000))
    docs = documents(
        spark, [(n, text.tobytes().decode()) for n, text in enumerate(texts)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(24)])
    tracemalloc.start()
    try:
        model = fit_toxicity_model(docs, labels, toxicity.TrainingConfig(steps=10))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.buckets) > 0.99 * 2**toxicity.BUCKET_BITS
    assert peak < 250e6


def test_sample_per_class_downsamples_only_classes_over_limit(spark):
    df = spark.range(1_200).selectExpr("id", "int(id < 200) AS label")
    class_counts = sample_per_class(df, xxhash64("id"), 200).groupBy("label").count()
    sizes = dict(class_counts.collect())
    assert sizes[1] == 200 and 190 < sizes[0] <= 200


def test_learns_both_rare_and_common_insults(spark):
    insults = [["zwurstyvox"]] * 60 + [["réquöxyst"] * 2] * 4 + [[]] * 236
    docs = documents(
        spark,
        [(n, make_text(n, *doc_insults)) for n, doc_insults in enumerate(insults)],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(bool(doc_insults))) for n, doc_insults in enumerate(insults)],
    )
    texts = [
        make_text(900),
        make_text(901, "zwurstyvox"),
        make_text(902, "réquöxyst", "réquöxyst"),
    ]
    non_toxic_docs = drop_toxic(
        documents(spark, enumerate(texts)), fit_toxicity_model(docs, labels)
    )
    assert collect_rows(non_toxic_docs, "doc_id") == [(0,)]


def test_every_sampled_ngram_has_trained_embedding(spark):
    docs = documents(spark, [(0, "abc"), (1, "xyz"), (2, "")])
    model = fit_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1), (2, 0)])
    )
    # Including its two boundary markers, a three-letter word has six n-grams.
    assert len(model.buckets) == 12 and model.embeddings.any(axis=1).all()


def test_training_does_not_depend_on_partitioning(training, model):
    retrained_model = fit_toxicity_model(*(df.repartition(3) for df in training))
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_model_trained_without_labels_flags_no_documents(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert drop_toxic(documents(spark, [(1, "a"), (2, None)]), model).count() == 2
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_data):
    scored = queries.toxicity_scores(spark, large_data).filter("held_out")
    labelled = scored.join(read_table(spark, large_data, "labels"), "doc_id")
    toxic, predicted = np.array(collect_rows(labelled, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.02


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_recall_meets_threshold_for_every_language(spark, large_data, folder):
    data_dir = str(Path(large_data).with_name(folder))
    toxic_labels = read_table(spark, data_dir, "labels").filter("toxic = 1")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(toxic_labels, "doc_id")
    )
    by_language = scored.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).groupBy("lang")
    recalls = dict(collect_rows(by_language.avg("predicted")))
    assert len(recalls) >= 3 and min(recalls.values()) > 0.85
