"""Test language identification. All languages are synthetic."""

from __future__ import annotations

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest

from listpanel.llm import queries
from listpanel.llm.language import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from listpanel.llm.tables import read_table
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    random_words,
    ngram_bucket,
)

ALPHABETS = {"aa": "abcdefg", "bb": "efghijkl", "cc": "жзийклм"}


def make_text(language: str, seed: int, word_count: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), word_count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text(lang, n), lang)
        for n, lang in zip(range(90), itertools.cycle(ALPHABETS))
    ]
    rows += [
        (None, None, "dd"),
        (None, "12 34", "dd"),
        (1, make_text("aa", 99), None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows, ", lang STRING"))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for end, length in zip(np.cumsum(lengths), lengths):
        word_indices = np.arange(end - length, end)
        paths = np.array(list(itertools.product(range(3), repeat=length)), int)
        transition_weights = transitions[paths[:, :-1], paths[:, 1:]]
        weights = potentials[word_indices, paths].prod(
            axis=1
        ) * transition_weights.prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = forward_backward(potentials, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_switches_and_labels_ambiguous_words_by_context(spark, model):
    parts = [
        make_text("aa", 100, 10),
        "efg gfe",
        make_text("aa", 101, 10),
        make_text("cc", 102, 8),
    ]
    parts += [make_text("bb", 103, 5), "efg gfe", make_text("bb", 104, 5)]
    (row,) = identify_languages(
        documents(spark, [(1, ", ".join(parts))]), model
    ).collect()
    assert row.lang_spans == [("aa", 0, 22), ("cc", 22, 8), ("bb", 30, 12)]
    assert row.lang_pred == "aa" and row.score == pytest.approx(22 / 42, abs=0.03)


def reference_word_scores(model, word: str) -> np.ndarray:
    def sum_weights(ngrams: list[str]) -> np.ndarray:
        return sum(model.feature_weights[ngram_bucket(ngram, 18)] for ngram in ngrams)

    padded = f" {word} "
    lexicon = model.lexicon.to_pylist()
    ngrams = [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]
    affixes = [
        affix
        for n in range(2, 6)
        if n <= len(padded)
        for affix in (padded[:n], padded[-n:])
    ]
    lexicon_flags = model.listed[lexicon.index(word) if word in lexicon else -1]
    return (
        sum_weights(ngrams) / len(padded) ** 0.5
        + sum_weights(affixes)
        + lexicon_flags @ model.lexicon_weights
    )


def test_predictions_match_brute_force_enumeration(spark, model):
    texts = ["efg", "e fg gfe", f"{model.lexicon[0]} ge жз kl", "abe hig ef"]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    for text, language, score in collect_rows(
        predictions, "text", "lang_pred", "score"
    ):
        emissions = np.array(
            [reference_word_scores(model, word) for word in text.split()]
        )
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(
            emissions[np.arange(len(emissions)), paths].sum(axis=1) + transition_scores
        )
        mean_marginals = weights @ np.eye(3)[paths].mean(axis=1) / weights.sum()
        assert language == model.languages[mean_marginals.argmax()]
        assert score == pytest.approx(mean_marginals.max(), rel=1e-4)


def test_ties_are_broken_alphabetically(spark, model):
    fields = ("feature_weights", "lexicon_weights", "transitions")
    zero_model = replace(
        model, **{name: np.zeros_like(getattr(model, name)) for name in fields}
    )
    row = identify_languages(documents(spark, [(1, "жз жз")]), zero_model).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_edge_case_texts(spark, model):
    long_text = make_text("aa", 105, 5_000) + " " + make_text("bb", 106, 25_000)
    texts = [None, "", "1 + 2 \u0301", "ж", "(ж)" * 5_000, long_text]
    result = identify_languages(
        documents(spark, [(None, text) for text in texts]), model
    )
    languages, scores = zip(*collect_rows(result, "lang_pred", "score"))
    assert model.languages == list(ALPHABETS)
    assert languages == ("und", "und", "und", "cc", "cc", "bb")
    assert scores[:3] == (0, 0, 0) and all(1 / 3 < score <= 1 for score in scores[3:])
    assert_extra_columns_preserved(result)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, [], ", lang STRING"))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, small_data):
    predictions = queries.document_languages(spark, small_data).filter("held_out")
    joined = predictions.join(read_table(spark, small_data, "documents"), "doc_id")
    assert (
        np.mean([a == b for a, b in collect_rows(joined, "lang", "lang_pred")]) > 0.97
    )
