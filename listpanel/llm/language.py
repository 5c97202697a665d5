"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its prefixes and suffixes, its character n-grams and its membership in
lexicons of frequent words. Learned transitions link adjacent words, and forward-backward gives each
word a probability for every language, so a text may switch language anywhere. Only whole documents
are labelled, so training sequences are built by concatenating phrases from different documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from listpanel.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from listpanel.llm.learning import Adagrad, sample_per_class, softmax, sum_rows_by
from listpanel.llm.shipping import broadcast_model
from listpanel.llm.words import (
    SLICE_BYTES,
    VocabularyChars,
    TokenizedTexts,
    map_in_slices,
    build_list_array,
    tokenize_texts,
)
from listpanel.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NO_FEATURE = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4

# A training phrase: up to twelve words, where a very long word counts as several.
_PHRASE_PATTERN = r"(?:\S{1,40}+\s*+){1,12}+"
_PHRASES_PER_CHAIN = 3
_CHAINS_PER_STEP = 64
_EPOCHS = 2
_WORD_DROPOUT_RATE = 0.2

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "lang_spans array<struct<lang: string, first_word: long, n_words: long>>"
)


class _WordFeatures:
    """Hashed n-gram and affix features for each word in a vocabulary."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self._spellings = chars = VocabularyChars(vocabulary)
        self._scale = chars.lengths[:, None] ** -0.5
        self._ngrams, self._affixes = [], []
        sizes = range(1, _MAX_AFFIX_LENGTH + 2)
        for size, buckets in zip(sizes, chars.ngrams(sizes, _BUCKET_BITS)):
            if size <= _MAX_NGRAM_LENGTH:
                self._ngrams.append(buckets)
            if size > 1:
                suffix_starts = np.maximum(chars.ends - size, chars.starts)
                self._affixes += [buckets[chars.starts], buckets[suffix_starts]]

    def votes(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score for each language."""
        ngram_scores = sum(weights.take(buckets, axis=0) for buckets in self._ngrams)
        affix_scores = sum(weights.take(buckets, axis=0) for buckets in self._affixes)
        return self._spellings.sum_by_word(ngram_scores) * self._scale + affix_scores

    def blame(self, score_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through :meth:`votes`; return the active weights' gradients and buckets."""
        char_grads = np.repeat(
            score_grads * self._scale, self._spellings.lengths, axis=0
        )
        grads = np.concatenate(
            [char_grads] * len(self._ngrams) + [score_grads] * len(self._affixes)
        )
        buckets, groups = np.unique(
            np.concatenate(self._ngrams + self._affixes), False, True
        )
        is_feature = buckets != _NO_FEATURE
        return sum_rows_by(groups, grads, len(buckets))[is_feature], buckets[is_feature]


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    ``potentials`` has one row per word, for sequences of the given lengths. Both it and
    ``transitions`` are positive factors. All sequences advance together, one position at a time.
    """
    if not len(potentials):
        return potentials, np.zeros_like(transitions)
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.cumsum(active_counts) - active_counts
    position = np.repeat(np.arange(len(active_counts)), active_counts)
    sequence_index = np.arange(len(position)) - offsets[position]
    word_index = starts[sequence_index] + position
    steps = list(
        zip(offsets.tolist(), offsets[1:].tolist(), active_counts[1:].tolist())
    )

    emissions = potentials.take(word_index, axis=0)
    transitions = transitions.astype(emissions.dtype)
    ones = np.ones_like(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr, count in steps:
        alpha = forward[curr : curr + count] * (
            forward[prev : prev + count] @ transitions
        )
        forward[curr : curr + count] = alpha / (alpha @ ones)
    for prev, curr, count in reversed(steps):
        emissions[curr : curr + count] *= backward[curr : curr + count]
        beta = emissions[curr : curr + count] @ transitions.T
        backward[prev : prev + count] = beta / (beta @ ones)

    non_initial = slice(active_counts[0], None)
    prev_forward = forward.take(
        offsets[position[non_initial] - 1] + sequence_index[non_initial], axis=0
    )
    emissions[non_initial] /= (
        (prev_forward @ transitions) * emissions[non_initial]
    ) @ ones
    transition_counts = transitions * (prev_forward.T @ emissions[non_initial])
    forward *= backward
    backward[word_index] = forward / (forward @ ones)
    return backward, transition_counts


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights. ``listed`` flags each ``lexicon`` word's languages; its last row is all zero."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def lexicon_marks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a word-by-language indicator matrix of lexicon membership."""
        return self.listed[
            pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        ]

    def potentials(self, words: TokenizedTexts, features: _WordFeatures) -> np.ndarray:
        """Return each word's emission potential for each language, ignoring context."""
        scores = features.votes(self.feature_weights)
        scores += self.lexicon_marks(words.vocabulary) @ self.lexicon_weights
        return softmax(scores).astype(np.float32).take(words.codes, axis=0)

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's main language, its share of the words, and the language spans."""
        words = _tokenize(texts)
        potentials = self.potentials(words, _WordFeatures(words.vocabulary))
        marginals, _ = forward_backward(
            potentials, words.counts, np.exp(self.transitions)
        )
        names = pa.array([*self.languages, UNDETERMINED])
        totals = sum_rows_by(words.owners, marginals, len(texts))
        main_labels = np.where(
            words.counts > 0, totals.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(totals.max(axis=1) / np.maximum(words.counts, 1), 1.0)

        labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(words.owners, prepend=-1)
        )
        text_indices = words.owners[span_starts]
        span_fields = {
            "lang": names.take(labels[span_starts]),
            "first_word": span_starts
            - (np.cumsum(words.counts) - words.counts)[text_indices],
            "n_words": np.diff(span_starts, append=len(labels)),
        }
        spans_per_text = np.bincount(text_indices, minlength=len(texts))
        spans = build_list_array(
            pa.record_batch(span_fields).to_struct_array(), spans_per_text
        )
        predictions = {
            "lang_pred": names.take(main_labels),
            "score": scores,
            "lang_spans": spans,
        }
        return pa.record_batch(predictions).to_struct_array()


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 500,
    phrases_per_language: int = 1_000,
    lexicon_words: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a hash-based sample with the given size limits.

    A language's lexicon holds the ``lexicon_words`` most frequent repeated words of its sample.
    Rows with a null in either column, or without a letter, are ignored. If no rows remain, the
    model predicts only ``und``.
    """
    with scratch_scope(docs.sparkSession):
        phrases = _sample_phrases(docs, docs_per_language, phrases_per_language, seed)
    languages = sorted(pc.unique(phrases["label"]).to_pylist()) or [UNDETERMINED]
    labels = pc.index_in(phrases["label"], pa.array(languages)).to_numpy()
    texts = phrases["phrase"].combine_chunks()
    language_count = len(languages)
    model = LanguageModel(
        languages,
        *_build_lexicon(texts, labels, language_count, lexicon_words),
        feature_weights=np.zeros((_NO_FEATURE + 1, language_count), np.float32),
        lexicon_weights=np.zeros((language_count, language_count)),
        transitions=np.zeros((language_count, language_count)),
    )
    _train(model, texts, labels, np.random.default_rng(seed))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row, based only on its full text.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken by
    name, and ``score`` is that share. ``lang_spans`` lists the single-language spans, measured in
    words that contain a letter. A null text or one without letters is ``und``, with score 0.
    Identical texts get identical results. Other columns are preserved, and empty input gives empty
    output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    slice_bytes = min(SLICE_BYTES, 4 * SLICE_BYTES // len(model.languages))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_languages(texts: pa.Array) -> pa.Array:
        return map_in_slices(texts, model_broadcast.value.verdicts, slice_bytes)

    predictions = stash_input_columns(docs, verdict=predict_languages(text_or_empty()))
    output_columns = {
        name: col("verdict")[name] for name in ("lang_pred", "score", "lang_spans")
    }
    return restore_input_columns(predictions, docs, **output_columns)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    def normalize_words(words: pa.Array) -> pa.Array:
        is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
        cleaned = pc.replace_substring_regex(
            words.filter(is_non_alpha), r"^\PL+|[^\pL\pM]+", ""
        )
        return pc.utf8_lower(pc.replace_with_mask(words, is_non_alpha, cleaned))

    return tokenize_texts(texts, normalize_words)


def _sample_phrases(
    docs: DataFrame, doc_count: int, phrase_count: int, seed: int
) -> pa.Table:
    """Return a sorted sample of labelled phrases. Document sampling uses hashes, not full texts."""
    valid_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").alias("label"), xxhash64(lit(seed), "text").alias("draw"), "text"
    )
    hashes = materialize(valid_docs.select("label", "draw").distinct())
    sampled_hashes = sample_per_class(hashes, col("draw"), doc_count)
    phrase = explode(regexp_extract_all(text_or_empty(), lit(_PHRASE_PATTERN), 0))
    phrases = valid_docs.join(broadcast(sampled_hashes), ["label", "draw"]).select(
        "label", phrase
    )
    phrases = materialize(phrases.toDF("label", "phrase").distinct())
    sample = sample_per_class(phrases, xxhash64("phrase"), phrase_count).toArrow()
    return sample.sort_by([("label", "ascending"), ("phrase", "ascending")])


def _build_lexicon(
    texts: pa.Array, labels: np.ndarray, language_count: int, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    words = _tokenize(texts)
    membership = np.zeros((len(words.vocabulary) + 1, language_count))
    for label in range(language_count):
        counts = Counter(words.codes[labels[words.owners] == label].tolist())
        frequent = [code for code, count in counts.most_common(max_words) if count > 1]
        membership[frequent, label] = 1
    codes = np.flatnonzero(membership.any(axis=1))
    return words.vocabulary.take(codes), membership[np.append(codes, -1)]


def _train(
    model: LanguageModel,
    phrases: pa.Array,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train in place by maximising the conditional likelihood of random phrase sequences.

    Word dropout is applied; otherwise the features alone would fit the labels and the transitions
    would learn nothing.
    """
    language_count = len(model.languages)
    feature_optimizer = Adagrad(model.feature_weights, 0.2, damping=1.0)
    lexicon_optimizer = Adagrad(model.lexicon_weights, 0.2)
    transition_optimizer = Adagrad(model.transitions, 1.0)
    phrases_per_step = _CHAINS_PER_STEP * _PHRASES_PER_CHAIN
    for _ in range(
        max(_EPOCHS * len(phrases) // phrases_per_step, 20) if language_count > 1 else 0
    ):
        batch_indices = rng.integers(len(phrases), size=phrases_per_step)
        words = _tokenize(phrases.take(batch_indices))
        targets = np.eye(language_count)[labels[batch_indices][words.owners]]
        features = _WordFeatures(words.vocabulary)
        keep_mask = rng.random((len(targets), 1)) >= _WORD_DROPOUT_RATE
        marginals, transition_counts = forward_backward(
            np.where(keep_mask, model.potentials(words, features), 1),
            words.counts.reshape(-1, _PHRASES_PER_CHAIN).sum(axis=1),
            np.exp(model.transitions),
        )
        score_grads = sum_rows_by(
            words.codes, (marginals - targets) * keep_mask, len(words.vocabulary)
        )
        non_final = np.flatnonzero(np.diff(words.owners // _PHRASES_PER_CHAIN) == 0)
        feature_optimizer.descend(*features.blame(score_grads))
        lexicon_optimizer.descend(model.lexicon_marks(words.vocabulary).T @ score_grads)
        transition_optimizer.descend(
            transition_counts - targets[non_final].T @ targets[non_final + 1]
        )
