"""Training and inference for a sliding-window recurrent text classifier.

Each word is represented by its word embedding and the mean embeddings of its character n-grams, so
inflected and out-of-vocabulary forms are still recognised. Part of each embedding is learned by
gradient descent. The rest is count-based: the log odds of the label given the word or n-gram, which
makes a few hundred labelled texts sufficient. Window logits are max-pooled per text, so long texts
do not dilute the signal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadloom.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from loadloom.llm.word_inputs import GRAM_BITS, GRAM_LENGTHS, TokenizedTexts

FOLDS = 8
# Smoothing pseudo-count: shrinks log odds towards 0, as if the word appeared in this many more
# texts at the base rate.
PRIOR_TEXTS = 30.0
GRAM_ROWS = 1 << 14
WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    units: int = 8
    embedding_size: int = 4
    max_words: int = 200_000
    # Each pass reselects every text's top-scoring window, then trains on those for steps_per_pass.
    passes: int = 3
    steps_per_pass: int = 96
    windows_per_step: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.1
    # Sigma of the log-normal noise that scales each window's inputs. It keeps the decision boundary
    # clear of the strongest spurious signals, which a long negative text would be sure to exceed.
    jitter: float = 0.25
    seed: int = 42


@dataclass(frozen=True)
class WindowClassifier:
    """A trained model. Its size is bounded by ``TrainingConfig``, regardless of the training data."""

    # Sorted hashes of the known words. Per-word tables have one extra out-of-vocabulary entry.
    vocabulary: np.ndarray
    word_odds: np.ndarray
    gram_odds: tuple[np.ndarray, ...]
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text."""
        tokenized = TokenizedTexts.of(texts)
        windows, window_offsets = tokenized.windows()
        return sigmoid(
            np.maximum.reduceat(self.logits(tokenized, windows), window_offsets).astype(
                float
            )
        )

    def logits(self, tokenized: TokenizedTexts, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window."""
        features = self.features(tokenized)
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                forward(self.weights, *_build_inputs(features, batch))[0]
                for batch in batches
            ]
        )

    def features(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return one feature row per word: learned embeddings, then count-based log odds."""
        vocab_indices = _lookup_vocab_indices(self.vocabulary, tokenized.hashes)
        gram_indices = tokenized.grams[0] % GRAM_ROWS
        gram_embeddings = [
            tokenized.gram_means(column.take(gram_indices))
            for column in self.gram_vectors
        ]
        gram_log_odds = [
            tokenized.gram_means(odds.take(buckets))
            for odds, buckets in zip(self.gram_odds, tokenized.grams)
        ]
        return np.stack(
            [
                *self.word_vectors[:, vocab_indices],
                *gram_embeddings,
                self.word_odds[vocab_indices],
                *gram_log_odds,
            ],
            1,
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    base_rate: float,
    config: TrainingConfig = TrainingConfig(),
) -> WindowClassifier:
    """Train a classifier on texts with boolean labels. Both classes must be present.

    Probabilities are adjusted to a corpus whose positive rate is ``base_rate``. Training uses
    out-of-fold counts, so a text's own label does not leak into its log odds, matching inference.
    """
    rng = np.random.default_rng(config.seed)
    label_order = np.argsort(labels, kind="stable")
    fold_indices = [
        label_order[start::FOLDS] for start in range(min(FOLDS, len(labels)))
    ]
    folds = [_Fold.of(texts.take(indices), labels[indices]) for indices in fold_indices]
    vocabulary = _build_vocabulary(folds, config.max_words)
    embedding_size = config.embedding_size
    positive_rate = labels.mean()
    word_odds = _out_of_fold_log_odds(
        folds, partial(_Fold.word_counts, vocabulary=vocabulary)
    )
    gram_count_fns = (
        partial(_Fold.gram_counts, row=row) for row in range(len(GRAM_LENGTHS))
    )
    gram_odds = list(
        zip(*(_out_of_fold_log_odds(folds, count_fn) for count_fn in gram_count_fns))
    )
    model = WindowClassifier(
        vocabulary,
        word_odds[-1],
        gram_odds[-1],
        np.zeros((embedding_size, len(vocabulary) + 1), np.float32),
        np.zeros((embedding_size, GRAM_ROWS), np.float32),
        init_weights(2 * embedding_size + 1 + len(GRAM_LENGTHS), config.units, rng),
    )
    # The per-fold models share all trainable arrays with the main model.
    fold_models = [
        replace(model, word_odds=w, gram_odds=g) for w, g in zip(word_odds, gram_odds)
    ]
    model.weights["bias"] += _logit(positive_rate)
    optimiser = Adam(model.weights)
    total_steps = config.passes * config.steps_per_pass
    for step in range(total_steps):
        if step % config.steps_per_pass == 0:
            top_windows = [
                _select_top_windows(fold_model, fold.words, step)
                for fold_model, fold in zip(fold_models, folds)
            ]
        fold_id = step % len(folds)
        lr_decay = 1 - step / total_steps
        tokenized, fold_labels, _ = folds[fold_id]
        sample_indices = rng.integers(len(fold_labels), size=config.windows_per_step)
        scales = rng.lognormal(0, config.jitter, len(sample_indices)).astype(np.float32)
        batch = (
            tokenized,
            top_windows[fold_id][sample_indices],
            scales,
            fold_labels[sample_indices],
        )
        gradients = _train_step(
            fold_models[fold_id], *batch, config.embedding_rate * lr_decay
        )
        optimiser.step(gradients, config.rate * lr_decay)
    model.weights["bias"] += _logit(base_rate) - _logit(positive_rate)
    return model


class _Fold(NamedTuple):
    """One fold of labelled texts, with each word's document frequency per label."""

    words: TokenizedTexts
    labels: np.ndarray
    texts_with_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> _Fold:
        tokenized = TokenizedTexts.of(texts)
        pa.default_memory_pool().release_unused()
        return cls(
            tokenized,
            labels,
            np.stack([tokenized.texts_with_word(labels == x) for x in (0, 1)]),
        )

    def word_counts(self, vocabulary: np.ndarray) -> np.ndarray:
        vocab_indices = _lookup_vocab_indices(vocabulary, self.words.hashes)
        return _count_by_label(vocab_indices, self.texts_with_word, len(vocabulary) + 1)

    def gram_counts(self, row: int) -> np.ndarray:
        gram_frequencies = np.repeat(
            self.texts_with_word, np.diff(self.words.gram_starts), axis=1
        )
        return _count_by_label(self.words.grams[row], gram_frequencies, 1 << GRAM_BITS)


def _build_vocabulary(folds: list[_Fold], max_words: int) -> np.ndarray:
    hashes, inverse = np.unique(
        np.hstack([f.words.hashes for f in folds]), return_inverse=True
    )
    doc_frequencies = np.bincount(
        inverse, np.hstack([f.texts_with_word.sum(axis=0) for f in folds])
    )
    return np.sort(hashes[np.argsort(-doc_frequencies, kind="stable")[:max_words]])


def _count_by_label(
    indices: np.ndarray, label_counts: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, row, num_bins).astype(np.float32) for row in label_counts]
    )


def _out_of_fold_log_odds(
    folds: list[_Fold], count_fn: Callable[[_Fold], np.ndarray]
) -> list[np.ndarray]:
    """Return the log odds with each fold held out, followed by the log odds over all folds.

    The count arrays are large, so each fold's counts are computed twice instead of cached.
    """
    total = sum(map(count_fn, folds))
    return [*(_log_odds(total - count_fn(fold)) for fold in folds), _log_odds(total)]


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Return each entry's smoothed log odds of label 1 relative to the average, floored at 0."""
    negatives, positives = counts
    positive_rate = float((positives.sum() + 1) / (counts.sum() + 2))
    ratio = (positives / positive_rate + PRIOR_TEXTS) / (
        negatives / (1 - positive_rate) + PRIOR_TEXTS
    )
    return np.log(np.maximum(ratio, 1)).astype(np.float16)


def _select_top_windows(
    model: WindowClassifier, tokenized: TokenizedTexts, steps_taken: int
) -> np.ndarray:
    """Return each text's top window by logit, or by count-based log odds before the first step."""
    windows, window_offsets = tokenized.windows()
    if steps_taken:
        scores = model.logits(tokenized, windows)
    else:
        scores = np.append(model.features(tokenized).sum(axis=1), 0)[windows].max(
            axis=1
        )
    text_ids = np.searchsorted(window_offsets, np.arange(len(windows)), side="right")
    return windows[np.lexsort((-scores, text_ids))[window_offsets]]


def _train_step(
    model: WindowClassifier,
    tokenized: TokenizedTexts,
    windows: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> Weights:
    """Update the embeddings in place with one SGD step on log loss; return the network gradients."""
    tokenized, windows = _reindex_window_words(tokenized, windows)
    inputs, mask = _build_inputs(model.features(tokenized), windows)
    logits, trace = forward(model.weights, inputs * scales, mask)
    gradients, d_inputs = backward(
        model.weights, trace, (sigmoid(logits) - labels) / len(labels)
    )
    d_inputs *= scales
    embedding_size = len(model.word_vectors)
    gram_counts = np.diff(tokenized.gram_starts)
    shifted_word_ids = windows.T.ravel() + 1
    d_words = [
        np.bincount(shifted_word_ids, d_inputs[:, dim].ravel())[1:]
        for dim in range(2 * embedding_size)
    ]
    vocab_indices = _lookup_vocab_indices(model.vocabulary, tokenized.hashes)
    gram_indices = tokenized.grams[0] % GRAM_ROWS
    for dim in range(embedding_size):
        d_grams = np.repeat(d_words[embedding_size + dim] / gram_counts, gram_counts)
        np.subtract.at(
            model.word_vectors[dim],
            vocab_indices,
            np.float32(learning_rate * d_words[dim]),
        )
        np.subtract.at(
            model.gram_vectors[dim], gram_indices, np.float32(learning_rate * d_grams)
        )
    return gradients


def _reindex_window_words(
    tokenized: TokenizedTexts, windows: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Remap word IDs so that only the words in these windows need to be embedded."""
    word_ids = np.unique(windows[windows >= 0])
    gram_counts = tokenized.gram_starts[word_ids + 1] - tokenized.gram_starts[word_ids]
    starts = np.append(0, np.cumsum(gram_counts))
    columns = np.repeat(
        tokenized.gram_starts[word_ids] - starts[:-1], gram_counts
    ) + np.arange(starts[-1])
    subset = replace(
        tokenized,
        hashes=tokenized.hashes[word_ids],
        grams=tokenized.grams[:, columns],
        gram_starts=starts,
    )
    return subset, np.where(windows >= 0, np.searchsorted(word_ids, windows), -1)


def _build_inputs(
    features: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return features.take(windows.T, axis=0).swapaxes(1, 2), windows.T >= 0


def _lookup_vocab_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(vocabulary, hashes)
    return np.where(
        vocabulary.take(indices, mode="clip") == hashes, indices, len(vocabulary)
    )


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
