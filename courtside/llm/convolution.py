"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's vector is the sum of the hash bucket embeddings of the word and its stems. Filters of several widths are
convolved over the vectors, followed by global max pooling and a logistic output layer. Max pooling means that a
toxic phrase contributes equally regardless of document length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from courtside.llm.labels import Sample
from courtside.llm.learning import Adam, Weights, iter_minibatch_gradients, sigmoid
from courtside.llm.words import CASE_FOLDED_WORD_TABLE, find_words, mix64

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

# Large enough that unseen words rarely collide with toxic ones. Only buckets in use get an embedding row.
BUCKET_BITS = 30
_STEM_BYTES = (5, 7)

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# All filters are zero-padded to the maximum kernel width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

# Number of windows convolved at a time in a long text.
_BLOCK = 4096

# Z-score for the Wilson lower bound on a bucket's positive rate, used to initialise the embeddings.
_WILSON_Z_SCORE = 3.0

_EMBEDDING_LEARNING_RATE = 0.002


def hash_words_to_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of hash buckets with one column per word, and the text boundaries as word offsets."""
    words = find_words(texts, CASE_FOLDED_WORD_TABLE)
    hashes = np.stack(
        [
            words.hashes(),
            *(
                mix64(words.hashes(length) + np.uint64(length))
                for length in _STEM_BYTES
            ),
        ]
    )
    return (hashes >> (64 - BUCKET_BITS)).astype(np.int32), words.bounds


@dataclass
class ConvolutionalClassifier:
    """Text CNN. ``embeddings`` has one row per entry in ``buckets``, plus a final zero row for unknown buckets."""

    buckets: pd.Index
    embeddings: np.ndarray
    weights: Weights

    def scores(self, texts: list[bytes]) -> np.ndarray:
        buckets, bounds = hash_words_to_buckets(texts)
        rows = self.rows_of(buckets)
        return np.array(
            [self.respond(rows[:, start:stop])[-1] for start, stop in pairwise(bounds)]
        )

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        return (
            self.buckets.get_indexer(buckets.ravel())
            .reshape(buckets.shape)
            .astype(np.int32)
        )

    def respond(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Run the forward pass for one text.

        Returns the embedding rows, vectors and activation of each filter's max-pooled window, followed by the score.
        """
        padding = np.full((len(rows), _MAX_KERNEL_WIDTH - 1), -1, np.int32)
        padded = np.concatenate([padding, rows, padding], axis=1)
        window_rows = padded[
            :, self._strongest_windows(padded)[:, None] + np.arange(_MAX_KERNEL_WIDTH)
        ]
        vectors = (
            self.embeddings[window_rows].sum(axis=0).reshape(len(_KERNEL_MASK), -1)
        )
        pooled = np.maximum(
            (vectors * self.weights["filters"]).sum(axis=1)
            + self.weights["filter_bias"],
            0,
        )
        return (
            window_rows,
            vectors,
            pooled,
            sigmoid(float(pooled @ self.weights["output"] + self.weights["bias"])),
        )

    def gradients(
        self, rows: np.ndarray, label: int
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Backpropagate one text's log loss. Return the weight gradients, embedding rows and their gradients."""
        window_rows, vectors, pooled, score = self.respond(rows)
        error = np.float32(score - label)
        conv_grads = error * self.weights["output"] * (pooled > 0)
        dense_grads = {
            "filters": conv_grads[:, None] * vectors * _KERNEL_MASK,
            "filter_bias": conv_grads,
            "output": error * pooled,
            "bias": error,
        }
        word_grads = (conv_grads[:, None] * self.weights["filters"]).reshape(
            -1, EMBEDDING_DIM
        )
        return dense_grads, window_rows.ravel(), np.tile(word_grads, (len(rows), 1))

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        filters = np.arange(len(_KERNEL_MASK))
        max_activations = np.full(len(filters), -np.inf)
        max_positions = np.zeros(len(filters), int)
        for start in range(0, rows.shape[1] - _MAX_KERNEL_WIDTH + 1, _BLOCK):
            vectors = self.embeddings.take(
                rows[:, start : start + _BLOCK + _MAX_KERNEL_WIDTH - 1], axis=0
            ).sum(axis=0)
            num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
            windows = np.concatenate(
                [vectors[tap : tap + num_windows] for tap in range(_MAX_KERNEL_WIDTH)],
                axis=1,
            )
            activations = self.weights["filters"] @ windows.T
            argmax = activations.argmax(axis=1)
            max_positions = np.where(
                activations[filters, argmax] > max_activations,
                start + argmax,
                max_positions,
            )
            max_activations = np.maximum(max_activations, activations[filters, argmax])
        return max_positions


def _find_recurring_buckets(encoded_texts: list[np.ndarray]) -> pd.Index:
    """Return the buckets that occur in more than one text."""
    buckets = np.concatenate(
        [np.unique(text_buckets) for text_buckets in encoded_texts]
    )
    buckets.sort()
    return pd.Index(pd.unique(buckets[1:][buckets[1:] == buckets[:-1]]))


def _compute_bucket_wilson_scores(
    encoded_texts: list[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each bucket from 0 to 1 by how far the Wilson lower bound on its positive rate exceeds the base rate.

    Max pooling propagates gradients to only a few words per text. With random initialisation these are rarely the
    predictive ones, and the network overfits to rare words. Initialising the embeddings with these scores avoids that.
    """
    trials, positives = np.zeros((2, num_buckets), np.float32)
    for rows, label in zip(encoded_texts, labels):
        present = np.unique(rows[rows >= 0])
        trials[present] += 1
        positives[present] += label
    margin = _WILSON_Z_SCORE * np.sqrt(
        positives * (trials - positives) / trials + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (positives + _WILSON_Z_SCORE**2 / 2 - margin) / (
        trials + _WILSON_Z_SCORE**2
    )
    return np.maximum(0, lower_bound - labels.mean()) / (1 - labels.mean())


def fit_convolution(
    sample: Sample, steps: int = 300, batch_size: int = 32, seed: int = 0
) -> ConvolutionalClassifier:
    """Train the embeddings, filters and output layer by backpropagation. Deterministic for a given sample and seed."""
    rng = np.random.default_rng(seed)
    encoded_texts = [hash_words_to_buckets([text])[0] for text in sample.texts]
    vocabulary = _find_recurring_buckets(encoded_texts)

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    weights = {
        "filters": sample_normal(0.1, *_KERNEL_MASK.shape) * _KERNEL_MASK,
        "filter_bias": np.zeros(len(_KERNEL_MASK), np.float32),
        "output": np.abs(sample_normal(0.3, len(_KERNEL_MASK))),
        "bias": np.array(-2, np.float32),
    }
    # Initialise each filter with a larger weight on one embedding dimension.
    weights["filters"][
        np.arange(len(_KERNEL_MASK)), np.arange(len(_KERNEL_MASK)) % EMBEDDING_DIM
    ] += 0.5
    model = ConvolutionalClassifier(
        vocabulary, sample_normal(0.01, len(vocabulary) + 1, EMBEDDING_DIM), weights
    )
    for buckets in encoded_texts:
        buckets[:] = model.rows_of(buckets)
    wilson_scores = _compute_bucket_wilson_scores(
        encoded_texts, sample.labels, len(vocabulary)
    )
    model.embeddings[
        np.arange(len(vocabulary)), vocabulary.to_numpy() % EMBEDDING_DIM
    ] = wilson_scores
    model.embeddings[-1] = 0

    def compute_gradients(index: int) -> tuple[Weights, np.ndarray, np.ndarray]:
        return model.gradients(encoded_texts[index], sample.labels[index])

    optimiser = Adam(weights, rate=0.01)
    for batch in iter_minibatch_gradients(
        sample.labels, compute_gradients, steps, batch_size, rng
    ):
        dense_grads, rows, row_grads = zip(*batch)
        optimiser.step(dense_grads)
        np.subtract.at(
            model.embeddings,
            np.concatenate(rows),
            _EMBEDDING_LEARNING_RATE * np.concatenate(row_grads),
        )
        model.embeddings[-1] = 0
    weights["bias"] += sample.log_odds()
    return model
