"""Shared utilities for the two text classifiers: gradient descent training on a sample, and corpus scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Protocol, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from courtside.llm.batches import map_texts
from courtside.llm.labels import Sample, SampleLimits, draw_sample

Weights = dict[str, np.ndarray]
Gradient = TypeVar("Gradient")


class Classifier(Protocol):
    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the positive-class probability for each text."""


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback that predicts a constant score when the training data does not contain both classes."""

    score: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return np.full(len(texts), self.score)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def iter_minibatch_gradients(
    labels: np.ndarray,
    gradient_fn: Callable[[int], Gradient],
    num_steps: int,
    batch_size: int,
    rng: np.random.Generator,
) -> Iterator[list[Gradient]]:
    """Yield per-example gradients for class-balanced minibatches, oversampling the minority class."""
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(num_steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
        )
        yield list(map(cache(gradient_fn), batch_indices.tolist()))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: list[Weights]) -> None:
        """Apply one update using the mean of the per-example gradients."""
        self._steps += 1
        for name, param in self._weights.items():
            gradient = sum(example_grad[name] for example_grad in gradients) / len(
                gradients
            )
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.999**self._steps))
            param -= self._rate * (mean / (rms + 1e-8) + self._decay * param)


def fit_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    fit_fn: Callable[[Sample], Classifier],
    limits: SampleLimits,
) -> Classifier:
    """Fit on a bounded sample. If a class is missing, predict the positive-class prior (0 if there are no labels)."""
    sample = draw_sample(docs, labels_df, limits).without_near_copies()
    return (
        fit_fn(sample) if sample.has_both_labels() else ConstantClassifier(sample.prior)
    )


def score_texts(df: DataFrame, model: Classifier) -> DataFrame:
    """Replace the ``text`` column with its ``score``. The model is broadcast; the sample limits bound its size."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        df,
        lambda texts: [broadcast_model.value.scores(texts).astype(np.float64)],
        "score double",
    )
