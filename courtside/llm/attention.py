"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018) over the passages of a text.

Only whole texts are labelled. Each passage is encoded independently, and the attention-weighted mean of the
encodings is scored. The attention weights show which passages contributed most to the score.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from courtside.llm.batches import BATCH_BYTES, split_ranges_by_size
from courtside.llm.labels import Sample
from courtside.llm.learning import Adam, Weights, iter_minibatch_gradients, sigmoid
from courtside.llm.words import VERBATIM_WORD_TABLE, find_words

PASSAGE_WORDS = 64
ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_WORD_BUCKETS = 64

# Byte frequencies, word hash bucket frequencies, and four repetition and length features.
_NUM_FEATURES = 256 + _WORD_BUCKETS + 4


def split_passages(texts: list[bytes]) -> list[list[bytes]]:
    """Split each text into passages of up to ``PASSAGE_WORDS`` words. A text without words yields one passage."""
    words = find_words(texts, VERBATIM_WORD_TABLE)
    passages, offset = [], 1
    for text, (word_start, word_end) in zip(texts, pairwise(words.bounds)):
        split_offsets = (
            words.starts[word_start + PASSAGE_WORDS : word_end : PASSAGE_WORDS] - offset
        )
        passages.append(
            [
                text[start:end]
                for start, end in pairwise([0, *split_offsets.tolist(), len(text)])
            ]
        )
        offset += len(text) + 1
    return passages


def extract_passage_features(passages: list[bytes]) -> np.ndarray:
    """Return one feature vector per passage, with values between 0 and approximately 1."""
    num_passages = len(passages)
    words = find_words(passages, VERBATIM_WORD_TABLE)
    hashes = words.hashes()
    passage_ids = words.text_numbers()
    word_counts = np.diff(words.bounds)
    sizes = np.fromiter(map(len, passages), int, num_passages)

    def compute_sqrt_frequencies(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(
            counts.astype(np.float32)
            / np.maximum(totals, 1).astype(np.float32)[:, None]
        )

    def compute_adjacent_repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return np.bincount(
            passage_ids[1:][keys[1:] == keys[:-1]], minlength=num_passages
        ) / np.maximum(word_counts, 1)

    keys = passage_ids.astype(np.uint64) << 40 | hashes >> 24
    columns = [
        compute_sqrt_frequencies(
            np.repeat(np.arange(num_passages), sizes),
            np.frombuffer(b"".join(passages), np.uint8),
            256,
            sizes,
        ),
        compute_sqrt_frequencies(
            passage_ids,
            (hashes % _WORD_BUCKETS).astype(int),
            _WORD_BUCKETS,
            word_counts,
        ),
        compute_adjacent_repeat_ratio(keys),
        compute_adjacent_repeat_ratio(np.sort(keys)),
        np.tanh(0.1 * sizes / np.maximum(word_counts, 1)),
        word_counts / PASSAGE_WORDS,
    ]
    return np.column_stack(
        [column.astype(np.float32, copy=False) for column in columns]
    )


class AttentionPoolingResult(NamedTuple):
    """Intermediate activations and the final score from attention pooling over a text's passages."""

    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    summary: np.ndarray
    score: float


@dataclass
class AttentionClassifier:
    weights: Weights

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return np.array([pooled.score for pooled in self.read(texts)])

    def read(self, texts: list[bytes]) -> list[AttentionPoolingResult]:
        """Encode passages in batches of bounded byte size, then pool the encodings for each text."""
        passages_by_text = split_passages(texts)
        passages = [
            passage for text_passages in passages_by_text for passage in text_passages
        ]
        batch_ranges = split_ranges_by_size(
            np.array([len(passage) + _NUM_FEATURES for passage in passages]),
            BATCH_BYTES,
        )
        encoded = np.concatenate(
            [
                self.encode(extract_passage_features(passages[start:stop]))
                for start, stop in batch_ranges
            ]
        )
        return [
            self.pool(encoded[start:stop])
            for start, stop in pairwise(np.cumsum([0, *map(len, passages_by_text)]))
        ]

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(
            features @ self.weights["encoder"] + self.weights["encoder_bias"]
        )

    def pool(self, encoded: np.ndarray) -> AttentionPoolingResult:
        content = np.tanh(encoded @ self.weights["content"])
        gate = sigmoid(encoded @ self.weights["gate"])
        relevance = (content * gate) @ self.weights["relevance"]
        attention = np.exp(relevance - relevance.max())
        attention /= attention.sum()
        summary = attention @ encoded
        score = sigmoid(float(summary @ self.weights["output"] + self.weights["bias"]))
        return AttentionPoolingResult(content, gate, attention, summary, score)

    def gradients(self, features: np.ndarray, label: int) -> Weights:
        """Compute the gradients of the log loss for one text."""
        weights = self.weights
        encoded = self.encode(features)
        content, gate, attention, summary, score = self.pool(encoded)
        error = np.float32(score - label)
        grad_summary = error * weights["output"]
        grad_relevance = attention * ((encoded - summary) @ grad_summary)
        grad_product = np.outer(grad_relevance, weights["relevance"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(attention, grad_summary)
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": grad_relevance @ (content * gate),
            "output": error * summary,
            "bias": error,
        }


def fit_attention(
    sample: Sample, steps: int = 500, batch_size: int = 32, seed: int = 0
) -> AttentionClassifier:
    """Jointly train the encoder, attention and output layers. Deterministic for a given sample and seed."""
    rng = np.random.default_rng(seed)
    shapes = {
        "encoder": (_NUM_FEATURES, ENCODING_SIZE),
        "encoder_bias": (ENCODING_SIZE,),
        "content": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "relevance": (ATTENTION_SIZE,),
        "output": (ENCODING_SIZE,),
        "bias": (),
    }
    weights = {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    model = AttentionClassifier(weights)
    optimiser = Adam(weights, rate=0.01, decay=0.05)
    bags = [
        extract_passage_features(*split_passages([text])).astype(np.float16)
        for text in sample.texts
    ]

    def compute_gradients(index: int) -> Weights:
        return model.gradients(bags[index].astype(np.float32), sample.labels[index])

    for batch_gradients in iter_minibatch_gradients(
        sample.labels, compute_gradients, steps, batch_size, rng
    ):
        optimiser.step(batch_gradients)
    weights["bias"] += sample.log_odds()
    return model
