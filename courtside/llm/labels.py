"""Select the labelled documents eligible for training and draw a bounded sample for model fitting."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import text_or_empty
from courtside.llm.winnowing import winnow
from courtside.llm.words import CASE_FOLDED_WORD_TABLE, find_words
from courtside.scaling.groups import union_all
from courtside.scaling.scratch import Workspace

FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of documents and bytes of text in a training sample."""

    rows: int = 3000
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class Sample:
    """Full UTF-8 texts, their labels, and the positive-class prior of the population they were sampled from."""

    texts: list[bytes]
    labels: np.ndarray
    prior: float

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def without_near_copies(self) -> "Sample":
        """Deduplicate by label and minimum word 5-gram hash, so the model does not memorise heavily duplicated text."""
        first_index_by_key: dict[tuple, int] = {}
        for index, (text, label) in enumerate(zip(self.texts, self.labels)):
            words = find_words([text], CASE_FOLDED_WORD_TABLE)
            _, hashes = winnow(words.hashes(), words.text_numbers(), span=5, gram=5)
            first_index_by_key.setdefault(
                (label, hashes.min() if len(hashes) else text), index
            )
        unique_indices = list(first_index_by_key.values())
        return Sample(
            [self.texts[index] for index in unique_indices],
            self.labels[unique_indices],
            self.prior,
        )

    def log_odds(self) -> float:
        """Return the prior log-odds, to be added to the logit of a model trained on balanced classes."""
        return math.log(self.prior / (1 - self.prior))


def is_held_out() -> Column:
    """Flag holdout documents: the CRC-32 of the id as a string is a multiple of five. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def select_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for non-holdout documents labelled 0 or 1. Conflicting labels resolve to 1."""
    cast_df = labels_df.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    train_df = cast_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~is_held_out()
    )
    return train_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def _sample_by_lowest_hash(
    labels_df: DataFrame, num_ids: int, sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` lowest-hashing of ``num_ids`` distinct ids, adding the hash as ``draw``.

    Hashes are uniform, so a pre-filter with a margin of eight standard deviations retains those ids while keeping
    the input to the final top-k task small, regardless of the number of partitions.
    """
    fraction = min(
        1.0, (sample_size + 8 * math.sqrt(sample_size) + 64) / max(num_ids, 1)
    )
    max_hash = F.lit(math.ceil(fraction * 2**64) - 2**63 - 1)
    return (
        labels_df.withColumn("draw", F.xxhash64("doc_id"))
        .filter(F.col("draw") <= max_hash)
        .orderBy("draw")
        .limit(sample_size)
    )


def draw_sample(docs: DataFrame, labels_df: DataFrame, limits: SampleLimits) -> Sample:
    """Sample the documents with the lowest id hashes in each class, within ``limits`` and deduplicated by text.

    ``labels_df`` comes from ``select_training_labels``. The sample is independent of partitioning. Selection uses
    ids and sizes, so unsampled texts are not shuffled and the collected data never exceeds the limits.
    """
    with Workspace(docs.sparkSession) as workspace:
        matched_df = workspace.save(
            labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        label_filters = [F.col("label") == label for label in (0, 1)]
        counts = matched_df.agg(*map(F.count_if, label_filters)).first()
        prior = counts[1] / max(sum(counts), 1)
        ids_df = union_all(
            _sample_by_lowest_hash(matched_df.filter(condition), count, limits.rows)
            for condition, count in zip(label_filters, counts)
        )
        texts_df = docs.select(
            "doc_id", text_or_empty().cast("binary").alias("text")
        ).join(F.broadcast(ids_df), "doc_id")
        texts_df = workspace.save(texts_df.withColumn("text_hash", F.xxhash64("text")))

        label_by_hash = {}
        remaining_bytes = [limits.text_bytes] * 2
        sizes_df = texts_df.select(
            "draw", "text_hash", "label", F.length("text")
        ).distinct()
        for _, text_hash, label, size in sizes_df.orderBy("draw", "text_hash").take(
            2 * limits.rows
        ):
            if text_hash not in label_by_hash and size <= remaining_bytes[label]:
                label_by_hash[text_hash] = label
                remaining_bytes[label] -= size
        selected_hashes = F.from_json(F.lit(str(list(label_by_hash))), "array<long>")
        sample_df = texts_df.filter(
            F.array_contains(selected_hashes, F.col("text_hash"))
        ).dropDuplicates(["text_hash"])
        text_by_hash = dict(sample_df.select("text_hash", "text").collect())
    return Sample(
        [bytes(text_by_hash[text_hash]) for text_hash in label_by_hash],
        np.array(list(label_by_hash.values()), int),
        prior,
    )
