"""Toxicity scoring and filtering with a single multilingual model and per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.convolution import fit_convolution
from courtside.llm.documents import filter_by_row_keys, row_key, text_or_empty
from courtside.llm.labels import SampleLimits, is_held_out, select_training_labels
from courtside.llm.learning import fit_classifier, score_texts
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 100

# Regularization: deviating 0.1 from the default costs one error, so a few labels cannot move a threshold far.
_ERRORS_PER_UNIT_MOVED = 10


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Choose the ``threshold`` per ``lang`` that minimizes classification errors, regularized toward the default.

    All rows are used. They are aggregated into a histogram of ``score`` by ``label`` before the shuffle, so large
    languages do not cause skew. Ties go to the lowest threshold.
    """
    histogram = scored.groupBy(
        "lang", "label", F.floor(F.col("score") * _STEPS).alias("bin")
    ).count()
    candidates = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_STEPS - 1)))
    )
    is_error = (F.col("bin") >= F.col("step")) != (F.col("label") == 1)
    threshold = (F.col("step") / _STEPS).alias("threshold")
    errors = candidates.groupBy("lang", threshold).agg(
        F.sum(F.col("count") * is_error.cast("int")).alias("errors")
    )
    cost = F.col("errors") + _ERRORS_PER_UNIT_MOVED * F.abs(
        F.col("threshold") - DEFAULT_THRESHOLD
    )
    return errors.groupBy("lang").agg(
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold")
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` (0 to 1), ``threshold``, ``rejected`` and ``row_key`` per document.

    ``labels`` contains ``doc_id`` and the column named by ``label``; see ``select_training_labels`` for the handling
    of null and conflicting labels. The model is trained on text alone, subject to ``limits`` and excluding held-out
    documents. ``lang`` only selects the threshold, which is calibrated on all of that language's labeled documents
    that are not held out. Null is treated as a separate language, and languages without labels use 0.5. Scores at or
    above the threshold are rejected.

    Texts are scored in full, without truncation. Null and empty texts score the same as a text with no known words.
    Identical texts get identical scores, and duplicate rows are preserved. Empty input returns no rows.
    """
    train_labels = select_training_labels(labels, label)
    model = fit_classifier(docs, train_labels, fit_convolution, limits)
    texts = docs.select(
        "doc_id",
        row_key(docs).alias("row_key"),
        text_or_empty("lang").alias("lang"),
        "text",
    )
    scored = materialize(score_texts(texts, model))
    thresholds = materialize(
        calibrate_thresholds(skew_safe_join(scored, train_labels, ["doc_id"]))
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return skew_safe_join(scored, thresholds, ["lang"], "left").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
        "row_key",
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return the documents that score below their language's threshold, with all columns."""
    return filter_by_row_keys(
        docs,
        score_toxicity(docs, labels, limits=limits).filter("rejected"),
        "left_anti",
    )
