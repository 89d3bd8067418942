"""Score document quality from passages, using only document-level labels."""

from pyspark.sql import DataFrame

from courtside.llm.attention import fit_attention
from courtside.llm.labels import SampleLimits, is_held_out, select_training_labels
from courtside.llm.learning import fit_classifier, score_texts


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``held_out`` and ``score``, the probability that its label is 1.

    ``labels`` must contain ``doc_id`` and the column named by ``label``; see ``select_training_labels`` for how null
    and conflicting labels are handled. The model is trained on a sample of non-holdout documents bounded by
    ``limits``, using only their text. It then scores every passage of every document, regardless of length, without
    a shuffle. Null or empty text counts as one empty passage. Identical texts get the same score, and duplicate rows
    are preserved. Empty input returns no rows.
    """
    model = fit_classifier(
        docs, select_training_labels(labels, label), fit_attention, limits
    )
    return score_texts(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), model
    )
