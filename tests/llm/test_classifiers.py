"""Tests for the toxicity and quality classifiers: gradients, accuracy and score invariance."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm.attention import (
    fit_attention,
    extract_passage_features,
    split_passages,
)
from courtside.llm.convolution import fit_convolution, hash_words_to_buckets
from courtside.llm.labels import (
    Sample,
    SampleLimits,
    draw_sample,
    is_held_out,
    select_training_labels,
)
from courtside.llm.quality import score_quality
from courtside.llm.queries import quality_scores, read_table, toxicity_scores
from courtside.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.support import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    in_order,
    random_text,
    with_colliding_columns,
)
from tests.support import make_dataframe, values

SCORERS = pytest.mark.parametrize("score", [score_toxicity, score_quality])

# Placeholder for an offensive word.
TOXIC_WORD = "blorp"
SPAM = "BUY!! NOW!! " * 64


def make_sample(texts_and_labels):
    texts, labels = zip(*texts_and_labels)
    return Sample([text.encode() for text in texts], np.array(labels), np.mean(labels))


def numerical_gradient(loss_fn, array, index):
    """Estimate the derivative of the loss with respect to ``array[index]`` using central differences."""
    array[index] += 1e-6
    loss_plus = loss_fn()
    array[index] -= 2e-6
    loss_minus = loss_fn()
    array[index] += 1e-6
    return (loss_plus - loss_minus) / 2e-6


def assert_gradients(model, gradients, text):
    for name, gradient in gradients.items():
        max_index = np.unravel_index(np.abs(gradient).argmax(), np.shape(gradient))
        estimate = numerical_gradient(
            lambda: -np.log(model.scores([text])[0]), model.weights[name], max_index
        )
        assert estimate == pytest.approx(
            np.asarray(gradient)[max_index], rel=1e-3
        ), name


def test_convolution_gradients():
    sample = make_sample((random_text(n, 30, 40), n % 2) for n in range(20))
    model = fit_convolution(sample, steps=5)
    text = sample.texts[0]
    model.weights = {name: array.astype(float) for name, array in model.weights.items()}
    model.embeddings = model.embeddings.astype(float)
    dense_grads, embedding_rows, embedding_grads = model.gradients(
        model.rows_of(hash_words_to_buckets([text])[0]), 1
    )
    assert_gradients(model, dense_grads, text)
    estimate = numerical_gradient(
        lambda: -np.log(model.scores([text])[0]),
        model.embeddings,
        (embedding_rows.max(), 0),
    )
    assert estimate == pytest.approx(
        embedding_grads[embedding_rows == embedding_rows.max(), 0].sum(), rel=1e-3
    )


def test_attention_gradients():
    sample = make_sample((random_text(n, 100) + SPAM, n % 2) for n in range(4))
    model = fit_attention(sample, steps=2)
    text = sample.texts[0]
    model.weights = {name: array.astype(float) for name, array in model.weights.items()}
    assert_gradients(
        model,
        model.gradients(extract_passage_features(*split_passages([text])), 1),
        text,
    )


def test_wide_filters_learn_word_order():
    def make_text(n):
        return f"{random_text(n, 8, 30)} {'red fox' if n % 2 else 'fox red'} {random_text(n + 999, 8, 30)}"

    model = fit_convolution(make_sample((make_text(n), n % 2) for n in range(400)))
    scores = model.scores([make_text(n).encode() for n in range(400, 440)])
    assert (scores > 0.5).tolist() == [False, True] * 20


def test_detects_toxic_word_at_end_of_long_text():
    examples = [
        (
            f"{random_text(n, 50)} {TOXIC_WORD * (n % 2)} {random_text(n + 999, 9)}",
            n % 2,
        )
        for n in range(200)
    ]
    model = fit_convolution(make_sample(examples))
    clean_score, toxic_score, empty_score = model.scores(
        [LONG_TEXT.encode(), f"{LONG_TEXT} {TOXIC_WORD.upper()}!".encode(), b""]
    )
    assert max(clean_score, empty_score) < 0.5 < toxic_score


def test_attention_detects_single_spam_passage():
    def make_text(n, has_spam):
        return f"{random_text(n, 64 * (n % 7))} {SPAM * has_spam} {random_text(n + 999, 64 * 12)}"

    model = fit_attention(
        make_sample((make_text(n, n % 2), 1 - n % 2) for n in range(100)), steps=150
    )
    clean_result, spam_result = model.read(
        [make_text(500, False).encode(), make_text(500, True).encode()]
    )
    assert spam_result.score < 0.3 < 0.9 < clean_result.score
    assert spam_result.attention[3:5].sum() > 0.5


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", 0.92), (quality_scores, "quality", 0.97)],
)
def test_held_out_accuracy(spark, small_dir, query, label, least):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    predictions = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (predictions.predicted == predictions[label]).groupby(
        predictions[label]
    ).mean().mean() > least


@SCORERS
def test_scores_ignore_held_out_labels_languages_and_partitions(spark, tiny_dir, score):
    docs = read_table(spark, tiny_dir, "documents")
    labels = read_table(spark, tiny_dir, "labels")
    flipped = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    perturbed = score(
        docs.withColumn("lang", F.lit("xx")).repartition(3),
        labels.withColumns(flipped).repartition(5),
    )
    actual, expected = (
        values(df, "doc_id", "score") for df in (perturbed, score(docs, labels))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


@SCORERS
def test_edge_case_rows(spark, score):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"{random_text(n, 20)} {TOXIC_WORD * (n % 2)}", "en")
        for n in range(40)
    ]
    labels = [(100 + n, n % 2, n % 2) for n in range(40)] + [
        (doc_id, 0, 0) for doc_id, *_ in EDGE_CASE_DOCUMENTS
    ]
    labels += [(101, 0, 0), (102, None, None), (104, 7, 7), (404, 1, 1)]
    result = score(
        documents(spark, rows),
        with_colliding_columns(make_dataframe(spark, LABELS_SCHEMA, labels)),
    )
    scored = values(result, "doc_id", "score", "held_out")
    assert [row[:1] for row in scored] == in_order(row[:1] for row in rows)
    assert all(
        0 <= value <= 1 and held_out is not None for _, value, held_out in scored
    )
    scores_by_id = {doc_id: value for doc_id, value, _ in scored}
    assert scores_by_id[1] == pytest.approx(scores_by_id[2], abs=1e-6)


@SCORERS
def test_empty_tables_and_single_label(spark, score):
    docs = documents(spark, [(n, "text") for n in range(5)])
    assert (
        score(
            documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [(1, 1, 1)])
        ).count()
        == 0
    )
    assert (
        values(score(docs, make_dataframe(spark, LABELS_SCHEMA, [])), "score")
        == [(0.0,)] * 5
    )
    assert (
        values(score(docs, make_dataframe(spark, LABELS_SCHEMA, [(1, 1, 1)])), "score")
        == [(1.0,)] * 5
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, f"{n:04}" * (1 + 9 * (n % 2))) for n in range(300)])
    labels = select_training_labels(
        make_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)]),
        "quality",
    )
    sample = draw_sample(docs, labels, SampleLimits(rows=20, text_bytes=200))
    assert np.bincount(sample.labels).tolist() == [20, 5]
    assert sample.prior == pytest.approx(0.5, abs=0.05)


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("high", 0.705, 0),
        ("high", 0.9, 1),
        ("low", 0.1, 0),
        ("low", 0.25, 1),
        ("fine", 0.0, 0),
        ("fine", 1.0, 1),
    ]
    scored = make_dataframe(
        spark,
        {"lang": "string", "score": "double", "label": "int"},
        rows * 9 + [("rare", 0.8, 0)],
    )
    assert values(calibrate_thresholds(scored)) == [
        ("fine", 0.5),
        ("high", 0.71),
        ("low", 0.25),
        ("rare", 0.5),
    ]
