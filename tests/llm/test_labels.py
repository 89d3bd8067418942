"""Tests for the size-limited sample used to train the classifiers."""

import pytest
from pyspark.sql import functions as F

from courtside.llm.labels import SampleLimits, draw_sample


@pytest.mark.parametrize("rows", [1, 200])
def test_sample_selects_lowest_hash_ids_per_label(spark, rows):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 50 = 0) AS label"
    )
    sample = draw_sample(docs, docs.select("doc_id", "label"), SampleLimits(rows=rows))
    sorted_by_hash = docs.orderBy(F.xxhash64("doc_id")).collect()
    for label in (0, 1):
        expected = [row.text.encode() for row in sorted_by_hash if row.label == label][
            :rows
        ]
        assert [
            text
            for text, sampled_label in zip(sample.texts, sample.labels)
            if sampled_label == label
        ] == expected
    assert sample.prior == 0.02
