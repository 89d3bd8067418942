"""Tests for the Bloom filter join, which shuffles only rows that may match."""

import pytest

from courtside.llm import sieve
from tests.support import get_executed_plan, values

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


def make_keyed_df(spark, stop, step, value_column):
    return spark.range(0, stop, step).selectExpr(
        "struct(nullif(id, 0) AS doc_id) AS row_key", f"id AS {value_column}"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_candidates = sieve.split_by_bloom_filter(
        make_keyed_df(spark, 100_000, 1, "number"),
        make_keyed_df(spark, 100_000, 10, "verdict"),
    )
    assert candidates.filter("number % 10 = 0").count() == 10_000
    assert 100_000 - candidates.count() == non_candidates.count() > 89_700


@pytest.mark.parametrize("max_blocks", [1, sieve.MAX_BLOCKS])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, how, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    left = make_keyed_df(spark, 500, 1, "number")
    right = make_keyed_df(spark, 600, 3, "verdict")
    expected = left.join(right, "row_key", how).drop("row_key")
    assert values(
        sieve.join_with_bloom_filter(left, right, how).drop("row_key")
    ) == values(expected)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_bloom_filter_is_applied_before_shuffle(spark, how):
    plan = get_executed_plan(
        sieve.join_with_bloom_filter(
            make_keyed_df(spark, 500, 1, "number"),
            make_keyed_df(spark, 600, 3, "verdict"),
            how,
        )
    )
    assert plan.index("ShuffledHashJoin") < plan.index("BroadcastHashJoin")
