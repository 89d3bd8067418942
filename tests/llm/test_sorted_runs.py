"""Test the physical plan for joining a batch with the stored sorted runs."""

from courtside.llm.sorted_runs import SortedRuns
from tests.support import get_executed_plan, values


def test_batch_is_aggregated_before_sort_merge_join(spark, tmp_path):
    runs = SortedRuns(spark, str(tmp_path), threshold=10)
    hashes = spark.range(300).selectExpr(
        "binary(string(IF(id % 3 = 0, 0, id))) AS hash"
    )
    runs.add(hashes)
    below_threshold_df = runs.unsettled(hashes.groupBy("hash").count())
    plan = get_executed_plan(below_threshold_df)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")
    assert values(below_threshold_df, "count") == [(1,)] * 200
