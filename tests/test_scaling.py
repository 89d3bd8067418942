"""Tests for the skew-handling and iteration utilities, and for performance-critical query plans."""

import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.filesystem import exists, remove_folder
from courtside.games import queries as games
from courtside.operators.published import derive_table
from courtside.scaling import groups, iteration, scans
from courtside.scaling.iteration import NotConverged, solve_linear_system
from courtside.scaling.ranks import top_k_per_group, with_rank_and_percentile
from courtside.scaling.resident import resident
from courtside.scaling.scratch import Workspace
from courtside.sources.archive import read_sources
from tests.support import get_executed_plan, make_dataframe, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.none() | st.integers(-9, 9)),
        min_size=30,
    )
)
def test_split_group_scan_matches_whole_group_scan(spark, configure, pairs):
    configure(NO_COALESCE_CONF)
    df = make_dataframe(
        spark,
        {"position": "int", "key": "int", "value": "int"},
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    value_col = F.col("value")
    running_aggs = {
        "number": scans.running_count(),
        "total": scans.running_sum(value_col),
        "latest": scans.last_non_null(value_col),
        "earlier": scans.previous_non_null(value_col),
    }
    whole_df, split_df = (
        scan(df, ["key"], [-F.col("position")], **running_aggs)
        for scan in (scans.scan_whole_groups, scans.scan_split_groups)
    )
    assert split_df.dtypes == whole_df.dtypes
    assert values(split_df) == values(whole_df)


def test_oversized_group_is_split_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF | {groups.GROUP_LIMIT_SETTING: 1_000})
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") >= 15_000, F.floor(F.col("id") / 100))
    )

    def add_row_numbers(subset_df, scan):
        return scan(
            subset_df, ["key"], ["id"], number=scans.running_count()
        ).withColumn("task", F.spark_partition_id())

    numbered_df = groups.apply_per_group(df, "key", add_row_numbers)
    skewed_key_counts_df = (
        numbered_df.filter("key IS NULL AND number = id + 1").groupBy("task").count()
    )
    rows_per_partition = [count for _, count in values(skewed_key_counts_df)]
    assert sum(rows_per_partition) == 15_000
    assert max(rows_per_partition) < 4_000
    assert numbered_df.count() == 30_000


def test_split_by_group_size_handles_many_oversized_groups(spark, configure):
    configure({groups.GROUP_LIMIT_SETTING: 1})
    regular_df, oversized_df = groups.split_by_group_size(
        spark.range(1_500).union(spark.range(1_510)), "id"
    )
    assert (regular_df.count(), oversized_df.count()) == (10, 3_000)


def test_cached_table_is_not_shuffled_when_vector_exceeds_broadcast_limit(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(1_000).selectExpr("id", "id % 7 AS key", "int(id % 4) AS part")
    with resident(df, "part", 4, ["key"]) as join_vector:
        joined_df = join_vector(
            spark.range(7).selectExpr("id AS key", "10 * id AS value")
        )
        totals_df = scans.scan_whole_groups(
            joined_df, ["part"], ["id"], total=scans.running_sum(F.col("value"))
        )
        plan_above_cache = get_executed_plan(totals_df).split("InMemoryTableScan")[0]
        assert joined_df.filter("value = 10 * (id % 7)").count() == 1_000
    assert "ShuffledHashJoin" in plan_above_cache
    assert "Exchange" not in plan_above_cache


def test_workspace_retains_latest_tables_and_deletes_only_scratch_data(spark, tmp_path):
    with Workspace(spark, keep=2) as workspace:
        files = [workspace.save(spark.range(3)).inputFiles()[0] for _ in range(3)]
        assert [exists(spark, file) for file in files] == [False, True, True]
    assert not exists(spark, files[-1])
    with pytest.raises(PermissionError):
        remove_folder(spark, str(tmp_path))


def test_rank_and_percentile_handle_ties_and_skip_nulls(spark, configure):
    configure(NO_COALESCE_CONF)
    df = make_dataframe(spark, {"points": "int"}, [(9,), (5,), (5,), (1,), (None,)])
    ranked_df = with_rank_and_percentile(df, by_points=F.col("points")).select(
        "points", "by_points.*"
    )
    assert values(ranked_df) == [
        (None, None, None),
        (1, 4, 0.25),
        (5, 2, 0.75),
        (5, 2, 0.75),
        (9, 1, 1.0),
    ]


def test_solver_matches_direct_solution(spark):
    matrix = np.array([[4.0, 1, 0], [1, 30, -2], [0, -2, 2]])
    target = np.array([1.0, -2, 3])
    entries = [(i, j, matrix[i, j]) for i, j in np.ndindex(3, 3)]
    matrix_df = make_dataframe(
        spark, {"row": "int", "unknown": "int", "entry": "double"}, entries
    )
    system_df = make_dataframe(
        spark,
        {"unknown": "int", "target": "double", "diagonal": "double"},
        zip(range(3), target, matrix.diagonal()),
    )

    def multiply(vector_df):
        return matrix_df.join(vector_df, "unknown").selectExpr(
            "row AS unknown", "entry * value AS term"
        )

    actual = values(
        solve_linear_system(system_df, ["unknown"], multiply), "unknown", "solution"
    )
    assert [solution for _, solution in actual] == pytest.approx(
        np.linalg.solve(matrix, target), rel=1e-9
    )
    with pytest.raises(NotConverged):
        solve_linear_system(system_df, ["unknown"], multiply, max_steps=1)


def test_solver_converges_over_many_iterations_with_self_join(spark):
    system_df = spark.range(1, 31).withColumns(
        {"target": F.lit(1.0), "diagonal": F.lit(1.0)}
    )

    def multiply(vector_df):
        return vector_df.join(vector_df.select("id"), "id").selectExpr(
            "id", "id * value AS term"
        )

    actual = values(
        solve_linear_system(system_df, ["id"], multiply, tolerance=1e-12),
        "id",
        "solution",
    )
    assert actual == [(n, pytest.approx(1 / n)) for n in range(1, 31)]


def test_top_k_query_prunes_scan_and_avoids_global_sort(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_executed_plan(
        derive_table(read_sources(spark, tiny_dir), "top_clutch_scorers")
    )
    (scan,) = [line for line in plan.splitlines() if "play_by_play" in line]
    assert "EqualTo(period,4)" in scan
    assert "player2_id" not in scan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [games.player_stints, games.team_possessions, games.game_flow]
)
def test_plays_are_shuffled_once_without_description_columns(
    spark, tiny_dir, configure, query
):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(query(spark, tiny_dir))
    shuffles = re.findall(r"Exchange (\w+)\((\w+)#\d+, \d+\), (\w+)", plan)
    assert plan.count("Exchange") == len(shuffles) == 2
    assert {key for _, key, _ in shuffles} == {"game_id"}
    assert "description" not in plan.split("Exchange")[0]


def test_skewed_keys_are_split_when_dimensions_are_not_broadcast(
    spark, messy_dir, configure
):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    sources = read_sources(spark, messy_dir)
    plays_df = derive_table(
        sources._replace(plays=sources.plays.repartition(8)), "cleaned_plays"
    )
    per_player_df = plays_df.groupBy("player1_id", "player_name_full").agg(
        F.max("homedescription"), F.max("game_id")
    )
    assert get_executed_plan(per_player_df).count("skew=true") == 2


def test_oversized_game_uses_skew_join_with_game_register(spark, messy_dir, configure):
    configure(
        NO_BROADCAST_CONF
        | LOW_SKEW_THRESHOLD_CONF
        | NO_COALESCE_CONF
        | {groups.GROUP_LIMIT_SETTING: 200}
    )
    assert "skew=true" in get_executed_plan(games.credited_plays(spark, messy_dir))


def test_per_group_limit_is_applied_before_shuffle(spark):
    plan = get_executed_plan(
        top_k_per_group(
            spark.range(100).withColumn("half", F.col("id") < 50), ["half"], ["id"], 3
        )
    )
    assert "Partial" in plan.split("Exchange")[1]
