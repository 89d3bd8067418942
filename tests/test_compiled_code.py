"""Test that the code Spark generates to process CSV lines stays within the JVM's JIT method size limit."""

import pytest
from pyspark.sql import DataFrame

from courtside.functions.text import DESCRIPTION_COLUMNS, KEYWORDS
from courtside.plans import rebuild
from courtside.sources import csv_files
from courtside.sources.discovery import GAMES_FILE, PLAYERS_FILE, PLAYS_FILE
from courtside.sources.warehouse import Warehouse
from tests.support import get_executed_plan, make_sources, make_player, play

# Methods with more bytecode than this are interpreted rather than JIT-compiled, which is several times slower.
MAX_JIT_METHOD_BYTES = 8_000


def get_max_method_size(df: DataFrame) -> int:
    df.collect()
    debug = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.execution.debug.package"
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(
        (
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        ),
        default=0,
    )


@pytest.fixture(scope="module")
def source_root(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("exported")
    sources = make_sources(
        spark, [play(1, text='a, "b"'), play(2)], players=[make_player(1, "Lark")]
    )
    for name, df in zip((PLAYS_FILE, GAMES_FILE, PLAYERS_FILE), sources):
        csv_files.write_csv(df, f"{root}/{name}")
    return str(root)


@pytest.fixture
def method_sizes(monkeypatch) -> dict[str, int]:
    """Record the size of the largest generated method for each table the test writes."""
    sizes = {}
    original_write_table = Warehouse.write_table

    def measure_and_write(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
        sizes[name] = get_max_method_size(df)
        return original_write_table(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "write_table", measure_and_write)
    return sizes


def test_full_rebuild_stays_within_jit_limit(
    spark, source_root, tmp_path, method_sizes
):
    rebuild.rebuild_all(spark, source_root, str(tmp_path))
    assert len(method_sizes) == 10
    assert 0 < max(method_sizes.values()) <= MAX_JIT_METHOD_BYTES


def test_resumed_rebuild_stays_within_jit_limit(
    spark, source_root, tmp_path, method_sizes
):
    warehouse = Warehouse(spark, str(tmp_path))
    rebuild.Rebuild(source_root, warehouse).run([1, 2])
    rebuild.Rebuild(None, warehouse).resume()
    assert len(method_sizes) == 10
    assert 0 < max(method_sizes.values()) <= MAX_JIT_METHOD_BYTES


def test_play_cleaning_stays_within_jit_limit_without_broadcast_joins(
    spark, source_root, tmp_path, method_sizes, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rebuild.Rebuild(source_root, Warehouse(spark, str(tmp_path))).build_table(
        "cleaned_plays"
    )
    assert 0 < method_sizes["cleaned_plays"] <= MAX_JIT_METHOD_BYTES


def test_read_plays_stays_within_jit_limit(spark, source_root):
    assert (
        0
        < get_max_method_size(
            csv_files.read_plays(spark, f"{source_root}/{PLAYS_FILE}")
        )
        <= MAX_JIT_METHOD_BYTES
    )


def test_rebuild_lowercases_descriptions_in_single_plan_node(
    spark, source_root, tmp_path, configure
):
    configure({"spark.sql.debug.maxToStringFields": 100})
    plans = {}

    class PlanRecordingWarehouse(Warehouse):
        def write_table(self, name: str, df: DataFrame) -> DataFrame:
            plans[name] = get_executed_plan(df)
            return super().write_table(name, df)

    rebuild.Rebuild(source_root, PlanRecordingWarehouse(spark, str(tmp_path))).run([1])
    lower_call_counts = [
        node.count("lower(")
        for node in plans["classified_events"].splitlines()
        if "lower(" in node
    ]
    assert lower_call_counts == [len(KEYWORDS) * len(DESCRIPTION_COLUMNS)]
