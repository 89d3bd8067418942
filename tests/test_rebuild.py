"""Tests for the staged rebuild, from source CSV files to the ten published tables."""

import pytest
from pyspark.sql import functions as F

from courtside.cli import main
from courtside.operators.published import PUBLISHED_TABLES
from courtside.plans.rebuild import Rebuild, StageFailed, rebuild_all
from courtside.sources.archive import read_sources
from courtside.sources.csv_files import write_csv
from courtside.sources.discovery import GAMES_FILE, PLAYERS_FILE, PLAYS_FILE
from courtside.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql_definition, get_file_mtimes, values


class FailingWarehouse(Warehouse):
    """Warehouse that injects a Spark task failure when writing `player_clutch_stats`."""

    def write_table(self, name, df):
        if name == "player_clutch_stats":
            df = df.withColumn(
                "player_name",
                F.raise_error("failure made up for the test").cast("string"),
            )
        return super().write_table(name, df)


def export(spark, data_dir, root) -> str:
    for df, file_name in zip(
        read_sources(spark, data_dir), (PLAYS_FILE, GAMES_FILE, PLAYERS_FILE)
    ):
        write_csv(df, f"{root}/versions/7/{file_name}")
    return str(root)


@pytest.fixture(scope="module")
def source_root(spark, messy_dir, tmp_path_factory):
    return export(spark, messy_dir, tmp_path_factory.mktemp("csv"))


def test_failed_rebuild_resumes_from_completed_tables(
    spark, messy_dir, source_root, tmp_path
):
    with pytest.raises(
        StageFailed, match="stage 3 failed while building player_clutch_stats"
    ):
        Rebuild(source_root, FailingWarehouse(spark, str(tmp_path))).run()
    assert not (tmp_path / "era_bias_summary").exists()
    completed_mtimes = get_file_mtimes(
        tmp_path / "classified_events"
    ) | get_file_mtimes(tmp_path / "clutch_events")
    partial_file = tmp_path / "player_clutch_stats" / "part-0.parquet"
    partial_file.write_text("cut short")

    warehouse = Warehouse(spark, str(tmp_path))
    report_df = Rebuild(f"{source_root}/no longer there", warehouse).resume()

    assert set(values(report_df, "stage", "status")) == {
        (1, "kept"),
        (2, "kept"),
        (3, "written"),
        (4, "written"),
    }
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert not partial_file.exists()
    expected = {name: run_sql_definition(name, messy_dir) for name in PUBLISHED_TABLES}
    assert values(report_df, "table_name", "row_count", "column_count") == sorted(
        (name, *table.shape) for name, table in expected.items()
    )
    for name, table in expected.items():
        assert_same_rows(warehouse.read_table(name), table)


def test_running_single_stage_invalidates_downstream_stages(
    spark, source_root, tmp_path, capsys
):
    job = Rebuild(source_root, Warehouse(spark, str(tmp_path)))
    assert main(["rebuild", source_root, str(tmp_path), "--stage", "2"]) == 1
    assert main(["rebuild", source_root, str(tmp_path)]) == 0
    assert job.remaining_stages() == ()
    assert main(["report", str(tmp_path)]) == 0
    assert "Final 2 Minutes" in capsys.readouterr().out

    assert main(["build", str(tmp_path), "clutch_events", "--max-seconds", "60"]) == 0
    assert (
        job.warehouse.read_table("clutch_events").agg(F.max("seconds_left")).first()[0]
        == 60
    )
    assert job.remaining_stages() == (3, 4)
    assert main(["rebuild", source_root, str(tmp_path), "--stage", "3"]) == 0
    assert job.remaining_stages() == (4,)


def test_table_failure_skips_dependents_but_completes_independent_table(
    spark, empty_dir, tmp_path
):
    class FailingRankingsWarehouse(Warehouse):
        def write_table(self, name, df):
            if name == "clutch_player_rankings":
                raise OSError("failure made up for the test")
            return super().write_table(name, df)

    job = Rebuild(
        read_sources(spark, empty_dir), FailingRankingsWarehouse(spark, str(tmp_path))
    )
    with pytest.raises(
        StageFailed, match="stage 4 failed while building clutch_player_rankings"
    ):
        job.run()
    assert job.is_current("era_bias_summary")
    assert not (tmp_path / "top_clutch_scorers").exists()
    assert job.remaining_stages() == (4,)


def test_header_only_sources_produce_ten_empty_tables(spark, empty_dir, tmp_path):
    report_df = rebuild_all(
        spark, export(spark, empty_dir, tmp_path / "in"), f"{tmp_path}/out"
    )
    assert values(report_df) == sorted(
        (name, 0, run_sql_definition(name, empty_dir).num_columns)
        for name in PUBLISHED_TABLES
    )
