"""Test the CLI commands end to end, from arguments to output tables."""

import shutil

import pytest

from courtside.cli import main
from courtside.plans.backfill import SeasonTable
from courtside.plans.play_table import PlayTable
from courtside.streaming.messages import FeedIngest
from tests.support import assert_same_rows, run_sql_definition


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "game_flow: How close each game was" in capsys.readouterr().out


def test_query(spark, tiny_dir, tmp_path):
    assert (
        main(["query", "game_register", tiny_dir, "--output-root", str(tmp_path)]) == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/game_register"),
        run_sql_definition("game_register", tiny_dir),
    )


def test_ingest(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "play_by_play.csv").write_text("game_id\n7\n")
    assert main(["ingest", f"{tmp_path}/in", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/quarantined_lines").first()[1:] == (
        2,
        "bad_header",
        "7",
    )


def test_reports_missing_data_directory(spark, tmp_path, caplog):
    assert main(["query", "game_register", f"{tmp_path}/nowhere"]) == 1
    assert "nowhere/games.parquet" in caplog.text


def test_merge(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "merge",
                tiny_dir,
                str(tmp_path),
                f"{tiny_dir}/play_feed.parquet",
                "--batch",
                "1",
            ]
        )
        == 0
    )
    assert_same_rows(
        PlayTable(spark, str(tmp_path)).read(),
        run_sql_definition("play_feed_upsert", tiny_dir),
    )


def test_backfill(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "backfill",
                tiny_dir,
                f"{tmp_path}/clutch",
                "--first",
                "2020",
                "--last",
                "2029",
            ]
        )
        == 0
    )
    expected = sum(
        run_sql_definition("season_backfill", tiny_dir)["rows_after"].to_pylist()
    )
    assert SeasonTable(spark, f"{tmp_path}/clutch").read().count() == expected


def test_stream(spark, tiny_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{tiny_dir}/play_feed.parquet", tmp_path / "landing")
    assert main(["stream", "ingest", f"{tmp_path}/landing", f"{tmp_path}/job"]) == 0
    assert (
        FeedIngest(spark, f"{tmp_path}/job").read().count()
        == run_sql_definition("feed_messages", tiny_dir).num_rows
    )
    with pytest.raises(SystemExit, match="--data-dir"):
        main(["stream", "clutch", f"{tmp_path}/landing", f"{tmp_path}/other"])
