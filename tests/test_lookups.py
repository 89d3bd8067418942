"""Tests that ingestion broadcasts small game and player lookups and uses shuffle joins for larger ones."""

import pytest
from pyspark.sql import DataFrame

from courtside.plans.rebuild import Rebuild
from courtside.scaling import joins
from courtside.sources.csv_files import write_csv
from courtside.sources.discovery import GAMES_FILE, PLAYERS_FILE, PLAYS_FILE
from courtside.sources.warehouse import Warehouse
from tests.support import (
    get_executed_plan,
    make_sources,
    make_player,
    play,
    count_shuffled_rows,
    values,
)

NUM_PLAYS = 500


@pytest.fixture
def ingest(spark, tmp_path, configure):
    """Return a function that builds cleaned plays and counts shuffled rows, with lookups too large to auto-broadcast."""
    sources = make_sources(
        spark,
        map(play, range(NUM_PLAYS)),
        players=[make_player(1, "Lark"), make_player(1, "LARK")],
    )
    for name, df in zip((PLAYS_FILE, GAMES_FILE, PLAYERS_FILE), sources):
        write_csv(df, f"{tmp_path}/in/{name}")
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    shuffled_row_counts = []

    class ShuffleCountingWarehouse(Warehouse):
        def write_table(self, name: str, df: DataFrame) -> DataFrame:
            shuffled_row_counts.append(count_shuffled_rows(df))
            return super().write_table(name, df)

    def run_ingest() -> int:
        cleaned_df = Rebuild(
            f"{tmp_path}/in", ShuffleCountingWarehouse(spark, f"{tmp_path}/out")
        ).build_table("cleaned_plays")
        assert values(cleaned_df.groupBy("player_name_full").count()) == [
            ("LARK", NUM_PLAYS),
            ("Lark", NUM_PLAYS),
        ]
        return sum(shuffled_row_counts)

    return run_ingest


def test_small_lookups_avoid_shuffling_plays(ingest):
    assert ingest() < NUM_PLAYS


def test_large_lookups_use_shuffle_joins(ingest, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 10)
    assert ingest() > 2 * NUM_PLAYS


def test_skips_broadcast_when_disabled_in_session(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in get_executed_plan(
        spark.range(9).join(joins.broadcast_if_light(spark.range(3)), "id")
    )
