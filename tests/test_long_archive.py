"""Tests for replaying an archive that is too large for the default partition count."""

from pyspark.sql import functions as F

from courtside.games.lineups import player_stints
from courtside.games.timeline import ReplayedGameLog
from tests.support import game, make_sources, play, values


def test_replay_partition_count_scales_with_game_count(spark, configure):
    configure({"spark.courtside.rowsPerTask": 20})
    game_ids = [str(i) for i in range(600)]
    sources = make_sources(
        spark, [play(1, game_id=game_id) for game_id in game_ids], map(game, game_ids)
    )
    stints_df = ReplayedGameLog(sources.plays, sources.games).per_game(player_stints)
    rows_per_task = [
        count
        for _, count in values(
            stints_df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(rows_per_task) == 600
    assert max(rows_per_task) < 40
