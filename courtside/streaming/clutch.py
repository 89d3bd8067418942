"""Live clutch plays and season leaderboards that reflect every correction in the feed."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.cleaning import Dimensions
from courtside.operators.leaderboards import top_scorers_per_group
from courtside.operators.player_stats import PLAYER_SEASON_KEY
from courtside.plans.incremental import ClutchTable, PlayerStatsTable
from courtside.sources.batches import BatchFolders
from courtside.streaming.jobs import FeedJob

_LEADERBOARD_SCHEMA = {
    "season_year": "int",
    "place": "int",
    "player_id": "bigint",
    "player_name": "string",
    "clutch_points": "bigint",
    "clutch_games_played": "bigint",
}


class LiveClutchEvents(FeedJob):
    """Maintains the classified clutch plays from the feed's current state, enriched with season and player name."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self._clutch = ClutchTable(spark, folder, dimensions)

    def apply(self, messages: DataFrame, batch: int) -> None:
        self._clutch.apply(messages, batch)

    def read(self) -> DataFrame:
        return self._clutch.read()


class LiveLeaderboard(FeedJob):
    """Publishes each season's top clutch scorers after every batch, based on running player totals."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self._stats = PlayerStatsTable(
            ClutchTable(spark, folder, dimensions), PLAYER_SEASON_KEY
        )
        self._boards = BatchFolders(spark, f"{folder}/leaderboard", _LEADERBOARD_SCHEMA)

    def apply(self, messages: DataFrame, batch: int) -> None:
        self._stats.apply(messages, batch)
        self._boards.write(
            batch, top_scorers_per_group(self._stats.read(), ["season_year"])
        )

    def read(self) -> DataFrame:
        return self._boards.latest()
