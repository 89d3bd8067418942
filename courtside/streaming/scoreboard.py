"""Streaming job that tracks the clock, actual score margin and clutch status of every game in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.parsing import clock_seconds
from courtside.functions.situations import in_window, play_sort_keys
from courtside.operators import feed
from courtside.sources.batches import KeyedTable
from courtside.sources.schemas import PLAY_KEY
from courtside.streaming.jobs import FeedJob

_TIMED_PLAYS_SCHEMA = {
    "game_id": "string",
    "eventnum": "int",
    "eventmsgtype": "int",
    "period": "int",
    "seconds_left": "int",
    "score_margin": "int",
}

_SCOREBOARD_SCHEMA = {
    "game_id": "string",
    "plays": "bigint",
    "eventnum": "int",
    "period": "int",
    "seconds_left": "int",
    "margin": "int",
    "in_clutch": "boolean",
}


def compute_game_states(plays: DataFrame) -> DataFrame:
    """Return each game's state after its latest play, excluding games with no first-period start event."""
    sort_key = F.struct(*play_sort_keys())
    event_type = F.col("eventmsgtype")
    last_margin = F.max_by(
        "score_margin", F.when(F.col("score_margin").isNotNull(), sort_key)
    )
    games = plays.groupBy("game_id").agg(
        F.count("*").alias("plays"),
        F.bool_or((F.col("period") == 1) & (event_type == codes.PERIOD_START)).alias(
            "opened"
        ),
        F.max_by(
            F.struct("eventnum", "period", "seconds_left", event_type), sort_key
        ).alias("last"),
        F.coalesce(last_margin, F.lit(0)).alias("margin"),
    )
    in_clutch = in_window("margin") & ~event_type.eqNullSafe(codes.PERIOD_END)
    return (
        games.filter("opened")
        .select("*", "last.*")
        .withColumn("in_clutch", in_clutch)
        .select(*_SCOREBOARD_SCHEMA)
    )


class LiveScoreboard(FeedJob):
    """Maintain one row per live or finished game. Each batch recomputes and publishes only the affected games."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._plays = KeyedTable(
            spark,
            f"{folder}/plays",
            _TIMED_PLAYS_SCHEMA | feed.VERSION_SCHEMA,
            PLAY_KEY,
            list(feed.VERSION_SCHEMA),
        )
        self._board = KeyedTable(
            spark, f"{folder}/scoreboard", _SCOREBOARD_SCHEMA, ["game_id"]
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        latest_messages = feed.get_latest_messages(messages)
        plays = feed.filter_upserts(latest_messages).withColumn(
            "seconds_left", clock_seconds(F.col("time_remaining"))
        )
        self._plays.replace(
            batch_id,
            latest_messages,
            plays.filter((F.col("period") >= 1) & F.col("seconds_left").isNotNull()),
        )
        changed_games = self._plays.changed_keys(batch_id).select("game_id").distinct()
        self._board.replace(
            batch_id,
            changed_games,
            compute_game_states(self._plays.read(batch_id, within=changed_games)),
        )

    def read(self) -> DataFrame:
        return self._board.read()
