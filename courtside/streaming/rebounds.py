"""Streaming job that joins each missed shot in the feed to its rebound."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.situations import acting_side
from courtside.operators.feed import (
    MICROSECONDS_PER_SECOND,
    is_usable,
    standardize_messages,
    filter_upserts,
)
from courtside.scaling.iteration import cached
from courtside.sources.batches import KeyedTable
from courtside.streaming.jobs import FeedJob

# A rebound matches a miss if it follows at one of these event offsets and within the maximum delay.
_EVENT_OFFSETS = [1, 2]
_MAX_DELAY_MICROSECONDS = 30 * MICROSECONDS_PER_SECOND

_PLAYS_SCHEMA = {
    "game_id": "string",
    "message_id": "bigint",
    "eventmsgtype": "int",
    "player1_id": "bigint",
    "eventnum": "bigint",
    "sent": "bigint",
    "side": "string",
}

_PAIRS_SCHEMA = {
    "miss_message_id": "bigint",
    "rebound_message_id": "bigint",
    "game_id": "string",
    "shooter_id": "bigint",
    "rebounder_id": "bigint",
    "offensive": "boolean",
}


def _time_bucket() -> Column:
    return F.expr(
        f"(sent - pmod(sent, {_MAX_DELAY_MICROSECONDS})) div {_MAX_DELAY_MICROSECONDS}"
    )


def _extract_misses_and_rebounds(messages: DataFrame) -> DataFrame:
    plays = filter_upserts(standardize_messages(messages).filter(is_usable()))
    derived_columns = {
        "eventnum": F.col("eventnum").cast("bigint"),
        "sent": F.unix_micros("sent_at"),
        "side": acting_side(F.col("person1type")),
    }
    is_miss_or_rebound = F.col("eventmsgtype").isin(codes.MISSED_SHOT, codes.REBOUND)
    return (
        plays.filter(is_miss_or_rebound)
        .withColumns(derived_columns)
        .select(*_PLAYS_SCHEMA)
        .distinct()
    )


def _join_misses_to_rebounds(plays: DataFrame) -> DataFrame:
    misses, rebounds = (
        plays.filter(F.col("eventmsgtype") == event_type).withColumn(
            "slot", _time_bucket()
        )
        for event_type in (codes.MISSED_SHOT, codes.REBOUND)
    )
    # Explode each rebound into its miss's possible event numbers and time buckets to avoid a skewed join on game_id.
    exploded_rebounds = (
        rebounds.withColumn("gap", F.explode(F.lit(_EVENT_OFFSETS)))
        .withColumn("slots_back", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "eventnum": F.col("eventnum") - F.col("gap"),
                "slot": F.col("slot") - F.col("slots_back"),
            }
        )
    )
    key_conditions = [
        F.col(f"miss.{name}") == F.col(f"rebound.{name}")
        for name in ("game_id", "eventnum", "slot")
    ]
    within_max_delay = (F.col("rebound.sent") - F.col("miss.sent")).between(
        0, _MAX_DELAY_MICROSECONDS
    )
    return (
        misses.alias("miss")
        .join(
            exploded_rebounds.alias("rebound"),
            [*key_conditions, within_max_delay],
            "left",
        )
        .selectExpr(
            "miss.message_id AS miss_message_id",
            "rebound.message_id AS rebound_message_id",
            "miss.game_id",
            "miss.player1_id AS shooter_id",
            "rebound.player1_id AS rebounder_id",
            "miss.side = rebound.side AS offensive",
        )
    )


class MissRebounds(FeedJob):
    """Left-join missed shots to all matching rebounds. Messages are used as sent; later ones do not supersede them.

    A streaming outer join would need a watermark to emit an unmatched miss. Instead, misses and rebounds are stored
    by game, and each batch recomputes the join for the affected games.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._plays = KeyedTable(
            spark, f"{folder}/plays", _PLAYS_SCHEMA, ["game_id", "message_id"]
        )
        self._pairs = KeyedTable(
            spark, f"{folder}/pairs", _PAIRS_SCHEMA, ["game_id", "miss_message_id"]
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        plays = _extract_misses_and_rebounds(messages)
        self._plays.replace(batch_id, plays, plays)
        pairs = _join_misses_to_rebounds(
            self._plays.read(batch_id, within=self._plays.changed_keys(batch_id))
        )
        with cached(pairs):
            self._pairs.replace(
                batch_id, pairs.select("game_id", "miss_message_id").distinct(), pairs
            )

    def read(self) -> DataFrame:
        return self._pairs.read()
