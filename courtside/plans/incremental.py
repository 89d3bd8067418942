"""Incrementally update the clutch table and player statistics from the feed, without a full rebuild."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sum_where, sums
from courtside.functions.reuse import built_once
from courtside.operators import feed
from courtside.operators.cleaning import Dimensions
from courtside.operators.clutch import build_clutch_events
from courtside.operators.player_stats import (
    PLAYER_KEY,
    TOTALS,
    filter_attributed_events,
    possessions_used,
    with_shooting_rates,
    with_season_year,
)
from courtside.scaling.iteration import cached
from courtside.sources.batches import INITIAL_BATCH, KeyedTable
from courtside.sources.schemas import CLUTCH_EVENTS, PLAY_KEY, PLAYER_STATISTICS

# Track a non-null count for each total so it can revert to null once all of its non-null inputs are retracted.
_NON_NULL_COUNTERS = {total_col: f"{total_col}_known" for total_col in TOTALS}
_COUNTERS = ("clutch_games_played", *TOTALS, *_NON_NULL_COUNTERS.values())


@built_once
def _counter_deltas_per_game() -> list[Column]:
    """Return aggregate expressions for the delta of each counter when a player's rows in one game change."""
    before = F.col("before").cast("int")
    after = F.col("after").cast("int")
    deltas = [(F.max(after) - F.max(before)).alias("clutch_games_played")]
    for total_col, source_col in TOTALS.items():
        value = F.col(source_col)
        deltas.append(
            sum_where(value.isNotNull(), (after - before) * value).alias(total_col)
        )
        deltas.append(
            sum_where(value.isNotNull(), after - before).alias(
                _NON_NULL_COUNTERS[total_col]
            )
        )
    return deltas


class ClutchTable:
    """Classified clutch plays stored under ``folder``. Each update classifies only the plays in its batch."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        self.spark = spark
        self.folder = folder
        self._dimensions = dimensions
        schema = CLUTCH_EVENTS | feed.VERSION_SCHEMA
        self._events = KeyedTable(
            spark,
            f"{folder}/clutch_events",
            schema,
            PLAY_KEY,
            list(feed.VERSION_SCHEMA),
        )

    def start_from(self, clutch_events: DataFrame) -> None:
        """Initialize the table from the archive's clutch plays. No-op if already initialized."""
        self._events.start_from(clutch_events)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw messages, removing plays that are deleted or no longer in the clutch window."""
        latest_messages = feed.get_latest_messages(messages)
        events = build_clutch_events(
            feed.extract_upserted_plays(latest_messages),
            self._dimensions,
            *feed.VERSION_SCHEMA,
        )
        self._events.replace(batch_id, latest_messages, events)

    def read(self) -> DataFrame:
        return self._events.read().select(*CLUTCH_EVENTS)

    def batches(self, after: int = INITIAL_BATCH) -> list[int]:
        """Return the ids of the batches applied after the given batch, in order."""
        return self._events.batches(after)

    def touched_games(self, batch_id: int) -> DataFrame:
        """Return the rows of games affected by a batch, flagged by whether they exist ``before`` and ``after`` it."""
        if batch_id == INITIAL_BATCH:
            return self._events.read(INITIAL_BATCH).withColumns(
                {"before": F.lit(False), "after": F.lit(True)}
            )
        return self._events.compare(batch_id)


class PlayerStatsTable:
    """Clutch statistics per player, or per player and season, updated incrementally after each batch.

    Each batch retracts the previous contributions of the affected games and adds their current ones. Computing
    deltas over whole games makes the distinct game count additive too. Only players in those games are rewritten.
    """

    def __init__(self, clutch: ClutchTable, by: Sequence[str] = PLAYER_KEY):
        self._clutch, self._by = clutch, by
        column_types = CLUTCH_EVENTS | {"season_year": "int"}
        schema = (
            {name: column_types[name] for name in by}
            | PLAYER_STATISTICS
            | dict.fromkeys(_NON_NULL_COUNTERS.values(), "bigint")
        )
        self._stats = KeyedTable(
            clutch.spark, f"{clutch.folder}/player_clutch_stats", schema, ["player_id"]
        )

    def start_from(self, clutch_events: DataFrame) -> None:
        """Initialize the clutch table and its statistics from the archive's plays. No-op if already initialized."""
        self._clutch.start_from(clutch_events)
        self._stats.start_from(self._statistics(self._changes(INITIAL_BATCH)))

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw messages and update the statistics, including batches missed by an interrupted run."""
        self._clutch.apply(messages, batch_id)
        for pending_batch_id in self._clutch.batches(
            after=self._stats.last_batch() or INITIAL_BATCH
        ):
            self._publish(pending_batch_id)

    def read(self, through: float = math.inf) -> DataFrame:
        """Return the statistics as of batch ``through``, defaulting to the latest."""
        return self._stats.read(through).select(*self._by, *PLAYER_STATISTICS)

    def read_with_changes(self) -> DataFrame:
        """Return the current statistics, with ``changed`` set on rows that differ from the initial snapshot."""
        current = self.read()
        initial = self.read(INITIAL_BATCH)
        row_struct = F.struct(*current.columns)
        joined = current.join(
            initial.select(row_struct.alias("initial")),
            row_struct == F.col("initial"),
            "left",
        )
        return joined.select(
            *current.columns, F.col("initial").isNull().alias("changed")
        )

    def _changes(self, batch_id: int) -> DataFrame:
        events = with_season_year(
            filter_attributed_events(self._clutch.touched_games(batch_id))
        )
        return (
            events.groupBy(*self._by, "game_id")
            .agg(*_counter_deltas_per_game())
            .drop("game_id")
        )

    def _statistics(self, counters: DataFrame) -> DataFrame:
        totals = counters.groupBy(*self._by).agg(*sums(*_COUNTERS))
        nullable_totals = {
            total_col: F.expr(f"IF({count_col} > 0, {total_col}, NULL)")
            for total_col, count_col in _NON_NULL_COUNTERS.items()
        }
        return possessions_used(
            with_shooting_rates(
                totals.filter("clutch_games_played > 0").withColumns(nullable_totals)
            )
        )

    def _publish(self, batch_id: int) -> None:
        deltas = self._changes(batch_id)
        with cached(deltas):
            affected_players = deltas.select("player_id").distinct()
            previous_counters = self._stats.read(within=affected_players).select(
                deltas.columns
            )
            self._stats.replace(
                batch_id,
                affected_players,
                self._statistics(deltas.unionByName(previous_counters)),
            )
