"""Clutch ratings for five-player lineups.

Stints are never joined to plays. A running count identifies plays where a side has exactly five players on court.
Stints are exploded only over those plays, limiting fan-out to five rows per play even when the log is corrupt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import indicator, safe_ratio, sum_where, sums
from courtside.games.lineups import (
    explode_stint_boundaries,
    materialize_final_periods,
    player_stints,
)
from courtside.games.possessions import assign_possession_numbers
from courtside.scaling.groups import apply_per_group
from courtside.scaling.scans import Scan, previous_non_null, running_sum

UNIT_SIZE = 5

_GAME_SIDE_KEYS = ["game_id", "side"]
_TEAM_ID_COLUMNS = {"home": "team_id_home", "away": "team_id_away"}

# Stints are exploded in blocks of this many plays to bound row size.
_BLOCK = 1024


def _explode_plays_by_side(plays: DataFrame, scan: Scan) -> DataFrame:
    """Explode each clutch possession event into one row per ``side``, with ``team_id`` and an ``own`` possession flag."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(team_column).alias("team_id"),
            (F.col("side") == side).alias("own"),
        )
        for side, team_column in _TEAM_ID_COLUMNS.items()
    ]
    clutch_plays = assign_possession_numbers(
        plays, scan, "points", "clutch", *_TEAM_ID_COLUMNS.values()
    ).filter("clutch")
    return clutch_plays.select(
        "game_id", "seq", "possession_no", "points", F.inline(F.array(*side_structs))
    )


def _with_lineup(side_plays: DataFrame, stints: DataFrame, scan: Scan) -> DataFrame:
    """Add ``lineup`` for each play and side: the sorted player IDs, or null unless there are exactly five."""
    boundaries = stints.select(
        *_GAME_SIDE_KEYS, "player_id", explode_stint_boundaries()
    )
    timeline = side_plays.withColumn("sign", F.lit(0)).unionByName(
        boundaries, allowMissingColumns=True
    )
    sort_keys = ["seq", "sign", "player_id"]
    is_play = F.col("sign") == 0
    timeline = scan(
        timeline, _GAME_SIDE_KEYS, sort_keys, on_court=running_sum(-F.col("sign"))
    )
    has_full_lineup = is_play & (F.col("on_court") == UNIT_SIZE)
    timeline = scan(
        timeline,
        _GAME_SIDE_KEYS,
        sort_keys,
        full_plays=running_sum(indicator(has_full_lineup)),
    )
    timeline = scan(
        timeline,
        [*_GAME_SIDE_KEYS, "player_id"],
        ["seq", "sign"],
        at_entry=previous_non_null(F.col("full_plays")),
    )

    # Plays with a full lineup get consecutive slots from 1. Other plays get negative slots, which match no stint.
    last_slot = F.when(is_play & ~has_full_lineup, -F.col("seq")).otherwise(
        F.col("full_plays")
    )
    first_slot = F.when(is_play, last_slot).otherwise(F.col("at_entry") + 1)
    slots = (
        timeline.filter((F.col("sign") >= 0) & (first_slot <= last_slot))
        .withColumn(
            "block", F.explode(F.sequence(first_slot, last_slot, F.lit(_BLOCK)))
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence("block", F.least(F.col("block") + _BLOCK - 1, last_slot))
            ),
        )
    )
    player_ids = F.array_join(
        F.sort_array(F.collect_list("player_id")).cast("array<string>"), ","
    )
    return slots.groupBy(*_GAME_SIDE_KEYS, "slot").agg(
        F.when(F.count("player_id") == UNIT_SIZE, player_ids).alias("lineup"),
        *(
            F.max(name).alias(name)
            for name in side_plays.drop(*_GAME_SIDE_KEYS).columns
        ),
    )


def _aggregate_lineups_per_game(plays: DataFrame, scan: Scan) -> DataFrame:
    side_plays = _with_lineup(
        _explode_plays_by_side(plays, scan), player_stints(plays, scan), scan
    )
    has_possession = F.col("own")
    possessions = side_plays.groupBy(
        "game_id", "team_id", "lineup", "own", "possession_no"
    ).agg(*sums("points"))
    return possessions.groupBy("game_id", "team_id", "lineup").agg(
        sum_where(has_possession, F.col("points")).alias("points_for"),
        sum_where(~has_possession, F.col("points")).alias("points_against"),
        F.count_if(has_possession).alias("possessions_for"),
        F.count_if(~has_possession).alias("possessions_against"),
    )


def compute_lineup_ratings(credited: DataFrame) -> DataFrame:
    """Compute clutch points and possessions for and against, and net points per 100 possessions, by team and lineup.

    Plays where a team does not have exactly five reconstructed players are aggregated under a null ``lineup``.
    """
    per_game = apply_per_group(
        materialize_final_periods(credited, *_TEAM_ID_COLUMNS.values()),
        "game_id",
        _aggregate_lineups_per_game,
    )
    totals = per_game.groupBy("team_id", "lineup").agg(
        F.count("*").alias("games"),
        *sums("points_for", "points_against", "possessions_for", "possessions_against"),
    )
    net_per_possession = safe_ratio("points_for", "possessions_for") - safe_ratio(
        "points_against", "possessions_against"
    )
    return totals.withColumn("net_rating", 100 * net_per_possession)
