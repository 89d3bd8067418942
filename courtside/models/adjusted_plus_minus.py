"""Clutch adjusted plus-minus: a ridge regression on possessions that controls for teammates and opponents.

The design matrix (one row per possession, one entry per player on court) is never materialized. A stint covers
consecutive possessions, so the matrix-vector product reduces to a running sum over stint boundaries. The cost
scales with the number of stints, regardless of game length or lineup size.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import indicator
from courtside.functions.situations import side_sign
from courtside.games.lineups import (
    materialize_final_periods,
    player_stints,
    compute_stint_boundary_totals,
)
from courtside.games.possessions import team_possessions
from courtside.scaling.groups import apply_per_group, split_by_group_size, union_all
from courtside.scaling.iteration import solve_linear_system
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.resident import resident
from courtside.scaling.scans import (
    BLOCK_COLUMN,
    Scan,
    assign_range_blocks,
    running_sum,
    scan_blocks,
    scan_whole_groups,
)
from courtside.scaling.scratch import materialize

# Ratings are expressed as points per this many possessions.
POSSESSIONS_PER_RATING = 100

# Sort order of stint boundaries within a game. ``position`` is the number of clutch possessions started so far.
_BOUNDARY_SORT_KEYS = ("position", "player_id")


def _select_clutch_final_periods(credited_plays: DataFrame) -> DataFrame:
    """Select all fourth-period plays from games that reached clutch time. Other games have no possessions to model."""
    plays = materialize_final_periods(credited_plays)
    clutch_games = plays.filter("clutch").select("game_id").distinct()
    return materialize(skew_safe_join(plays, clutch_games, ["game_id"], "left_semi"))


def _extract_clutch_possessions(plays: DataFrame, scan: Scan) -> DataFrame:
    possessions = team_possessions(plays, scan).filter("clutch")
    return possessions.select(
        "game_id",
        F.col("first_seq").alias("seq"),
        side_sign(F.col("side")).alias("attack"),
        (F.col("points") * POSSESSIONS_PER_RATING).alias("outcome"),
    )


def _compute_boundary_possession_totals(plays: DataFrame, scan: Scan) -> DataFrame:
    """Compute running totals at stint boundaries: possession count, and home-minus-away possessions and outcome.

    A player's boundaries between the same two possessions are summed, so stints that cover no possession (the
    majority) cancel out and are dropped. ``weight`` is the sum of the boundary signs, negated for the away side.
    ``cover`` sums the signs, excluding boundaries nested in another stint logged for that player on the other side.
    """
    events = _extract_clutch_possessions(plays, scan).withColumns(
        {"position": F.lit(1), "outcome": F.col("attack") * F.col("outcome")}
    )
    ends = compute_stint_boundary_totals(player_stints(plays, scan), events, scan)
    sign = F.col("sign")
    with_open_stints = scan(
        ends,
        ["game_id", "player_id"],
        ["seq", "sign", "side"],
        open_stints=running_sum(-sign),
    )
    is_outermost = F.col("open_stints") == indicator(sign < 0)
    merged = with_open_stints.groupBy(
        "game_id", *_BOUNDARY_SORT_KEYS, "attack", "outcome"
    ).agg(
        F.sum(sign * indicator(is_outermost)).alias("cover"),
        F.sum(sign * side_sign(F.col("side"))).alias("weight"),
    )
    return merged.filter("cover != 0 OR weight != 0")


def _build_normal_equations(ends: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Compute the possession count, mean-centered right-hand side and diagonal for each player with possessions."""
    centered_outcome = F.col("weight") * (F.col("outcome") - mean * F.col("attack"))
    players = ends.groupBy("player_id").agg(
        F.expr("sum(cover * position)").alias("possessions"),
        F.sum(centered_outcome).alias("target"),
    )
    return players.filter(F.col("possessions") > 0).withColumn(
        "diagonal", F.col("possessions") + penalty
    )


def _compute_shared_court_terms(
    ends: DataFrame, scan: Scan, partition_keys: list[str]
) -> DataFrame:
    """Compute terms that sum, per player, to their side's net on-court effect over all their possessions.

    Each stint boundary carries its player's effect as ``value``. The net effect (home minus away) changes only at
    boundaries, so its cumulative sum over possessions is the sum of each change times the possessions since.
    """
    running_totals = scan(
        ends,
        partition_keys,
        _BOUNDARY_SORT_KEYS,
        net=running_sum(F.expr("-weight * value")),
        moment=running_sum(F.expr("-weight * value * position")),
    )
    return running_totals.selectExpr(
        "player_id", "weight * (position * net - moment) AS term"
    )


def compute_adjusted_plus_minus(
    credited_plays: DataFrame, penalty: float = 500.0
) -> DataFrame:
    """Estimate the points per 100 clutch possessions of an otherwise average team with each player on court."""
    plays = _select_clutch_final_periods(credited_plays)
    mean = (
        apply_per_group(plays, "game_id", _extract_clutch_possessions)
        .agg(F.avg("outcome"))
        .first()[0]
        or 0.0
    )
    ends = materialize(
        apply_per_group(plays, "game_id", _compute_boundary_possession_totals)
    )
    system = materialize(_build_normal_equations(ends, mean, penalty))

    num_partitions = int(
        credited_plays.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    regular, oversized = split_by_group_size(
        ends.select("game_id", "weight", *_BOUNDARY_SORT_KEYS), "game_id"
    )
    whole_games = regular.withColumn(
        BLOCK_COLUMN, F.pmod(F.hash("game_id"), F.lit(num_partitions))
    )
    layouts = [(whole_games, scan_whole_groups, [BLOCK_COLUMN, "game_id"])]
    if oversized is not None:
        layouts.append(
            (
                assign_range_blocks(oversized, ["game_id"], _BOUNDARY_SORT_KEYS),
                scan_blocks,
                ["game_id"],
            )
        )

    with ExitStack() as stack:
        resident_joins = [
            (
                stack.enter_context(
                    resident(df, BLOCK_COLUMN, num_partitions, ["player_id"])
                ),
                *scan_args,
            )
            for df, *scan_args in layouts
        ]

        def matvec(effects: DataFrame) -> DataFrame:
            shrinkage = effects.selectExpr("player_id", f"{penalty}D * value AS term")
            return union_all(
                [
                    shrinkage,
                    *(
                        _compute_shared_court_terms(join(effects), *scan_args)
                        for join, *scan_args in resident_joins
                    ),
                ]
            )

        solution = solve_linear_system(system, ["player_id"], matvec)
    return solution.select(
        "player_id", "possessions", (mean + F.col("solution")).alias("rating")
    )
