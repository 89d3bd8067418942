"""Per-season Bradley-Terry team ratings: strength s beats strength t with probability s / (s + t).

As a prior, every team gets one win and one loss against a dummy team of strength 1, which fixes the scale and keeps
an unbeaten team's rating finite. Log-strengths are fitted with Newton's method. A step whose largest change to any
game's log-odds is d is damped by the factor log(1 + d) / d, which guarantees progress from any starting point.
Each step requires distributed passes over the data, so the solver is warm-started with estimates computed per block
of teams, and seasons are dropped as they converge. A season whose pairings fit in one block usually needs no step.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import logistic, safe_ratio, sum_where, sums
from courtside.games.credits import possessions_used
from courtside.quality.register import unpivot_team_games
from courtside.scaling.groups import group_limit, union_all
from courtside.scaling.iteration import NotConverged, solve_linear_system
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.resident import resident
from courtside.scaling.scratch import Workspace, materialize
from courtside.scaling.workers import ship_library

_TEAM_KEY = ["season_year", "team_id"]
_OPPONENT_KEY = ["season_year", "opponent_id"]
_ESTIMATE_SCHEMA = "season_year int, team_id bigint, log_strength double"

# Ratings have converged once expected and actual wins differ by less than this per game.
_CONVERGENCE_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-4
_MAX_STEPS = 100
_MAX_SWEEPS = 10_000

# Without damping, two opponents updated in the same sweep would overshoot.
_DAMPING = 2 / 3

# A strong team is expected to win over 55% of its games against a team of strength 1.
_STRONG_TEAM_THRESHOLD = 0.55 / 0.45


def _run_jacobi_sweeps(pairings: pd.DataFrame) -> pd.DataFrame:
    """Run damped Jacobi sweeps on one block of teams. A self-pairing represents all opponents in other blocks."""
    teams = pairings.groupby(_TEAM_KEY, as_index=False)[["games", "wins"]].sum()
    team_idx, opponent_idx = (
        teams.team_id.searchsorted(pairings[column])
        for column in ("team_id", "opponent_id")
    )
    games = pairings.games.to_numpy()
    wins = teams.wins.to_numpy() + 1
    strength = np.ones(len(teams))
    tolerance = _CONVERGENCE_TOLERANCE / 10 * teams.games.to_numpy()
    for _ in range(_MAX_SWEEPS):
        team_strength = strength[team_idx]
        opponent_strength = np.where(
            team_idx == opponent_idx, 1, strength[opponent_idx]
        )
        win_prob = team_strength / (team_strength + opponent_strength)
        dummy_win_prob = strength / (strength + 1)
        residual = wins - np.bincount(team_idx, games * win_prob) - 2 * dummy_win_prob
        if (np.abs(residual) < tolerance).all():
            break
        diagonal = np.bincount(
            team_idx, games * win_prob * (1 - win_prob)
        ) + 2 * dummy_win_prob * (1 - dummy_win_prob)
        strength *= np.exp(_DAMPING * np.clip(residual / diagonal, -1, 1))
    return teams[_TEAM_KEY].assign(log_strength=np.log(strength))


def _estimate_initial_strengths(pairings: DataFrame) -> DataFrame:
    """Estimate each team's initial ``log_strength`` within a block of teams whose pairings fit in one task."""
    ship_library(pairings.sparkSession)
    num_blocks = F.ceil(F.count("*") / group_limit(pairings.sparkSession))
    block_counts = pairings.groupBy("season_year").agg(num_blocks.alias("blocks"))
    team_block, opponent_block = (
        F.pmod(F.hash(column), F.col("blocks")) for column in ("team_id", "opponent_id")
    )
    opponent_id = F.when(team_block == opponent_block, F.col("opponent_id")).otherwise(
        F.col("team_id")
    )
    # Season years have at most four digits, which bounds the broadcast size.
    return (
        pairings.join(F.broadcast(block_counts), "season_year")
        .groupBy(
            *_TEAM_KEY, team_block.alias("block"), opponent_id.alias("opponent_id")
        )
        .agg(*sums("games", "wins"))
        .groupBy("season_year", "block")
        .applyInPandas(_run_jacobi_sweeps, _ESTIMATE_SCHEMA)
    )


def _as_opponents(teams: DataFrame, value: Column) -> DataFrame:
    return teams.select("season_year", F.col("team_id").alias("opponent_id"), value)


def _linearize(pairings: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the Newton system: pairings with their ``weight``, and teams with their win residual as ``target``."""
    log_strength = F.col("log_strength")
    games = F.col("games")
    win_prob = logistic(log_strength - F.col("opposing"))
    dummy_win_prob = logistic(log_strength)
    # Use shuffle hash joins: a broadcast would send all ratings through the driver at every step.
    weighted_pairings = (
        pairings.join(
            teams.select(*_TEAM_KEY, log_strength).hint("shuffle_hash"), _TEAM_KEY
        )
        .join(
            _as_opponents(teams, log_strength.alias("opposing")).hint("shuffle_hash"),
            _OPPONENT_KEY,
        )
        .withColumns(
            {
                "surplus": F.col("wins") - games * win_prob,
                "weight": games * win_prob * (1 - win_prob),
            }
        )
    )
    return weighted_pairings, weighted_pairings.groupBy(*_TEAM_KEY, "log_strength").agg(
        *sums("games", "wins"),
        (F.sum("surplus") + 1 - 2 * dummy_win_prob).alias("target"),
        (F.sum("weight") + 2 * dummy_win_prob * (1 - dummy_win_prob)).alias("diagonal"),
    )


def _newton_step(weighted_pairings: DataFrame, system: DataFrame) -> DataFrame:
    """Update each team's ``log_strength`` with one damped Newton step."""
    num_partitions = int(
        weighted_pairings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries = weighted_pairings.selectExpr(
        *_TEAM_KEY, "opponent_id", "-weight AS entry"
    ).union(system.select(*_TEAM_KEY, "team_id", "diagonal"))
    partition_id = F.pmod(
        F.hash(
            *_OPPONENT_KEY, F.pmod(F.hash("team_id"), F.lit(math.isqrt(num_partitions)))
        ),
        F.lit(num_partitions),
    )
    with resident(
        entries.withColumn("part", partition_id),
        "part",
        num_partitions,
        _OPPONENT_KEY,
        may_broadcast=False,
    ) as join_entries:

        def multiply(vector: DataFrame) -> DataFrame:
            return join_entries(_as_opponents(vector, F.col("value"))).selectExpr(
                *_TEAM_KEY, "entry * value AS term"
            )

        solution = solve_linear_system(system, _TEAM_KEY, multiply, _STEP_TOLERANCE)
    max_change = 2 * solution.agg(F.max(F.abs("solution"))).first()[0]
    return solution.withColumn(
        "log_strength",
        F.col("log_strength") + F.col("solution") * math.log1p(max_change) / max_change,
    )


def fit_team_strengths(register: DataFrame) -> DataFrame:
    """Fit the strength at which each team's expected wins equal its actual wins, and return it with the season record."""
    with Workspace(register.sparkSession) as workspace, Workspace(
        register.sparkSession, keep=1
    ) as step_workspace:
        by_pairing = unpivot_team_games(register).groupBy(*_TEAM_KEY, "opponent_id")
        pairings = workspace.save(
            by_pairing.agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
        )
        teams, ratings = workspace.save(_estimate_initial_strengths(pairings)), []
        for _ in range(_MAX_STEPS):
            weighted_pairings, system = _linearize(pairings, teams)
            system = step_workspace.save(system)
            unconverged = system.where(
                F.abs("target") > _CONVERGENCE_TOLERANCE * F.col("games")
            )
            active_seasons = [
                year
                for (year,) in unconverged.select("season_year").distinct().collect()
            ]
            is_active = F.col("season_year").isin(active_seasons)
            converged = system.where(~is_active).select(
                *_TEAM_KEY, "games", "wins", F.exp("log_strength").alias("strength")
            )
            ratings.append(materialize(converged))
            if not active_seasons:
                return union_all(ratings)
            pairings, teams = pairings.where(is_active), _newton_step(
                weighted_pairings.where(is_active), system.where(is_active)
            )
    raise NotConverged(f"no ratings within {_MAX_STEPS} steps")


def compute_opposition_strength(clutch: DataFrame, strengths: DataFrame) -> DataFrame:
    """Compute the strength of the opponents each player faced on the clutch possessions they used.

    ``opposition_strength`` is the geometric mean over those possessions. Possessions against an unrated team
    count only towards the totals.
    """
    opponent_id = F.when(F.col("side") == "home", F.col("team_id_away")).otherwise(
        F.col("team_id_home")
    )
    matchups = (
        clutch.where(possessions_used() > 0)
        .dropna(subset="player_id")
        .groupBy("player_id", "season_year", opponent_id.alias("team_id"))
        .agg(F.count("*").alias("possessions_used"), *sums("points"))
    )
    possessions = F.col("possessions_used")
    strength = F.col("strength")
    mean_log_strength = safe_ratio(
        F.sum(possessions * F.log(strength)),
        sum_where(strength.isNotNull(), possessions),
    )

    def points_per_possession(condition: Column) -> Column:
        return safe_ratio(
            sum_where(condition, F.col("points")), sum_where(condition, possessions)
        )

    return (
        skew_safe_join(matchups, strengths, _TEAM_KEY, "left")
        .groupBy("player_id")
        .agg(
            *sums("possessions_used", "points"),
            F.exp(mean_log_strength).alias("opposition_strength"),
            points_per_possession(strength > _STRONG_TEAM_THRESHOLD).alias(
                "points_per_poss_vs_strong"
            ),
            points_per_possession(strength <= _STRONG_TEAM_THRESHOLD).alias(
                "points_per_poss_vs_others"
            ),
        )
    )
