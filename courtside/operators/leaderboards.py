"""Player cohorts and leaderboards.

Every sort uses player id and name as final tiebreakers, so top-k results are deterministic. Spark executes a
sort followed by a limit with a bounded heap per partition, avoiding a full sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.player_stats import PLAYER_KEY, filter_named_players
from courtside.scaling.ranks import top_k_per_group, with_rank_and_percentile
from courtside.scaling.scratch import materialize
from courtside.settings import (
    HIGH_USAGE,
    LEADERBOARD_SIZE,
    LOW_USAGE,
    QUALIFIED_SHOOTERS,
    Cohort,
)

# Published leaderboard columns, following the player id and name.
_SCORER_COLUMNS = (
    "clutch_points",
    "clutch_games_played",
    "clutch_possessions_used",
    "points_per_poss",
)
_SHOOTER_COLUMNS = (
    "clutch_fg_attempts",
    "clutch_fg_make",
    "clutch_fg_miss",
    "clutch_fg_pct",
    "clutch_points",
    "points_per_poss",
)
_COHORT_COLUMNS = (
    "clutch_games_played",
    "clutch_possessions_used",
    "usage_per_game",
    "clutch_points",
    "points_per_poss",
    "clutch_fg_attempts",
    "clutch_fg_pct",
)


def is_in_cohort(cohort: Cohort) -> Column:
    """Return whether a ranked player meets all cohort thresholds, or null if the result depends on a null metric."""
    bounds = {
        "clutch_games_played": (cohort.min_games, None),
        "clutch_possessions_used": (cohort.min_possessions, None),
        "clutch_fg_attempts": (cohort.min_attempts, None),
        "usage_per_game": (cohort.min_usage, cohort.max_usage),
        "points_per_poss": (cohort.min_efficiency, cohort.max_efficiency),
    }
    predicate = F.lit(True)
    for column, (lower_bound, upper_bound) in bounds.items():
        if lower_bound is not None:
            predicate &= F.col(column) >= lower_bound
        if upper_bound is not None:
            predicate &= F.col(column) <= upper_bound
    return predicate


def filter_qualified_shooters(
    rankings: DataFrame, cohort: Cohort = QUALIFIED_SHOOTERS
) -> DataFrame:
    """Return players with enough attempts for a meaningful field-goal percentage."""
    return rankings.filter(is_in_cohort(cohort))


def high_usage_cohort(rankings: DataFrame, cohort: Cohort = HIGH_USAGE) -> DataFrame:
    """Return players with high clutch usage and low efficiency."""
    return rankings.filter(is_in_cohort(cohort))


def low_usage_cohort(rankings: DataFrame, cohort: Cohort = LOW_USAGE) -> DataFrame:
    """Return players with low clutch usage and high efficiency."""
    return rankings.filter(is_in_cohort(cohort))


def _top_k_players(players: DataFrame, k: int, *sort_cols: Column) -> DataFrame:
    return players.orderBy(*sort_cols, *PLAYER_KEY).limit(k)


def scoring_preview(stats: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return all columns for the top ``k`` scorers, including unnamed players."""
    return _top_k_players(stats, k, F.desc("clutch_points"))


def top_scorers(rankings: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` ranked players by clutch points, with no minimum number of games."""
    return scoring_preview(rankings, k).select(*PLAYER_KEY, *_SCORER_COLUMNS)


def top_fg_pct(
    rankings: DataFrame, k: int = LEADERBOARD_SIZE, cohort: Cohort = QUALIFIED_SHOOTERS
) -> DataFrame:
    """Return the top ``k`` qualified shooters by field-goal percentage."""
    leaders = _top_k_players(
        filter_qualified_shooters(rankings, cohort), k, F.desc("clutch_fg_pct")
    )
    return leaders.select(*PLAYER_KEY, *_SHOOTER_COLUMNS)


def high_usage_low_efficiency(
    rankings: DataFrame, k: int = LEADERBOARD_SIZE, cohort: Cohort = HIGH_USAGE
) -> DataFrame:
    """Return the top ``k`` players in the high-usage cohort by usage, breaking ties by lowest efficiency."""
    leaders = _top_k_players(
        high_usage_cohort(rankings, cohort),
        k,
        F.desc("usage_per_game"),
        F.asc("points_per_poss"),
    )
    return leaders.select(*PLAYER_KEY, *_COHORT_COLUMNS)


def low_usage_high_efficiency(
    rankings: DataFrame, k: int = LEADERBOARD_SIZE, cohort: Cohort = LOW_USAGE
) -> DataFrame:
    """Return the top ``k`` players in the low-usage cohort by efficiency."""
    leaders = _top_k_players(
        low_usage_cohort(rankings, cohort), k, F.desc("points_per_poss")
    )
    return leaders.select(*PLAYER_KEY, *_COHORT_COLUMNS)


def top_scorers_per_group(
    totals: DataFrame, group_cols: Sequence[str], k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` named scorers and their rank within each group, such as an era or season."""
    leaders = top_k_per_group(
        filter_named_players(totals),
        group_cols,
        [F.desc("clutch_points"), *PLAYER_KEY],
        k,
    )
    return leaders.select(
        *group_cols, "place", *PLAYER_KEY, "clutch_points", "clutch_games_played"
    )


def player_cohorts(rankings: DataFrame, min_games: int = 20) -> DataFrame:
    """Return each ranked player's cohort flags, plus usage and efficiency percentiles if they meet ``min_games``."""
    is_eligible = (F.col("clutch_games_played") >= min_games) & F.col(
        "points_per_poss"
    ).isNotNull()
    ranked_players = with_rank_and_percentile(
        materialize(rankings),
        usage=F.when(is_eligible, F.col("usage_per_game")),
        efficiency=F.when(is_eligible, F.col("points_per_poss")),
    )
    cohorts = {
        "qualified_shooter": QUALIFIED_SHOOTERS,
        "high_usage": HIGH_USAGE,
        "low_usage": LOW_USAGE,
    }
    return ranked_players.select(
        *PLAYER_KEY,
        "usage_per_game",
        "points_per_poss",
        *(
            is_in_cohort(cohort).eqNullSafe(True).alias(name)
            for name, cohort in cohorts.items()
        ),
        F.col("usage.percentile").alias("usage_percentile"),
        F.col("efficiency.percentile").alias("efficiency_percentile"),
    )
