"""Clutch totals, shooting rates, efficiency and usage per player."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio
from courtside.functions.seasons import season_start_year
from courtside.sources.schemas import PLAYER_STATISTICS

PLAYER_KEY = ("player_id", "player_name")
PLAYER_SEASON_KEY = ("season_year", *PLAYER_KEY)

# Maps each total to the event column it sums. A total is null if all of its inputs are null.
TOTALS = {
    "clutch_points": "points",
    "clutch_fg_make": "fg_make",
    "clutch_fg_miss": "fg_miss",
    "clutch_ft_make": "ft_make",
    "clutch_ft_miss": "ft_miss",
    "clutch_assists": "assist",
    "clutch_rebounds": "rebound",
    "clutch_steals": "steal",
    "clutch_turnovers": "turnover",
}


def with_season_year(df: DataFrame) -> DataFrame:
    """Add ``season_year`` from ``season_id``. Preseason, regular season and playoffs share the same year."""
    return df.withColumn("season_year", season_start_year(F.col("season_id")))


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``player_id``, including the placeholder id 0 used for team plays."""
    return events.filter(F.col("player_id").isNotNull())


def filter_named_players(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``player_name``."""
    return df.filter(F.col("player_name").isNotNull())


def compute_player_totals(
    events: DataFrame, group_cols: Sequence[str] = PLAYER_KEY
) -> DataFrame:
    """Aggregate event totals and an exact distinct game count for each group."""
    return events.groupBy(*group_cols).agg(
        F.count_distinct("game_id").alias("clutch_games_played"),
        *(
            F.sum(source_col).alias(total_col)
            for total_col, source_col in TOTALS.items()
        ),
    )


def with_shooting_rates(
    totals: DataFrame, reads: str = "clutch_", writes: str = "clutch_"
) -> DataFrame:
    """Add FG and FT attempts and percentages. ``reads`` and ``writes`` are the input and output column prefixes."""
    rates = {}
    for shot_type in ("fg", "ft"):
        made = F.col(f"{reads}{shot_type}_make")
        attempts = made + F.col(f"{reads}{shot_type}_miss")
        rates |= {
            f"{writes}{shot_type}_attempts": attempts,
            f"{writes}{shot_type}_pct": safe_ratio(made, attempts),
        }
    return totals.withColumns(rates)


def possessions_used(stats: DataFrame) -> DataFrame:
    """Add possessions used, counting each field-goal attempt, free-throw attempt and turnover as one."""
    return stats.withColumn(
        "clutch_possessions_used",
        F.expr("clutch_fg_attempts + clutch_ft_attempts + clutch_turnovers"),
    )


def with_points_per_possession(stats: DataFrame) -> DataFrame:
    """Add the efficiency metric ``points_per_poss``."""
    return stats.withColumn(
        "points_per_poss", safe_ratio("clutch_points", "clutch_possessions_used")
    )


def usage_per_game(stats: DataFrame) -> DataFrame:
    """Add ``usage_per_game``: possessions used per game in which the player has a clutch event."""
    return stats.withColumn(
        "usage_per_game", safe_ratio("clutch_possessions_used", "clutch_games_played")
    )


def compute_player_stats(
    clutch_events: DataFrame, group_cols: Sequence[str] = PLAYER_KEY
) -> DataFrame:
    """Compute clutch statistics, grouped by player id and name by default. Groups with a null name are kept."""
    totals = compute_player_totals(filter_attributed_events(clutch_events), group_cols)
    return possessions_used(with_shooting_rates(totals)).select(
        *group_cols, *PLAYER_STATISTICS
    )


def compute_player_rankings(stats: DataFrame) -> DataFrame:
    """Build the base table for all leaderboards: statistics for named players, plus efficiency and usage."""
    return usage_per_game(with_points_per_possession(filter_named_players(stats)))


def compute_player_season_stats(clutch_events: DataFrame) -> DataFrame:
    """Compute statistics, efficiency and usage per player and season, including unnamed players."""
    return usage_per_game(
        with_points_per_possession(
            compute_player_stats(with_season_year(clutch_events), PLAYER_SEASON_KEY)
        )
    )
