"""Deduplicated game dimension with one canonical row per game, which prevents fan-out when joined to plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.seasons import season_phase
from courtside.operators.cleaning import standardize_games
from courtside.operators.eras import with_era

# Deduplication keeps the version that sorts highest on these columns, so the latest date takes precedence.
_PRECEDENCE = (
    "game_date",
    "season_id",
    "team_id_home",
    "team_id_away",
    "pts_home",
    "pts_away",
)


def game_register(raw_games: DataFrame) -> DataFrame:
    """Deduplicate games and add season, era, phase and winner. ``home_won`` is null for tied or missing scores."""
    deduplicated_games = (
        standardize_games(raw_games)
        .filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.max(F.struct(*_PRECEDENCE)).alias("version"),
            F.count("*").alias("source_rows"),
        )
        .select("game_id", "version.*", "source_rows")
    )
    home_points = F.col("pts_home")
    away_points = F.col("pts_away")
    return with_era(deduplicated_games).withColumns(
        {
            "phase": season_phase(F.col("season_id")),
            "home_won": F.when(home_points != away_points, home_points > away_points),
        }
    )


def unpivot_team_games(register: DataFrame) -> DataFrame:
    """Return one row per team for each game with a winner, a known season and two distinct, non-null teams."""
    decided_games = register.dropna(subset=["season_year", "home_won"]).filter(
        F.col("team_id_home") != F.col("team_id_away")
    )
    team_structs = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"team_id_{side}").alias("team_id"),
            F.col(f"team_id_{opponent_side}").alias("opponent_id"),
            (F.col("home_won") == (side == "home")).alias("won"),
        )
        for side, opponent_side in (("home", "away"), ("away", "home"))
    ]
    return decided_games.select(
        "game_id", "season_year", F.inline(F.array(*team_structs))
    )
