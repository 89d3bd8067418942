"""Player career timelines: rolling form by game and team history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio
from courtside.functions.situations import is_player, person_id_or_null
from courtside.games.credits import possessions_used
from courtside.operators.cleaning import aggregate_per_game
from courtside.scaling.groups import apply_per_group
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scans import (
    Scan,
    number_runs,
    running_count,
    running_sum,
    scan_whole_groups,
)
from courtside.scaling.scratch import materialize

RECENT_GAMES = 10


def _with_running_career_totals(games: DataFrame, scan: Scan) -> DataFrame:
    """Add running totals and recent efficiency. Subtracting totals lagged by ten games avoids a sliding window."""
    running_totals = scan(
        games,
        ["player_id"],
        ["game_date", "game_id"],
        game_no=running_count(),
        career_points=running_sum(F.col("clutch_points")),
        career_possessions=running_sum(F.col("clutch_possessions")),
    )
    lag_columns = {
        "earlier_points": "career_points",
        "earlier_possessions": "career_possessions",
    }
    if scan is scan_whole_groups:
        player_window = Window.partitionBy("player_id").orderBy("game_date", "game_id")
        running_totals = running_totals.withColumns(
            {
                name: F.lag(source, RECENT_GAMES).over(player_window)
                for name, source in lag_columns.items()
            }
        )
    else:
        shifted_game_no = (F.col("game_no") + RECENT_GAMES).alias("game_no")
        lagged_totals = running_totals.select(
            "player_id",
            shifted_game_no,
            *(F.col(source).alias(name) for name, source in lag_columns.items()),
        )
        running_totals = running_totals.join(
            lagged_totals, ["player_id", "game_no"], "left"
        )
    recent_points, recent_possessions = (
        F.col(f"career_{stat}") - F.coalesce(f"earlier_{stat}", F.lit(0))
        for stat in ("points", "possessions")
    )
    return running_totals.select(
        "player_id",
        "game_id",
        "game_date",
        "game_no",
        "clutch_points",
        "career_points",
        safe_ratio(recent_points, recent_possessions).alias(
            f"last{RECENT_GAMES}_points_per_poss"
        ),
    )


def compute_rolling_form(clutch_plays: DataFrame) -> DataFrame:
    """Compute career points and recent form for each dated game in which a player used a clutch possession."""
    games = (
        clutch_plays.filter(possessions_used() > 0)
        .dropna(subset=["player_id", "game_date"])
        .groupBy("player_id", "game_id", "game_date")
        .agg(
            F.sum("points").alias("clutch_points"),
            F.count("*").alias("clutch_possessions"),
        )
    )
    return apply_per_group(materialize(games), "player_id", _with_running_career_totals)


def build_team_history(raw_plays: DataFrame, register: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous player-team stint, valid until the next one starts.

    On each date, a player is assigned to the team that appears on the most of their plays. This leaves one row
    per player and date, so every window partition is bounded by the number of dates.
    """
    player_plays = raw_plays.filter(is_player(F.col("person1type"))).select(
        "game_id",
        person_id_or_null(F.col("player1_id")).alias("player_id"),
        F.col("player1_team_id").alias("team_id"),
    )
    appearances = aggregate_per_game(
        player_plays.dropna(), "player_id", "team_id", plays=F.count("*")
    )
    daily_teams = (
        skew_safe_join(
            appearances, register.select("game_id", "game_date").dropna(), ["game_id"]
        )
        .groupBy("player_id", "game_date", "team_id")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("player_id", "game_date")
        .agg(F.min_by("team_id", F.struct(-F.col("plays"), "team_id")).alias("team_id"))
    )
    stints = (
        number_runs(
            daily_teams,
            ["player_id"],
            ["game_date"],
            F.col("team_id"),
            "spell_no",
            scan_whole_groups,
        )
        .groupBy("player_id", "spell_no", "team_id")
        .agg(F.min("game_date").alias("valid_from"), F.count("*").alias("game_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("spell_no")
    )
    return stints.select(
        "player_id", "valid_from", valid_to.alias("valid_to"), "team_id", "game_days"
    )
