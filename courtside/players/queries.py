"""Player analyses of the corrected plays, computed from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.games.stored_log import read_game_log
from courtside.operators.cleaning import clean_players
from courtside.operators.published import derive_table
from courtside.players import careers, comparisons, reliability
from courtside.players.box_scores import (
    compute_box_scores,
    compute_corrected_clutch_stats,
)
from courtside.players.impact import compute_impact_scores
from courtside.quality.register import game_register
from courtside.sources.archive import read_source, read_sources


def player_game_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's box score for every game, including clutch points and possessions."""
    return compute_box_scores(read_game_log(spark, data_dir).credited())


def corrected_player_clutch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player clutch statistics with corrected margins and attribution, all free throws, blocks and fouls."""
    return compute_corrected_clutch_stats(read_game_log(spark, data_dir).clutch())


def ranking_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each player's clutch scoring rank after the corrections."""
    rankings = derive_table(read_sources(spark, data_dir), "clutch_player_rankings")
    return comparisons.ranking_shift(
        rankings, corrected_player_clutch_stats(spark, data_dir)
    )


def clutch_vs_rest_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's clutch and non-clutch shooting."""
    return comparisons.compare_clutch_to_non_clutch(
        read_game_log(spark, data_dir).credited()
    )


def regressed_clutch_fg_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shooter's clutch field-goal percentage, regressed to the mean to reduce small-sample noise."""
    return reliability.compute_regressed_accuracy(
        read_game_log(spark, data_dir).clutch()
    )


def clutch_skill_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-to-season correlation of players' clutch shooting edge for each era."""
    return reliability.compute_skill_persistence(
        read_game_log(spark, data_dir).credited()
    )


def era_adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's clutch scoring with the league average for the seasons they played."""
    return comparisons.era_adjusted_scoring(read_game_log(spark, data_dir).clutch())


def rolling_clutch_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cumulative clutch points and rolling efficiency by game."""
    return careers.compute_rolling_form(read_game_log(spark, data_dir).clutch())


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history with effective date ranges."""
    sources = read_sources(spark, data_dir)
    return careers.build_team_history(sources.plays, game_register(sources.games))


def player_impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one overall impact score per player and season."""
    players = clean_players(read_source(spark, data_dir, "players"))
    return compute_impact_scores(player_game_box_scores(spark, data_dir), players)
