"""Queries that fit rating and prediction models to a directory of source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from courtside.games.stored_log import read_game_log
from courtside.models import mvp
from courtside.models.adjusted_plus_minus import compute_adjusted_plus_minus
from courtside.models.assist_network import (
    build_assist_edges,
    compute_playmaker_pagerank,
)
from courtside.models.intervals import bootstrap_fg_intervals
from courtside.models.neighbours import find_nearest_players
from courtside.models.profiles import assign_archetypes, build_player_profiles
from courtside.models.season_factors import fit_difficulty_factors
from courtside.models.shot_quality import (
    predict_make_probabilities,
    compute_makes_above_expected,
)
from courtside.models.team_strength import (
    compute_opposition_strength,
    fit_team_strengths,
)
from courtside.models.win_probability import predict_home_win_probabilities
from courtside.players.comparisons import compute_season_scoring
from courtside.quality.register import game_register
from courtside.sources.archive import read_source

_log = logging.getLogger(__name__)


def season_difficulty_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's clutch scoring difficulty, controlling for player skill."""
    return fit_difficulty_factors(
        compute_season_scoring(read_game_log(spark, data_dir).clutch())
    )


def adjusted_clutch_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on clutch scoring, controlling for teammates and opponents on court."""
    return compute_adjusted_plus_minus(read_game_log(spark, data_dir).credited())


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry strength ratings per team and season from game results."""
    return fit_team_strengths(game_register(read_source(spark, data_dir, "games")))


def clutch_opposition_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength of the opponents each player faced on their clutch possessions."""
    game_log = read_game_log(spark, data_dir)
    return compute_opposition_strength(
        game_log.clutch(), fit_team_strengths(game_log.register)
    )


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each era's playmakers by PageRank on the assist network."""
    return compute_playmaker_pagerank(
        build_assist_edges(read_game_log(spark, data_dir).credited())
    )


def era_fg_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each era's clutch field-goal percentage."""
    return bootstrap_fg_intervals(read_game_log(spark, data_dir).clutch())


def similar_clutch_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by clutch profile, across all eras."""
    return find_nearest_players(
        build_player_profiles(read_game_log(spark, data_dir).clutch())
    )


def clutch_player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five archetypes by clutch profile."""
    return assign_archetypes(
        build_player_profiles(read_game_log(spark, data_dir).clutch())
    )


def mvp_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's regular-season totals, labelled with MVP vote share."""
    return mvp.build_season_features(
        read_game_log(spark, data_dir).credited(),
        read_source(spark, data_dir, "mvp_votes"),
    )


def mvp_vote_share_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every player's vote share and rank from 2018 onward, and log the held-out error."""
    forecast = mvp.forecast_votes(mvp_season_features(spark, data_dir))
    _log.info(
        "vote share on %s held-out rows: mean squared error %s, baseline %s",
        *forecast.accuracy.first()
    )
    return forecast.candidates


def mvp_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out error of the vote-share model and of a baseline that always predicts the mean."""
    return mvp.forecast_votes(mvp_season_features(spark, data_dir)).accuracy


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability after every late-game play from 2018 onward."""
    return predict_home_win_probabilities(read_game_log(spark, data_dir).credited())


def shot_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the make probability of every shot from 2018 onward."""
    return predict_make_probabilities(read_game_log(spark, data_dir).credited())


def clutch_shot_making(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's clutch shooting accuracy from 2018 onward, adjusted for shot difficulty."""
    return compute_makes_above_expected(
        shot_quality_model(spark, data_dir).filter("clutch")
    )
