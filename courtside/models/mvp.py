"""Predict MVP vote share from regular-season player statistics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import clamp, safe_ratio, sums
from courtside.models.logistic import FIRST_HELD_OUT_SEASON, fit_probability
from courtside.players.box_scores import compute_box_scores
from courtside.scaling.groups import apply_per_group
from courtside.scaling.scans import Scan, running_count
from courtside.scaling.scratch import materialize

SEASON_STAT_COLUMNS = (
    "points",
    "fgm",
    "fga",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "clutch_points",
    "clutch_possessions",
)

# Stats used as per-game features, chosen by forward selection on the seasons before 2018.
_RATE_STAT_COLUMNS = ("points", "rebounds", "turnovers", "assists")

# Features are clipped to this many standard deviations from the season mean.
_MAX_Z_SCORE = 4.0


class VoteForecast(NamedTuple):
    """Ranked players for the held-out seasons, plus a single row of evaluation metrics.

    The baseline in the metrics always predicts the mean vote share of the training seasons.
    """

    candidates: DataFrame
    accuracy: DataFrame


def build_season_features(credited_plays: DataFrame, raw_votes: DataFrame) -> DataFrame:
    """Aggregate regular-season totals per player and season, labelled with MVP vote share.

    Players without votes get a share of 0, or null if the season has no vote data.
    """
    box_scores = compute_box_scores(
        credited_plays.filter(F.col("phase") == "regular"), "home_won"
    )
    player_seasons = box_scores.groupBy("season_year", "player_id").agg(
        F.count("*").alias("games"),
        F.count_if((F.col("side") == "home") == F.col("home_won")).alias("wins"),
        *sums(*SEASON_STAT_COLUMNS),
    )
    votes = (
        raw_votes.filter(F.col("vote_share").between(0, 1))
        .dropna()
        .groupBy("season_year", F.col("person_id").alias("player_id"))
        .agg(F.max("vote_share").alias("vote_share"))
    )
    voted_seasons = votes.select("season_year", F.lit(0.0).alias("no_votes")).distinct()
    # Season years in the games table have at most four digits, which bounds the broadcast size.
    return (
        player_seasons.join(votes, ["season_year", "player_id"], "left")
        .join(
            F.broadcast(voted_seasons.filter(F.col("season_year").between(0, 9999))),
            "season_year",
            "left",
        )
        .withColumn("vote_share", F.coalesce("vote_share", "no_votes"))
        .drop("no_votes")
    )


def _with_season_totals(players: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Join per-season aggregates to each row. Season years have at most four digits, which bounds the broadcast size."""
    return players.join(
        F.broadcast(players.groupBy("season_year").agg(*agg_exprs)), "season_year"
    )


def _standardize(players: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the players with per-season means and standard deviations, and the feature expressions that use them.

    Voters compare players within a season, so games and rates are converted to per-season z-scores. To keep
    small samples from ranking highly, rates are smoothed with one extra zero-stat game, and the win rate with
    one extra win and loss.
    """
    games = F.col("games")
    metrics = {"games": games} | {
        stat: F.col(stat) / (games + 1) for stat in _RATE_STAT_COLUMNS
    }
    agg_exprs = []
    feature_exprs = [(F.col("wins") + 1) / (games + 2)]
    for name, metric in metrics.items():
        agg_exprs += [
            F.avg(metric).alias(f"{name}_mean"),
            F.stddev(metric).alias(f"{name}_spread"),
        ]
        z_score = F.coalesce(
            safe_ratio(metric - F.col(f"{name}_mean"), f"{name}_spread"), F.lit(0.0)
        )
        feature_exprs.append(clamp(z_score, -_MAX_Z_SCORE, _MAX_Z_SCORE))
    return _with_season_totals(players, *agg_exprs), feature_exprs


def _rank_candidates(seasons: DataFrame, scan: Scan) -> DataFrame:
    ranked = scan(
        seasons,
        ["season_year"],
        [-F.col("predicted_share"), "player_id"],
        predicted_place=running_count(),
    )
    return ranked.withColumn("predicted_place", F.col("predicted_place").cast("int"))


def forecast_votes(
    features: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> VoteForecast:
    """Train a vote-share model on the seasons before ``first_held_out_season`` and score the remaining seasons."""
    features = materialize(features)
    players, feature_exprs = _standardize(features)
    is_held_out = F.col("season_year") >= first_held_out_season
    label = F.col("vote_share")
    is_training = ~is_held_out & label.isNotNull()
    baseline = features.filter(is_training).agg(F.avg(label)).first()[0] or 0.0

    training_data = players.filter(is_training).withColumns(
        {"rate": label, "trials": F.lit(1)}
    )
    prediction = fit_probability(training_data, feature_exprs, untrained=0.0).alias(
        "predicted_share"
    )
    scored = materialize(
        players.filter(is_held_out).select(
            "season_year", "player_id", label, prediction
        )
    )
    accuracy = scored.agg(
        F.count(label).alias("labelled_rows"),
        F.avg((F.col("predicted_share") - label) ** 2).alias("model_mse"),
        F.avg((baseline - label) ** 2).alias("baseline_mse"),
    )
    return VoteForecast(
        apply_per_group(scored, "season_year", _rank_candidates), accuracy
    )
