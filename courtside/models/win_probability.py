"""Predict the home team's win probability from the score margin and time remaining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import clamp
from courtside.models.logistic import (
    FIRST_HELD_OUT_SEASON,
    fit_probability,
    aggregate_training_cases,
)
from courtside.scaling.scratch import materialize

# Margins are clipped to this value: larger leads are no safer, and data entry errors should not distort the fit.
_DECISIVE_MARGIN = 30


def _features() -> list[Column]:
    """Build features that treat the score as a random walk, dividing the lead by the square root of the time left."""
    lead = clamp(F.col("margin_after"), -_DECISIVE_MARGIN, _DECISIVE_MARGIN)
    time_scale = F.sqrt(F.col("seconds_left") + 5)
    return [lead / time_scale, F.signum(lead) / time_scale]


def predict_home_win_probabilities(
    credited_plays: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Score every fourth-period and overtime play in the held-out seasons with a model trained on earlier seasons."""
    game_states = materialize(
        credited_plays.filter(F.col("period") >= codes.FINAL_PERIOD)
        .dropna(subset=["season_year", "home_won"])
        .select(
            "season_year",
            "game_id",
            "eventnum",
            "period",
            "seconds_left",
            "margin_after",
            "home_won",
        )
    )
    is_held_out = F.col("season_year") >= first_held_out_season
    training_data = aggregate_training_cases(
        game_states.filter(~is_held_out),
        ["seconds_left", "margin_after"],
        F.col("home_won"),
    )
    return (
        game_states.filter(is_held_out)
        .withColumn("home_win_prob", fit_probability(training_data, _features()))
        .drop("season_year")
    )
