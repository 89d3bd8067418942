"""Predict each shot's make probability from its type and distance.

The shooter is deliberately excluded from the features, so makes above expected can be attributed to the player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import indicator, safe_ratio, sums
from courtside.models.logistic import (
    FIRST_HELD_OUT_SEASON,
    fit_probability,
    aggregate_training_cases,
)
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import materialize

# Knots of the piecewise linear distance effect, in feet.
_DISTANCE_KNOTS = (3, 8, 16, 30)

# Pseudo-count used to smooth each shot type's make rate towards the overall rate.
_PRIOR_SHOTS = 20


def _shot_type_effects(training_data: DataFrame) -> DataFrame:
    """Compute the smoothed log-odds of every shot type, however rare, relative to the overall log-odds."""
    makes = F.sum(F.col("rate") * F.col("trials"))
    attempts = F.sum("trials")
    overall_rate = training_data.agg((makes + 1) / (attempts + 2)).first()[0] or 0.5
    smoothed_rate = (makes + _PRIOR_SHOTS * overall_rate) / (attempts + _PRIOR_SHOTS)
    effect = F.log(
        smoothed_rate / (1 - smoothed_rate) * (1 - overall_rate) / overall_rate
    )
    return materialize(training_data.groupBy("kind").agg(effect.alias("kind_effect")))


def _features() -> list[Column]:
    distance = F.coalesce("feet", F.lit(0))
    return [
        F.col("three_pt"),
        indicator(F.col("feet").isNull()),
        *(F.least(distance, F.lit(knot)) / knot for knot in _DISTANCE_KNOTS),
        F.coalesce("kind_effect", F.lit(0.0)),
    ]


def predict_make_probabilities(
    credited_plays: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Score every field-goal attempt in the held-out seasons with a model trained on earlier seasons."""
    output_columns = ("game_id", "eventnum", "player_id", "clutch", "three_pt", "fgm")
    shots = materialize(
        credited_plays.filter(
            (F.col("fga") == 1) & F.col("season_year").isNotNull()
        ).select(
            *output_columns,
            "season_year",
            "feet",
            F.col("eventmsgactiontype").alias("kind"),
        )
    )
    is_held_out = F.col("season_year") >= first_held_out_season
    training_data = aggregate_training_cases(
        shots.filter(~is_held_out), ["kind", "three_pt", "feet"], F.col("fgm")
    )
    type_effects = _shot_type_effects(training_data)
    make_prob = fit_probability(
        training_data.join(type_effects, "kind", "left"), _features()
    )
    return skew_safe_join(
        shots.filter(is_held_out), type_effects, ["kind"], "left"
    ).select(*output_columns, make_prob.alias("make_prob"))


def compute_makes_above_expected(scored_shots: DataFrame) -> DataFrame:
    """Compare each player's makes with the makes expected from an average shooter on the same shots."""
    make_prob = F.col("make_prob")
    shooters = (
        scored_shots.dropna(subset="player_id")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("fga"),
            *sums("fgm"),
            F.sum(make_prob).alias("expected_fgm"),
            F.sqrt(F.sum(make_prob * (1 - make_prob))).alias("spread"),
        )
    )
    residual = F.col("fgm") - F.col("expected_fgm")
    return shooters.withColumns(
        {
            "fg_pct_above_expected": safe_ratio(residual, "fga"),
            "z_score": safe_ratio(residual, "spread"),
        }
    ).drop("spread")
