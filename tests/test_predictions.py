"""Tests for the trained models: accuracy on holdout seasons and absence of label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.games.stored_log import read_game_log
from courtside.models import mvp
from courtside.models.logistic import fit_probability
from courtside.models.profiles import (
    PROFILE_FEATURES,
    assign_archetypes,
    build_player_profiles,
)
from courtside.models.shot_quality import (
    predict_make_probabilities,
    compute_makes_above_expected,
)
from courtside.models.win_probability import predict_home_win_probabilities
from courtside.scaling.scratch import materialize
from tests.support import run_sql_definition, make_dataframe, values

HOLDOUT_CONDITION = "season_year >= 2018"


@pytest.fixture(scope="module")
def credited(spark, small_dir):
    return materialize(read_game_log(spark, small_dir).credited())


@pytest.fixture(scope="module")
def plays(small_dir) -> pd.DataFrame:
    outcomes_pdf = (
        run_sql_definition("game_register", small_dir)
        .select(["game_id", "home_won"])
        .to_pandas()
    )
    return (
        run_sql_definition("credited_plays", small_dir)
        .to_pandas()
        .merge(outcomes_pdf)
        .dropna(subset="season_year")
    )


def compute_relative_mse(
    predicted: pd.Series, labels: pd.Series, training_labels: pd.Series
) -> float:
    assert predicted.between(0, 1).all()
    labels = labels.astype(float)
    return ((predicted - labels) ** 2).mean() / (
        (training_labels.astype(float).mean() - labels) ** 2
    ).mean()


def replace_holdout_values(df, column, replacement):
    return df.withColumn(
        column, F.when(F.expr(HOLDOUT_CONDITION), replacement).otherwise(F.col(column))
    )


def collect_predictions(df, *columns):
    return [row[-1] for row in values(df, *columns)]


def test_win_probability(credited, plays):
    examples_pdf = plays.query("period >= 4").dropna(subset="home_won")
    scored_df = predict_home_win_probabilities(credited)
    scored_pdf = scored_df.toPandas()
    assert len(scored_pdf) == len(examples_pdf.query(HOLDOUT_CONDITION))
    assert (
        compute_relative_mse(
            scored_pdf.home_win_prob,
            scored_pdf.home_won,
            examples_pdf.query(f"not {HOLDOUT_CONDITION}").home_won,
        )
        < 0.8
    )

    columns = ("game_id", "eventnum", "home_win_prob")
    rescored_df = predict_home_win_probabilities(
        replace_holdout_values(credited, "home_won", ~F.col("home_won"))
    )
    assert collect_predictions(rescored_df, *columns) == pytest.approx(
        collect_predictions(scored_df, *columns), rel=1e-9
    )


def test_shot_quality(credited, plays):
    shots_pdf = plays.query("fga == 1")
    scored_df = predict_make_probabilities(credited)
    scored_pdf = scored_df.toPandas()
    assert len(scored_pdf) == len(shots_pdf.query(HOLDOUT_CONDITION))
    assert (
        compute_relative_mse(
            scored_pdf.make_prob,
            scored_pdf.fgm,
            shots_pdf.query(f"not {HOLDOUT_CONDITION}").fgm,
        )
        < 0.97
    )

    columns = ("game_id", "eventnum", "make_prob")
    rescored_df = predict_make_probabilities(
        replace_holdout_values(credited, "fgm", 1 - F.col("fgm"))
    )
    assert collect_predictions(rescored_df, *columns) == pytest.approx(
        collect_predictions(scored_df, *columns), rel=1e-9
    )


def test_rare_shot_type_gets_separate_estimate(spark):
    shots_df = spark.range(40_003).selectExpr(
        "'1' AS game_id",
        "int(id) AS eventnum",
        "1L AS player_id",
        "true AS clutch",
        "0 AS three_pt",
        "1 AS fga",
        "10 AS feet",
        "IF(id < 3, 2020, 2010) AS season_year",
        "int(CASE WHEN id < 3 THEN id WHEN id < 103 THEN 1 ELSE 0 END) AS eventmsgactiontype",
        "int(id < 103 OR id % 2 = 0) AS fgm",
    )
    common, rare, unseen = collect_predictions(
        predict_make_probabilities(shots_df), "eventnum", "make_prob"
    )
    assert [common, unseen] == pytest.approx([0.5, 0.5], abs=0.01)
    assert rare > 0.9


def test_makes_above_expected_adjusts_for_shot_difficulty(spark):
    shots = [
        (1, 1, 0.5),
        (1, 1, 0.5),
        (1, 1, 0.5),
        (1, 0, 0.5),
        (2, 1, 1.0),
        (None, 1, 0.5),
    ]
    ratings_df = compute_makes_above_expected(
        make_dataframe(
            spark, {"player_id": "bigint", "fgm": "int", "make_prob": "double"}, shots
        )
    )
    assert values(ratings_df) == [(1, 4, 3, 2.0, 0.25, 1.0), (2, 1, 1, 1.0, 0.0, None)]


def test_vote_share(spark, small_dir):
    features = run_sql_definition("mvp_season_features", small_dir)
    features_pdf = features.to_pandas()
    forecast = mvp.forecast_votes(spark.createDataFrame(features))
    scored_pdf = forecast.candidates.toPandas()
    accuracy = forecast.accuracy.first()
    assert len(scored_pdf) == len(features_pdf.query(HOLDOUT_CONDITION))
    relative_mse = compute_relative_mse(
        scored_pdf.predicted_share,
        scored_pdf.vote_share,
        features_pdf.query(f"not {HOLDOUT_CONDITION}").vote_share,
    )
    assert relative_mse < 0.8
    assert accuracy.model_mse / accuracy.baseline_mse == pytest.approx(relative_mse)
    sorted_pdf = scored_pdf.sort_values(
        ["predicted_share", "player_id"], ascending=[False, True]
    )
    assert (
        sorted_pdf.groupby("season_year").cumcount() + 1 == sorted_pdf.predicted_place
    ).all()

    columns = ("season_year", "player_id", "predicted_share")
    rescored_df = mvp.forecast_votes(
        replace_holdout_values(
            spark.createDataFrame(features), "vote_share", F.lit(1.0)
        )
    ).candidates
    assert collect_predictions(rescored_df, *columns) == pytest.approx(
        collect_predictions(forecast.candidates, *columns), rel=1e-9
    )


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([], [0.5, 0.5]),
        ([(0, 3, 1.0), (1, 5, 1.0)], [1.0, 1.0]),
        ([(0, 10, 0.2), (0, 10, 0.4)], [0.3, 0.3]),
        ([(0, 10, 0.2), (1, 10, 0.7)], [0.2, 0.7]),
        ([(0, 10, 0.0), (1, 10, 1.0)], [0.0, 1.0]),
    ],
    ids=["no cases", "one outcome", "constant feature", "two rates", "separable"],
)
def test_logistic_fit_in_degenerate_cases(spark, cases, expected):
    probability = fit_probability(
        make_dataframe(
            spark, {"id": "bigint", "trials": "bigint", "rate": "double"}, cases
        ),
        [F.col("id")],
    )
    assert collect_predictions(
        spark.range(2).withColumn("chance", probability)
    ) == pytest.approx(expected, abs=0.01)


def test_archetype_clusters_are_compact_and_converged(credited):
    clustered_pdf = assign_archetypes(
        build_player_profiles(credited.where("clutch"))
    ).toPandas()
    points = clustered_pdf[list(PROFILE_FEATURES)].to_numpy()
    centroids = clustered_pdf.groupby("archetype")[list(PROFILE_FEATURES)].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(clustered_pdf) >= 20
    assert set(clustered_pdf.archetype) <= set(range(5))
    assert (
        np.mean(
            centroids.index[squared_distances.argmin(axis=1)] == clustered_pdf.archetype
        )
        >= 0.95
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("players", [0, 1, 7])
def test_identical_profiles_get_same_archetype(spark, players):
    schema = {"player_id": "bigint"} | dict.fromkeys(PROFILE_FEATURES, "double")
    archetypes = values(
        assign_archetypes(
            make_dataframe(
                spark, schema, [(n, 0.3, 0.5, 0.2, 0.1) for n in range(players)]
            )
        ),
        "archetype",
    )
    assert archetypes == [(0,)] * players
