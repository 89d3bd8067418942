"""Tests for the iterative ratings and nearest-neighbour search against NumPy reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.games.timeline import ReplayedGameLog
from courtside.models import adjusted_plus_minus, assist_network, queries
from courtside.models.neighbours import build_grid_cells, find_nearest_players
from courtside.models.profiles import PROFILE_FEATURES
from courtside.models.team_strength import (
    compute_opposition_strength,
    fit_team_strengths,
)
from courtside.quality.register import game_register
from courtside.scaling import iteration
from courtside.scaling.groups import GROUP_LIMIT_SETTING
from courtside.sources import schemas
from tests.support import (
    run_sql_definition,
    get_executed_plan,
    make_dataframe,
    game,
    make_sources,
    play,
    track_scratch_row_counts,
    values,
)


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas()


def assert_close(df, expected, rtol=1e-9):
    """Assert that rows match exactly, except for the last column, which is compared within a tolerance."""
    actual, expected = values(df), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual],
        [row[-1] for row in expected],
        rtol=rtol,
        atol=1e-12,
    )


def compute_expected_factors(data_dir):
    usage_plays = table("credited_plays", data_dir).query(
        "clutch and fga + fta + turnover > 0"
    )
    usage_plays = usage_plays.dropna(subset=["player_id", "season_year"]).assign(
        factor=1.0
    )

    def refit(group_key, fixed_col):
        totals = usage_plays.groupby(group_key)[["points", fixed_col]].transform("sum")
        return (totals.points / totals[fixed_col]).where(totals[fixed_col] != 0, 1.0)

    for _ in range(20):
        usage_plays["skill"] = refit("player_id", "factor")
        usage_plays["factor"] = refit("season_year", "skill")
    for year, season_plays in usage_plays.groupby("season_year"):
        yield year, season_plays.player_id.nunique(), len(
            season_plays
        ), season_plays.points.sum(), season_plays.factor.iloc[0]


def compute_expected_pagerank(data_dir):
    plays = table("credited_plays", data_dir).merge(
        table("game_register", data_dir)[["game_id", "era"]]
    )
    for era, edges in (
        plays.dropna(subset=["player_id", "assist_by"])
        .query("player_id != assist_by")
        .groupby("era")
    ):
        nodes = np.union1d(edges.player_id, edges.assist_by)
        adjacency = np.zeros((len(nodes), len(nodes)))
        np.add.at(
            adjacency,
            (nodes.searchsorted(edges.player_id), nodes.searchsorted(edges.assist_by)),
            1,
        )
        out_weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
        scores = np.full(len(nodes), 1 / len(nodes))
        for _ in range(20):
            scores = 0.15 / len(nodes) + 0.85 * scores @ (
                out_weights / out_weights.sum(axis=1, keepdims=True)
            )
        yield from ((era, *row) for row in zip(nodes, adjacency.sum(axis=0), scores))


def compute_expected_ridge(data_dir):
    possessions = (
        table("team_possessions", data_dir).query("clutch").reset_index(drop=True)
    )
    possession_stints = possessions.reset_index().merge(
        table("player_stints", data_dir), on="game_id"
    )
    possession_stints = possession_stints.query("from_seq <= first_seq <= to_seq")
    player_ids = np.unique(possession_stints.player_id)
    design = np.zeros((len(possessions), len(player_ids)))
    signs = np.where(possession_stints.side_x == possession_stints.side_y, 1, -1)
    np.add.at(
        design,
        (
            possession_stints["index"],
            player_ids.searchsorted(possession_stints.player_id),
        ),
        signs,
    )
    outcomes = 100.0 * possessions.points.to_numpy()
    coefficients = np.linalg.solve(
        design.T @ design + 500 * np.eye(len(player_ids)),
        design.T @ (outcomes - outcomes.mean()),
    )
    return zip(
        player_ids,
        possession_stints.groupby("player_id")["index"].nunique(),
        outcomes.mean() + coefficients,
    )


def test_season_factors(spark, messy_dir):
    assert_close(
        queries.season_difficulty_factors(spark, messy_dir),
        compute_expected_factors(messy_dir),
    )


def test_assist_network(spark, messy_dir):
    assert_close(
        queries.assist_network_rank(spark, messy_dir),
        compute_expected_pagerank(messy_dir),
    )


def test_adjusted_plus_minus(spark, tiny_dir):
    assert_close(
        queries.adjusted_clutch_plus_minus(spark, tiny_dir),
        compute_expected_ridge(tiny_dir),
        rtol=1e-8,
    )


def test_adjusted_plus_minus_with_oversized_game_and_no_broadcast(
    spark, messy_dir, configure, monkeypatch
):
    configure(
        {
            GROUP_LIMIT_SETTING: 120,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", 0)
    assert_close(
        queries.adjusted_clutch_plus_minus(spark, messy_dir),
        compute_expected_ridge(messy_dir),
        rtol=1e-8,
    )


def test_stints_without_clutch_possessions_are_excluded_from_iterations(
    spark, monkeypatch
):
    early_substitutions = [
        play(eventnum, 8, "10:00", eventnum, player2_id=eventnum + 1)
        for eventnum in range(1, 50)
    ]
    blowout_plays = [
        play(1, clock="9:00", margin="30", game_id="2"),
        play(2, game_id="2"),
    ]
    sources = make_sources(
        spark,
        [*early_substitutions, play(50, player=50), *blowout_plays],
        [game("1"), game("2")],
    )
    scratch_row_counts = track_scratch_row_counts(monkeypatch, adjusted_plus_minus)
    ratings_df = adjusted_plus_minus.compute_adjusted_plus_minus(
        ReplayedGameLog(sources.plays, sources.games).credited()
    )
    assert values(ratings_df) == [(50, 1, 200.0)]
    assert dict(zip(["plays", "ends", "players"], scratch_row_counts)) == {
        "plays": 50,
        "ends": 2,
        "players": 1,
    }


@pytest.mark.parametrize(
    ("query", "module"),
    [
        (queries.adjusted_clutch_plus_minus, iteration),
        (queries.assist_network_rank, assist_network),
    ],
)
def test_iteration_does_not_shuffle_cached_table(
    spark, messy_dir, configure, monkeypatch, query, module
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", 0)

    def raise_with_plan(state_df, keys, terms_df, name):
        raise InterruptedError(get_executed_plan(terms_df))

    monkeypatch.setattr(module, "add_terms", raise_with_plan)
    with pytest.raises(InterruptedError, match="InMemoryTableScan") as exc_info:
        query(spark, messy_dir)
    assert "Exchange" not in str(exc_info.value).split("InMemoryTableScan")[0]


@pytest.mark.parametrize("group_limit", [1_000, 2], ids=["one block", "many blocks"])
def test_team_strengths_make_expected_wins_equal_actual_wins(
    spark, configure, group_limit
):
    configure({GROUP_LIMIT_SETTING: group_limit})
    results = [(2014, 1, 2)] * 12 + [
        (2014, 2, 3),
        (2014, 3, 2),
        (2014, 2, 3),
        (2015, 2, 1),
        (2016, 1, 2),
        (2016, 2, 1),
    ]
    games = [
        game(str(n), f"2{year}", team_id_home=home, team_id_away=away)
        for n, (year, home, away) in enumerate(results)
    ]
    games += [
        game("tied", pts_away=100),
        game("alone", team_id_away=10),
        game("undated", "n/a"),
    ]
    ratings = values(
        fit_team_strengths(game_register(make_dataframe(spark, schemas.GAMES, games)))
    )

    strengths = {(year, team): value for year, team, _, _, value in ratings}
    assert len(ratings) == 7
    for year, team, games_played, wins, strength in ratings:
        opponent_strengths = [
            strengths[year, home + away - team]
            for season, home, away in results
            if season == year and team in (home, away)
        ]
        assert (games_played, wins) == (
            len(opponent_strengths),
            sum(result[:2] == (year, team) for result in results),
        )
        assert sum(
            strength / (strength + opponent) for opponent in [*opponent_strengths, 1, 1]
        ) == pytest.approx(wins + 1, abs=1e-8)


def test_opposition_strength_uses_opposing_team_in_each_game(spark):
    games = [game("1"), game("2", team_id_away=30), game("3", team_id_away=None)]
    plays = [
        play(1),
        play(2, 2),
        play(1, 5, game_id="2"),
        play(1, game_id="3"),
        play(3, player=2, person1type=5),
    ]
    sources = make_sources(spark, plays, games)
    schema = {"season_year": "int", "team_id": "bigint", "strength": "double"}
    strengths_df = make_dataframe(
        spark, schema, [(2014, 10, 0.5), (2014, 20, 8.0), (2014, 30, 1.0)]
    )
    assert values(
        compute_opposition_strength(
            ReplayedGameLog(sources.plays, sources.games).clutch(), strengths_df
        )
    ) == [
        (1, 4, 4, pytest.approx(4.0), 1.0, 0.0),
        (2, 1, 2, pytest.approx(0.5), None, 2.0),
    ]


def compute_expected_neighbours(profiles):
    player_ids = np.array([row[0] for row in profiles])
    points = np.array([row[1:] for row in profiles])
    for player_id, point in zip(player_ids, points):
        distances = np.sort(
            np.linalg.norm(points[player_ids != player_id] - point, axis=1)
        )
        yield from (
            (player_id, rank, distance)
            for rank, distance in enumerate(distances[:5], 1)
        )


@pytest.mark.parametrize("players", [1, 4, 900])
def test_neighbours_are_exact_with_duplicates_clusters_and_outliers(
    spark, configure, players
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(3)
    samplers = [
        lambda: rng.gauss(0.5, 0.001),
        rng.random,
        lambda: 0.25,
        lambda: rng.choice([0.0, 1.0]),
    ]
    profiles = [
        (player_id, *(samplers[player_id % 4]() for _ in PROFILE_FEATURES))
        for player_id in range(players)
    ]
    neighbours_df = find_nearest_players(
        make_dataframe(
            spark,
            {"player_id": "bigint"} | dict.fromkeys(PROFILE_FEATURES, "double"),
            profiles,
        )
    )

    assert_close(
        neighbours_df.drop("neighbour_id"), compute_expected_neighbours(profiles)
    )
    pairs = values(neighbours_df, "player_id", "neighbour_id", "distance")
    assert len(set(pairs)) == len(pairs)
    for player_id, neighbour_id, distance in pairs:
        assert player_id != neighbour_id
        assert distance == pytest.approx(
            np.linalg.norm(
                np.subtract(profiles[player_id][1:], profiles[neighbour_id][1:])
            )
        )


def test_dense_cluster_with_outliers_does_not_skew_grid_cells(spark):
    points = np.vstack(
        [np.eye(4), np.random.default_rng(4).normal(0.4, 0.02, (30_000, 4))]
    )
    schema = {"player_id": "bigint"} | dict.fromkeys(PROFILE_FEATURES, "double")
    profiles_df = make_dataframe(
        spark, schema, [(player_id, *point) for player_id, point in enumerate(points)]
    )
    grouped_cells = build_grid_cells(profiles_df).groupBy(
        "level", *(f"cell_{feature}" for feature in PROFILE_FEATURES)
    )
    assert (
        grouped_cells.agg(F.sum(F.array_size("members")).alias("players"))
        .where("players > 64")
        .count()
        == 0
    )

    neighbours = (
        find_nearest_players(profiles_df).toPandas().sort_values(["player_id", "place"])
    )
    distances = neighbours.distance.to_numpy().reshape(len(points), 5)
    for player_id in range(100):
        np.testing.assert_allclose(
            distances[player_id],
            np.sort(np.linalg.norm(points - points[player_id], axis=1))[1:6],
        )
