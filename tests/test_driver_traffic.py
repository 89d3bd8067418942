"""Test that the data sent through the driver does not grow with the number of iterations."""

import pytest

from courtside.models.team_strength import fit_team_strengths
from courtside.quality.register import game_register
from courtside.scaling import iteration
from courtside.scaling.groups import GROUP_LIMIT_SETTING
from courtside.scaling.resident import resident
from courtside.sources.schemas import GAMES
from tests.support import get_executed_plan, make_dataframe, game, values


def test_stops_broadcasting_when_cumulative_rows_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(iteration, "MAX_BROADCAST_ROWS", 15)
    df = spark.range(20).selectExpr("id", "id % 7 AS key", "int(id % 4) AS part")
    with resident(df, "part", 4, ["key"]) as join:
        joined_dfs = [
            join(spark.range(7).selectExpr("id AS key", "10 * id AS value"))
            for _ in range(3)
        ]
        assert [
            "Broadcast" in get_executed_plan(joined_df) for joined_df in joined_dfs
        ] == [True, True, False]
        assert values(joined_dfs[-1], "id", "value") == [
            (row_id, row_id % 7 * 10) for row_id in range(20)
        ]


def test_team_strength_iteration_does_not_broadcast(spark, configure, monkeypatch):
    configure({GROUP_LIMIT_SETTING: 2})

    def raise_with_plan(state, keys, terms, name):
        raise InterruptedError(get_executed_plan(terms))

    monkeypatch.setattr(iteration, "add_terms", raise_with_plan)
    games = [
        game(str(team_id), team_id_home=0, team_id_away=team_id)
        for team_id in range(1, 9)
    ]
    with pytest.raises(InterruptedError, match="Join") as exc_info:
        fit_team_strengths(game_register(make_dataframe(spark, GAMES, games)))
    assert "Broadcast" not in str(exc_info.value)
