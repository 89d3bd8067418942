"""Tests for team strength ratings in seasons with a large number of teams."""

import pytest

from courtside.models import team_strength
from courtside.quality.register import game_register
from courtside.sources import schemas
from tests.support import make_dataframe, game, values


def test_large_sparse_season_skips_distributed_newton_steps(spark, monkeypatch):
    monkeypatch.setattr(
        team_strength,
        "_newton_step",
        lambda *_: pytest.fail("the season fits in one block"),
    )
    games = [
        game(str(team), team_id_home=0, team_id_away=team) for team in range(1, 1_001)
    ]
    ratings_df = team_strength.fit_team_strengths(
        game_register(make_dataframe(spark, schemas.GAMES, games))
    )
    winner, *losers = (
        strength for _, strength in values(ratings_df, "team_id", "strength")
    )
    assert sum(
        winner / (winner + opponent) for opponent in [*losers, 1, 1]
    ) == pytest.approx(1_001, abs=1e-8)
    assert [
        loser / (loser + winner) + 2 * loser / (loser + 1) for loser in losers
    ] == pytest.approx([1] * 1_000, abs=1e-8)
