"""Tests for the sort order of published leaderboards and tables, including ties and boundary values."""

import pytest

from courtside.cli import main
from courtside.operators import leaderboards
from courtside.operators.published import derive_table
from courtside.plans.rebuild import Rebuild
from courtside.sources.schemas import PLAYER_STATISTICS
from courtside.sources.warehouse import Warehouse
from tests.support import make_dataframe, game, make_sources, make_player, play

RANKINGS_SCHEMA = {"player_id": "bigint", "player_name": "string"} | PLAYER_STATISTICS
RANKINGS_SCHEMA |= {"points_per_poss": "double", "usage_per_game": "double"}


def make_ranking_row(player_id, name, **overrides):
    qualifying_stats = {
        "clutch_games_played": 20,
        "clutch_possessions_used": 50,
        "clutch_fg_attempts": 50,
    }
    return {"player_id": player_id, "player_name": name} | qualifying_stats | overrides


def make_shooting_row(player_id, name, fg_pct):
    return make_ranking_row(player_id, name, clutch_fg_pct=fg_pct)


def make_usage_row(player_id, name, usage, efficiency):
    return make_ranking_row(
        player_id, name, usage_per_game=usage, points_per_poss=efficiency
    )


@pytest.mark.parametrize(
    ("make_list", "in_order", "left_out"),
    [
        (
            leaderboards.top_fg_pct,
            [
                make_shooting_row(9, "z", 0.6),
                make_shooting_row(1, "Z", 0.5),
                make_shooting_row(1, "a", 0.5),
                make_shooting_row(2, "A", 0.5),
            ],
            [
                make_ranking_row(0, "x", clutch_fg_pct=1.0, clutch_fg_attempts=attempts)
                for attempts in (49, None)
            ],
        ),
        (
            leaderboards.high_usage_low_efficiency,
            [
                make_usage_row(9, "z", 4.0, 0.9),
                make_usage_row(8, "z", 3.0, 0.1),
                make_usage_row(1, "Z", 3.0, 0.9),
                make_usage_row(1, "a", 3.0, 0.9),
            ],
            [
                make_usage_row(0, "x", 2.99, 0.1),
                make_usage_row(0, "y", 9.0, 0.91),
                make_usage_row(0, "z", 9.0, None),
            ],
        ),
        (
            leaderboards.low_usage_high_efficiency,
            [
                make_usage_row(9, "z", 2.0, 1.5),
                make_usage_row(1, "Z", 2.0, 1.1),
                make_usage_row(1, "a", 1.0, 1.1),
                make_usage_row(2, "A", 0.5, 1.1),
            ],
            [make_usage_row(0, "x", 2.01, 2.0), make_usage_row(0, "y", 1.0, 1.09)],
        ),
    ],
)
def test_order_and_ties(spark, make_list, in_order, left_out):
    rankings_df = make_dataframe(
        spark, RANKINGS_SCHEMA, left_out + in_order[::-1]
    ).repartition(3)
    expected = [(row["player_id"], row["player_name"]) for row in in_order]
    for limit in (20, 3):
        assert [row[:2] for row in make_list(rankings_df, limit).collect()] == expected[
            :limit
        ]


def test_era_summary_is_stored_in_chronological_order(spark, tmp_path):
    seasons = ["22021", "n/a", "21999", "22014", "22003"]
    sources = make_sources(
        spark,
        [play(1, game_id=key) for key in seasons],
        [game(key, key) for key in seasons],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_table("clutch_events", derive_table(sources, "clutch_events"))
    stored_rows = Rebuild(None, warehouse).build_table("era_bias_summary").collect()
    assert [row.era for row in stored_rows] == [
        "1990s",
        "2000s",
        "2010s",
        "2020s",
        "Other/Unknown",
    ]


def test_report_does_not_truncate_long_leaderboard(spark, tmp_path, capsys):
    ids = range(1, 101)
    sources = make_sources(
        spark,
        [play(n, player=n) for n in ids],
        players=[make_player(n, f"Finch {n}") for n in ids],
    )
    top_scorers_df = leaderboards.top_scorers(
        derive_table(sources, "clutch_player_rankings"), 100
    )
    Warehouse(spark, str(tmp_path)).write_table("top_clutch_scorers", top_scorers_df)
    assert main(["report", str(tmp_path), "--only", "top_clutch_scorers"]) == 0
    assert capsys.readouterr().out.count("Finch") == 100
