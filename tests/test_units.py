"""Tests for five-player lineup ratings."""

from courtside.games import units
from courtside.games.queries import clutch_lineup_ratings
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    game,
    play,
    values,
    write_tables,
)

AWAY = {"person1type": 5}


def test_mid_possession_substitution_credits_possession_to_both_lineups(
    spark, tmp_path
):
    plays = [
        *(play(player_id, 6, "9:00", player_id) for player_id in (1, 2, 3, 4, 10)),
        play(20, 1, "3:00", 1, text="Layup"),
        play(21, 1, "2:30", 50, visitordescription="3PT Jump Shot", **AWAY),
        play(22, 2, "2:00", 2, text="MISS Layup"),
        play(23, 8, "1:50", 2, player2_id=11),
        play(24, 1, "1:40", 11, text="Layup"),
    ]
    assert values(
        clutch_lineup_ratings(
            spark, write_tables(tmp_path, play_by_play=plays, games=[game()])
        )
    ) == [
        (10, "1,2,3,4,10", 1, 2, 3, 2, 1, -200.0),
        (10, "1,3,4,10,11", 1, 2, 0, 1, 0, None),
        (20, None, 1, 3, 4, 1, 2, 100.0),
    ]


def test_lineup_ratings_handle_stints_spanning_multiple_blocks(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(units, "_BLOCK", 3)
    assert_same_rows(
        clutch_lineup_ratings(spark, small_dir),
        run_sql_definition("clutch_lineup_ratings", small_dir),
    )
