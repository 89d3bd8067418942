"""Test player, quality and game analyses on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date

import pytest

from courtside.catalog import discover_queries
from tests.support import game, make_player, play, values, write_tables

JANUARY, MAY = date(2015, 1, 1), date(2015, 5, 1)


def make_away_play(
    eventnum, event_type, clock, player, margin, description, team=20, **overrides
):
    return play(
        eventnum,
        event_type,
        clock,
        player,
        margin,
        visitordescription=description,
        person1type=5,
        **overrides
    ) | {"player1_team_id": team}


# Game 1 stays close throughout. In game 2 the home team trails by eight, but its late miss has a null margin.
PLAYS = [
    play(1, 1, "10:00", 1, "2", "Lark Layup", period=1, player1_team_id=10),
    play(2, 2, "9:00", 1, None, "MISS Lark Layup", period=1),
    make_away_play(3, 1, "4:00", 3, "-1", "Wren 3PT Shot (Teal AST)", player2_id=4),
    play(4, 2, "1:30", 1, None, "MISS Lark Layup", player3_id=3),
    play(5, 4, "1:29", 2, None, "Missouri REBOUND"),
    play(6, 1, "0:50", 1, "1", "Lark Layup"),
    play(7, 3, "0:10", 1, "2", "Lark Free Throw"),
    make_away_play(8, 5, "0:05", 3, None, "Wren Turnover", player2_id=1),
    make_away_play(1, 1, "1:00", 4, "-8", "Teal Layup", team=10, game_id="2", period=3),
    play(2, 2, "2:00", 1, None, "MISS Lark Layup", game_id="2", player1_team_id=30),
]
GAMES = [
    game("1"),
    game("2", "42014", game_date=MAY, team_id_home=30, team_id_away=10, pts_home=80),
]
PLAYERS = [
    make_player(1, "Ada Lark"),
    make_player(3, "Cy Wren"),
    make_player(4, "Di Teal"),
]

# Query name -> (filter condition, expected rows).
EXPECTED = {
    "player_game_box_scores": (
        "true",
        [
            ("1", 1, 2014, "home", 5, 2, 4, 1, 1, 0, 0, 0, 0, 1, 0, 3, 3),
            ("1", 2, 2014, "home", 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
            ("1", 3, 2014, "away", 3, 1, 1, 0, 0, 0, 1, 0, 0, 0, 1, 3, 2),
            ("1", 4, 2014, None, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0),
            ("2", 1, 2014, "home", 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ("2", 4, 2014, "away", 2, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "corrected_player_clutch_stats": (
        "player_id != 2",
        [
            (1, 1, 3, 1, 2, 1, 1, 0, 0, 0, 0, 1, 0, 3, 0.5, 1.0, 1.0, 3.0),
            (3, 1, 3, 1, 1, 0, 0, 0, 1, 0, 0, 0, 1, 2, 1.0, None, 1.5, 2.0),
            (4, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, None, None, None, 0.0),
        ],
    ),
    "ranking_shift": (
        "true",
        [
            (1, 2, 3, 2, 1, 1),
            (2, None, 0, None, 3, None),
            (3, 3, 3, 1, 1, 0),
            (4, None, 0, None, 3, None),
        ],
    ),
    "clutch_vs_rest_shooting": (
        "true",
        [(1, 2, 3, 1 / 2, 1 / 3, (1 / 6) / math.sqrt(0.4 * 0.6 * 5 / 6))],
    ),
    "regressed_clutch_fg_pct": (
        "true",
        [(1, 2, 1, 0.5, 0.0, 2 / 3), (3, 1, 1, 1.0, 0.0, 2 / 3)],
    ),
    "era_adjusted_scoring": (
        "true",
        [(1, 1, 3, 3, 3.6, 250 / 3), (3, 1, 2, 3, 2.4, 125.0)],
    ),
    "player_impact_score": (
        "player_id < 3",
        [
            (2014, 1, "Ada Lark", 2, 2.4, (4.8 - 11.5 / 3) / 7),
            (2014, 2, None, 1, 0.4, (0.4 - 11.5 / 6) / 6),
        ],
    ),
    "player_team_history": (
        "player_id = 1",
        [(1, JANUARY, MAY, 10, 1), (1, MAY, None, 30, 1)],
    ),
    "clutch_filter_funnel": (
        "true",
        [("22014", 8, 0, 6, 6, 6, 3, 0.75), ("42014", 2, 0, 1, 1, 1, 1, 0.5)],
    ),
    "keyword_flag_audit": (
        "keyword = 'miss' AND eventmsgtype BETWEEN 2 AND 4",
        [("miss", 2, 3, 0, 0, 0), ("miss", 3, 0, 0, 1, 0), ("miss", 4, 1, 0, 0, 1)],
    ),
    "missing_name_recovery": ("true", [(2, 1, "Missouri", 1)]),
    "clutch_split_totals": (
        "era = '2010s' AND phase = 'ALL' AND side != 'away'",
        [
            ("2010s", "ALL", "ALL", "ALL", 1, 3, 6, 3, 1, 2 / 3, 1 / 3, 1.0),
            ("2010s", "ALL", "ALL", "earlier", 1, 1, 3, 1, 0, 1.0, 1.0, None),
            ("2010s", "ALL", "ALL", "final_two", 1, 3, 3, 2, 1, 0.5, 0.0, 1.0),
            ("2010s", "ALL", "home", "ALL", 1, 2, 3, 2, 0, 0.5, 0.0, 1.0),
            ("2010s", "ALL", "home", "final_two", 1, 2, 3, 2, 0, 0.5, 0.0, 1.0),
        ],
    ),
    "clutch_definition_sweep": (
        "overtime AND (max_margin, max_seconds) IN ((3, 60), (5, 300), (10, 120))",
        [
            (3, 60, True, 3, 1, 3, 1, 1.0, 1),
            (5, 300, True, 6, 1, 6, 3, 2 / 3, 1),
            (10, 120, True, 6, 2, 3, 3, 1 / 3, 1),
        ],
    ),
    "team_clutch_records": (
        "true",
        [
            (2014, 10, 2, 2, 1, 1, 3, 3, 1.0),
            (2014, 20, 1, 0, 1, 0, 3, 3, 0.0),
            (2014, 30, 1, 0, 0, 0, 0, 0, None),
        ],
    ),
    "era_correction_impact": (
        "true",
        [("2010s", 7, 6, 0.5, 2 / 3, None, 1.0, 2.5, 6.0)],
    ),
    "win_expectancy_table": (
        "true",
        [
            (1, 1, 1, 1, 2 / 3),
            (1, 2, 1, 1, 2 / 3),
            (2, -8, 1, 0, 1 / 3),
            (2, -1, 1, 1, 2 / 3),
            (4, -1, 1, 1, 2 / 3),
        ],
    ),
    "clutch_win_probability_added": (
        "true",
        [(1, 2, 1 / 6, 1 / 6), (3, 1, -1 / 6, -1 / 6)],
    ),
}


@pytest.fixture(scope="module")
def two_games(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("two-games"),
        play_by_play=PLAYS,
        games=GAMES,
        players=PLAYERS,
    )


def run(spark, name, data_dir):
    return discover_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, two_games, name):
    condition, expected = EXPECTED[name]
    assert values(run(spark, name, two_games).filter(condition)) == list(
        map(pytest.approx, expected)
    )


def test_integrity_audit_and_fanout_report_count_data_quality_issues(spark, tmp_path):
    plays = [
        play(1),
        play(1, game_id="001"),
        play(2),
        play(2, clock="4:75"),
        play(None, player=0, margin="tie"),
    ]
    plays += [
        play(1, game_id="9", player=9),
        play(2, game_id="9", player=9),
        play(1, game_id=None, player=9),
    ]
    games = [game("1"), game("01", game_date=MAY), game("2"), game("2"), game(None)]
    players = [
        make_player(1, "Ada Lark"),
        make_player(1, "A. Lark"),
        make_player(1, "ADA LARK"),
        make_player(2, ""),
        make_player(None, "X"),
    ]
    data_dir = write_tables(tmp_path, play_by_play=plays, games=games, players=players)

    assert values(run(spark, "source_integrity_audit", data_dir)) == [
        ("games", "conflicting_key", 1, 5),
        ("games", "no_plays", 1, 5),
        ("games", "null_key", 1, 5),
        ("games", "repeated_key", 2, 5),
        ("play_by_play", "bad_clock", 1, 8),
        ("play_by_play", "bad_margin", 1, 8),
        ("play_by_play", "conflicting_key", 1, 8),
        ("play_by_play", "null_key", 2, 8),
        ("play_by_play", "repeated_key", 2, 8),
        ("play_by_play", "unknown_game", 2, 8),
        ("play_by_play", "unknown_player", 3, 8),
        ("players", "conflicting_key", 1, 5),
        ("players", "no_name", 1, 5),
        ("players", "null_key", 1, 5),
        ("players", "repeated_key", 2, 5),
    ]
    assert values(run(spark, "join_fanout_report", data_dir)) == [
        ("game", "1", 2, 5, 5),
        ("player", "1", 3, 4, 8),
    ]


def test_rolling_form_uses_only_last_ten_games(spark, tmp_path):
    games = [game(str(day), game_date=date(2015, 1, day)) for day in range(1, 13)]
    plays = [play(1, 1 if day <= 2 else 2, game_id=str(day)) for day in range(1, 13)]
    form_df = run(
        spark,
        "rolling_clutch_form",
        write_tables(tmp_path, play_by_play=plays, games=games),
    )
    actual = values(
        form_df.filter("game_no IN (1, 10, 11, 12)"),
        "game_no",
        "career_points",
        "last10_points_per_poss",
    )
    assert actual == [(1, 2, 2.0), (10, 4, 0.4), (11, 4, 0.2), (12, 4, 0.0)]


def test_skill_persistence_downweights_single_shot_seasons(spark, tmp_path):
    # Player ID -> (clutch shots per season, all made in season 1, all made in season 2).
    careers = {
        1: (9, True, True),
        2: (9, False, False),
        3: (1, True, False),
        4: (1, False, True),
    }
    plays = [
        play(
            100 * player + shot,
            1 if made and shot else 2,
            player=player,
            game_id=game_id,
            period=4 if shot else 1,
        )
        for player, (shots, *made_by_season) in careers.items()
        for game_id, made in zip("12", made_by_season)
        for shot in range(shots + 1)
    ]
    data_dir = write_tables(
        tmp_path, play_by_play=plays, games=[game("1"), game("2", "22015")]
    )
    expected = ("2010s", 4, (18 - 2) / 20, None, math.sqrt(164) / 20)
    assert values(run(spark, "clutch_skill_persistence", data_dir)) == [
        pytest.approx(expected)
    ]


def test_forward_fills_margin_by_game_clock_when_eventnum_is_null(spark, tmp_path):
    plays = [play(1, 1, "4:00", margin="3"), play(None, 2, "3:30")]
    plays += [play(2, 1, "3:00", margin="30"), play(None, 2, "2:00")]
    repaired_df = run(
        spark,
        "repaired_clutch_events",
        write_tables(tmp_path, play_by_play=plays, games=[game()]),
    )
    assert values(repaired_df, "seconds_left", "score_margin") == [(210, 3), (240, 3)]
