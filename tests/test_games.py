"""Tests for validation, the timeline and derived tables against hand-computed results. Names are fictional."""

import hashlib

from courtside.cli import main
from courtside.games import flow, lineups, queries
from courtside.games.possessions import team_possessions
from courtside.games.stored_log import FORMAT_VERSION, StoredGameLog, read_game_log
from courtside.games.timeline import GameLog, ReplayedGameLog
from courtside.operators.cleaning import standardize_plays
from courtside.quality.register import game_register
from courtside.quality.validation import validate_plays, quarantine_plays
from courtside.sources.archive import read_sources
from courtside.sources.warehouse import Warehouse
from tests.messy_league import generate_messy_league
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_sources,
    play,
    values,
    write_tables,
)

AWAY = {"person1type": 5}


def make_game_log(spark, plays) -> GameLog:
    sources = make_sources(spark, plays)
    return ReplayedGameLog(sources.plays, sources.games)


def substitution(eventnum, clock, leaves, enters):
    return play(eventnum, 8, clock, leaves, player2_id=enters)


def test_each_rejected_version_gets_first_matching_reason(spark):
    sources = make_sources(
        spark,
        [
            play(None, game_id="9"),
            play(1, game_id="9", period=0),
            play(2, period=0, clock="x"),
            play(3, period=5, clock="5:01", code=None),
            play(4, code=None),
            play(4),
            *[play(5, margin="TIE")] * 2,
            play(5),
            *[play(6)] * 3,
        ],
    )
    accepted_df, rejected_df = validate_plays(
        standardize_plays(sources.plays), game_register(sources.games)
    )
    assert values(accepted_df, "eventnum") == [(4,), (6,)]
    assert values(rejected_df, "eventnum", "reason", "copies") == [
        (None, "missing_key", 1),
        (1, "unknown_game", 1),
        (2, "bad_period", 1),
        (3, "bad_clock", 1),
        (4, "missing_code", 1),
        (5, "conflict", 1),
        (5, "conflict", 2),
    ]


def test_timeline_matches_plays_accepted_by_quarantine(spark, messy_dir):
    log = read_game_log(spark, messy_dir)
    warehouse = Warehouse.temporary(spark)
    quarantine_plays(
        standardize_plays(read_sources(spark, messy_dir).plays), log.register, warehouse
    )
    columns = ("game_id", "eventnum", "period", "player1_id")
    assert values(warehouse.read_table("accepted_plays"), *columns) == values(
        log.credited(), *columns
    )


def test_margin_is_forward_filled_in_clock_order(spark):
    plays = [
        play(1, 2, "5:01"),
        play(2, 1, "5:00", margin="6"),
        play(3, 2, "3:00"),
        play(99, 1, "4:00", margin="4"),
    ]
    timeline = values(
        make_game_log(spark, plays).credited(),
        "seq",
        "eventnum",
        "margin_before",
        "margin_after",
        "clutch",
    )
    assert timeline == [
        (1, 1, 0, 0, False),
        (2, 2, 0, 6, True),
        (3, 99, 6, 4, False),
        (4, 3, 4, 4, True),
    ]


def test_stats_are_credited_to_acting_players(spark):
    plays = [
        play(1, 1, text="Lark 3pt Shot (Finch AST)", player2_id=2),
        play(2, 3, text="Missler Free Throw"),
        play(3, 3, text="MISS Missler Free Throw"),
        play(4, 5, player2_id=3),
        play(5, 2, player3_id=4),
        play(6, 4, person1type=2),
    ]
    credited_df = make_game_log(spark, plays).credited()
    assert values(
        credited_df,
        "eventnum",
        "player_id",
        "points",
        "assist_by",
        "steal_by",
        "block_by",
    ) == [
        (1, 1, 3, 2, None, None),
        (2, 1, 1, None, None, None),
        (3, 1, 0, None, None, None),
        (4, 1, 0, None, 3, None),
        (5, 1, 0, None, None, 4),
        (6, None, 0, None, None, None),
    ]


def test_offensive_rebound_or_foul_does_not_end_possession(spark):
    plays = [
        play(1, 2),
        play(2, 4),
        play(3, 6, **AWAY),
        play(4, 1),
        play(5, 5, **AWAY),
        play(6, 1, period=5, **AWAY),
    ]
    possessions_df = make_game_log(spark, plays).per_game(team_possessions)
    assert values(
        possessions_df,
        "possession_no",
        "side",
        "first_seq",
        "last_seq",
        "plays",
        "points",
    ) == [
        (1, "home", 1, 4, 3, 2),
        (2, "away", 5, 5, 1, 0),
        (3, "away", 6, 6, 1, 2),
    ]


def test_stints_and_plus_minus(spark):
    log = make_game_log(
        spark,
        [
            play(1, 12, "12:00", 0, person1type=0),
            play(2, 1, "4:30", 9, "-2", **AWAY),
            substitution(3, "4:00", leaves=1, enters=2),
            substitution(4, "3:30", leaves=1, enters=2),
            play(5, 1, "3:00", 2, "1", "3PT Shot"),
            substitution(6, "2:30", leaves=3, enters=3),
            substitution(7, "2:00", leaves=2, enters=1),
            play(8, 13, "0:00", 0, person1type=0),
        ],
    )
    assert values(log.per_game(lineups.player_stints).drop("game_id", "period")) == [
        ("away", 9, 1, 1, 8, 720, 0),
        ("home", 1, 1, 1, 3, 720, 240),
        ("home", 1, 2, 7, 8, 120, 0),
        ("home", 2, 1, 3, 7, 240, 120),
    ]
    plus_minus_df = lineups.plus_minus(log.credited())
    assert values(plus_minus_df) == [
        (1, 1, 0, 2, -2),
        (2, 1, 3, 0, 3),
        (9, 1, 2, 3, -1),
    ]


def test_winning_shot_is_last_go_ahead_shot(spark):
    plays = [
        play(1, 1, "1:50", 1, "2"),
        play(2, 1, "1:30", 9, "TIE", **AWAY),
        play(3, 1, "1:00", 9, "-2", **AWAY),
        play(4, 1, "0:30", 2, "1", "3PT Shot"),
        play(5, 1, "0:05", 1, "3"),
    ]
    log = make_game_log(spark, plays)
    assert values(flow.find_winning_shots(log.credited())) == [
        ("1", 4, 4, 30, "home", 2, 3, -2)
    ]
    assert values(log.per_game(flow.game_flow)) == [("1", 3, 2, 1, 3, 2, 2, 5)]


def test_stored_log_is_used_until_sources_change(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_messy_league(seed=1))
    assert main(["prepare", data_dir]) == 0
    assert isinstance(read_game_log(spark, data_dir), StoredGameLog)
    for query in (queries.team_possessions, queries.team_clutch_records):
        assert_same_rows(
            query(spark, data_dir), run_sql_definition(query.__name__, data_dir)
        )

    write_tables(tmp_path, **generate_messy_league(seed=2))
    assert isinstance(read_game_log(spark, data_dir), ReplayedGameLog)


def test_credited_plays_changes_require_format_version_bump(spark, messy_dir):
    credited_df = read_game_log(spark, messy_dir).credited()
    digest = hashlib.sha256(
        repr((credited_df.dtypes, values(credited_df))).encode()
    ).hexdigest()
    assert (FORMAT_VERSION, digest[:16]) == (1, "4172515f63719e1a")
