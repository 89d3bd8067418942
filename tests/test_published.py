"""The published tables on cases worked out by hand. All names are made up for the tests."""

import pytest

from courtside.operators import eras, leaderboards
from courtside.operators.cleaning import fill_margin
from courtside.operators.clutch import filter_clutch_plays, join_event_features
from courtside.operators.published import derive_table
from courtside.settings import (
    HIGH_USAGE,
    LOW_USAGE,
    QUALIFIED_SHOOTERS,
    ClutchWindow,
    Rules,
)
from tests.support import make_dataframe, game, make_sources, make_player, play, values

# Each play isolates one rule, so the margins do not follow a consistent game score.
PLAYS = [
    play(0, 6, "1:00", 2, visitordescription="P.FOUL", period=3),
    play(1, 1, "5:01", 1, "2", "Layup"),
    play(2, 1, "5:00", 1, "5", "3PT Jump Shot (Mate 1 AST)"),
    play(3, 1, "4:30", 1, "6", "Dunk"),
    play(4, 2, "4:10", 2, None, "Rival BLOCK", visitordescription="MISS 3PT Jump Shot"),
    play(5, 3, "3:00", 2, "TIE", visitordescription="Free Throw 1 of 2"),
    play(6, 3, "3:00", 2, visitordescription="MISS Free Throw 2 of 2"),
    play(7, 3, "2:01", 1, "-5", "Free Throw", visitordescription="Note"),
    play(8, 5, "2:00", 1, None, "Bad Pass Turnover", visitordescription="Rival STEAL"),
    play(9, 4, "1:00", 99, None, "Team Rebound"),
    play(10, 1, "0:03", 2, "-1", visitordescription="Layup"),
    play(11, 9, "0:00", None),
    play(12, 1, "1:00", 1, "1", "Layup", period=5),
]


@pytest.fixture(scope="module")
def sources(spark):
    return make_sources(
        spark, PLAYS, players=[make_player(1, "Ada Lark"), make_player(2, "Bo Finch")]
    )


@pytest.mark.parametrize(
    ("rules", "events"),
    [
        (Rules(), [2, 4, 5, 6, 7, 8, 9, 10, 11]),
        (Rules(missing_margin="carry_forward"), [2, 5, 6, 7, 8, 9, 10, 11]),
        (
            Rules(ClutchWindow(max_margin=1, max_seconds=60, overtime=True)),
            [9, 10, 11, 12],
        ),
        (Rules(ClutchWindow(periods=(3,))), [0]),
    ],
)
def test_clutch_window(sources, rules, events):
    assert [
        eventnum
        for (eventnum,) in values(
            derive_table(sources, "clutch_events", rules), "eventnum"
        )
    ] == events


@pytest.mark.parametrize(
    ("null_safe", "lone_description"),
    [(False, (5, 0, None, None)), (True, (5, 1, 1, 0))],
)
def test_made_free_throw_requires_both_descriptions_unless_null_safe(
    sources, null_safe, lone_description
):
    classified_df = derive_table(
        sources, "classified_events", Rules(null_safe_text=null_safe)
    )
    free_throws = values(
        classified_df.filter("eventmsgtype = 3"),
        "eventnum",
        "points",
        "ft_make",
        "ft_miss",
    )
    assert free_throws == [lone_description, (6, 0, 0, 1), (7, 1, 1, 0)]


def test_player_statistics(sources):
    assert values(derive_table(sources, "player_clutch_stats")) == [
        (1, "Ada Lark", 1, 3, 4, 1, 0, 1, 1.0, 1, 0, 1, 1.0, 1, 0, 1, 1),
        (2, "Bo Finch", 1, 3, 2, 1, 1, 2, 0.5, 0, 1, 1, 0.0, 0, 0, 0, 0),
        (99, None, 1, 0, 0, 0, 0, 0, None, 0, 0, 0, None, None, 1, None, 0),
    ]


def test_rankings_exclude_players_with_null_names(sources):
    rankings = values(
        derive_table(sources, "clutch_player_rankings"),
        "player_id",
        "points_per_poss",
        "usage_per_game",
    )
    assert rankings == [(1, 4 / 3, 3.0), (2, 2 / 3, 3.0)]


def test_era_summary(sources):
    expected = ("2010s", 9, 1, 3, 6, 2, 1, 1, 1, 1, 3, 2, 2 / 3, 1 / 2, 6 / 9, 6.0, 1.0)
    assert values(derive_table(sources, "era_bias_summary")) == [expected]


def test_final_two_minutes(sources):
    series_df = eras.build_window_split_series(
        eras.compute_window_split(derive_table(sources, "clutch_events"))
    )
    assert list(map(tuple, series_df.collect())) == [
        (0, "Earlier Clutch Window", 0.8),
        (1, "Final 2 Minutes", 0.5),
    ]


def test_eras_are_reported_in_chronological_order(spark):
    season_ids = ["n/a", "22021", "21995", "42010", "22009"]
    source_tables = make_sources(
        spark,
        [play(1, game_id=key) for key in season_ids],
        [game(key, key) for key in season_ids],
    )
    series_df = eras.era_fg_series(derive_table(source_tables, "era_bias_summary"))
    assert [row.era for row in series_df.collect()] == [
        "1990s",
        "2000s",
        "2010s",
        "2020s",
        "Other/Unknown",
    ]


def test_joins_drop_orphans_ignore_zero_padding_and_fan_out_on_conflicting_rows(spark):
    source_tables = make_sources(
        spark,
        [
            play(1, game_id="0001"),
            play(2, game_id="2", player=2),
            play(3, game_id="3"),
            play(4, game_id=None),
        ],
        [game("1"), game("01"), game("2", "22014"), game("2", "22015"), game(None)],
        [
            make_player(1, "Ada Lark"),
            make_player(1, "Ada Lark"),
            make_player(1, "A. Lark"),
        ],
    )
    assert values(
        derive_table(source_tables, "cleaned_plays"),
        "game_id",
        "season_id",
        "player_name_full",
    ) == [
        ("1", "22014", "A. Lark"),
        ("1", "22014", "Ada Lark"),
        ("2", "22014", None),
        ("2", "22015", None),
    ]


def test_event_feature_join_fans_out_on_duplicate_keys(spark):
    source_tables = make_sources(
        spark, [play(1), play(1), play(1, clock="9:00", player=2), play(None)]
    )
    clutch_df = filter_clutch_plays(derive_table(source_tables, "cleaned_plays"))
    joined_df = join_event_features(
        clutch_df, derive_table(source_tables, "classified_events")
    )
    assert (
        values(joined_df, "seconds_left", "player_id") == [(60, 1)] * 4 + [(60, 2)] * 2
    )


def test_tie_at_leaderboard_cutoff_is_broken_by_lower_player_id(spark):
    ids = range(21, 0, -1)
    source_tables = make_sources(
        spark,
        [play(n, player=n) for n in ids],
        players=[make_player(n, f"No. {n}") for n in ids],
    )
    assert [
        row.player_id
        for row in derive_table(source_tables, "top_clutch_scorers").collect()
    ] == list(range(1, 21))


@pytest.mark.parametrize(
    ("cohort", "on_the_line", "steps_out"),
    [
        (QUALIFIED_SHOOTERS, (1, None, 50, None, None), {2: -1}),
        (HIGH_USAGE, (20, 50, 30, 3.0, 0.9), {0: -1, 1: -1, 2: -1, 3: -1e-9, 4: 1e-9}),
        (LOW_USAGE, (20, 20, 10, 2.0, 1.1), {0: -1, 1: -1, 2: -1, 3: 1e-9, 4: -1e-9}),
    ],
)
def test_cohort_thresholds_are_inclusive(spark, cohort, on_the_line, steps_out):
    count_schema = dict.fromkeys(
        ["clutch_games_played", "clutch_possessions_used", "clutch_fg_attempts"],
        "bigint",
    )
    excluded_rows = [
        (*on_the_line[:index], value, *on_the_line[index + 1 :])
        for index, delta in steps_out.items()
        for value in (on_the_line[index] + delta, None)
    ]
    rate_schema = dict.fromkeys(["usage_per_game", "points_per_poss"], "double")
    players_df = make_dataframe(
        spark, count_schema | rate_schema, [on_the_line, *excluded_rows]
    )
    assert values(players_df.filter(leaderboards.is_in_cohort(cohort))) == [on_the_line]


def test_rejects_unknown_margin_strategy(sources):
    with pytest.raises(ValueError, match="interpolate"):
        fill_margin(sources.plays, "interpolate")
