"""Test that every query with an SQL definition returns the same result as that definition."""

import pytest

from courtside.catalog import discover_queries
from courtside.definitions import find_sql_files
from courtside.scaling.groups import GROUP_LIMIT_SETTING
from tests.support import assert_same_rows, run_sql_definition

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in find_sql_files()
}

# The messy league has too few games, players or deliveries to exercise these queries.
QUERIES_NEEDING_MORE_DATA = [
    "source_discovery",
    "high_usage_cohort",
    "high_usage_low_eff",
    "low_usage_cohort",
    "low_usage_high_eff",
    "top_clutch_scorers",
    "era_top_scorers",
    "player_cohorts",
    "game_winning_shots",
]

ORDERED_GROUP_QUERIES = [
    "credited_plays",
    "game_flow",
    "clutch_scoring_runs",
    "team_possessions",
    "player_stints",
    "clutch_plus_minus",
    "clutch_lineup_ratings",
    "repaired_clutch_events",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, messy_dir, small_dir, name):
    data_dir = small_dir if name in QUERIES_NEEDING_MORE_DATA else messy_dir
    expected = run_sql_definition(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", ORDERED_GROUP_QUERIES)
def test_splitting_oversized_game_preserves_results(spark, messy_dir, configure, name):
    configure(
        {
            GROUP_LIMIT_SETTING: 200,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_same_rows(
        QUERIES[name](spark, messy_dir), run_sql_definition(name, messy_dir)
    )


def test_splitting_all_games_and_long_careers_preserves_results(
    spark, messy_dir, configure
):
    configure(
        {
            GROUP_LIMIT_SETTING: 10,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_same_rows(
        QUERIES["rolling_clutch_form"](spark, messy_dir),
        run_sql_definition("rolling_clutch_form", messy_dir),
    )


@pytest.mark.parametrize(
    "name",
    [
        "source_integrity_audit",
        "clutch_definition_sweep",
        "clutch_split_totals",
        "incremental_player_stats",
    ],
)
def test_query_matches_sql_definition_on_empty_sources(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql_definition(name, empty_dir)
    )
