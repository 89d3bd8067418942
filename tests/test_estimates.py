"""Test that approximate queries stay within their stated error bounds of the exact results."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from courtside.models.intervals import bootstrap_fg_intervals
from courtside.models.queries import era_fg_intervals
from courtside.operators.queries import approx_cohort_quantiles, approx_era_distincts
from courtside.quality.queries import approx_source_profile
from tests.support import run_sql_definition, make_dataframe, values


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_counts_from_season_sketches(spark, small_dir):
    events = run_sql_definition("dated_clutch_events", small_dir).to_pandas()
    events = events.assign(
        season=events.season_year.astype("Int64").astype("string").fillna("unknown"),
        all="all",
    )
    assert values(approx_era_distincts(spark, small_dir)) == [
        (
            grain,
            label,
            len(group),
            approx_estimate(group.game_id.nunique()),
            approx_estimate(group.player_id.nunique()),
        )
        for grain in ("all", "era", "season")
        for label, group in events.groupby(grain)
    ]


def test_empty_input_returns_no_sketch_rows(spark, empty_dir):
    assert approx_era_distincts(spark, empty_dir).count() == 0


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, small_dir):
    eras = (
        run_sql_definition("season_readings", small_dir)
        .to_pandas()[["season_year", "era"]]
        .drop_duplicates()
    )
    seasons = (
        run_sql_definition("player_season_clutch_stats", small_dir)
        .to_pandas()
        .merge(eras)
    )
    seasons = seasons.dropna(subset=["player_name", "points_per_poss"])
    actual = approx_cohort_quantiles(spark, small_dir).collect()
    assert len(actual) == seasons.era.nunique() * 2 * 5
    for row in actual:
        population = seasons.loc[seasons.era == row.era, row.metric].to_numpy()
        assert row.player_seasons == len(population)
        assert row.estimate in population
        assert 100 * np.mean(population < row.estimate) <= row.pct + 1
        assert 100 * np.mean(population <= row.estimate) >= row.pct - 1


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_source_profile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("games", "play_by_play", "players")
    }
    assert values(approx_source_profile(spark, data_dir)) == [
        (
            name,
            column,
            table.num_rows,
            table[column].null_count,
            approx_estimate(pc.count_distinct(table[column]).as_py()),
        )
        for name, table in tables.items()
        for column in sorted(table.column_names)
    ]


def test_intervals_match_reference_game_level_bootstrap(spark, small_dir):
    shots = (
        run_sql_definition("credited_plays", small_dir)
        .to_pandas()
        .query("clutch and fga == 1")
    )
    shots_with_era = shots.merge(
        run_sql_definition("game_register", small_dir).to_pandas()[["game_id", "era"]]
    )
    game_totals = shots_with_era.groupby(["era", "game_id"])[["fgm", "fga"]].sum()
    actual = era_fg_intervals(spark, small_dir).collect()
    assert {row.lower_bound is None for row in actual} == {False, True}
    for row in actual:
        made, attempted = game_totals.loc[row.era].to_numpy().T
        assert (row.games, row.fga, row.fg_pct) == (
            len(made),
            attempted.sum(),
            made.sum() / attempted.sum(),
        )
        if row.games < 30:
            assert (row.lower_bound, row.upper_bound) == (None, None)
            continue
        sample_indices = np.random.default_rng(1).integers(
            row.games, size=(20_000, row.games)
        )
        quantiles = np.quantile(
            made[sample_indices].sum(axis=1) / attempted[sample_indices].sum(axis=1),
            [0.01, 0.05, 0.95, 0.99],
        )
        assert quantiles[0] <= row.lower_bound <= quantiles[1]
        assert quantiles[2] <= row.upper_bound <= quantiles[3]


def test_intervals_do_not_depend_on_row_order(spark):
    schema = {"game_id": "string", "era": "string", "fga": "int", "fgm": "int"}
    shots = [(str(n % 41), "2010s", 1, int(n % 7 < 3)) for n in range(300)]
    reordered_df = make_dataframe(spark, schema, shots[::-1]).repartition(5)
    assert values(
        bootstrap_fg_intervals(make_dataframe(spark, schema, shots))
    ) == values(bootstrap_fg_intervals(reordered_df))
