"""Tests that validation compares only invalid or potentially duplicate plays."""

from courtside.operators.cleaning import standardize_plays
from courtside.quality import validation
from courtside.quality.register import game_register
from tests.support import (
    make_sources,
    play,
    track_scratch_row_counts,
    count_shuffled_rows,
    values,
)


def test_valid_plays_with_unique_keys_are_not_shuffled_or_materialized(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    suspect_plays = [
        play(-3),
        play(999, player=2),
        play(2_000, clock="x"),
        play(1, game_id="9"),
    ]
    sources = make_sources(spark, [*map(play, range(-20, 1_000)), *suspect_plays])
    scratch_row_counts = track_scratch_row_counts(monkeypatch, validation)
    accepted_df, rejected_df = validation.validate_plays(
        standardize_plays(sources.plays), game_register(sources.games)
    )
    assert max(scratch_row_counts) < 100
    assert count_shuffled_rows(accepted_df) < 100
    assert values(accepted_df, "eventnum") == [
        (eventnum,) for eventnum in range(-20, 999)
    ]
    expected_reasons = [
        (1, "unknown_game"),
        (999, "conflict"),
        (999, "conflict"),
        (2_000, "bad_clock"),
    ]
    assert values(rejected_df, "eventnum", "reason") == expected_reasons
