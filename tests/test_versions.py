"""Tests for diffing two versions of the play-by-play data, with hand-computed expected results."""

from courtside.cli import main
from courtside.operators.cleaning import clean_plays
from courtside.operators.feed import apply_feed_to_plays
from courtside.quality import versions
from courtside.quality.versions import diff_versions
from courtside.scaling import sieve
from courtside.sources.schemas import FEED, PLAYS
from tests.support import (
    make_delete_message,
    make_dataframe,
    play,
    track_scratch_row_counts,
    count_shuffled_rows,
    values,
)


def version(spark, *plays):
    return clean_plays(make_dataframe(spark, PLAYS, plays))


def test_diff_detects_all_change_types(spark):
    old_df = version(
        spark,
        play(1),
        play(2),
        play(3),
        play(4, margin="2"),
        *[play(5, player=1, text="a"), play(5, player=2, text="b")],
        play(None, game_id=None, text="moves to the other side"),
    )
    new_df = version(
        spark,
        play(1),
        *[play(3)] * 3,
        play(4, margin="9", clock="0:59"),
        *[play(5, player=1, text="b"), play(5, player=2, text="a")],
        play(6, period=1),
        play(None, game_id=None, visitordescription="moves to the other side"),
    )
    assert values(diff_versions(old_df, new_df)) == [
        (None, None, "changed", "homedescription,visitordescription", 1, 1, 1, 1),
        ("1", 2, "removed", None, 1, 0, 1, 0),
        ("1", 3, "recounted", None, 1, 3, 1, 3),
        ("1", 4, "changed", "time_remaining,score_margin", 1, 1, 1, 0),
        ("1", 5, "changed", "", 2, 2, 2, 2),
        ("1", 6, "added", None, 0, 1, 0, 0),
    ]


def test_diff_of_stored_versions_ignores_row_order(spark, tmp_path):
    plays = [play(1), play(1), play(None), play(2, game_id=None)]
    version(spark, *plays).write.parquet(f"{tmp_path}/old")
    version(spark, *reversed(plays)).write.parquet(f"{tmp_path}/new")
    assert main(["diff", f"{tmp_path}/old", f"{tmp_path}/new", str(tmp_path)]) == 0
    assert spark.read.parquet(f"{tmp_path}/source_version_diff").count() == 0


def test_diff_with_one_correction_per_game_does_not_materialize_entire_games(
    spark, monkeypatch
):
    plays = [
        play(eventnum, game_id=game_id) for game_id in "123" for eventnum in range(500)
    ]
    corrected_plays = [
        row | {"player1_id": 2} if row["eventnum"] == 7 else row for row in plays
    ]
    scratch_row_counts = track_scratch_row_counts(monkeypatch, versions)
    diff_df = diff_versions(version(spark, *plays), version(spark, *corrected_plays))
    assert values(diff_df) == [
        (game_id, 7, "changed", "player1_id", 1, 1, 1, 1) for game_id in "123"
    ]
    assert max(scratch_row_counts) < 100


def test_applying_feed_does_not_shuffle_unchanged_plays(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    updated_df = apply_feed_to_plays(
        version(spark, *map(play, range(1_000))),
        make_dataframe(spark, FEED, [make_delete_message(1, 0, 0)]),
    )
    assert count_shuffled_rows(updated_df) < 20
    assert values(updated_df, "eventnum") == [
        (eventnum,) for eventnum in range(1, 1_000)
    ]


def test_saturated_key_filter_does_not_drop_unchanged_plays(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    feed_df = make_dataframe(
        spark,
        FEED,
        [make_delete_message(eventnum, 0, eventnum) for eventnum in range(2, 2_000)],
    )
    updated_df = apply_feed_to_plays(
        version(spark, play(1), play(1), play(2), play(None), play(2, game_id=None)),
        feed_df,
    )
    assert values(updated_df, "game_id", "eventnum") == [
        (None, 2),
        ("1", None),
        ("1", 1),
        ("1", 1),
    ]
