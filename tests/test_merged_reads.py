"""Tests for reading a play table with uncompacted changes."""

from courtside.operators.cleaning import clean_plays
from courtside.plans.play_table import PlayTable
from courtside.sources.schemas import FEED, PLAYS
from tests.support import (
    make_delete_message,
    make_dataframe,
    make_message,
    play,
    count_shuffled_rows,
    values,
)


def test_merge_on_read_does_not_shuffle_unchanged_plays(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = PlayTable(spark, str(tmp_path))
    table.start_from(clean_plays(make_dataframe(spark, PLAYS, map(play, range(1_000)))))
    table.apply(
        make_dataframe(
            spark,
            FEED,
            [make_delete_message(1, 0, 0), make_message(2, 0, play(1, player=7))],
        ),
        1,
    )
    assert count_shuffled_rows(table.read()) < 20
    assert values(table.read(), "eventnum", "player1_id") == [
        (1, 7),
        *((eventnum, 1) for eventnum in range(2, 1_000)),
    ]
