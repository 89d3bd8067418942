"""Tests for feed-driven tables: merges, incremental statistics and backfills."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtside.operators.cleaning import clean_dimensions, clean_plays
from courtside.operators.published import derive_table
from courtside.plans.backfill import SeasonTable
from courtside.plans.incremental import ClutchTable, PlayerStatsTable
from courtside.plans.play_table import PlayTable
from courtside.sources import batches as batch_tables
from courtside.sources import schemas, snapshots
from courtside.sources.batches import KeyedTable, ReusedBatchNumber
from tests.support import (
    make_delete_message,
    get_file_mtimes,
    get_executed_plan,
    make_dataframe,
    game,
    make_sources,
    make_message,
    play,
    values,
)

ROW_SCHEMA = {"key": "int", "version": "int", "text": "string"}


def change(spark, table, batch_id, key, version, *texts):
    df = make_dataframe(spark, ROW_SCHEMA, [(key, version, text) for text in texts])
    table.replace(batch_id, make_dataframe(spark, ROW_SCHEMA, [(key, version)]), df)


def test_keyed_table_preserves_history_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], ["version"], compact_every=2
    )
    table.start_from(
        make_dataframe(
            spark,
            ROW_SCHEMA,
            [(1, None, "a"), (1, None, "a"), (2, None, "b"), (None, None, "c")],
        )
    )
    change(spark, table, 1, 1, 5)
    change(spark, table, 2, 2, 1, "x", "y")
    change(spark, table, 3, 1, 4, "overtaken")
    change(spark, table, 7, 2, 2, "z")

    assert sorted(int(folder.name) for folder in (tmp_path / "base").iterdir()) == [
        0,
        2,
        7,
    ]
    assert values(table.read(), "text") == [("c",), ("z",)]
    assert values(table.read(through=3), "text") == [("c",), ("x",), ("y",)]
    changed_df = table.compare(7).filter("before != after")
    assert values(changed_df, "text", "after") == [
        ("x", False),
        ("y", False),
        ("z", True),
    ]
    with pytest.raises(ValueError, match="above 7"):
        change(spark, table, 5, 2, 9, "out of turn")


def test_rejects_reused_batch_number_with_different_messages(spark, tmp_path):
    table = PlayTable(spark, str(tmp_path))
    first_df, second_df = (
        make_dataframe(
            spark, schemas.FEED, [make_message(1, 0, play(1, player=player))]
        )
        for player in (7, 8)
    )
    table.apply(first_df, 1)
    table.apply(first_df.union(first_df), 1)
    with pytest.raises(ReusedBatchNumber, match="the next is 2"):
        table.apply(second_df, 1)
    assert values(table.read(), "player1_id") == [(7,)]


def test_single_key_update_touches_one_bucket_and_compacted_read_avoids_shuffle(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        ["key"],
        ["version"],
        compact_every=2,
        buckets=8,
    )
    table.start_from(
        make_dataframe(spark, ROW_SCHEMA, [(key, None, "old") for key in range(100)])
    )
    change(spark, table, 1, 42, 1, "new")
    for df in (table.compare(1), table.read(within=table.changed_keys(1))):
        assert len({Path(file).parent.name for file in df.inputFiles()}) == 1
        assert set(values(df, "key")) == {(42,)}

    change(spark, table, 2, 42, 2, "newer")
    assert [
        len(list(base.glob("bucket_no=*")))
        for base in sorted((tmp_path / "base").iterdir())
    ] == [8, 1]
    assert "Exchange" not in get_executed_plan(table.read())
    assert values(table.read().groupBy("text").count()) == [("newer", 1), ("old", 99)]


def test_batch_does_not_scan_full_snapshot_history(spark, tmp_path, monkeypatch):
    (tmp_path / "snapshots").mkdir()
    for batch_id in range(5_000):
        (tmp_path / "snapshots" / f"{batch_id:010d}.json").write_text(
            f'{{"batch": {batch_id}, "bucket_count": 4}}'
        )
    accessed_paths = []
    for module, name in [
        (snapshots, "exists"),
        (batch_tables, "glob"),
        (batch_tables, "committed_children"),
    ]:
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda session, path, original=original: accessed_paths.append(path)
            or original(session, path),
        )
    change(
        spark,
        KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], ["version"]),
        5_000,
        1,
        1,
        "x",
    )
    assert len(accessed_paths) < 100
    assert [path for path in accessed_paths if not path.endswith(".json")] == [
        f"{tmp_path}/log/0000005000/bucket_no=*"
    ]


def test_merge_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [
            make_message(1, 10, play(1, player=7)),
            make_message(5, 30, play(2, player=8)),
        ],
        [
            make_delete_message(2, 20, 1),
            make_message(4, 30, play(2, player=9)),
            make_delete_message(6, 0, 404),
        ],
    ]
    for run_id, ordering in enumerate(permutations(batches)):
        table = PlayTable(spark, f"{tmp_path}/{run_id}")
        table.start_from(
            clean_plays(
                make_dataframe(
                    spark, schemas.PLAYS, [play(1), play(2), play(2), play(3), play(3)]
                )
            )
        )
        for batch_id, messages in enumerate([*ordering, ordering[0]], 1):
            table.apply(make_dataframe(spark, schemas.FEED, messages), batch_id)
        assert values(table.read(), "eventnum", "player1_id", "message_id") == [
            (2, 8, 5),
            (3, 1, None),
            (3, 1, None),
        ]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    table = PlayTable(spark, str(tmp_path))
    table.start_from(clean_plays(make_dataframe(spark, schemas.PLAYS, [play(1)])))
    rows = [
        make_message(1, 0, play(1, player=7)),
        make_message(2, 0, play(None)),
        make_message(3, 0, play(2), op="UPSERT"),
    ]
    messages_df = make_dataframe(spark, schemas.FEED, rows).repartition(2)
    failing_expr = F.when(
        F.col("message_id") == 1, F.raise_error("failure made up for the test")
    ).otherwise(0)

    with pytest.raises(PySparkException):
        table.apply(messages_df.withColumn("period", failing_expr), 1)
    assert values(table.read(), "player1_id") == [(1,)]

    table.apply(messages_df, 1)
    assert values(table.read(), "player1_id") == [(7,)]
    assert values(table.unusable_messages(), "message_id") == [(2,), (3,)]


def test_incremental_stats_reflect_feed_retractions(spark, tmp_path):
    plays = [
        play(1, text="Layup", visitordescription="-"),
        play(1, game_id="2"),
        play(2, player=2),
        play(3, player=3),
    ]
    sources = make_sources(spark, plays, [game("1"), game("2")])
    clutch_table = ClutchTable(spark, str(tmp_path), clean_dimensions(sources))
    stats_table = PlayerStatsTable(clutch_table)
    stats_table.start_from(derive_table(sources, "clutch_events"))
    columns = ("player_id", "clutch_games_played", "clutch_points", "clutch_assists")
    assert values(stats_table.read(), *columns) == [
        (1, 2, 4, 0),
        (2, 1, 2, None),
        (3, 1, 2, None),
    ]

    # Apply the first batch to the clutch table only, to simulate a job that failed midway.
    clutch_table.apply(
        make_dataframe(spark, schemas.FEED, [make_delete_message(1, 0, 1)]), 1
    )
    second_batch_df = make_dataframe(
        spark,
        schemas.FEED,
        [
            make_message(2, 0, play(2, clock="9:00")),
            make_message(3, 0, play(4, player=4)),
        ],
    )
    stats_table.apply(second_batch_df, 2)
    expected = [(1, 1, 2, None, True), (3, 1, 2, None, False), (4, 1, 2, None, True)]
    assert values(stats_table.read_with_changes(), *columns, "changed") == expected

    mtimes_before = get_file_mtimes(tmp_path)
    stats_table.apply(second_batch_df, 2)
    assert get_file_mtimes(tmp_path) == mtimes_before
    stats_table.apply(second_batch_df, 3)
    assert values(stats_table.read_with_changes(), *columns, "changed") == expected


def test_backfill_overwrites_only_selected_season_partitions(spark, tmp_path):
    seasons = ["22019", "22020", "22021", "22022", "n/a"]

    def make_clutch_events(*season_ids):
        plays = [
            play(eventnum, game_id=season_id)
            for eventnum, season_id in enumerate(season_ids)
        ]
        return derive_table(
            make_sources(spark, plays, [game(key, key) for key in seasons]),
            "clutch_events",
        )

    table = SeasonTable(spark, f"{tmp_path}/clutch")
    table.create(make_clutch_events("22019", "22020", "22021", "n/a"))
    mtimes_before = get_file_mtimes(Path(table.path) / "season_year=2019")
    revised_df = make_clutch_events("22019", "22019", "22020", "22020", "22022")

    assert values(
        table.backfill(revised_df, 2020, 2029),
        "season_year",
        "refreshed",
        "rows_before",
        "rows_after",
    ) == [
        (None, False, 1, 1),
        (2019, False, 1, 1),
        (2020, True, 1, 2),
        (2021, True, 1, 0),
        (2022, True, 0, 1),
    ]
    stored_rows = values(table.read())
    table.backfill(revised_df, 2020, 2029)
    assert values(table.read()) == stored_rows
    assert get_file_mtimes(Path(table.path) / "season_year=2019") == mtimes_before
    with pytest.raises(ValueError, match="after the last"):
        table.backfill(revised_df, 2029, 2020)
