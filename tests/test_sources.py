"""CSV reading, discovery and delivery ingest. The malformed files are made up for the tests."""

import csv
import io
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators.cleaning import clean_games, clean_players, clean_plays
from courtside.plans.deliveries import (
    ingest_deliveries,
    parse_deliveries,
    read_delivered_plays,
    unpack_delivered_plays,
)
from courtside.plans.queries import csv_delivery_ingest
from courtside.scaling.scratch import SHARED_FOLDER_SETTING, materialize
from courtside.sources import csv_files, schemas
from courtside.sources.archive import read_source
from courtside.sources.discovery import SourceNotFound, discover_source, source_folders
from courtside.sources.warehouse import UnfinishedTable, Warehouse
from tests.support import assert_same_rows, run_sql_definition, make_dataframe, values

REQUIRED_COLUMNS = list(schemas.required(schemas.PLAYS))
HEADER = ",".join(REQUIRED_COLUMNS)
LINE = "007,1,1,5,4,1:00,Layup,,TIE,4,5000000000,0,0"


def write_tree(root: Path, files: dict[str, str]) -> str:
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


@pytest.mark.parametrize(
    ("table", "read", "clean", "definition"),
    [
        ("play_by_play", csv_files.read_plays, clean_plays, "plays_load"),
        ("games", csv_files.read_games, clean_games, "games_load"),
        ("players", csv_files.read_players, clean_players, "players_load"),
    ],
)
def test_csv_load_matches_sql_definition(
    spark, messy_dir, tmp_path, table, read, clean, definition
):
    csv_files.write_csv(
        read_source(spark, messy_dir, table).repartition(3), f"{tmp_path}/export"
    )
    assert_same_rows(
        clean(read(spark, f"{tmp_path}/export")),
        run_sql_definition(definition, messy_dir),
    )


@pytest.mark.parametrize("line_breaks", [[], ["\n", "\r", "\r\n"]])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, line_breaks):
    rng, tokens = Random(1), [
        '"',
        '""',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "a",
        "é",
        "🏀",
        "null",
        *line_breaks,
    ]
    players = [
        (n, "".join(rng.choices(tokens, k=rng.randint(1, 6)))) for n in range(3_000)
    ]
    players += [(None, None), (-1, "long, " * 50_000)]
    original_df = make_dataframe(spark, schemas.PLAYERS, players)
    csv_files.write_csv(
        original_df.select("display_first_last", "person_id"), f"{tmp_path}/export"
    )
    assert values(csv_files.read_players(spark, f"{tmp_path}/export")) == values(
        original_df
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_are_resolved_by_name(spark, tmp_path, multiline):
    text = '\ufeffDISPLAY_First_Last,shirt.no,Person_ID\r\n"Lark, Jr.",7,4.0\r\nFinch,8,eight\r\n'
    write_tree(tmp_path, {"people.csv": text})
    players_df = csv_files.read_players(spark, f"{tmp_path}/people.csv", multiline)
    assert values(players_df) == [
        (None, "Finch", None, None),
        (4, "Lark, Jr.", None, None),
    ]


@pytest.mark.parametrize("damaged", ['1,"Lark, cut sho', "1,Lark 6'7\""])
def test_malformed_line_does_not_affect_following_rows(spark, tmp_path, damaged):
    write_tree(
        tmp_path,
        {
            "people.csv": f'person_id,display_first_last\n{damaged}\n2,Finch\n3,"Wren, Jr."\n'
        },
    )
    players = values(
        csv_files.read_players(spark, f"{tmp_path}/people.csv"),
        "person_id",
        "display_first_last",
    )
    assert players[1:] == [(2, "Finch"), (3, "Wren, Jr.")]


@pytest.mark.parametrize("between", [0, 1_000])
def test_rows_between_truncated_line_and_unescaped_quote_are_preserved(
    spark, tmp_path, between
):
    valid_rows = [
        (person_id, f"Finch {person_id}") for person_id in range(1, between + 1)
    ]
    lines = [
        '0,"Lark, cut sho',
        *(f"{n},{name}" for n, name in valid_rows),
        "9999,Wren 6'7\"",
    ]
    write_tree(
        tmp_path, {"people.csv": "\n".join(["person_id,display_first_last", *lines])}
    )
    players = values(
        csv_files.read_players(spark, f"{tmp_path}/people.csv"),
        "person_id",
        "display_first_last",
    )
    assert players == [(0, "Lark, cut sho"), *valid_rows, (9999, "Wren 6'7\"")]


def test_quoted_multiline_field_is_preserved_across_input_splits(
    spark, tmp_path, configure
):
    description = "\r\n".join(["a note, long enough to lie in several splits"] * 1_000)
    lines = [
        HEADER,
        *[LINE] * 999,
        LINE.replace("Layup", f'"{description}"'),
        *[LINE] * 999,
    ]
    write_tree(tmp_path, {"plays.csv": "\r\n".join(lines)})
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    plays_df = csv_files.read_plays(spark, f"{tmp_path}/plays.csv")
    assert plays_df.select(F.spark_partition_id()).distinct().count() > 4
    assert values(plays_df.groupBy("homedescription", "player3_id").count()) == [
        ("Layup", 0, 1_998),
        (description, 0, 1),
    ]


def test_reads_part_files_with_different_column_orders(spark, tmp_path):
    part_files = {
        "part-0": "person_id,display_first_last\n1,Lark",
        "part-1": 'height,display_first_last,person_id\n6-7,"A\nB",2',
    }
    players_df = csv_files.read_players(spark, write_tree(tmp_path, part_files))
    assert values(players_df) == [(1, "Lark", None, None), (2, "A\nB", "6-7", None)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_tree(tmp_path, {"people.csv": "person_id\n1\n"})
    with pytest.raises(csv_files.MissingColumns, match="display_first_last"):
        csv_files.read_players(spark, f"{tmp_path}/people.csv")


def test_large_file_is_read_into_multiple_partitions(spark, tmp_path, configure):
    write_tree(
        tmp_path,
        {
            "plays.csv": "\n".join(
                [HEADER, *[LINE.replace("Layup", '"a, ""b"""')] * 2_000]
            )
        },
    )
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    plays_df = csv_files.read_plays(spark, f"{tmp_path}/plays.csv")
    assert plays_df.rdd.getNumPartitions() > 4
    assert values(plays_df.groupBy("homedescription").count()) == [('a, "b"', 2_000)]


def test_source_folders_matches_exact_file_names_and_selects_outermost_folder(spark):
    paths = [
        "a/play_by_play.csv",
        "a/sub/game.csv",
        "b c/play_by_play.csv",
        "b c/game.csv",
        "b c/common_player_info.csv",
        "b c/old/play_by_play.csv",
        "d/Play_By_Play.CSV",
        "d/play_by_play.csv.bak",
        "d/my_play_by_play.csv",
    ]
    listing_df = make_dataframe(
        spark,
        {"file_path": "string", "file_bytes": "bigint"},
        [(path, 0) for path in paths],
    )
    assert values(source_folders(listing_df)) == [
        ("a", False, False, 0, False),
        ("b c", True, True, 0, True),
        ("b c/old", False, False, 0, False),
    ]


def test_discovery_requires_all_source_files(spark, tmp_path):
    root = write_tree(tmp_path, {"notes.txt": "x"})
    with pytest.raises(SourceNotFound, match="play_by_play.csv"):
        discover_source(spark, root)
    write_tree(tmp_path, {"v1/second try [2]/play_by_play.csv": f"{HEADER}\n{LINE}"})
    with pytest.raises(SourceNotFound, match="game.csv"):
        discover_source(spark, root)
    dimension_files = {
        "game.csv": ",".join(schemas.GAMES),
        "common_player_info.csv": ",".join(schemas.PLAYERS),
    }
    write_tree(tmp_path / "v1/second try [2]", dimension_files)
    assert csv_files.read_csv_sources(spark, root).plays.count() == 1


@pytest.mark.parametrize("folder", ["_incoming/csv", ".cache/_csv"])
def test_discovery_searches_hidden_folders(spark, tmp_path, folder):
    dimension_files = {
        "game.csv": ",".join(schemas.GAMES),
        "common_player_info.csv": ",".join(schemas.PLAYERS),
    }
    write_tree(
        tmp_path / folder, dimension_files | {"play_by_play.csv": f"{HEADER}\n{LINE}"}
    )
    write_tree(tmp_path, {"-first/incomplete/play_by_play.csv": HEADER})
    assert csv_files.read_csv_sources(spark, str(tmp_path)).plays.count() == 1


def parse_strict_csv_line(line: str) -> list[str] | None:
    if not re.fullmatch(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)+', line + ","):
        return None
    return next(csv.reader(io.StringIO(line + ",")))[:-1]


def compute_expected_lines(path: str, text: str):
    """Yield the path, line number, status and two sample fields of each data line, parsed in plain Python."""
    header, *lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    column_names = [name.lower() for name in parse_strict_csv_line(header) or []]
    for line_no, line in enumerate(lines, 2):
        if not line:
            continue
        fields = parse_strict_csv_line(line)
        if any(column_names.count(name) != 1 for name in REQUIRED_COLUMNS):
            yield path, line_no, "bad_header", None, None
        elif fields is None or len(fields) != len(column_names):
            yield path, line_no, "bad_line", None, None
        else:
            row = dict(zip(column_names, fields))
            int_match = re.fullmatch(
                r"\s*([+-]?[0-9]+)(\.0)?\s*", row["person1type"], re.ASCII
            )
            yield path, line_no, "ok", row[
                "homedescription"
            ] or None, int_match and int(int_match[1])


def test_delivery_ingest_matches_reference_parser(spark, small_dir):
    files = pq.read_table(f"{small_dir}/delivery_files.parquet").to_pylist()
    play_files = [
        file for file in files if file["file_path"].endswith("/play_by_play.csv")
    ]
    expected = sorted(
        line
        for file in play_files
        for line in compute_expected_lines(file["file_path"], file["file_text"])
    )
    actual_df = csv_delivery_ingest(spark, small_dir)
    assert {status for _, _, status, _, _ in expected} == {
        "ok",
        "bad_line",
        "bad_header",
    }
    assert (
        values(
            actual_df,
            "file_path",
            "line_no",
            "status",
            "homedescription",
            "person1type",
        )
        == expected
    )


def test_parsing_random_quoting_matches_reference_parser(spark):
    rng = Random(2)
    descriptions = [
        "".join(rng.choices(['"', '"', '""', ",", "a", " "], k=rng.randint(0, 5)))
        for _ in range(2_000)
    ]
    text = "\n".join(
        [
            HEADER,
            *(
                LINE.replace("Layup", description)
                for description in [*descriptions, '"' + 'a,""' * 20_000 + '"']
            ),
        ]
    )
    files_df = make_dataframe(
        spark, schemas.DELIVERY_FILES, [("play_by_play.csv", text)]
    )
    parsed_df = parse_deliveries(unpack_delivered_plays(files_df))
    actual = values(
        parsed_df, "file_path", "line_no", "status", "homedescription", "person1type"
    )
    assert actual == list(compute_expected_lines("play_by_play.csv", text))


def test_folder_ingest_writes_valid_plays_and_quarantines_invalid_lines(
    spark, tmp_path
):
    reversed_columns_csv = "\r\n".join(
        ",".join(line.split(",")[::-1]) for line in (HEADER.upper(), "", LINE, "1,2")
    )
    files = {
        "a/play_by_play.csv": "\ufeff" + reversed_columns_csv,
        "b/play_by_play.csv": f"{HEADER},PERIOD\n{LINE},4\n",
        "c/play_by_play.csv": HEADER,
        "c/play_by_play.csv.bak": f"{HEADER}\n{LINE}",
    }
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    ingest_deliveries(
        read_delivered_plays(spark, write_tree(tmp_path / "in", files)), warehouse
    )
    assert values(warehouse.read_table("delivered_plays").drop("file_path")) == [
        (3, "ok", "7", 1, 1, 5, 4, "1:00", 0, 4, 5_000_000_000, 0, 0, "Layup", None)
    ]
    assert values(warehouse.read_table("quarantined_lines").drop("file_path")) == [
        (2, "bad_header", f"{LINE},4"),
        (4, "bad_line", "2,1"),
    ]


def test_large_delivery_preserves_line_numbers_across_partitions(
    spark, tmp_path, configure
):
    rng = Random(3)
    text = "\r\n".join(
        [
            HEADER,
            *(
                rng.choice(["", "1,2", LINE.replace("Layup", f"é{n}")])
                for n in range(6_000)
            ),
        ]
    )
    root = write_tree(tmp_path, {"a b+c/play_by_play.csv": text})
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    parsed_df = parse_deliveries(read_delivered_plays(spark, root))
    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 4
    actual = values(
        parsed_df, "file_path", "line_no", "status", "homedescription", "person1type"
    )
    assert actual == list(
        compute_expected_lines(f"file:{root}/a b+c/play_by_play.csv", text)
    )


def test_warehouse_overwrites_tables_and_rejects_reading_incomplete_tables(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_table("numbers", spark.range(5))
    assert warehouse.write_table("numbers", spark.range(2)).count() == 2
    write_tree(tmp_path, {"partial/part-0.parquet": "cut short"})
    with pytest.raises(UnfinishedTable):
        warehouse.read_table("partial")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
