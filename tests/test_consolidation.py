"""Pooling deliveries. The files, their names and their damage are made up for the tests."""

from datetime import date

import pytest

from courtside.cli import main
from courtside.operators.published import PUBLISHED_TABLES
from courtside.plans.consolidation import consolidate_deliveries
from courtside.sources.discovery import SOURCE_FILES, SourceNotFound
from courtside.sources.warehouse import Warehouse
from tests.support import values

PLAY_HEADER = (
    "game_id,eventnum,eventmsgtype,eventmsgactiontype,period,pctimestring,homedescription,visitordescription,"
    "scoremargin,person1type,player1_id,player2_id,player3_id"
)
GAME_HEADER = "game_id,season_id,game_date,team_id_home,team_id_away"
PLAYER_HEADER = "person_id,display_first_last"


def make_layup_line(game_id, period=4, player=1) -> str:
    return f"{game_id},1,1,0,{period},1:00,Layup,-,2,4,{player},0,0"


def reverse_columns(lines: list[str]) -> list[str]:
    return [",".join(reversed(line.split(","))) for line in lines]


def write_source_files(folder, *file_contents: list[str] | None) -> None:
    folder.mkdir(parents=True)
    for name, lines in zip(SOURCE_FILES, file_contents):
        if lines is not None:
            (folder / name).write_bytes(
                "".join(f"{line}\r\n" for line in lines).encode()
            )


def test_consolidates_complete_deliveries_with_any_name_and_reports_rejects(
    spark, tmp_path
):
    root = tmp_path / "in"
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    write_source_files(
        root / "_incoming/.cache/a [1]+%",
        [
            PLAY_HEADER,
            make_layup_line("007"),
            '7,2,"cut',
            make_layup_line(7),
            make_layup_line(8, period=1, player=2),
        ],
        [
            GAME_HEADER,
            "7,22014,2015-01-02,10.0,20",
            "8,21999,2000-1-2,10,20",
            "9,22014",
        ],
        [PLAYER_HEADER, '1,"Vex, Jr."', "2,6'7\""],
    )
    write_source_files(
        root / "b",
        reverse_columns([PLAY_HEADER.upper(), make_layup_line(5), make_layup_line(9)]),
        reverse_columns(
            [GAME_HEADER, "5,n/a,2015-02-30,10,20", "0007,22014,2015-01-02,10,20"]
        ),
        [],
    )
    write_source_files(
        root / "c",
        [PLAY_HEADER, make_layup_line(7)],
        None,
        [PLAYER_HEADER, "2,Left Out"],
    )
    (root / "c/game.csv").mkdir()

    overview = consolidate_deliveries(spark, str(root), warehouse.root)
    assert list(
        map(
            tuple,
            overview.select("era", "plays", "named_plays", "total_points").collect(),
        )
    ) == [
        ("1990s", 1, 0, None),
        ("2010s", 2, 2, 4),
        ("Other/Unknown", 1, 1, 2),
    ]
    assert [row.era for row in warehouse.read_table("era_bias_summary").collect()] == [
        "2010s",
        "Other/Unknown",
    ]
    dates = (
        warehouse.read_table("cleaned_plays").select("game_id", "game_date").distinct()
    )
    assert values(dates) == [("5", None), ("7", date(2015, 1, 2)), ("8", None)]
    quarantined_lines = values(
        warehouse.read_table("quarantined_lines"), "line_no", "raw_line"
    )
    assert quarantined_lines == [(3, "2,6'7\""), (3, '7,2,"cut'), (4, "9,22014")]
    assert values(warehouse.read_table("incomplete_deliveries")) == [
        (f"file:{root}/c", False, True)
    ]


def test_overwrites_with_empty_tables_when_no_delivery_is_complete(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    warehouse.write_table("clutch_events", spark.range(3))
    write_source_files(tmp_path / "in", [PLAY_HEADER, make_layup_line(7)])
    assert main(["consolidate", f"{tmp_path}/in", warehouse.root]) == 0
    assert [warehouse.read_table(name).count() for name in PUBLISHED_TABLES] == [0] * 10


def test_missing_source_root_raises_without_writing_output(spark, tmp_path):
    with pytest.raises(SourceNotFound):
        consolidate_deliveries(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
