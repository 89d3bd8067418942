"""The short way from a CSV line to its typed row. The damaged lines and numbers are made up for the tests."""

from itertools import product

from pyspark.sql import functions as F

from courtside.functions.parsing import parse_exported_integer
from courtside.sources import csv_files, csv_records
from tests.support import get_executed_plan, make_dataframe, values


def test_files_with_same_header_are_parsed_in_single_codegen_stage(spark, tmp_path):
    for number in (1, 2):
        (tmp_path / f"part-{number}").write_text(
            f'person_id,display_first_last\n{number},"Lark, ""Jr."""\n'
        )
    players = csv_files.read_players(spark, str(tmp_path))
    assert values(players, "person_id", "display_first_last") == [
        (1, 'Lark, "Jr."'),
        (2, 'Lark, "Jr."'),
    ]
    plan = get_executed_plan(players)
    assert "Join" not in plan
    assert plan.count("Project [") == plan.count("*(1) Project [") > 0


def test_line_parser_matches_record_parser_for_any_quoting(spark):
    lines = [
        ("".join(chars),)
        for length in range(8)
        for chars in product('",é\r', repeat=length)
    ]
    line = F.col("line")
    parsed_df = make_dataframe(spark, {"line": "string"}, lines).select(
        csv_records.line_values(line), csv_records.field_values(line)
    )
    assert [
        (actual, expected)
        for actual, expected in parsed_df.collect()
        if actual not in (expected, [*expected, ""])
    ] == []


def test_integer_parsing_is_independent_of_adjacent_fields(spark, tmp_path):
    raw_values = [
        "7",
        "007",
        "",
        "-7",
        " +7\t",
        "7.0",
        "7.00",
        "7\x01",
        "\x7f7",
        "７",
        "2147483648",
        "9" * 19,
        "seven",
    ]
    pairs = list(product(raw_values, repeat=2))
    schema = {"small": "int", "large": "bigint"}
    (tmp_path / "numbers.csv").write_bytes(
        "\n".join(map(",".join, [schema, *pairs])).encode()
    )
    raw_df = make_dataframe(spark, dict.fromkeys(schema, "string"), pairs)
    expected = raw_df.select(
        [
            parse_exported_integer(raw_df[name], data_type).alias(name)
            for name, data_type in schema.items()
        ]
    )
    assert values(
        csv_files.read_csv(spark, f"{tmp_path}/numbers.csv", schema)
    ) == values(expected)
