"""Read and write the source tables as CSV files with headers.

Columns are matched by header name, regardless of order or case, and cast to the declared schemas. This avoids
the extra pass needed for schema inference and preserves the original formatting of IDs and game clocks.
"""

import csv
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parsing import (
    blank_to_null,
    contains_only_digits,
    parse_exported_integer,
)
from courtside.scaling.iteration import broadcast_if_short
from courtside.scaling.overlap import run_concurrently
from courtside.scaling.scratch import materialize
from courtside.sources import schemas
from courtside.sources.archive import Sources
from courtside.sources.csv_records import (
    ends_inside_field,
    field_values,
    join_continued_lines,
    line_values,
    record_pattern,
)
from courtside.sources.discovery import (
    GAMES_FILE,
    PLAYERS_FILE,
    PLAYS_FILE,
    discover_source,
)
from courtside.sources.lines import with_line_numbers, read_lines, strip_carriage_return

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180: a quote inside a quoted field is doubled, and whitespace is part of the value.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INTEGER_TYPES = ("int", "bigint")


class MissingColumns(ValueError):
    """Raised when the header of a source file is missing required columns."""


def cast_field(
    raw_value: Column, data_type: str, is_digits_only: Column | bool = False
) -> Column:
    """Cast a CSV field to its declared type, or null if invalid. ``is_digits_only`` marks plain integers."""
    if data_type in _INTEGER_TYPES:
        return parse_exported_integer(raw_value, data_type, is_digits_only)
    return raw_value.try_cast(data_type)


def _describe_files(lines: DataFrame, multiline: bool) -> DataFrame:
    """Return each file's ``header`` and whether any of its lines leaves a quoted field ``open``."""
    line = F.col("line")
    may_be_header = (F.col("split_start") == 0) & ~_is_blank(line)
    opens_field = ends_inside_field(line) & multiline
    markers = {
        "serial": F.when(may_be_header, F.col("serial")),
        "opens": F.when(opens_field, True),
    }
    candidates = lines.filter(may_be_header | opens_field).withColumns(markers)
    # Including collect_set makes Spark use hash aggregation; with min_by alone it would sort all lines.
    header = F.min_by(line, "serial")
    is_open = F.array_contains(F.collect_set("opens"), True)
    return (
        candidates.groupBy("file_path")
        .agg(header.alias("header"), is_open.alias("open"))
        .dropna(subset="header")
    )


def _is_blank(line: Column) -> Column:
    return F.trim(line).isin("", "\r")


def _parse_header(header: str, schema: schemas.Schema, path: str) -> list[str]:
    column_names = next(csv.reader([header.removeprefix(BYTE_ORDER_MARK).lower()]))
    if missing := [
        name for name in schemas.required(schema) if name not in column_names
    ]:
        raise MissingColumns(f"{path} lacks the columns {', '.join(missing)}")
    return column_names


def _select_by_layout(exprs: list[Column]) -> Column:
    """Select the expression for the row's 1-based ``layout`` index."""
    result = exprs[0]
    for layout, expr in enumerate(exprs[1:], 2):
        result = F.when(F.col("layout") == layout, expr).otherwise(result)
    return result


def _cast_rows(raw_df: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Cast string columns to the schema. One digits-only check lets most rows skip a regex per integer column."""
    integer_columns = [
        raw_df[name]
        for name, data_type in schema.items()
        if data_type in _INTEGER_TYPES
    ]
    flagged_df = raw_df.withColumn("_bare", contains_only_digits(*integer_columns))
    typed_df = flagged_df.select(
        [
            cast_field(raw_df[name], schema[name], F.col("_bare")).alias(name)
            for name in schema
        ]
    )
    # The generator blocks predicate pushdown, which would make each downstream filter split the line again.
    return typed_df.select(F.inline(F.array(F.struct(*schema))))


def read_csv(
    spark: SparkSession, path: str, schema: schemas.Schema, multiline: bool = True
) -> DataFrame:
    """Read the schema's columns from a CSV file or a folder of part files, each with its own header.

    Every file is read in splits. Each record or malformed line produces one row. Missing fields and absent
    optional columns are null. If ``multiline`` is false, fields cannot span lines.
    """
    lines = read_lines(spark, path)
    file_info = materialize(_describe_files(lines, multiline))
    header_stats = (
        file_info.groupBy("header")
        .agg(F.count("*").alias("files"), F.bool_or("open").alias("open"))
        .collect()
    )
    headers = [row.header for row in header_stats] or [""]
    layouts = [_parse_header(header, schema, path) for header in headers]
    has_open_fields = any(row.open for row in header_stats)
    if has_open_fields or len(layouts) > 1:
        file_info = file_info.withColumn(
            "layout", F.array_position(F.lit(headers), F.col("header"))
        )
        lines = lines.join(
            broadcast_if_short(file_info, sum(row.files for row in header_stats)),
            "file_path",
        )

    line = F.col("line")

    def extract_field(name: str) -> Column:
        position = _select_by_layout(
            [F.lit(names.index(name) if name in names else -1) for names in layouts]
        )
        return blank_to_null(F.get("fields", position)).alias(name)

    def parse_records(
        records: DataFrame, split_fields: Callable[[Column], Column]
    ) -> DataFrame:
        data_df = records.filter(
            ~_is_blank(line) & (line != _select_by_layout(list(map(F.lit, headers))))
        )
        fields_df = data_df.withColumn("line", strip_carriage_return(line)).withColumn(
            "fields", split_fields(line)
        )
        return fields_df.select(*map(extract_field, schema))

    if not has_open_fields:
        return _cast_rows(parse_records(lines, line_values), schema)
    patterns = [
        record_pattern([schema.get(name, "string") != "string" for name in names])
        for names in layouts
    ]
    is_record = _select_by_layout([line.rlike(pattern) for pattern in patterns])
    merged_df = join_continued_lines(
        with_line_numbers(lines.filter("open").drop("header")), is_record
    )
    raw_df = parse_records(lines.filter("NOT open"), line_values).unionByName(
        parse_records(merged_df, field_values)
    )
    return _cast_rows(raw_df, schema)


def read_plays(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a play-by-play CSV file with the ``PLAYS`` schema."""
    return read_csv(spark, path, schemas.PLAYS, multiline)


def read_games(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a game CSV file with the ``GAMES`` schema."""
    return read_csv(spark, path, schemas.GAMES, multiline)


def read_players(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a player CSV file with the ``PLAYERS`` schema."""
    return read_csv(spark, path, schemas.PLAYERS, multiline)


def read_csv_sources(
    spark: SparkSession, source_root: str, multiline: bool = True
) -> Sources:
    """Find the source folder at any depth under ``source_root`` and read its three source tables."""
    folder = discover_source(spark, source_root)
    readers = {
        PLAYS_FILE: read_plays,
        GAMES_FILE: read_games,
        PLAYERS_FILE: read_players,
    }
    read_tasks = [
        partial(reader, spark, f"{folder}/{name}", multiline)
        for name, reader in readers.items()
    ]
    return Sources(*run_concurrently(spark, read_tasks))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV part files that round-trip through ``read_csv``."""
    df.write.csv(path, **_DIALECT)
