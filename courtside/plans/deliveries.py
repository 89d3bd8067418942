"""Strict ingestion of delivered CSV files, each with its own header.

Spark's CSV reader applies one header to all files, silently repairs malformed quotes and does not expose line
numbers. This module validates each line against its own file's header and keeps its path and line number, so
rejected lines can be reported back to the supplier.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import escape_glob
from courtside.functions.parsing import parse_date
from courtside.operators.cleaning import clean_plays
from courtside.scaling.iteration import broadcast_if_short
from courtside.scaling.scratch import materialize
from courtside.sources import schemas
from courtside.sources.csv_files import BYTE_ORDER_MARK, cast_field
from courtside.sources.csv_records import QUOTED_FIELD_PATTERN, field_values
from courtside.sources.discovery import (
    GAMES_FILE,
    PLAYERS_FILE,
    PLAYS_FILE,
    file_name,
    find_deliveries,
)
from courtside.sources.lines import with_line_numbers, read_lines, strip_carriage_return
from courtside.sources.warehouse import Warehouse

LINE_COLUMNS = ("file_path", "line_no", "status")

_REQUIRED_SCHEMAS = {
    PLAYS_FILE: schemas.required(schemas.PLAYS),
    GAMES_FILE: schemas.required(schemas.GAMES),
    PLAYERS_FILE: schemas.required(schemas.PLAYERS),
}

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD_PATTERN = rf'{QUOTED_FIELD_PATTERN}|[^",]*+'

_LINES_PER_CHUNK = 1_000


def _parse_fields(line: Column) -> Column:
    """Parse a CSV line into an array of field values, or null if the line is malformed."""
    return F.when(
        ~line.contains('"')
        | line.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"),
        field_values(line),
    )


def _column_positions(header_names: Column) -> Column:
    """Return the 1-based header positions of the required columns, or null if any is missing or duplicated."""
    source_file = file_name(F.col("file_path"))
    required_cols = F.coalesce(
        *(
            F.when(source_file == name, F.lit(list(schema)))
            for name, schema in _REQUIRED_SCHEMAS.items()
        )
    )
    is_valid = F.forall(
        required_cols,
        lambda required: F.size(F.filter(header_names, lambda name: name == required))
        == 1,
    )
    return F.when(
        is_valid,
        F.transform(
            required_cols,
            lambda required: F.array_position(header_names, required).cast("int"),
        ),
    )


def _with_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add the header's column count (``width``) and the ``positions`` of the required columns."""
    header_names = F.transform(
        _parse_fields(F.regexp_replace(header, f"^{BYTE_ORDER_MARK}", "")), F.lower
    )
    layout = {"positions": _column_positions(F.col("names")), "width": F.size("names")}
    return df.withColumn("names", header_names).withColumns(layout).drop("names")


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter("line_no > 1 AND raw_line != ''")
    return data_lines.select("file_path", "line_no", "raw_line", "positions", "width")


def read_data_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read data lines from source files and attach each file's header layout. Large files are split across tasks."""
    lines = with_line_numbers(read_lines(spark, paths))
    lines = lines.withColumn("raw_line", strip_carriage_return(F.col("line")))
    headers = _with_layout(lines.filter("line_no = 1"), F.col("raw_line"))
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias(
        "readable_path"
    )
    headers = materialize(
        headers.select("file_path", decoded_path, "positions", "width")
    )
    joined = lines.join(broadcast_if_short(headers, headers.count()), "file_path")
    return _extract_data_lines(joined.withColumn("file_path", F.col("readable_path")))


def read_delivered_plays(spark: SparkSession, root: str) -> DataFrame:
    """Read data lines from all play files under ``root``, regardless of subdirectory names."""
    folders = [
        escape_glob(delivery.folder) for delivery in find_deliveries(spark, root)
    ]
    return read_data_lines(spark, [f"{folder}/{PLAYS_FILE}" for folder in folders])


def unpack_delivered_plays(files: DataFrame) -> DataFrame:
    """Explode the play files in a (``file_path``, ``file_text``) table into data lines, repartitioned across tasks."""
    play_files = files.filter(file_name(F.col("file_path")) == PLAYS_FILE)
    play_files = play_files.select(
        "file_path",
        F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n").alias(
            "lines"
        ),
    )
    lines = (
        _with_layout(play_files, F.col("lines")[0])
        .select(
            "file_path",
            "positions",
            "width",
            F.posexplode_outer("lines").alias("offset", "raw_line"),
        )
        .withColumn("line_no", F.col("offset").cast("bigint") + 1)
    )
    return _extract_data_lines(lines).repartition(
        "file_path", F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line's location, status and raw text, plus the required field values (``texts``) if ``ok``."""
    status = (
        F.when(F.col("positions").isNull(), "bad_header")
        .when(F.size("fields") == F.col("width"), "ok")
        .otherwise("bad_line")
    )
    lines = lines.withColumn("fields", _parse_fields(F.col("raw_line"))).withColumn(
        "status", status
    )
    required_values = F.transform(
        "positions", lambda position: F.element_at("fields", position)
    )
    return lines.select(
        *LINE_COLUMNS,
        "raw_line",
        F.when(F.col("status") == "ok", required_values).alias("texts"),
    )


def with_source_columns(validated_lines: DataFrame, source_file: str) -> DataFrame:
    """Add the required columns of ``source_file``, cast to their schema types. Unparseable values become null."""

    def cast_value(raw_value: Column, data_type: str) -> Column:
        return (
            parse_date(raw_value)
            if data_type == "date"
            else cast_field(raw_value, data_type)
        )

    required_fields = enumerate(_REQUIRED_SCHEMAS[source_file].items())
    return validated_lines.withColumns(
        {
            name: cast_value(F.get("texts", index), data_type)
            for index, (name, data_type) in required_fields
        }
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Return each data line's location, status and raw text, plus the cleaned play columns if ``ok``."""
    plays = clean_plays(
        with_source_columns(validate_lines(lines), PLAYS_FILE),
        *LINE_COLUMNS,
        "raw_line",
    )
    return plays.withColumn(
        "score_margin", F.when(F.col("status") == "ok", F.col("score_margin"))
    )


def ingest_deliveries(data_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid lines to ``delivered_plays`` and rejected lines, with their raw text, to ``quarantined_lines``.

    Returns all written lines with their status. Play columns are null for rejected lines.
    """
    is_rejected = F.col("status") != "ok"
    lines = materialize(
        parse_deliveries(data_lines).withColumn(
            "raw_line", F.when(is_rejected, F.col("raw_line"))
        )
    )
    plays = warehouse.write_table(
        "delivered_plays", lines.filter(~is_rejected).drop("raw_line")
    )
    quarantined = warehouse.write_table(
        "quarantined_lines", lines.filter(is_rejected).select(*LINE_COLUMNS, "raw_line")
    )
    return plays.unionByName(quarantined.drop("raw_line"), allowMissingColumns=True)
