"""Parse CSV lines into records and fields (RFC 4180), distinguishing multiline fields from malformed lines.

A line that ends inside a quoted field either continues on the next line or was truncated. It is treated as
continued only if the following lines close the field properly and none of them is a valid record on its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.scaling.groups import apply_per_group
from courtside.scaling.scans import Scan, last_non_null, previous_non_null, running_sum
from courtside.scaling.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = f'{_OPEN_FIELD_PATTERN}"'

# A quote that does not start a field is treated as a literal character.
_FIELD_PATTERN = f'(?:{QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'

# A malformed field extends to the next comma.
_FIELD_AND_COMMA_PATTERN = f"({QUOTED_FIELD_PATTERN}|[^,]*+),"

# Matches the characters allowed in a numeric or date field.
_TYPED_FIELD_PATTERN = r'"?[-+.:0-9\s]*+"?'

# Matches one segment of a quoted field among newline-terminated fields. Its three groups form the unescaped text.
_QUOTED_SEGMENT_PATTERN = (
    r'(?:(?<![^\n])"(?=[^\n]*+(?<=")\n)|\G(?<=[^\n]))'  # Starts at the opening quote or after the previous segment.
    r'([^"\n]*+)'
    r'(?:"?(\n)|(")(?:"(?!\n))?)'  # Ends at the closing quote or at an escaped (doubled) quote.
)


def ends_inside_field(line: Column) -> Column:
    """Return whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(
        rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"
    )


def record_pattern(is_typed: Sequence[bool]) -> str:
    """Build a regex for an unambiguous record: all fields present, with digits in a typed field before any quote."""
    typed_positions = [position for position, typed in enumerate(is_typed) if typed]
    lookaheads = [
        rf'(?:[^",]*+,){{{position}}}[-+\s]*+[0-9][^",]*+(?!")'
        for position in typed_positions
    ]
    fields_pattern = ",".join(
        _TYPED_FIELD_PATTERN if typed else _FIELD_PATTERN for typed in is_typed
    )
    return rf"^(?={'|'.join(lookaheads) or '(?!)'}){fields_pattern}\r?\z"


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _append_trailing_comma(record: Column) -> Column:
    return F.concat(record, F.when(ends_inside_field(record), '",').otherwise(","))


def field_values(record: Column) -> Column:
    """Split a record into field values. Most records have no quotes and only need a split on commas.

    Quotes are removed in a single loop, as per-column codegen would produce a method too large for the JVM to compile.
    """
    fields = F.regexp_extract_all(
        _append_trailing_comma(record), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def line_values(line: Column) -> Column:
    """Split a single-line record like ``field_values``, except that the result may end with an extra empty value.

    Avoids higher-order functions, so Spark can fuse it with the scan and casts without copying the fields in between.
    """
    newline_delimited = F.regexp_replace(
        _append_trailing_comma(line), _FIELD_AND_COMMA_PATTERN, "$1\n"
    )
    unquoted = F.regexp_replace(newline_delimited, _QUOTED_SEGMENT_PATTERN, "$1$2$3")
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def _assemble_records(doubtful: DataFrame, scan: Scan) -> DataFrame:
    """Concatenate consecutive lines that form one record. Lines of a field that is never closed stay separate.

    The quote state after a line is ``opens`` if no field was open before it, and ``stays_open`` otherwise. Each
    line therefore sets, toggles or preserves the state, which can be tracked with running sums.
    """

    def scan_by_file(df: DataFrame, **aggregates) -> DataFrame:
        return scan(df, ["file_path"], ["line_no"], **aggregates)

    df = scan_by_file(doubtful, previous=previous_non_null(F.col("line_no")))
    can_continue = F.col("can_continue") & (F.col("line_no") - 1).eqNullSafe(
        F.col("previous")
    )
    opens = F.col("opens").cast("int")
    stays_open = F.when(can_continue, F.col("stays_open").cast("int")).otherwise(opens)
    df = scan_by_file(df, flips=running_sum((opens > stays_open).cast("int")))
    df = scan_by_file(
        df, settled=last_non_null(F.when(opens == stays_open, opens - F.col("flips")))
    )
    is_open = (F.coalesce("settled", F.lit(0)) + F.col("flips")) % 2 == 1
    df = scan_by_file(df, was_open=previous_non_null(is_open))
    df = scan_by_file(
        df, record_no=running_sum((~(can_continue & F.col("was_open"))).cast("int"))
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    records = F.when(F.max_by(is_open, "line_no"), sorted_lines).otherwise(
        F.array(F.array_join(sorted_lines, "\n"))
    )
    records_df = df.groupBy("file_path", "layout", "record_no").agg(
        records.alias("records")
    )
    return records_df.select("layout", F.explode("records").alias("line"))


def join_continued_lines(lines: DataFrame, is_record: Column) -> DataFrame:
    """Merge numbered lines into records, returning ``layout`` and ``line``. Only ambiguous lines are shuffled."""
    prefixed = F.concat(F.lit('"'), "line")
    flagged_df = lines.withColumns(
        {
            "opens": ends_inside_field(F.col("line")),
            "stays_open": ends_inside_field(prefixed),
        }
    )
    closes_field = prefixed.rlike(rf"^(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z")
    flagged_df = flagged_df.withColumn(
        "can_continue", ~is_record & (F.col("stays_open") | closes_field)
    )
    is_ambiguous = F.col("opens") | F.col("can_continue")
    assembled_df = apply_per_group(
        materialize(flagged_df.filter(is_ambiguous)), "file_path", _assemble_records
    )
    return (
        flagged_df.filter(~is_ambiguous)
        .select("layout", "line")
        .unionByName(assembled_df)
    )
