"""Diff two versions of the plays table to find added, removed and changed plays, without a change log.

Most plays are identical in both versions, even if most games have a correction somewhere. Each short event range is
therefore first aggregated map-side into a checksum, and a Bloom filter selects the plays in ranges whose checksums
differ. Only those are shuffled and compared value by value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sum_where, sums
from courtside.functions.parsing import clock_seconds
from courtside.functions.situations import in_window, play_bucket
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import materialize
from courtside.scaling.sieve import CANDIDATE_COLUMN, mark_candidates
from courtside.settings import CLUTCH_WINDOW, ClutchWindow
from courtside.sources.schemas import CLEAN_PLAYS, PLAY_KEY

_VALUE_COLUMNS = [name for name in CLEAN_PLAYS if name not in PLAY_KEY]
_EVENT_RANGE_KEY = ("game_id", "stretch")
_ROW_COUNT_COLUMNS = ("old_rows", "new_rows")
_IN_ONE_VERSION = "old_rows = 0 OR new_rows = 0"


def _filter_changed_event_ranges(combined: DataFrame) -> DataFrame:
    """Return all rows of event ranges whose old and new checksums differ, plus any Bloom filter false positives."""
    rows = combined.withColumn("stretch", play_bucket())
    # Spark's hash functions skip nulls, so hash each column's null flag too.
    hashed = rows.withColumn(
        "hash", F.xxhash64(*CLEAN_PLAYS, *map(F.isnull, CLEAN_PLAYS))
    )
    # Sum the high and low 32 bits of the row hashes separately to avoid 64-bit overflow.
    checksum_deltas = hashed.groupBy(*_EVENT_RANGE_KEY).agg(
        F.expr("sum(shiftright(hash, 32) * (new_rows - old_rows)) AS high"),
        F.expr(
            "sum(shiftright(shiftleft(hash, 32), 32) * (new_rows - old_rows)) AS low"
        ),
    )
    changed_ranges = materialize(
        checksum_deltas.filter("high != 0 OR low != 0").select(*_EVENT_RANGE_KEY)
    )
    return mark_candidates(rows, changed_ranges, _EVENT_RANGE_KEY).filter(
        CANDIDATE_COLUMN
    )


def _changed_columns(rows: DataFrame) -> DataFrame:
    """For each ``key``, list the columns with a value found in only one version, without collecting the values."""
    string_values = F.array(*(F.col(name).cast("string") for name in _VALUE_COLUMNS))
    unpivoted = rows.select(
        "key",
        *_ROW_COUNT_COLUMNS,
        F.posexplode(string_values).alias("position", "value"),
    )
    unmatched = (
        unpivoted.groupBy("key", "position", "value")
        .agg(*sums(*_ROW_COUNT_COLUMNS))
        .filter(_IN_ONE_VERSION)
    )
    column_names = F.transform(
        F.sort_array(F.collect_set("position")),
        lambda position: F.lit(_VALUE_COLUMNS)[position],
    )
    return unmatched.groupBy("key").agg(
        F.array_join(column_names, ",").alias("columns")
    )


def diff_versions(
    old_plays: DataFrame, new_plays: DataFrame, window: ClutchWindow = CLUTCH_WINDOW
) -> DataFrame:
    """Return one row per play key that differs between two tables of cleaned plays.

    Keys and values are compared null-safely. ``change`` is ``added``, ``removed``, ``recounted`` (only the duplicate
    counts differ) or ``changed``, in which case ``changed_columns`` lists the columns whose sets of values differ.
    Total and clutch ``window`` row counts are reported for each version, including duplicates.
    """
    combined = old_plays.selectExpr(
        *CLEAN_PLAYS, "1 AS old_rows", "0 AS new_rows"
    ).unionByName(new_plays.selectExpr(*CLEAN_PLAYS, "0 AS old_rows", "1 AS new_rows"))
    deduplicated = (
        _filter_changed_event_ranges(combined)
        .groupBy(F.struct(*PLAY_KEY).alias("key"), *_VALUE_COLUMNS)
        .agg(*sums(*_ROW_COUNT_COLUMNS))
    )
    rows = materialize(deduplicated).withColumn(
        "seconds_left", clock_seconds(F.col("time_remaining"))
    )

    is_clutch = in_window("score_margin", window)
    totals = rows.groupBy("key").agg(
        *sums(*_ROW_COUNT_COLUMNS),
        sum_where(is_clutch, F.col("old_rows")).alias("old_clutch_rows"),
        sum_where(is_clutch, F.col("new_rows")).alias("new_clutch_rows"),
        F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"),
        F.bool_or(F.expr(_IN_ONE_VERSION)).alias("rewritten"),
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.col("rewritten"), "changed")
        .otherwise("recounted")
    )
    diffs = materialize(totals.filter("differs").withColumn("change", change_type))
    is_changed = F.col("change") == "changed"
    changed_columns = _changed_columns(
        skew_safe_join(
            rows, diffs.filter(is_changed).select("key"), ["key"], "left_semi"
        )
    )
    return diffs.join(changed_columns, "key", "left").select(
        "key.*",
        "change",
        F.when(is_changed, F.coalesce("columns", F.lit(""))).alias("changed_columns"),
        *_ROW_COUNT_COLUMNS,
        "old_clutch_rows",
        "new_clutch_rows",
    )
