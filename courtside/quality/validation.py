"""Validate plays and quarantine invalid or conflicting records.

The functions take the output of ``standardize_plays``. Rows that match on all 13 columns are duplicates of one
version of a play. A version is accepted if it passes every row-level check and no other valid version has its key.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parsing import clock_seconds
from courtside.functions.reuse import built_once
from courtside.functions.situations import PLAY_BUCKET_SIZE, period_length, play_bucket
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import materialize
from courtside.scaling.sieve import CANDIDATE_COLUMN, mark_candidates
from courtside.sources.schemas import CLEAN_PLAYS, PLAY_KEY
from courtside.sources.warehouse import Warehouse

_EVENT_RANGE_KEY = ("game_id", "stretch")


class ValidationResult(NamedTuple):
    """Deduplicated accepted plays, and rejected versions with their ``copies`` count and rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


@built_once
def _clock_and_version_exprs() -> dict[str, Column]:
    """Build the parsed clock and version hash expressions. ``xxhash64`` skips nulls, so null flags are hashed too."""
    value_columns = [F.col(name) for name in CLEAN_PLAYS if name not in PLAY_KEY]
    return {
        "seconds_left": clock_seconds(F.col("time_remaining")),
        "version_id": F.xxhash64(
            *value_columns, *(column.isNull() for column in value_columns)
        ),
    }


def with_clock_and_version(plays: DataFrame) -> DataFrame:
    """Add ``seconds_left`` and a 64-bit ``version_id`` hash for comparing play versions without their text columns."""
    return plays.withColumns(_clock_and_version_exprs())


def has_several_versions() -> Column:
    """Return an aggregate expression that is true if the group has more than one distinct ``version_id``."""
    return F.min("version_id") != F.max("version_id")


@built_once
def _rejection_reason(check_game: bool) -> Column:
    """Return the name of the first row-level check that fails, or null if all pass."""
    period = F.col("period")
    checks = {
        "missing_key": F.col("game_id").isNotNull() & F.col("eventnum").isNotNull(),
        "unknown_game": F.col("game_is_known") if check_game else F.lit(True),
        "bad_period": period >= 1,
        "bad_clock": F.col("seconds_left") <= period_length(period),
        "missing_code": F.col("eventmsgtype").isNotNull(),
    }
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Return valid, non-conflicting plays, deduplicated and without their text columns.

    Expects the output of ``with_clock_and_version``. Checking for unknown games is left to the caller. Invalid rows
    are grouped separately instead of filtered first, since the optimizer would repeat the clock parsing in the filter.
    """
    value_columns = [
        name
        for name, data_type in plays.dtypes
        if name not in PLAY_KEY and data_type != "string"
    ]
    is_accepted = F.bool_and("sound") & ~has_several_versions()
    return (
        plays.withColumn("sound", _rejection_reason(check_game=False).isNull())
        .groupBy(*PLAY_KEY, "sound")
        .agg(
            is_accepted.alias("accepted"),
            *(F.expr(f"min({name}) AS {name}") for name in value_columns),
        )
        .filter("accepted")
        .drop("sound", "accepted", "version_id")
    )


def _find_suspect_event_ranges(plays: DataFrame, known_games: DataFrame) -> DataFrame:
    """Return event ranges that belong to unknown games or have duplicate event numbers, detected with a bitmap."""
    distinct_event_count = F.expr(
        f"bit_count(bit_or(shiftleft(1L, pmod(eventnum, {PLAY_BUCKET_SIZE}))))"
    )
    event_ranges = plays.groupBy(*_EVENT_RANGE_KEY).agg(
        (F.count("eventnum") > distinct_event_count).alias("has_repeats")
    )
    joined = skew_safe_join(event_ranges, known_games, ["game_id"], "left")
    return joined.filter("has_repeats OR game_is_known IS NULL").select(
        *_EVENT_RANGE_KEY
    )


def _compare_versions(plays: DataFrame, known_games: DataFrame) -> ValidationResult:
    """Deduplicate plays and split them into accepted and rejected versions.

    The input must include every duplicate of each play and, for valid plays, every conflicting version.
    """
    versions = with_clock_and_version(
        plays.groupBy(*CLEAN_PLAYS).agg(F.count("*").alias("copies"))
    )
    checked = materialize(
        skew_safe_join(versions, known_games, ["game_id"], "left").select(
            *CLEAN_PLAYS, "copies", _rejection_reason(check_game=True).alias("reason")
        )
    )
    is_valid = F.col("reason").isNull()
    conflicting_keys = (
        checked.filter(is_valid).groupBy(*PLAY_KEY).count().filter(F.col("count") > 1)
    )
    conflicts = materialize(
        conflicting_keys.select(*PLAY_KEY, F.lit("conflict").alias("conflict"))
    )
    classified = checked.join(conflicts, list(PLAY_KEY), "left").withColumn(
        "reason", F.coalesce("reason", "conflict")
    )
    return ValidationResult(
        accepted=classified.filter(is_valid).select(*CLEAN_PLAYS),
        rejected=classified.filter(~is_valid).drop("conflict"),
    )


def validate_plays(plays: DataFrame, game_registry: DataFrame) -> ValidationResult:
    """Classify every play version as accepted or rejected. Counting duplicates, the outputs cover every input row.

    Most plays are valid and have a unique key. A pass over the keys identifies them, so their rows are never shuffled.
    """
    known_games = game_registry.select("game_id", F.lit(True).alias("game_is_known"))
    plays = with_clock_and_version(plays).withColumn("stretch", play_bucket())
    flagged = mark_candidates(
        plays,
        materialize(_find_suspect_event_ranges(plays, known_games)),
        _EVENT_RANGE_KEY,
    )
    needs_full_check = (
        F.col(CANDIDATE_COLUMN) | _rejection_reason(check_game=False).isNotNull()
    )
    accepted, rejected = _compare_versions(
        flagged.filter(needs_full_check), known_games
    )
    return ValidationResult(
        flagged.filter(~needs_full_check).select(*CLEAN_PLAYS).unionByName(accepted),
        rejected,
    )


def quarantine_plays(
    plays: DataFrame, game_registry: DataFrame, warehouse: Warehouse
) -> ValidationResult:
    """Validate plays and write the results to the ``accepted_plays`` and ``quarantined_plays`` tables."""
    accepted, rejected = validate_plays(plays, game_registry)
    return ValidationResult(
        warehouse.write_table("accepted_plays", accepted),
        warehouse.write_table("quarantined_plays", rejected),
    )
