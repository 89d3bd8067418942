"""Data-quality reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.cleaning import clean_players, clean_plays, standardize_plays
from courtside.operators.feed import apply_feed_to_plays
from courtside.quality import diagnostics, integrity, register, validation
from courtside.quality.versions import diff_versions
from courtside.sources.archive import read_source, read_sources
from courtside.sources.warehouse import Warehouse


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three sources for null, duplicate, conflicting and orphaned keys and unparseable values."""
    return integrity.audit_integrity(read_sources(spark, data_dir))


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games and players with multiple versions and the plays each would duplicate in a join."""
    return integrity.build_fanout_report(read_sources(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every raw source column."""
    plays, games, players = read_sources(spark, data_dir)
    return integrity.profile_columns(
        {"play_by_play": plays, "games": games, "players": players}
    )


def clutch_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per season, the plays that pass each clutch filter and those that pass only as assumed ties."""
    return diagnostics.compute_filter_funnel(read_sources(spark, data_dir))


def keyword_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword matches, evaluates to null, or matches only within a word such as a surname."""
    return diagnostics.audit_keywords(
        clean_plays(read_source(spark, data_dir, "play_by_play"))
    )


def missing_name_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players dropped from the rankings for a missing name, with surnames recovered from their plays."""
    sources = read_sources(spark, data_dir)
    return diagnostics.recover_names(
        clean_plays(sources.plays), clean_players(sources.players)
    )


def game_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical row per game, with season, era, phase and winner."""
    return register.game_register(read_source(spark, data_dir, "games"))


def play_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays that cannot be placed in a game, with the rejection reason. Accepted plays are also stored."""
    plays = standardize_plays(read_source(spark, data_dir, "play_by_play"))
    return validation.quarantine_plays(
        plays, game_register(spark, data_dir), Warehouse.temporary(spark)
    ).rejected


def source_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays inserted, deleted or updated by applying the entire feed to the archive."""
    archived_plays = clean_plays(read_source(spark, data_dir, "play_by_play"))
    return diff_versions(
        archived_plays,
        apply_feed_to_plays(archived_plays, read_source(spark, data_dir, "play_feed")),
    )
