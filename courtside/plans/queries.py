"""Ingestion queries that load a data folder's deliveries and apply its recorded change feed to its archive."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.cleaning import clean_dimensions, clean_plays
from courtside.operators.clutch import build_clutch_events
from courtside.operators.feed import split_by_arrival_time, apply_feed_to_plays
from courtside.operators.published import derive_table
from courtside.plans.backfill import SeasonTable
from courtside.plans.deliveries import ingest_deliveries, unpack_delivered_plays
from courtside.plans.incremental import ClutchTable, PlayerStatsTable
from courtside.plans.play_table import PlayTable
from courtside.scaling.scratch import create_scratch_folder
from courtside.sources.archive import read_source, read_sources
from courtside.sources.warehouse import Warehouse

CATCH_UP_BATCHES = 3


def _replay_feed(
    spark: SparkSession, data_dir: str, table: PlayTable | PlayerStatsTable
) -> None:
    for batch_id, messages in enumerate(
        split_by_arrival_time(
            read_source(spark, data_dir, "play_feed"), CATCH_UP_BATCHES
        ),
        1,
    ):
        table.apply(messages, batch_id)


def csv_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered play files, parsing valid lines into typed rows and quarantining malformed ones."""
    lines = unpack_delivered_plays(read_source(spark, data_dir, "delivery_files"))
    return ingest_deliveries(lines, Warehouse.temporary(spark))


def play_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored play table and return the result."""
    table = PlayTable(spark, create_scratch_folder(spark))
    table.start_from(clean_plays(read_source(spark, data_dir, "play_by_play")))
    _replay_feed(spark, data_dir, table)
    return table.read()


def incremental_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored player statistics from the feed and return them with changed rows flagged."""
    sources = read_sources(spark, data_dir)
    table = PlayerStatsTable(
        ClutchTable(spark, create_scratch_folder(spark), clean_dimensions(sources))
    )
    table.start_from(derive_table(sources, "clutch_events"))
    _replay_feed(spark, data_dir, table)
    return table.read_with_changes()


def revised_clutch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clutch events table after applying the entire feed to the archive."""
    sources = read_sources(spark, data_dir)
    plays = apply_feed_to_plays(
        clean_plays(sources.plays), read_source(spark, data_dir, "play_feed")
    )
    return build_clutch_events(plays, clean_dimensions(sources))


def season_backfill(
    spark: SparkSession,
    data_dir: str,
    first_season: int = 2020,
    last_season: int = 2029,
) -> DataFrame:
    """Backfill a season range with revised data and return each stored season's rows and points before and after."""
    table = SeasonTable(spark, f"{create_scratch_folder(spark)}/clutch_events")
    table.create(derive_table(read_sources(spark, data_dir), "clutch_events"))
    return table.backfill(
        revised_clutch_events(spark, data_dir), first_season, last_season
    )
