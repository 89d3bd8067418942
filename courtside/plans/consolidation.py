"""Consolidate all complete CSV deliveries under a directory into one set of published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import escape_glob
from courtside.operators.eras import era_report, with_era
from courtside.plans.deliveries import (
    LINE_COLUMNS,
    validate_lines,
    read_data_lines,
    with_source_columns,
)
from courtside.plans.rebuild import Rebuild
from courtside.scaling.scratch import Workspace
from courtside.settings import PUBLISHED_RULES, Rules
from courtside.sources.archive import Sources
from courtside.sources.discovery import SOURCE_FILES, file_name, find_deliveries
from courtside.sources.warehouse import Warehouse


def _build_era_overview(warehouse: Warehouse) -> DataFrame:
    plays = with_era(warehouse.read_table("cleaned_plays"))
    play_counts = plays.groupBy("era").agg(
        F.count("*").alias("plays"), F.count("player_name_full").alias("named_plays")
    )
    return play_counts.join(
        era_report(warehouse.read_table("era_bias_summary")), "era", "left"
    ).orderBy("era")


def consolidate_deliveries(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Publish the ten tables from all directories containing the three source files, regardless of name or depth.

    Two audit tables record excluded data: ``incomplete_deliveries`` lists directories with a play file but a
    missing games or players file, and ``quarantined_lines`` holds rejected lines from all three sources with their
    raw text. Existing tables are overwritten; the published tables are empty if no delivery is complete.
    Returns play counts and clutch metrics per era.
    """
    warehouse = Warehouse(spark, output_root)
    deliveries = find_deliveries(spark, source_root)
    incomplete = [delivery for delivery in deliveries if not delivery.is_complete()]
    report = spark.createDataFrame(
        incomplete, "folder string, has_games boolean, has_players boolean"
    )
    warehouse.write_table("incomplete_deliveries", report)

    folders = [
        escape_glob(delivery.folder)
        for delivery in deliveries
        if delivery.is_complete()
    ]
    validated_lines = validate_lines(
        read_data_lines(
            spark, [f"{folder}/{name}" for folder in folders for name in SOURCE_FILES]
        )
    )
    is_rejected = F.col("status") != "ok"
    source_file = file_name(F.col("file_path"))
    with Workspace(spark) as workspace:
        lines = workspace.save(
            validated_lines.withColumns(
                {
                    "raw_line": F.when(is_rejected, F.col("raw_line")),
                    "source": source_file,
                }
            )
        )
        warehouse.write_table(
            "quarantined_lines",
            lines.filter(is_rejected).select(*LINE_COLUMNS, "raw_line"),
        )
        valid_by_source = {
            name: lines.filter(~is_rejected & (F.col("source") == name))
            for name in SOURCE_FILES
        }
        sources = Sources(
            *(with_source_columns(df, name) for name, df in valid_by_source.items())
        )
        Rebuild(sources, warehouse, rules).run()
    return _build_era_overview(warehouse)
