"""Queries over ``delivery_files``, an archive of a delivered directory tree with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.archive import read_source
from courtside.sources.discovery import source_folders


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List folders with a play-by-play file, flagging their other sources and the folder a rebuild would read."""
    files = read_source(spark, data_dir, "delivery_files")
    return source_folders(
        files.select("file_path", F.octet_length("file_text").alias("file_bytes"))
    )
