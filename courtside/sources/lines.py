"""Read text files of any size as lines, using input splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.scaling.iteration import broadcast_if_short
from courtside.scaling.scratch import materialize

_SPLIT_KEY = ["file_path", "split_start"]


def read_lines(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read each ``line`` with its ``file_path``, ``split_start`` and a ``serial`` that increases within the split.

    Lines are split on line feeds, so a preceding carriage return remains part of the line.
    """
    return (
        spark.read.text(path, lineSep="\n", **options)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split_start",
            "value AS line",
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` using the line counts of preceding splits. Requires all lines of each file.

    Split boundaries depend on the cluster size at read time, so the lines are materialized first.
    """
    materialized_df = materialize(lines)
    splits = materialized_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = materialize(
        splits.select(*_SPLIT_KEY, (last_line_no - F.col("last_serial")).alias("shift"))
    )
    joined_df = materialized_df.join(
        broadcast_if_short(offsets, offsets.count()), _SPLIT_KEY
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift")).drop(
        "split_start", "serial", "shift"
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
