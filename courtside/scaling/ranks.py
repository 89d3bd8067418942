"""Compute top-k rows, ranks and percentiles without sorting a whole dataset in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.scaling.scans import running_sum, scan_split_groups
from courtside.scaling.scratch import materialize


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies this limit within each input partition before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_rank_and_percentile(df: DataFrame, **measures: Column) -> DataFrame:
    """Add a struct column with the row's ``rank`` and ``percentile`` for each named numeric measure.

    The rank is 1 plus the number of greater values. The percentile is the fraction of values at or below the row's.
    Rows with a null measure are not ranked and get null. The input is read twice, so materialize it if it is expensive.
    """
    values = df.select(
        [measure.cast("double").alias(name) for name, measure in measures.items()]
    )
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .dropna()
        .groupBy("measure", "value")
        .count()
    )
    cumulative = materialize(
        scan_split_groups(
            histogram, ["measure"], ["value"], no_greater=running_sum(F.col("count"))
        )
    )
    # One row per measure, so this is safe to broadcast.
    totals = cumulative.groupBy("measure").agg(F.sum("count").alias("population"))
    distribution = cumulative.join(F.broadcast(totals), "measure")
    rank_struct = F.struct(
        (F.col("population") - F.col("no_greater") + 1).alias("rank"),
        (F.col("no_greater") / F.col("population")).alias("percentile"),
    )
    for name, measure in measures.items():
        lookup = distribution.filter(F.col("measure") == name).select(
            F.col("value").alias("_value"), rank_struct.alias(name)
        )
        df = (
            df.withColumn("_value", measure.cast("double"))
            .join(lookup, "_value", "left")
            .drop("_value")
        )
    return df
