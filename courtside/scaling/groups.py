"""Choose a processing strategy for each group of rows based on its measured size."""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.scaling.iteration import broadcast_if_short
from courtside.scaling.scans import Scan, scan_split_groups, scan_whole_groups
from courtside.scaling.scratch import materialize

# Session config key for the maximum number of rows from one group in a single task.
GROUP_LIMIT_SETTING = "spark.courtside.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Session config key for the target number of rows per task, across all of its groups.
TASK_ROWS_SETTING = "spark.courtside.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

GroupJob = Callable[[DataFrame, Scan], DataFrame]


class GroupSizeSplit(NamedTuple):
    """Rows split into groups that fit in one task and oversized groups (``None`` if there are none)."""

    ordinary: DataFrame
    oversized: DataFrame | None


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group allowed in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def split_and_count_groups(
    df: DataFrame, key: str, group_sizes: DataFrame | None = None
) -> tuple[GroupSizeSplit, int]:
    """Split off any number of oversized groups and count the rows in the remaining groups.

    Pass ``group_sizes`` when groups are not sized by row count. For each key, it holds the row count in ``rows``
    and the size to compare with the limit in ``count``.
    """
    group_sizes = (
        df.groupBy(key).count().withColumn("rows", F.col("count"))
        if group_sizes is None
        else group_sizes
    )
    exceeds_limit = F.col("count") > group_limit(df.sparkSession)
    oversized_key_count, ordinary_row_count = group_sizes.agg(
        F.count_if(exceeds_limit), F.sum(F.when(~exceeds_limit, F.col("rows")))
    ).first()
    if not oversized_key_count:
        return GroupSizeSplit(df, None), ordinary_row_count or 0
    oversized_keys = materialize(
        group_sizes.filter(exceeds_limit).select(F.col(key).alias("_oversized"))
    )
    oversized_keys = broadcast_if_short(oversized_keys, oversized_key_count)
    is_oversized = F.col(key).eqNullSafe(F.col("_oversized"))
    groups = GroupSizeSplit(
        df.join(oversized_keys, is_oversized, "left_anti"),
        df.join(oversized_keys, is_oversized, "left_semi"),
    )
    return groups, ordinary_row_count or 0


def split_by_group_size(df: DataFrame, key: str) -> GroupSizeSplit:
    """Split off oversized groups by row count. Null keys form their own group."""
    return split_and_count_groups(df, key)[0]


def repartition_groups(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition ordinary groups by key, scaling the partition count to keep the rows per task bounded.

    Adaptive query execution only coalesces partitions, based on compressed size, so it decides only for small tables.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(key)
    # A join on the key would reshuffle these rows if they had fewer partitions than the other side.
    return df.repartition(max(required_partitions, shuffle_partitions), key)


def apply_per_group(df: DataFrame, key: str, job: GroupJob) -> DataFrame:
    """Run a job that processes groups independently, passing it the scan implementation suited to their size.

    Ordinary groups are shuffled once by key, and every window, aggregate and join in the job that includes
    the key reuses that partitioning. Oversized groups are never shuffled into a single partition.
    """
    (ordinary, oversized), ordinary_row_count = split_and_count_groups(df, key)
    results = [
        job(repartition_groups(ordinary, key, ordinary_row_count), scan_whole_groups)
    ]
    if oversized is not None:
        results.append(job(oversized, scan_split_groups))
    return union_all(results)
