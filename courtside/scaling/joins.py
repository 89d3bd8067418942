"""Join a large, skewed table, where one key may hold a third of the rows, to a table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size limit for the row data of a broadcast lookup table. The hash table built from it is larger.
MAX_LOOKUP_BYTES = 128 * 2**20


def skew_safe_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables, letting Spark broadcast ``other`` if it is small and split skewed partitions otherwise.

    Adaptive query execution splits a hot key's partition only if the join has its own shuffles. An adjacent
    aggregate or window on the same key would share them and process the hot key in one task. Adding the key's null
    flag as an extra join key prevents this without changing which rows match.
    """
    null_flag = F.isnull(join_keys[0])
    return (
        rows.withColumn("_tag", null_flag)
        .join(other.withColumn("_tag", null_flag), [*join_keys, "_tag"], how)
        .drop("_tag")
    )


def broadcast_if_light(lookup: DataFrame) -> DataFrame:
    """Broadcast the lookup table if it is small enough, to avoid shuffling the large side of a join.

    Scans the table once to estimate its size in bytes. No hint is added if the table would strain the driver's heap
    or the session has automatic broadcast joins disabled.
    """
    spark = lookup.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return lookup
    string_sizes = [
        F.coalesce(F.octet_length(name) + 8, F.lit(0))
        for name, data_type in lookup.dtypes
        if data_type == "string"
    ]
    estimated_bytes = (
        lookup.agg(
            F.sum(sum(string_sizes, F.lit(8 + 8 * len(lookup.columns))))
        ).first()[0]
        or 0
    )
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return (
        F.broadcast(lookup)
        if estimated_bytes <= min(MAX_LOOKUP_BYTES, max_heap_bytes // 16)
        else lookup
    )
