"""Keep a large table partitioned and cached so that iterative algorithms can join to it without reshuffling it."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.scaling import iteration
from courtside.scaling.scratch import Workspace
from courtside.session import temporary_settings

# Lets a join reuse inputs that are co-partitioned on only one of its join keys.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": False}


@contextmanager
def resident(
    rows: DataFrame,
    part: str,
    parts: int,
    keys: Sequence[str],
    may_broadcast: bool = True,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the rows once, and yield a function that joins a vector to them.

    ``part`` names the partition ID column, with values from 0 to ``parts - 1``.

    Broadcasts go through the driver, so vectors are broadcast only while their cumulative row count is within
    ``MAX_BROADCAST_ROWS``. Later vectors are routed through the distinct (partition, key) pairs, so each entry goes
    only to partitions that contain its key. Either way, ``rows`` is not reshuffled and the result stays partitioned
    by ``part``. Set ``may_broadcast=False`` if the calling loop is itself run repeatedly.
    """
    spark = rows.sparkSession
    partitioned = rows.repartitionById(parts, part)
    with iteration.cached(partitioned), Workspace(
        spark
    ) as workspace, temporary_settings(spark, _COPARTITION_SETTINGS):
        routing_table = workspace.save(partitioned.select(part, *keys).distinct())
        key_count = routing_table.select(*keys).distinct().count()
        join_counter = count(1)

        def join_vector(vector: DataFrame) -> DataFrame:
            if (
                may_broadcast
                and next(join_counter) * key_count <= iteration.MAX_BROADCAST_ROWS
            ):
                return partitioned.join(F.broadcast(vector), list(keys))
            routed_vector = routing_table.join(
                vector.hint("shuffle_hash"), list(keys)
            ).repartitionById(parts, part)
            return partitioned.join(routed_vector.hint("shuffle_hash"), [part, *keys])

        yield join_vector
