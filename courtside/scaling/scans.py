"""Running aggregates over ordered groups of any size.

A window function sends a whole group to one task. That is the cheapest option for a game of 500 plays, but a
bottleneck for a group that holds a third of the table. The two scans here take the same arguments and return
the same rows: ``scan_whole_groups`` uses a plain window, and ``scan_split_groups`` is a parallel prefix scan
that splits groups into blocks and combines each block's results with the aggregate of the preceding blocks.

Sort expressions are ascending; negate one to sort descending. The order of tied rows is nondeterministic.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.scaling.scratch import materialize

Order = Sequence[Column | str]

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate over an ordered group. It ignores nulls and is null until it sees a non-null value."""

    value: Column
    includes_own_row: bool = True

    @abstractmethod
    def accumulate(self) -> Column:
        """Return the aggregate expression for sorted input."""

    @abstractmethod
    def resume(self, prefix: Column, local: Column) -> Column:
        """Combine the aggregate of the preceding blocks with the block-local running value."""

    def at_block_end(self, order: Order) -> Column:
        """Return the aggregate of a whole block, to carry into later blocks. The input need not be sorted."""
        return self.accumulate()

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.accumulate().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


class _RunningSum(RunningAggregate):
    def accumulate(self) -> Column:
        return F.sum(self.value)

    def resume(self, prefix: Column, local: Column) -> Column:
        return F.coalesce(prefix + local, local, prefix)


class _RunningMax(RunningAggregate):
    def accumulate(self) -> Column:
        return F.max(self.value)

    def resume(self, prefix: Column, local: Column) -> Column:
        return F.greatest(prefix, local)


class _LastNonNull(RunningAggregate):
    def accumulate(self) -> Column:
        return F.last(self.value, ignorenulls=True)

    def resume(self, prefix: Column, local: Column) -> Column:
        return F.coalesce(local, prefix)

    def at_block_end(self, order: Order) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return _RunningSum(value)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return _RunningSum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum up to and including the current row."""
    return _RunningMax(value)


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return _LastNonNull(value)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _LastNonNull(value, includes_own_row=False)


class Scan(Protocol):
    """Adds one running aggregate column per keyword argument, partitioned by ``keys`` and sorted by ``order``."""

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        **values: RunningAggregate
    ) -> DataFrame: ...


def scan_whole_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: RunningAggregate
) -> DataFrame:
    """Compute running aggregates with a plain window. Each group must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns({name: agg.over(window) for name, agg in values.items()})


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Range-partition the rows into evenly sized blocks and add the block ID.

    Range boundaries can change between evaluations, so the result is materialized.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Give each block from ``assign_range_blocks`` its own partition, which hash partitioning would not guarantee."""
    return blocks.repartitionById(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), BLOCK_COLUMN
    )


def scan_blocks(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over rows that are already partitioned by block.

    The block IDs must come from ``assign_range_blocks`` with the same ``keys`` and ``order``.
    """
    block_aggs = rows.groupBy(*keys, BLOCK_COLUMN).agg(
        *(agg.at_block_end(order).alias(name) for name, agg in values.items())
    )
    block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    prefix_columns = [
        replace(agg, value=F.col(name), includes_own_row=False)
        .over(block_window)
        .alias(name)
        for name, agg in values.items()
    ]
    prefixes = block_aggs.select(
        F.struct(*keys, BLOCK_COLUMN).alias("_heir"),
        F.struct(*prefix_columns).alias("_inherited"),
        F.lag(BLOCK_COLUMN).over(block_window).isNotNull().alias("_continued"),
    ).filter("_continued")

    # Only a block's first group can start in an earlier block, so the broadcast has at most one row per block.
    local_scan = scan_whole_groups(rows, [*keys, BLOCK_COLUMN], order, **values)
    joined = local_scan.join(
        F.broadcast(prefixes), F.struct(*keys, BLOCK_COLUMN) == F.col("_heir"), "left"
    )
    merged_columns = {
        name: agg.resume(F.col("_inherited")[name], F.col(name))
        for name, agg in values.items()
    }
    return joined.withColumns(merged_columns).drop(BLOCK_COLUMN, *prefixes.columns)


def scan_split_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, **values: RunningAggregate
) -> DataFrame:
    """Compute running aggregates with a parallel prefix scan, for groups that may not fit in one task."""
    return scan_blocks(
        repartition_by_block(assign_range_blocks(rows, keys, order)),
        keys,
        order,
        **values
    )


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    state: Column,
    output_column: str,
    scan: Scan,
) -> DataFrame:
    """Add a 1-based ID for each run of consecutive rows with the same non-null ``state``."""
    with_previous = scan(rows, keys, order, _previous=previous_non_null(state))
    run_start_flag = (~state.eqNullSafe(F.col("_previous"))).cast("int")
    with_run_id = scan(
        with_previous, keys, order, **{output_column: running_sum(run_start_flag)}
    )
    return with_run_id.withColumn(output_column, F.col(output_column).cast("int")).drop(
        "_previous"
    )
