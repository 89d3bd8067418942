"""Rebuild the published tables from the CSV sources in resumable stages."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.published import PUBLISHED_TABLES
from courtside.scaling.groups import union_all
from courtside.scaling.joins import broadcast_if_light
from courtside.scaling.overlap import run_concurrently
from courtside.settings import PUBLISHED_RULES, Rules
from courtside.sources import schemas
from courtside.sources.archive import Sources
from courtside.sources.csv_files import read_csv_sources
from courtside.sources.warehouse import Warehouse

STAGES = tuple(sorted({spec.stage for spec in PUBLISHED_TABLES.values()}))

_log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a table fails to build. Earlier stages are intact and later stages have not run."""

    def __init__(self, stage: int, table: str, cause: Exception):
        super().__init__(f"stage {stage} failed while building {table}: {cause}")
        self.stage = stage
        self.table = table


def _tables_in_stage(stage: int) -> list[str]:
    if stage not in STAGES:
        raise ValueError(f"the stages are {STAGES}, not {stage}")
    return [name for name, spec in PUBLISHED_TABLES.items() if spec.stage == stage]


def _broadcast_small_dimensions(sources: Sources) -> Sources:
    """Broadcast games and players if small enough, to avoid shuffling every play and its text in each join."""
    dimensions = [
        (sources.games, schemas.required(schemas.GAMES)),
        (sources.players, schemas.required(schemas.PLAYERS)),
    ]
    broadcast_tasks = [
        partial(broadcast_if_light, df.select(*columns)) for df, columns in dimensions
    ]
    return Sources(
        sources.plays, *run_concurrently(sources.plays.sparkSession, broadcast_tasks)
    )


@dataclass(frozen=True)
class Rebuild:
    """Builds the published tables in a warehouse, each from its stored parent table.

    Only the root table needs ``source``, which is either the typed source tables or the root folder of the CSV
    files. ``multiline`` is passed to the CSV reader.
    """

    source: Sources | str | None
    warehouse: Warehouse
    rules: Rules = PUBLISHED_RULES
    multiline: bool = True

    def build_table(self, name: str) -> DataFrame:
        """Build one table, overwrite its stored version and return it."""
        spec = PUBLISHED_TABLES[name]
        _log.info("stage %d: building %s", spec.stage, name)
        try:
            if spec.parent:
                input_data = self.warehouse.read_table(spec.parent)
            elif isinstance(self.source, Sources):
                input_data = self.source
            else:
                input_data = _broadcast_small_dimensions(
                    read_csv_sources(self.warehouse.spark, self.source, self.multiline)
                )
            df = spec.make(input_data, self.rules)
            output_df = (
                df.sortWithinPartitions(spec.clustered_by) if spec.clustered_by else df
            )
            return self.warehouse.write_table(name, output_df)
        except Exception as error:
            raise StageFailed(spec.stage, name, error) from error

    def is_current(self, name: str) -> bool:
        """Return whether the table is complete and no ancestor has been overwritten since it was built."""
        finished_at = self.warehouse.finished_at(name)
        parent = PUBLISHED_TABLES[name].parent
        if finished_at is None:
            return False
        return parent is None or (
            self.is_current(parent)
            and self.warehouse.finished_at(parent) <= finished_at
        )

    def remaining_stages(self) -> tuple[int, ...]:
        """Return the first stage with an incomplete or stale table, and all later stages."""
        for index, stage in enumerate(STAGES):
            if not all(self.is_current(name) for name in _tables_in_stage(stage)):
                return STAGES[index:]
        return ()

    def run(self, stages: Iterable[int] = STAGES) -> DataFrame:
        """Run the stages in order, stopping at the first failure, and summarize every written or up-to-date table."""
        written_tables = {
            name: table
            for stage in sorted(stages)
            for name, table in self._build_stage(stage).items()
        }
        current_names = [
            name
            for name in PUBLISHED_TABLES
            if name in written_tables or self.is_current(name)
        ]
        return union_all(
            self._describe(name, written_tables.get(name)) for name in current_names
        )

    def resume(self) -> DataFrame:
        """Skip the completed stages and run the remaining ones."""
        return self.run(self.remaining_stages())

    def _build_stage(self, stage: int) -> dict[str, DataFrame]:
        """Build a stage's tables in dependency order, running independent builds concurrently."""
        built_tables: dict[str, DataFrame] = {}
        while pending := [
            name for name in _tables_in_stage(stage) if name not in built_tables
        ]:
            ready = [
                name for name in pending if PUBLISHED_TABLES[name].parent not in pending
            ]
            build_tasks = [partial(self.build_table, name) for name in ready]
            built_tables.update(
                zip(ready, run_concurrently(self.warehouse.spark, build_tasks))
            )
        return built_tables

    def _describe(self, name: str, written_table: DataFrame | None) -> DataFrame:
        table = (
            self.warehouse.read_table(name) if written_table is None else written_table
        )
        return table.select(
            F.lit(name).alias("table_name"),
            F.lit(PUBLISHED_TABLES[name].stage).alias("stage"),
            F.lit("kept" if written_table is None else "written").alias("status"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )


def rebuild_all(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    rules: Rules = PUBLISHED_RULES,
) -> DataFrame:
    """Rebuild all ten Parquet tables from the three CSV sources and return their row and column counts."""
    report = Rebuild(source_root, Warehouse(spark, output_root), rules).run()
    return report.select("table_name", "row_count", "column_count")
