"""Store the clutch table partitioned by season so that seasons can be backfilled independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sums
from courtside.operators.player_stats import with_season_year
from courtside.scaling.scratch import materialize
from courtside.sources.schemas import CLUTCH_EVENTS, ddl


def _season_partitioned_writer(events: DataFrame) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced so small seasons get one file and large ones are split across tasks."""
    return events.hint("rebalance", "season_year").write.partitionBy("season_year")


@dataclass(frozen=True)
class SeasonTable:
    """Clutch events stored under ``path``, partitioned by ``season_year``."""

    spark: SparkSession
    path: str

    def create(self, clutch_events: DataFrame) -> None:
        """Write all seasons to the table path, which must not already exist."""
        _season_partitioned_writer(with_season_year(clutch_events)).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            ddl(CLUTCH_EVENTS | {"season_year": "int"})
        ).parquet(self.path)

    def backfill(
        self, revised_events: DataFrame, first_season: int, last_season: int
    ) -> DataFrame:
        """Overwrite the partitions from ``first_season`` to ``last_season`` inclusive with the revised events.

        Within the range, new seasons are added and seasons with no revised rows are truncated. Other partitions
        are left untouched. Returns row counts and point totals for every season, before and after the backfill.
        """
        if first_season > last_season:
            raise ValueError(
                f"the first season, {first_season}, is after the last, {last_season}"
            )
        in_range = F.col("season_year").between(first_season, last_season)
        stats_before = materialize(self._sizes("before"))
        backfill_events = materialize(with_season_year(revised_events).filter(in_range))
        _season_partitioned_writer(backfill_events).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path, mode="overwrite")

        stale_seasons = stats_before.filter(in_range).join(
            backfill_events.select("season_year").distinct(), "season_year", "left_anti"
        )
        empty_df = backfill_events.drop("season_year").limit(0)
        for season in stale_seasons.collect():
            empty_df.write.parquet(
                f"{self.path}/season_year={season.season_year}", mode="overwrite"
            )

        partition_stats = stats_before.unionByName(
            self._sizes("after"), allowMissingColumns=True
        )
        metric_cols = ["rows_before", "rows_after", "points_before", "points_after"]
        is_refreshed = in_range.eqNullSafe(True).alias("refreshed")
        return (
            partition_stats.groupBy("season_year", is_refreshed)
            .agg(*sums(*metric_cols))
            .fillna(0, metric_cols)
        )

    def _sizes(self, suffix: str) -> DataFrame:
        by_season = self.read().groupBy("season_year")
        return by_season.agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum("points").alias(f"points_{suffix}"),
        )
