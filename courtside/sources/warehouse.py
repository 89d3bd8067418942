"""Read and write named Parquet tables under a common root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtside.filesystem import get_commit_timestamp
from courtside.scaling.scratch import create_scratch_folder


class UnfinishedTable(RuntimeError):
    """Raised when a table is missing or its write was never committed."""


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under ``root``, each stored in a folder named after the table."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def finished_at(self, name: str) -> int | None:
        """Return the table's commit time in epoch milliseconds, or ``None`` if it is missing or incomplete."""
        return get_commit_timestamp(self.spark, self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a committed table."""
        if self.finished_at(name) is None:
            raise UnfinishedTable(f"no finished table at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the named table, overwriting any existing data, and return a scan of the written files."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))
