"""The central table, to which the consolidated summary is published."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.period import Period
from stocktide.schemas import CENTRAL
from stocktide.sources import merge
from stocktide.sources.folders import Location
from stocktide.sources.table import Table


class CentralTable(Protocol):
    """A table with the central schema and atomic writes. Rows with a null `id` are assigned a new, higher one."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to a period."""

    def row_counts(self) -> DataFrame:
        """Return the row count (`records`) per `stock_date`, computed at the source."""
        return self.read().groupBy("stock_date").agg(F.count("*").alias("records"))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing rows with the same date and item."""

    def replace(self, period: Period | None, df: DataFrame) -> None:
        """Overwrite a period with `df`, or the whole table if `period` is None."""

    def upsert(self, df: DataFrame) -> None:
        """Update existing rows by id, and insert rows that have no id."""


class ParquetCentralTable(CentralTable):
    """A central table on a shared file system, partitioned by day. Can also read an export named `*.parquet`."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = Table(spark, path, CENTRAL, stock_day(), numbered=True)

    def create(self) -> None:
        self.table.create()

    def read(self, period: Period | None = None) -> DataFrame:
        if self.table.folder.name.endswith(".parquet") and not self.table.exists():
            export_df = self.table.spark.read.schema(CENTRAL).parquet(
                self.table.folder.path
            )
            return export_df if period is None else export_df.filter(period.covers())
        snapshot = self.table.snapshot(must_exist=True)
        return snapshot.read(snapshot.days_in(period))

    def append(self, df: DataFrame) -> None:
        self.table.append(df)

    def replace(self, period: Period | None, df: DataFrame) -> None:
        snapshot = self.table.snapshot()
        snapshot.commit(df, replacing=snapshot.days_in(period))

    def upsert(self, df: DataFrame) -> None:
        merge.upsert(self.table.snapshot(), df, ["id"])
