"""The visit statistics table: the total duration per closed hour and last action."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.period import Period
from stocktide.schemas import VISIT_STATS
from stocktide.sources.folders import Location
from stocktide.sources.table import Table


class VisitStats(Protocol):
    spark: SparkSession

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the hourly rows within `period`, or all rows if it is None."""

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. A null `id` is replaced with a generated one, greater than all previous ids."""


class ParquetVisitStats(VisitStats):
    """Visit statistics stored as Parquet on a shared file system, partitioned by day."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.table = Table(
            spark, path, VISIT_STATS, F.to_date("interval_timestamp"), numbered=True
        )

    def create(self) -> None:
        self.table.create()

    def read(self, period: Period | None = None) -> DataFrame:
        snapshot = self.table.snapshot(must_exist=True)
        return snapshot.read(snapshot.days_in(period))

    def append(self, df: DataFrame) -> None:
        self.table.append(df)
