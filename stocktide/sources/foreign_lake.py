"""A lake written by an external system, containing only Parquet in `STOCK_DATE=<day>/WAREHOUSE_ID=<id>/` partitions."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.errors import StoreNotFoundError
from stocktide.period import Period
from stocktide.schemas import FOREIGN_LAKE, LAKE
from stocktide.sources.folders import Folder, Location
from stocktide.sources.parquet import conform_to_schema, read_folders

DATE_PREFIX = "STOCK_DATE="


class ForeignLake:
    """A read-only external lake. Its ids are 32-bit and local to each warehouse, so they are not a unique key."""

    def __init__(self, spark: SparkSession, path: Location):
        self.folder = Folder(spark, path)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read rows conformed to the lake schema. If `period` is given, other date partitions are pruned before listing."""
        names = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        if not self.folder.exists() or not all(
            name.startswith(DATE_PREFIX) for name in names
        ):
            raise StoreNotFoundError(
                f"there is no lake of {DATE_PREFIX} folders at {self.folder}"
            )
        if period is not None:
            names = [
                name
                for name in names
                if str(period.first)
                <= name.removeprefix(DATE_PREFIX)
                <= str(period.last)
            ]
        df = read_folders(
            self.folder.spark,
            FOREIGN_LAKE,
            [self.folder / name for name in names],
            base=self.folder,
        )
        return conform_to_schema(df.toDF(*map(str.lower, df.columns)), LAKE)
