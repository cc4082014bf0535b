"""The archive: old lake rows compacted into fewer, larger files in `month=<yyyy-MM>/` partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.schemas import LAKE
from stocktide.sources.folders import Folder, Location, RemovableFolder
from stocktide.sources.parquet import cluster_by, read_folders, write_partitions


class Archive:
    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        return read_folders(self.spark, LAKE, self.folder.children("month="))

    def stage(self, df: DataFrame) -> Archive:
        """Write lake rows to a staging folder hidden from readers, and return it as an `Archive`."""
        staging = RemovableFolder(self.folder / "_staging", "archive")
        monthly_df = cluster_by(df, ["stock_date"]).withColumn(
            "month", F.date_format("stock_date", "yyyy-MM")
        )
        write_partitions(monthly_df, staging, ["month"], sort_by="stock_date")
        return Archive(self.spark, staging)
