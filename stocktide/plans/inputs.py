"""Default dates and readers for the named queries, and working copies of exported tables for those that run jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators.reports import deduplicate_reports
from stocktide.period import Period
from stocktide.schemas import FOREIGN_LAKE, LAKE_PARTITION_COLUMNS
from stocktide.scratch import create_scratch_folder
from stocktide.sources.central import ParquetCentralTable
from stocktide.sources.exports import export_path, read_export
from stocktide.sources.foreign_lake import ForeignLake
from stocktide.sources.lake import Lake
from stocktide.sources.ledger import ParquetLedger, LedgerFilter
from stocktide.sources.parquet import (
    cluster_by,
    conform_to_schema,
    read_in_small_splits,
    write_partitions,
)
from stocktide.sources.sites import Sites
from stocktide.sources.visit_stats import ParquetVisitStats

PERIOD = Period(date(2021, 6, 1), date(2021, 6, 3))
CLOSED_MONTH = Period(date(2021, 5, 1), date(2021, 5, 31))
LAST_TRAINING_DAY = date(2021, 5, 30)
HUB = "Ostrevane"


def read_ledger_rows(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the ledger rows, optionally filtered to a period."""
    if period is None:
        return read_export(spark, data_dir, "item_stock")
    return open_ledger_source(spark, data_dir).read(LedgerFilter(period))


def read_ledger_for_grouping(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the ledger rows in small input splits, for grouping by warehouse, item and day.

    That aggregation barely reduces the row count, so each task's input is kept small.
    """
    return read_in_small_splits(
        spark, lambda session: read_ledger_rows(session, data_dir, period)
    )


def read_deduplicated_reports(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the deduplicated reports, optionally filtered to a period."""
    return deduplicate_reports(read_ledger_for_grouping(spark, data_dir, period))


def open_ledger_source(spark: SparkSession, data_dir: str) -> ParquetLedger:
    return ParquetLedger(spark, export_path(data_dir, "item_stock"))


def load_sites(spark: SparkSession, data_dir: str) -> Sites:
    """Load the warehouse sites, all using the same exported ledger as their source."""
    sites_df = read_export(spark, data_dir, "warehouse_sites").withColumn(
        "source", F.lit("export")
    )
    return Sites(sites_df, {"export": open_ledger_source(spark, data_dir)})


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_folder(spark, "lake"))


def restore_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Restore the lake from its export, partitioned by date and warehouse."""
    lake = create_empty_lake(spark)
    lake.append(read_export(spark, data_dir, "stock_lake"))
    return lake


def restore_foreign_lake(spark: SparkSession, data_dir: str) -> ForeignLake:
    """Restore the external system's lake from its export, using that system's schema and partition layout."""
    legacy_df = read_export(spark, data_dir, "legacy_lake").withColumnRenamed(
        "local_id", "id"
    )
    folder = create_scratch_folder(spark, "foreign-lake")
    partition_columns = [name.upper() for name in LAKE_PARTITION_COLUMNS]
    write_partitions(
        cluster_by(conform_to_schema(legacy_df, FOREIGN_LAKE), partition_columns),
        folder,
        partition_columns,
        sort_by="ID",
    )
    return ForeignLake(spark, folder)


def create_empty_central(spark: SparkSession) -> ParquetCentralTable:
    return ParquetCentralTable(spark, create_scratch_folder(spark, "central"))


def restore_central(spark: SparkSession, data_dir: str) -> ParquetCentralTable:
    """Restore the central table from its export, preserving the original ids."""
    central_table = create_empty_central(spark)
    central_table.append(read_export(spark, data_dir, "global_stock"))
    return central_table


def restore_visit_stats(spark: SparkSession, data_dir: str) -> ParquetVisitStats:
    """Restore the visit statistics table from its export, preserving the original ids."""
    stats_table = ParquetVisitStats(spark, create_scratch_folder(spark, "visit-stats"))
    stats_table.append(read_export(spark, data_dir, "visit_stats"))
    return stats_table
