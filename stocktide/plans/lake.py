"""Queries for reading and maintaining the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.compaction import compact
from stocktide.jobs.query import LAKE_VIEW, query_lake
from stocktide.jobs.retention import archive_before
from stocktide.operators.totals import (
    describe_columns,
    compute_partition_totals,
    with_version_count,
)
from stocktide.period import Period
from stocktide.plans import sql
from stocktide.plans.inputs import PERIOD, restore_lake
from stocktide.scratch import create_scratch_folder
from stocktide.sources.archive import Archive


def lake_period_read(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Read a period from the lake, with the date and warehouse partition columns in their declared types."""
    return restore_lake(spark, data_dir).read(period)


LAKE_PERIOD_READ_SQL = f"SELECT * FROM {sql.LAKE} WHERE {sql.IN_PERIOD}"


def lake_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lake column's data type, partition column flag and null count."""
    return describe_columns(restore_lake(spark, data_dir).scan())


LAKE_SCHEMA_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
           {position} > 6 AS is_partition, count(*) - count({name}) AS null_rows
    FROM {sql.LAKE}
    """
    for position, name, data_type in [
        (1, "id", "bigint"),
        (2, "item_name", "string"),
        (3, "opening_stock", "int"),
        (4, "receipts", "int"),
        (5, "issues", "int"),
        (6, "unit_value", "decimal(10,2)"),
        (7, "stock_date", "date"),
        (8, "warehouse_id", "string"),
    ]
)


def lake_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake as a SQL view and count its records."""
    count_sql = f"SELECT count(*) AS total_rec FROM {LAKE_VIEW}"
    return query_lake(restore_lake(spark, data_dir), count_sql)


LAKE_RECORD_COUNT_SQL = "SELECT count(*) AS total_rec FROM stock_lake"


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake and return its rows with the number of distinct versions remaining per id."""
    lake = restore_lake(spark, data_dir)
    compact(lake)
    return with_version_count(lake.read())


LAKE_COMPACTION_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM {sql.LAKE})
"""


def lake_retention(
    spark: SparkSession, data_dir: str, cutoff: date = PERIOD.first
) -> DataFrame:
    """Move partitions before `cutoff` to a monthly archive and return both stores' totals by date and warehouse."""
    lake = restore_lake(spark, data_dir)
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive_before(lake, archive, cutoff)

    def compute_store_totals(store: str, df: DataFrame) -> DataFrame:
        return compute_partition_totals(df, ["total_rec", "closing_value"]).select(
            F.lit(store).alias("store"), "*"
        )

    return compute_store_totals("lake", lake.read()).unionByName(
        compute_store_totals("archive", archive.read())
    )


LAKE_RETENTION_SQL = f"""
SELECT CASE WHEN stock_date < DATE '2021-06-01' THEN 'archive' ELSE 'lake' END AS store,
       stock_date, warehouse_id, count(*) AS total_rec, sum({sql.CLOSING_VALUE}) AS closing_value
FROM {sql.LAKE}
GROUP BY ALL
"""
