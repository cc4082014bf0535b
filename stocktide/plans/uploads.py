"""Queries for extracting ledger rows and uploading them to the lake."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stocktide.jobs.gather import gather
from stocktide.jobs.incremental import upload_new_rows
from stocktide.jobs.upload import backfill, upload, upload_resumably
from stocktide.operators import extraction
from stocktide.operators.totals import (
    compute_partition_totals,
    compute_growth_since_watermarks,
)
from stocktide.period import Period
from stocktide.plans import sql
from stocktide.plans.inputs import (
    HUB,
    PERIOD,
    create_empty_lake,
    read_ledger_rows,
    open_ledger_source,
    load_sites,
    restore_lake,
)
from stocktide.sources.exports import read_export
from stocktide.sources.lake import StagedLoad


def extract_bounds(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each site's min and max ledger id in a period, used as partition bounds for parallel reads."""
    sites_df = read_export(spark, data_dir, "warehouse_sites")
    return extraction.get_site_bounds(
        open_ledger_source(spark, data_dir), sites_df, period
    )


EXTRACT_BOUNDS_SQL = f"""
SELECT warehouse_id, min(id) AS min_id, max(id) AS max_id, max(id) + 1 AS upper_bound
FROM warehouse_sites LEFT JOIN (SELECT * FROM item_stock WHERE {sql.IN_PERIOD}) USING (warehouse_id)
GROUP BY warehouse_id
"""


def extract_slice(
    spark: SparkSession,
    data_dir: str,
    warehouse: str = HUB,
    period: Period = PERIOD,
    ranges: int = 2,
) -> DataFrame:
    """Extract one warehouse's ledger rows for a period in parallel id ranges, with the date as a string."""
    return extraction.extract_warehouse_rows(
        open_ledger_source(spark, data_dir), warehouse, period, ranges
    )


EXTRACT_SLICE_SQL = f"""
SELECT * REPLACE (strftime(stock_date, '%Y-%m-%d') AS stock_date)
FROM item_stock
WHERE warehouse_id = '{HUB}' AND {sql.IN_PERIOD}
"""


def extract_split_points(
    spark: SparkSession, data_dir: str, ranges: int = 8
) -> DataFrame:
    """Compute the ids that split each warehouse's ledger into ranges with roughly equal row counts."""
    return extraction.compute_split_points(read_ledger_rows(spark, data_dir), ranges)


def daily_stock_upload(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Upload a period for all warehouses to a new lake and return the lake's contents."""
    return upload(
        open_ledger_source(spark, data_dir), period, create_empty_lake(spark)
    ).lake.read()


DAILY_STOCK_UPLOAD_SQL = f"SELECT * FROM {sql.UPLOADED_ROWS}"


def upload_report(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Ingest a period from every listed site and report each site's status, id bounds and row count."""
    return gather(
        load_sites(spark, data_dir), period, create_empty_lake(spark)
    ).report()


UPLOAD_REPORT_SQL = f"""
WITH sites AS (
    SELECT warehouse_id,
           CASE WHEN NOT {sql.HAS_WAREHOUSE} THEN 'the warehouse id is blank'
                WHEN is_online IS NOT TRUE THEN 'the database is not known to be online' END AS message
    FROM warehouse_sites
)
SELECT s.warehouse_id,
       CASE WHEN message IS NOT NULL THEN 'failed' WHEN count(id) = 0 THEN 'empty' ELSE 'ok' END AS status,
       min(id) AS min_id, max(id) AS max_id, count(id) AS total_rec, message
FROM sites s LEFT JOIN {sql.UPLOADED_ROWS} u ON u.warehouse_id = s.warehouse_id AND message IS NULL
GROUP BY s.warehouse_id, message
"""


def upload_rerun_append(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Append a period to a lake that already holds part of it and report duplicates per partition."""
    lake = upload(
        open_ledger_source(spark, data_dir), period, restore_lake(spark, data_dir)
    ).lake
    return compute_partition_totals(
        lake.read(), ["total_rec", "distinct_ids", "closing_stock"]
    )


UPLOAD_RERUN_APPEND_SQL = f"""
SELECT stock_date, warehouse_id, count(*) AS total_rec, count(DISTINCT id) AS distinct_ids,
       sum({sql.CLOSING_STOCK})::bigint AS closing_stock
FROM (SELECT * FROM {sql.LAKE} UNION ALL SELECT * FROM {sql.UPLOADED_ROWS})
GROUP BY ALL
"""


def upload_replace_period(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Upload a period, overwriting the partitions for those dates, and return the lake's contents."""
    lake = restore_lake(spark, data_dir)
    upload(open_ledger_source(spark, data_dir), period, lake, mode="replace")
    return lake.read()


UPLOAD_REPLACE_PERIOD_SQL = f"""
SELECT * FROM {sql.LAKE} WHERE NOT {sql.IN_PERIOD}
UNION ALL SELECT * FROM {sql.UPLOADED_ROWS}
"""


def upload_resume_after_stop(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Interrupt and resume an upload, returning partition totals that show each row was loaded exactly once.

    The first run commits the first day and is interrupted with the second day staged but not committed.
    The second run completes the upload, and the third is a no-op.
    """
    source = open_ledger_source(spark, data_dir)
    lake = create_empty_lake(spark)

    def interrupt_on_second_day(load: StagedLoad) -> None:
        if period.first + timedelta(1) in load.dates():
            raise InterruptedError(f"stopped before committing {load.name}")

    with suppress(InterruptedError):
        upload_resumably(
            source, period, lake, "drill", before_commit=interrupt_on_second_day
        )
    for _ in range(2):
        upload_resumably(source, period, lake, "drill")
    return compute_partition_totals(
        lake.read(), ["total_rec", "distinct_ids", "closing_stock", "closing_value"]
    )


UPLOAD_RESUME_AFTER_STOP_SQL = f"""
SELECT stock_date, warehouse_id, count(*) AS total_rec, count(DISTINCT id) AS distinct_ids,
       sum({sql.CLOSING_STOCK})::bigint AS closing_stock, sum({sql.CLOSING_VALUE}) AS closing_value
FROM {sql.UPLOADED_ROWS}
GROUP BY ALL
"""


def upload_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload rows added since each warehouse's last upload and report its watermarks and new row count."""
    upload_result = upload_new_rows(
        open_ledger_source(spark, data_dir), restore_lake(spark, data_dir)
    )
    return compute_growth_since_watermarks(
        upload_result.lake.read(), upload_result.starting_marks()
    )


UPLOAD_INCREMENTAL_SQL = f"""
WITH marks AS (SELECT warehouse_id, max(id) AS old_mark FROM stock_lake GROUP BY 1),
afterwards AS (
    SELECT warehouse_id, id, NULL::date AS added_on FROM stock_lake
    UNION ALL
    SELECT warehouse_id, id, stock_date::date
    FROM item_stock LEFT JOIN marks USING (warehouse_id)
    WHERE old_mark IS NULL OR id > old_mark
)
SELECT warehouse_id, old_mark, max(id) AS new_mark, count(added_on) AS rows_added,
       count(DISTINCT added_on) AS dates_touched, count(*) AS lake_rows
FROM afterwards LEFT JOIN marks USING (warehouse_id)
WHERE {sql.HAS_WAREHOUSE}
GROUP BY ALL
"""


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new lake with the full history, read it back, and return verified control totals per date."""
    return backfill(open_ledger_source(spark, data_dir), create_empty_lake(spark))


LAKE_BACKFILL_SQL = f"""
SELECT stock_date, count(DISTINCT warehouse_id) AS warehouses, count(*) AS total_rec,
       min(id) AS min_id, max(id) AS max_id, sum({sql.CLOSING_VALUE}) AS closing_value
FROM {sql.LEDGER_BY_DAY}
WHERE {sql.HAS_WAREHOUSE}
GROUP BY stock_date
"""
