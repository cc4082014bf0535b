"""Queries for publishing lake summaries to the central table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.jobs.catch_up import run_catch_up
from stocktide.jobs.nightly import run_nightly
from stocktide.jobs.publish import (
    count_summaries_by_date,
    deduplicate,
    publish,
    publish_rows,
)
from stocktide.operators.central import count_duplicates_per_key, find_range_violations
from stocktide.operators.consolidation import preview, summarize
from stocktide.period import Period
from stocktide.plans import inputs, sql
from stocktide.plans.inputs import PERIOD
from stocktide.schemas import SUMMARY_MEASURES, SUMMARY_KEY
from stocktide.scratch import create_scratch_folder
from stocktide.sources.audit import AuditTrail
from stocktide.sources.central import ParquetCentralTable
from stocktide.sources.exports import export_path, read_export


def summary_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Preview the first `count` rows of the lake summary, ordered by date and item, before publishing."""
    return preview(read_export(spark, data_dir, "stock_lake"), count)


SUMMARY_PREVIEW_SQL = f"SELECT * FROM {sql.summary_sql('stock_lake')} ORDER BY stock_date, item_name LIMIT 20"


def summary_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger summary values that overflow the central table's narrower column types."""
    return find_range_violations(summarize(inputs.read_ledger_rows(spark, data_dir)))


SUMMARY_RANGE_VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT stock_date, item_name,
           unnest({[*SUMMARY_MEASURES, "item_name"]}) AS column_name,
           unnest([{", ".join(SUMMARY_MEASURES)}, length(item_name)]::decimal(38, 2)[]) AS amount
    FROM {sql.summary_sql("item_stock")}
)
WHERE CASE column_name
    WHEN 'item_name' THEN amount > 45
    WHEN 'closing_value' THEN abs(amount) > 99999999.99
    ELSE amount NOT BETWEEN -2147483648 AND 2147483647 END
"""


def global_stock_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the entire lake into a new central table and return that table."""
    central = inputs.create_empty_central(spark)
    publish(inputs.restore_lake(spark, data_dir), central)
    return central.read().withColumn("stock_date", stock_day())


def global_stock_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the central table's summary rows per date."""
    return count_summaries_by_date(
        ParquetCentralTable(spark, export_path(data_dir, "global_stock"))
    )


GLOBAL_STOCK_BROWSE_SQL = (
    f"SELECT stock_date, count(*) AS records FROM {sql.CENTRAL} GROUP BY stock_date"
)


def global_stock_rerun(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Append the summary to an existing central table `runs` times and count duplicates per date and item."""
    central = inputs.restore_central(spark, data_dir)
    audit = AuditTrail(spark, create_scratch_folder(spark, "audit"))
    for _ in range(runs):
        publish_rows(read_export(spark, data_dir, "stock_lake"), central, audit)
    return count_duplicates_per_key(central.read())


GLOBAL_STOCK_RERUN_SQL = f"""
WITH published AS {sql.publishable_summary_sql("stock_lake")}
SELECT stock_date, item_name, count(*) AS records, count(*) AS distinct_ids,
       sum(closing_value) AS closing_value
FROM (SELECT * EXCLUDE (id) FROM {sql.CENTRAL} UNION ALL FROM published UNION ALL FROM published)
GROUP BY ALL
"""


def global_stock_replace_period(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Publish a period, overwriting the central table's rows for those dates, and return the table."""
    central = inputs.restore_central(spark, data_dir)
    publish(inputs.restore_lake(spark, data_dir), central, period, mode="replace")
    return central.read().select(stock_day(), "item_name", *SUMMARY_MEASURES)


GLOBAL_STOCK_REPLACE_PERIOD_SQL = f"""
SELECT * EXCLUDE (id) FROM {sql.CENTRAL} WHERE NOT {sql.IN_PERIOD}
UNION ALL SELECT * FROM {sql.publishable_summary_sql("stock_lake")} WHERE {sql.IN_PERIOD}
"""


def global_stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the central table, upsert the lake summary, and report which ids were preserved."""
    central = inputs.restore_central(spark, data_dir)
    audit = AuditTrail(spark, create_scratch_folder(spark, "audit"))
    deduplicate(central)
    old_id = F.when(F.col("id") <= central.table.snapshot().last_id, F.col("id"))
    publish_rows(
        read_export(spark, data_dir, "stock_lake"), central, audit, mode="upsert"
    )
    return central.read().select(
        stock_day(), "item_name", old_id.alias("old_id"), *SUMMARY_MEASURES
    )


GLOBAL_STOCK_UPSERT_SQL = f"""
SELECT stock_date, item_name, id AS old_id,
       {", ".join(f"coalesce(fresh.{measure}, kept.{measure}) AS {measure}" for measure in SUMMARY_MEASURES)}
FROM {sql.LATEST_CENTRAL} kept
FULL JOIN {sql.publishable_summary_sql("stock_lake")} fresh USING ({", ".join(SUMMARY_KEY)})
"""


def global_stock_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the central table, returning the latest row and original row count per date and item."""
    return deduplicate(inputs.restore_central(spark, data_dir)).withColumn(
        "stock_date", stock_day()
    )


GLOBAL_STOCK_DEDUPLICATE_SQL = f"""
SELECT * FROM {sql.LATEST_CENTRAL} JOIN (
    SELECT stock_date, item_name, count(*) AS copies,
           count(DISTINCT ({", ".join(SUMMARY_MEASURES)})) > 1 AS conflicting
    FROM {sql.CENTRAL}
    GROUP BY ALL
) USING (stock_date, item_name)
"""


def stock_consolidation_end_to_end(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Run the nightly pipeline against an existing central table and return the table's totals per date."""
    source = inputs.open_ledger_source(spark, data_dir)
    central = inputs.restore_central(spark, data_dir)
    return run_nightly(source, period, inputs.create_empty_lake(spark), central).listing


STOCK_CONSOLIDATION_END_TO_END_SQL = f"""
SELECT stock_date, count(*) AS records, sum(total_rec)::bigint AS total_rec,
       sum(closing_stock)::bigint AS closing_stock, sum(closing_value) AS closing_value
FROM (SELECT * EXCLUDE (id) FROM {sql.CENTRAL} UNION ALL FROM {sql.publishable_summary_sql(sql.UPLOADED_ROWS)})
GROUP BY stock_date
"""


def nightly_all_sites(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Run the nightly pipeline for all sites in replace mode, skipping failed sites, and return the central table."""
    lake = inputs.restore_lake(spark, data_dir)
    central = inputs.restore_central(spark, data_dir)
    run_nightly(
        inputs.load_sites(spark, data_dir), period, lake, central, mode="replace"
    )
    return central.read().select(stock_day(), "item_name", *SUMMARY_MEASURES)


NIGHTLY_ALL_SITES_SQL = f"""
WITH working AS (SELECT warehouse_id FROM warehouse_sites WHERE is_online AND {sql.HAS_WAREHOUSE}),
afterwards AS (
    SELECT * FROM stock_lake ANTI JOIN working USING (warehouse_id) WHERE {sql.IN_PERIOD}
    UNION ALL SELECT * FROM {sql.UPLOADED_ROWS} SEMI JOIN working USING (warehouse_id)
)
SELECT * EXCLUDE (id) FROM {sql.CENTRAL} WHERE NOT {sql.IN_PERIOD}
UNION ALL FROM {sql.publishable_summary_sql("afterwards")}
"""


def global_stock_catch_up(
    spark: SparkSession, data_dir: str, open_from: date = PERIOD.first
) -> DataFrame:
    """Upload all new rows, rebuild and republish the affected open dates, and return the central table."""
    central = inputs.restore_central(spark, data_dir)
    run_catch_up(
        inputs.open_ledger_source(spark, data_dir),
        inputs.restore_lake(spark, data_dir),
        central,
        open_from,
    )
    return central.read().select(stock_day(), "item_name", *SUMMARY_MEASURES)


GLOBAL_STOCK_CATCH_UP_SQL = f"""
WITH added AS (
    SELECT {sql.LAKE_COLUMNS}
    FROM item_stock LEFT JOIN (SELECT warehouse_id, max(id) AS mark FROM stock_lake GROUP BY 1) USING (warehouse_id)
    WHERE {sql.HAS_WAREHOUSE} AND (mark IS NULL OR id > mark) AND stock_date >= DATE '2021-06-01'
),
whole AS (
    FROM {sql.LEDGER_BY_DAY} WHERE {sql.HAS_WAREHOUSE}
    UNION ALL FROM stock_lake ANTI JOIN item_stock USING (warehouse_id) WHERE warehouse_id <> ''
)
SELECT * EXCLUDE (id) FROM {sql.CENTRAL} ANTI JOIN added USING (stock_date)
UNION ALL
SELECT * FROM {sql.publishable_summary_sql("whole")} SEMI JOIN added USING (stock_date)
"""
