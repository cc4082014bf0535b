"""Queries for ledger ingestion and change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.dates import as_utc_instant
from stocktide.jobs.ledger import apply_changes, load_lines
from stocktide.jobs.refresh import IncrementalSummary
from stocktide.plans import sql
from stocktide.plans.inputs import read_ledger_rows
from stocktide.schemas import SUMMARY_MEASURES, SUMMARY_KEY
from stocktide.scratch import create_scratch_folder
from stocktide.sources.exports import read_export
from stocktide.sources.ledger import ledger_table


def ledger_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text lines into a new ledger table and return each line's status and parsed row."""
    ledger = ledger_table(spark, create_scratch_folder(spark, "ledger"))
    load_result = load_lines(read_export(spark, data_dir, "stock_lines"), ledger)
    return load_result.per_line().withColumn("stock_date", as_utc_instant("stock_date"))


LEDGER_LOAD_FILES_SQL = r"""
WITH fields AS (SELECT line_id, string_split(line_text, chr(9)) AS f FROM stock_lines),
typed AS (
    SELECT line_id, len(f) AS field_count, f[2] AS warehouse_id, f[3] AS item_name,
           CASE WHEN regexp_full_match(f[1], '[1-9]\d{3}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(f[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS stock_date,
           [CASE WHEN q = '' THEN 0 WHEN regexp_full_match(q, '-?\d+') THEN try_cast(q AS int) END
            FOR q IN f[4:6]] AS quantities,
           CASE WHEN f[7] = '' THEN 0 WHEN regexp_full_match(f[7], '-?\d{1,8}(\.\d\d?)?')
                THEN try_cast(f[7] AS decimal(10, 2)) END::decimal(10, 2) AS unit_value
    FROM fields
),
judged AS (
    SELECT line_id, CASE
        WHEN field_count IS DISTINCT FROM 7 THEN 'bad_shape'
        WHEN stock_date IS NULL THEN 'bad_date'
        WHEN '' IN (replace(warehouse_id, ' ', ''), replace(item_name, ' ', ''))
             OR greatest(length(warehouse_id), length(item_name)) > 45 THEN 'bad_name'
        WHEN list_count(quantities) < 3 OR unit_value IS NULL THEN 'bad_number'
        ELSE 'loaded' END AS status
    FROM typed
)
SELECT j.line_id, status, stock_date, warehouse_id, item_name,
       quantities[1] AS opening_stock, quantities[2] AS receipts, quantities[3] AS issues, unit_value
FROM judged j LEFT JOIN typed t ON t.line_id = j.line_id AND status = 'loaded'
"""


def ledger_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a central copy of the ledger and return the updated copy."""
    ledger = ledger_table(spark, create_scratch_folder(spark, "ledger"))
    ledger.append(read_ledger_rows(spark, data_dir))
    apply_changes(ledger, read_export(spark, data_dir, "stock_changes"))
    return ledger.read().withColumn("stock_date", as_utc_instant("stock_date"))


LEDGER_APPLY_CHANGES_SQL = f"SELECT * FROM {sql.CHANGED_LEDGER}"


def global_stock_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored summary from the change feed and return the affected dates and items."""
    summary = IncrementalSummary(
        create_scratch_folder(spark, "summary"), read_ledger_rows(spark, data_dir)
    )
    updated_df = summary.apply(read_export(spark, data_dir, "stock_changes"))
    return updated_df.select(*SUMMARY_KEY, "old_total_rec", *SUMMARY_MEASURES)


GLOBAL_STOCK_REFRESH_SQL = f"""
WITH touched AS (
    SELECT stock_date::date AS stock_date, item_name FROM item_stock SEMI JOIN stock_changes USING (id)
    UNION SELECT stock_date::date, item_name FROM {sql.CHANGED_ROWS}
)
SELECT stock_date, item_name, coalesce(earlier.total_rec, 0) AS old_total_rec,
       {", ".join(f"coalesce(later.{measure}, 0) AS {measure}" for measure in SUMMARY_MEASURES)}
FROM touched
LEFT JOIN {sql.summary_sql("item_stock")} earlier USING (stock_date, item_name)
LEFT JOIN {sql.summary_sql(sql.CHANGED_LEDGER)} later USING (stock_date, item_name)
"""
