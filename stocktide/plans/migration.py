"""Queries for migrating from a legacy lake written by another system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.dates import is_on_or_before, stock_day
from stocktide.jobs.central_ledger import CentralLedger
from stocktide.jobs.migration import publish_in_place, migrate_lake
from stocktide.plans import inputs, sql
from stocktide.schemas import SUMMARY_MEASURES
from stocktide.scratch import create_scratch_folder
from stocktide.sources.exports import read_export


def lake_consolidate_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the legacy lake in place, alongside the current lake, and return the new central table."""
    lake = inputs.restore_lake(spark, data_dir)
    central = inputs.create_empty_central(spark)
    publish_in_place(
        inputs.restore_foreign_lake(spark, data_dir), central, lake.audit, lake
    )
    return central.read().select(stock_day(), "item_name", *SUMMARY_MEASURES)


LAKE_CONSOLIDATE_IN_PLACE_SQL = f"""
WITH counted AS (
    FROM {sql.LAKE}
    UNION ALL
    SELECT former.* FROM {sql.FOREIGN_LAKE} former ANTI JOIN {sql.LAKE} present
        ON present.stock_date = former.stock_date AND present.warehouse_id IS NOT DISTINCT FROM former.warehouse_id
)
FROM {sql.publishable_summary_sql("counted")}
"""


def lake_take_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the legacy lake to a new lake, verify control totals, and return the new lake's contents."""
    lake = inputs.create_empty_lake(spark)
    migrate_lake(inputs.restore_foreign_lake(spark, data_dir), lake)
    return lake.read()


LAKE_TAKE_OVER_SQL = f"SELECT * FROM {sql.FOREIGN_LAKE}"


def central_ledger_ids(
    spark: SparkSession, data_dir: str, first_run_to: date = date(2021, 5, 24)
) -> DataFrame:
    """Merge rows with local ids into a central ledger in two runs, assigning stable global surrogate keys."""
    legacy_df = read_export(spark, data_dir, "legacy_lake")
    ledger = CentralLedger(spark, create_scratch_folder(spark, "ledger"))
    ledger.merge(legacy_df.filter(is_on_or_before(first_run_to)))
    ledger.merge(legacy_df)
    return ledger.read()


# Expected result of `central_ledger_ids` without the surrogate keys, whose values are implementation-defined.
CENTRAL_LEDGER_ROWS_SQL = f"""
SELECT * EXCLUDE (row_no),
       CASE WHEN min(stock_date) OVER copies <= DATE '2021-05-24' THEN 1 ELSE 2 END AS first_run
FROM legacy_lake
WHERE {sql.HAS_WAREHOUSE}
WINDOW copies AS (PARTITION BY warehouse_id, local_id)
QUALIFY row_no = max(row_no) OVER copies
"""
