"""Stock aggregations across warehouses, regions, months, supply trees and item families."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import consolidation, hierarchies
from stocktide.period import Period
from stocktide.plans import sql
from stocktide.plans.inputs import (
    PERIOD,
    read_deduplicated_reports,
    read_ledger_rows,
    read_ledger_for_grouping,
)
from stocktide.sources.exports import read_export


def closing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing stock and closing value of every ledger row."""
    return consolidation.closing_positions(read_ledger_rows(spark, data_dir))


CLOSING_POSITION_SQL = f"""
SELECT id, stock_date, warehouse_id, item_name,
       {sql.CLOSING_STOCK} AS closing_stock, {sql.CLOSING_VALUE} AS closing_value
FROM {sql.LEDGER_BY_DAY}
"""


def global_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements, closing stock and closing value by date and item across all warehouses."""
    return consolidation.summarize(read_ledger_rows(spark, data_dir))


GLOBAL_STOCK_SUMMARY_SQL = f"SELECT * FROM {sql.summary_sql('item_stock')}"


def global_stock_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global stock summary after normalizing names and deduplicating reports."""
    return consolidation.summarize_clean(read_ledger_for_grouping(spark, data_dir))


CLEAN_REPORTS_SQL = f"""(
    SELECT * FROM (
        SELECT * REPLACE ({sql.normalized_name_sql("warehouse_id")} AS warehouse_id, {sql.normalized_name_sql("item_name")} AS item_name)
        FROM {sql.LEDGER_BY_DAY}
    )
    WHERE warehouse_id <> '' AND item_name <> ''
    QUALIFY id = max(id) OVER (PARTITION BY stock_date, warehouse_id, item_name)
)"""
GLOBAL_STOCK_SUMMARY_CLEAN_SQL = f"""
SELECT * RENAME (item_name AS item_key) FROM {sql.summary_sql(CLEAN_REPORTS_SQL)}
"""


def region_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily stock by warehouse, country and region, with an enterprise-wide total."""
    sites_df = read_export(spark, data_dir, "warehouse_sites")
    return consolidation.roll_up_regions(read_ledger_rows(spark, data_dir), sites_df)


REGION_STOCK_ROLLUP_SQL = f"""
SELECT stock_date,
       CASE WHEN grouping(region_name) = 1 THEN 'all' WHEN grouping(country) = 1 THEN 'region'
            WHEN grouping(warehouse_id) = 1 THEN 'country' ELSE 'warehouse' END AS group_level,
       region_name, country, warehouse_id, count(*) AS total_rec,
       sum({sql.CLOSING_STOCK})::bigint AS closing_stock, sum({sql.CLOSING_VALUE}) AS closing_value
FROM {sql.LEDGER_BY_DAY} LEFT JOIN warehouse_sites USING (warehouse_id)
GROUP BY stock_date, ROLLUP (region_name, country, warehouse_id)
"""


def monthly_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opening stock, movements, closing stock and closing value by month and item."""
    return consolidation.summarize_months(read_deduplicated_reports(spark, data_dir))


MONTHLY_ITEM_SUMMARY_SQL = f"""
WITH marked AS (
    SELECT *, date_trunc('month', stock_date)::date AS month_start,
           stock_date = min(stock_date) OVER holding_month AS is_first,
           stock_date = max(stock_date) OVER holding_month AS is_last
    FROM {sql.DEDUPLICATED_REPORTS}
    WINDOW holding_month AS (PARTITION BY warehouse_id, item_name, date_trunc('month', stock_date))
)
SELECT month_start, item_name, count(DISTINCT warehouse_id) AS warehouses,
       (sum(opening_stock) FILTER (is_first))::bigint AS opening_stock,
       sum(receipts)::bigint AS receipts, sum(issues)::bigint AS issues,
       (sum(closing_stock) FILTER (is_last))::bigint AS closing_stock,
       sum(closing_value) FILTER (is_last) AS closing_value
FROM marked
GROUP BY month_start, item_name
"""


def item_successor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced item to its current successor and sum issues per item family."""
    price_list_df = read_export(spark, data_dir, "item_master")
    return hierarchies.roll_up_successors(
        price_list_df, read_deduplicated_reports(spark, data_dir)
    )


ITEM_SUCCESSOR_ROLLUP_SQL = f"""
WITH RECURSIVE families AS (
    SELECT item_name, item_name AS current_item, 0 AS hops
    FROM item_master
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT item_name FROM item_master)
    UNION ALL
    SELECT m.item_name, current_item, hops + 1 FROM item_master m JOIN families f ON m.replaced_by = f.item_name
),
issued AS (SELECT item_name, sum(issues)::bigint AS issues FROM {sql.DEDUPLICATED_REPORTS} GROUP BY item_name)
SELECT item_name, current_item, hops, coalesce(issues, 0) AS own_issues,
       CASE WHEN current_item IS NOT NULL
            THEN sum(coalesce(issues, 0)) OVER (PARTITION BY current_item) END::bigint AS family_issues
FROM item_master LEFT JOIN families USING (item_name) LEFT JOIN issued USING (item_name)
"""


def supply_tree_stock(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last
) -> DataFrame:
    """Sum each item's stock on `day` across each warehouse and all those it supplies, directly or indirectly."""
    sites_df = read_export(spark, data_dir, "warehouse_sites")
    return hierarchies.roll_up_supply_trees(
        sites_df, read_deduplicated_reports(spark, data_dir, Period(day, day))
    )


SUPPLY_TREE_STOCK_SQL = f"""
WITH RECURSIVE trees AS (
    SELECT warehouse_id AS root, warehouse_id AS member FROM warehouse_sites
    UNION
    SELECT root, warehouse_id FROM trees JOIN warehouse_sites ON supplied_by = member
)
SELECT root AS warehouse_id, item_name, count(*) AS holders,
       coalesce(sum(closing_stock) FILTER (member = root), 0)::bigint AS own_stock,
       sum(closing_stock)::bigint AS tree_stock, sum(closing_value) AS tree_value
FROM trees JOIN {sql.DEDUPLICATED_REPORTS} r ON r.warehouse_id = member
WHERE stock_date = DATE '2021-06-03'
GROUP BY root, item_name
"""
