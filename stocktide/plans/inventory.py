"""Inventory queries for stock levels, days of cover and rebalancing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import inventory
from stocktide.period import Period
from stocktide.plans import sql
from stocktide.plans.inputs import (
    CLOSED_MONTH,
    PERIOD,
    read_deduplicated_reports,
    read_ledger_rows,
)


def stock_on_hand_as_of(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last
) -> DataFrame:
    """Compute enterprise-wide stock per item from each warehouse's latest report as of `day`."""
    return inventory.stock_as_of(read_ledger_rows(spark, data_dir), day)


STOCK_ON_HAND_AS_OF_SQL = f"""
SELECT item_name, count(*) AS warehouses,
       count(*) FILTER (stock_date < DATE '2021-06-03') AS stale_warehouses, min(stock_date) AS oldest_date,
       sum(closing_stock)::bigint AS closing_stock, sum(closing_value) AS closing_value
FROM (
    SELECT * FROM {sql.DEDUPLICATED_REPORTS}
    WHERE stock_date <= DATE '2021-06-03'
    QUALIFY stock_date = max(stock_date) OVER (PARTITION BY warehouse_id, item_name)
)
GROUP BY item_name
"""


def ledger_daily_fill(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_MONTH
) -> DataFrame:
    """Return daily stock per warehouse and item for a period, forward-filling days without a report."""
    return inventory.forward_fill_days(read_ledger_rows(spark, data_dir), period)


LEDGER_DAILY_FILL_SQL = f"""
WITH days AS (
    SELECT warehouse_id, item_name, DATE '2021-05-01' + unnest(range(31))::int AS stock_date
    FROM (SELECT DISTINCT warehouse_id, item_name FROM item_stock)
)
SELECT d.stock_date, d.warehouse_id, d.item_name, closing_stock, unit_value,
       (d.stock_date - r.stock_date)::int AS age_days
FROM days d ASOF JOIN {sql.DEDUPLICATED_REPORTS} r
    ON d.warehouse_id = r.warehouse_id AND d.item_name = r.item_name AND d.stock_date >= r.stock_date
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which a warehouse closed with an item out of stock."""
    return inventory.stockout_spells(read_deduplicated_reports(spark, data_dir))


STOCKOUT_SPELLS_SQL = f"""
WITH reports AS {sql.DEDUPLICATED_REPORTS},
spells AS (
    SELECT warehouse_id, item_name, min(stock_date) AS first_date, max(stock_date) AS last_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date)::int AS place
        FROM reports WHERE closing_stock <= 0
    )
    GROUP BY warehouse_id, item_name, stock_date - place
)
SELECT s.*, (last_date - first_date + 1)::int AS day_count,
       CASE WHEN r.stock_date IS NULL THEN 'open' WHEN r.stock_date = last_date + 1 THEN 'restock'
            ELSE 'gap' END AS ended_by
FROM spells s ASOF LEFT JOIN reports r
    ON s.warehouse_id = r.warehouse_id AND s.item_name = r.item_name AND s.last_date < r.stock_date
"""


def overnight_stock_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose opening stock differs from the previous day's closing stock.

    These discrepancies explain why consolidated totals don't reconcile from one day to the next.
    """
    return inventory.find_overnight_discrepancies(
        read_deduplicated_reports(spark, data_dir)
    )


OVERNIGHT_STOCK_DIFFERENCES_SQL = f"""
WITH reports AS {sql.DEDUPLICATED_REPORTS},
eves AS (SELECT stock_date + 1 AS stock_date, warehouse_id, item_name, closing_stock AS previous_closing FROM reports)
SELECT stock_date, warehouse_id, item_name, previous_closing, opening_stock,
       opening_stock - previous_closing AS difference, (difference * unit_value)::decimal(38, 2) AS difference_value
FROM reports JOIN eves USING (stock_date, warehouse_id, item_name)
WHERE difference <> 0
"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per warehouse, item and day from closing stock and the trailing week's issue rate."""
    return inventory.days_of_cover(read_deduplicated_reports(spark, data_dir))


DAYS_OF_COVER_SQL = f"""
SELECT *, CASE WHEN week_issues <= 0 THEN NULL WHEN closing_stock <= 0 THEN 0
               ELSE closing_stock * days_reported / week_issues END::double AS cover_days
FROM (
    SELECT stock_date, warehouse_id, item_name, closing_stock,
           (count(*) OVER past_week)::int AS days_reported, (sum(issues) OVER past_week)::bigint AS week_issues
    FROM {sql.DEDUPLICATED_REPORTS}
    WINDOW past_week AS (
        PARTITION BY warehouse_id, item_name ORDER BY stock_date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    )
)
"""


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket on-hand stock per warehouse and item by days since receipt, to identify slow-moving stock."""
    return inventory.stock_age(read_deduplicated_reports(spark, data_dir))


STOCK_AGE_SQL = f"""
WITH reports AS {sql.DEDUPLICATED_REPORTS},
latest AS (
    SELECT warehouse_id, item_name, stock_date AS last_day, closing_stock AS on_hand FROM reports
    QUALIFY stock_date = max(stock_date) OVER (PARTITION BY warehouse_id, item_name) AND closing_stock > 0
),
covered AS (
    SELECT warehouse_id, item_name, last_day, on_hand,
           least(on_hand, sum(greatest(receipts, 0) * (last_day - stock_date <= 7)::int))::bigint AS in_week,
           least(on_hand, sum(greatest(receipts, 0) * (last_day - stock_date <= 30)::int))::bigint AS in_month,
           least(on_hand, sum(greatest(receipts, 0)))::bigint AS ever,
           max(stock_date) FILTER (issues > 0) AS last_issue_date
    FROM latest JOIN reports USING (warehouse_id, item_name)
    GROUP BY warehouse_id, item_name, last_day, on_hand
)
SELECT warehouse_id, item_name, last_day AS stock_date, on_hand AS closing_stock, in_week AS units_0_7,
       in_month - in_week AS units_8_30, ever - in_month AS units_over_30, on_hand - ever AS units_undated,
       last_issue_date
FROM covered
"""


def issues_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days on which a warehouse's issues of an item were far above or below their median."""
    return inventory.find_issue_outliers(read_deduplicated_reports(spark, data_dir))


ISSUES_OUTLIERS_SQL = f"""
WITH reports AS {sql.DEDUPLICATED_REPORTS},
medians AS (
    SELECT warehouse_id, item_name, list(issues ORDER BY issues)[(count(*) + 1) // 2] AS median_issues
    FROM reports GROUP BY warehouse_id, item_name HAVING count(*) >= 14
),
gaps AS (
    SELECT *, abs(issues::bigint - median_issues) AS gap FROM reports JOIN medians USING (warehouse_id, item_name)
),
usual AS (
    SELECT warehouse_id, item_name, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
    FROM gaps GROUP BY warehouse_id, item_name
)
SELECT id, stock_date, warehouse_id, item_name, issues, median_issues, median_gap
FROM gaps JOIN usual USING (warehouse_id, item_name)
WHERE gap > 10 * greatest(median_gap, 1)
"""


def stock_rebalancing(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last
) -> DataFrame:
    """Propose transfers from warehouses with more than a week of cover for an item to those with less."""
    trailing_week = Period.ending(day, inventory.DAYS_PER_WEEK)
    return inventory.propose_transfers(
        read_deduplicated_reports(spark, data_dir, trailing_week), day
    )


STOCK_REBALANCING_SQL = f"""
WITH balances AS (
    SELECT warehouse_id, item_name,
           greatest(arg_max(closing_stock, stock_date), 0) - greatest(sum(issues), 0) AS balance
    FROM {sql.DEDUPLICATED_REPORTS}
    WHERE stock_date BETWEEN DATE '2021-05-28' AND DATE '2021-06-03'
    GROUP BY warehouse_id, item_name
    HAVING max(stock_date) = DATE '2021-06-03'
),
queues AS (
    SELECT *, sum(abs(balance)) OVER (
        PARTITION BY item_name, sign(balance) ORDER BY abs(balance) DESC, warehouse_id
    ) AS reach
    FROM balances
)
SELECT item_name, g.warehouse_id AS from_warehouse, t.warehouse_id AS to_warehouse,
       (least(g.reach, t.reach) - greatest(g.reach - g.balance, t.reach + t.balance))::bigint AS units
FROM queues g JOIN queues t USING (item_name)
WHERE g.balance > 0 AND t.balance < 0 AND units > 0
"""
