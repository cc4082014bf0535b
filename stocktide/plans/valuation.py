"""Queries for inventory valuation and value distribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import valuation
from stocktide.period import Period
from stocktide.plans import sql
from stocktide.plans.inputs import (
    CLOSED_MONTH,
    PERIOD,
    read_deduplicated_reports,
    read_ledger_rows,
)
from stocktide.sources.exports import read_export


def ledger_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each ledger row's list price and compute the difference between booked and list value."""
    price_list_df = read_export(spark, data_dir, "item_master")
    return valuation.compare_to_list_price(
        read_ledger_rows(spark, data_dir), price_list_df
    )


LEDGER_PRICE_LOOKUP_SQL = f"""
SELECT id, item_name, list_price, {sql.CLOSING_VALUE} AS booked_value,
       ({sql.CLOSING_STOCK} * list_price)::decimal(38, 2) AS list_value, booked_value - list_value AS difference
FROM item_stock LEFT JOIN (SELECT item_name, unit_value AS list_price FROM item_master) USING (item_name)
"""


def unit_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread for items whose unit value differs across warehouses on the same day."""
    return valuation.compute_price_spread(read_deduplicated_reports(spark, data_dir))


UNIT_VALUE_SPREAD_SQL = f"""
SELECT stock_date, item_name, len(prices) AS warehouses, prices[1] AS min_value, median_value,
       prices[-1] AS max_value, len([price FOR price IN prices IF price <> median_value]) AS off_median
FROM (
    SELECT stock_date, item_name, list(unit_value ORDER BY unit_value) AS prices,
           prices[(count(*) + 1) // 2] AS median_value
    FROM {sql.DEDUPLICATED_REPORTS}
    WHERE unit_value > 0
    GROUP BY stock_date, item_name
    HAVING count(DISTINCT unit_value) > 1
)
"""


def unit_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of unit values per warehouse and item for point-in-time valuation."""
    return valuation.build_price_history(read_deduplicated_reports(spark, data_dir))


UNIT_VALUE_HISTORY_SQL = f"""
WITH periods AS (
    SELECT warehouse_id, item_name, min(stock_date) AS valid_from, unit_value, count(*) AS days_reported
    FROM (
        SELECT *, row_number() OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date)
                - row_number() OVER (PARTITION BY warehouse_id, item_name, unit_value ORDER BY stock_date) AS run
        FROM {sql.DEDUPLICATED_REPORTS}
    )
    GROUP BY warehouse_id, item_name, unit_value, run
)
SELECT warehouse_id, item_name, valid_from, lead(valid_from) OVER in_order AS valid_to, unit_value,
       lag(unit_value) OVER in_order AS previous_value, days_reported
FROM periods
WINDOW in_order AS (PARTITION BY warehouse_id, item_name ORDER BY valid_from)
"""


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the latest stock per warehouse and item at moving average cost."""
    return valuation.moving_average_cost(read_deduplicated_reports(spark, data_dir))


MOVING_AVERAGE_COST_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, greatest(opening_stock, 0)::double AS held,
           row_number() OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date) AS place
    FROM {sql.DEDUPLICATED_REPORTS}
),
costs AS (
    SELECT warehouse_id, item_name, stock_date, unit_value::double AS average_cost, closing_stock, place
    FROM days WHERE place = 1
    UNION ALL
    SELECT d.warehouse_id, d.item_name, d.stock_date,
           CASE WHEN receipts > 0 AND unit_value > 0
                THEN (held * average_cost + receipts * unit_value::double) / (held + receipts)
                ELSE average_cost END,
           d.closing_stock, d.place
    FROM costs c
    JOIN days d ON d.warehouse_id = c.warehouse_id AND d.item_name = c.item_name AND d.place = c.place + 1
)
SELECT * EXCLUDE (place), closing_stock * average_cost AS value_at_cost
FROM costs
QUALIFY place = max(place) OVER (PARTITION BY warehouse_id, item_name)
"""


def stock_value_bridge(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_MONTH
) -> DataFrame:
    """Decompose each item's change in consolidated value over a period into volume and price effects."""
    return valuation.compute_value_bridge(read_ledger_rows(spark, data_dir), period)


STOCK_VALUE_BRIDGE_SQL = f"""
WITH reports AS (
    SELECT *, lead(stock_date, 1, 'infinity') OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date) AS until
    FROM {sql.DEDUPLICATED_REPORTS}
),
april AS (FROM reports WHERE stock_date <= DATE '2021-04-30' AND until > DATE '2021-04-30'),
may AS (FROM reports WHERE stock_date <= DATE '2021-05-31' AND until > DATE '2021-05-31'),
items AS (
    SELECT item_name, coalesce(sum(april.closing_value), 0) AS opening_value, sum(may.closing_value) AS closing_value,
           sum(may.closing_stock * coalesce(april.unit_value, may.unit_value)) AS at_old_prices
    FROM may LEFT JOIN april USING (warehouse_id, item_name)
    GROUP BY item_name
)
SELECT item_name, opening_value, at_old_prices - opening_value AS volume_effect,
       closing_value - at_old_prices AS price_effect, closing_value
FROM items
"""


def top_items_by_value(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top `count` items by closing value per warehouse and day."""
    return valuation.get_top_items_by_value(
        read_deduplicated_reports(spark, data_dir), count
    )


TOP_ITEMS_BY_VALUE_SQL = f"""
SELECT stock_date, warehouse_id,
       (row_number() OVER (warehouse_day ORDER BY closing_value DESC, item_name))::int AS item_rank,
       item_name, closing_value,
       closing_value::double / (sum(closing_value) OVER warehouse_day)::double AS value_share
FROM {sql.DEDUPLICATED_REPORTS}
WHERE closing_value > 0
WINDOW warehouse_day AS (PARTITION BY stock_date, warehouse_id)
QUALIFY item_rank <= 5
"""


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by issued value and assign ABC classes by cumulative share."""
    return valuation.assign_abc_classes(read_deduplicated_reports(spark, data_dir))


ITEM_ABC_CLASSES_SQL = f"""
WITH items AS (
    SELECT item_name,
           coalesce(sum(issues::bigint * unit_value) FILTER (issues > 0 AND unit_value > 0), 0) AS issued_value
    FROM {sql.DEDUPLICATED_REPORTS} GROUP BY item_name
),
ranked AS (
    SELECT *, row_number() OVER by_value AS item_rank,
           sum(issued_value) OVER by_value - issued_value AS value_before, sum(issued_value) OVER () AS total
    FROM items
    WINDOW by_value AS (ORDER BY issued_value DESC, item_name)
)
SELECT * EXCLUDE (total),
       CASE WHEN value_before * 5 < total * 4 THEN 'A' WHEN value_before * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inventory turnover per warehouse and item category."""
    return valuation.compute_turnover(
        read_deduplicated_reports(spark, data_dir),
        read_export(spark, data_dir, "item_master"),
    )


INVENTORY_TURNOVER_SQL = f"""
SELECT *, CASE WHEN value_days > 0 THEN issued_value::double * days_reported / value_days::double END AS turnover
FROM (
    SELECT date_trunc('month', stock_date)::date AS month_start, warehouse_id, category,
           count(DISTINCT stock_date)::int AS days_reported,
           sum(issues::bigint * r.unit_value) AS issued_value, sum(closing_value) AS value_days
    FROM {sql.DEDUPLICATED_REPORTS} r LEFT JOIN item_master USING (item_name)
    GROUP BY ALL
)
"""


def stock_audit_sample(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last, points: int = 20
) -> DataFrame:
    """Select items for a physical count in each warehouse using monetary unit (value-weighted) sampling."""
    return valuation.select_audit_sample(
        read_deduplicated_reports(spark, data_dir, Period(day, day)), points
    )


STOCK_AUDIT_SAMPLE_SQL = f"""
WITH stretches AS (
    SELECT *, sum(closing_value) OVER (PARTITION BY warehouse_id ORDER BY id) AS stretch_end
    FROM {sql.DEDUPLICATED_REPORTS}
    WHERE stock_date = DATE '2021-06-03' AND closing_value > 0
),
points AS (
    SELECT warehouse_id, total * unnest(range(1, 40, 2))::int AS fortieths
    FROM (SELECT warehouse_id, sum(closing_value) AS total FROM stretches GROUP BY warehouse_id)
)
SELECT warehouse_id, item_name, id, closing_value, count(*)::int AS hits
FROM stretches JOIN points USING (warehouse_id)
WHERE fortieths > (stretch_end - closing_value) * 40 AND fortieths <= stretch_end * 40
GROUP BY ALL
"""
