"""Data quality and reconciliation queries for the ledger, lake and central table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.ledger import validate
from stocktide.operators import quality, reconciliation
from stocktide.operators.matching import match_item_names
from stocktide.plans import sql
from stocktide.plans.inputs import read_ledger_rows, read_ledger_for_grouping
from stocktide.schemas import WAREHOUSE_ITEM_KEY
from stocktide.scratch import create_scratch_folder
from stocktide.sources.exports import read_export


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger into valid and quarantined rows and return one row per rule violation."""
    sites_df, price_list_df = (
        read_export(spark, data_dir, name)
        for name in ("warehouse_sites", "item_master")
    )
    output_path = create_scratch_folder(spark, "validation") / "ledger"
    quarantined_df = validate(
        read_ledger_rows(spark, data_dir), sites_df, price_list_df, output_path
    ).quarantined
    return quarantined_df.select(
        "id", F.explode("reasons").alias("rule_name"), *WAREHOUSE_ITEM_KEY
    )


LEDGER_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT id, '{rule}' AS rule_name, warehouse_id, item_name FROM item_stock WHERE {violation_predicate}"
    for rule, violation_predicate in {
        "blank_warehouse": f"NOT {sql.HAS_WAREHOUSE}",
        "unknown_warehouse": f"""{sql.HAS_WAREHOUSE}
            AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse_sites)""",
        "blank_item": "replace(item_name, ' ', '') = ''",
        "unknown_item": """replace(item_name, ' ', '') <> ''
            AND item_name NOT IN (SELECT item_name FROM item_master)""",
        "negative_quantity": "opening_stock < 0 OR receipts < 0 OR issues < 0",
        "negative_closing": f"{sql.CLOSING_STOCK} < 0",
        "no_price": "unit_value <= 0",
    }.items()
)


def ledger_repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports per date, warehouse and item, and measure how much they inflate the summary."""
    return quality.find_duplicate_reports(read_ledger_for_grouping(spark, data_dir))


LEDGER_REPEATED_REPORTS_SQL = f"""
SELECT stock_date, warehouse_id, item_name, count(*) AS reports, kept_id,
       CASE count(DISTINCT (opening_stock, receipts, issues, unit_value))
            WHEN 1 THEN 'rerun' ELSE 'correction' END AS kind,
       (sum({sql.CLOSING_STOCK}) FILTER (id <> kept_id))::bigint AS excess_stock,
       sum({sql.CLOSING_VALUE}) FILTER (id <> kept_id) AS excess_value
FROM (
    SELECT *, max(id) OVER (PARTITION BY stock_date, warehouse_id, item_name) AS kept_id
    FROM {sql.LEDGER_BY_DAY}
)
GROUP BY stock_date, warehouse_id, item_name, kept_id
HAVING count(*) > 1
"""


def ledger_late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows, entered after their warehouse reported a later date. Date-based uploads miss them."""
    return quality.find_late_entries(read_ledger_rows(spark, data_dir))


LEDGER_LATE_ENTRIES_SQL = f"""
SELECT *, (reached_date - stock_date)::int AS days_late
FROM (
    SELECT id, warehouse_id, stock_date, max(stock_date) OVER (
        PARTITION BY warehouse_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached_date
    FROM {sql.LEDGER_BY_DAY}
)
WHERE reached_date > stock_date
"""


def missing_warehouse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's reporting gaps: date ranges with no reports and therefore incomplete totals."""
    return quality.find_missing_days(
        read_ledger_rows(spark, data_dir),
        read_export(spark, data_dir, "warehouse_sites"),
    )


MISSING_WAREHOUSE_DAYS_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(stock_date), max(stock_date), INTERVAL 1 DAY))::date AS stock_date
    FROM {sql.LEDGER_BY_DAY}
),
missing AS (
    SELECT warehouse_id, unnest((SELECT list(stock_date) FROM calendar)) AS stock_date FROM warehouse_sites
    EXCEPT SELECT warehouse_id, stock_date FROM {sql.LEDGER_BY_DAY}
)
SELECT warehouse_id, min(stock_date) AS first_date, max(stock_date) AS last_date, count(*)::int AS day_count
FROM (
    SELECT *, stock_date - row_number() OVER (PARTITION BY warehouse_id ORDER BY stock_date)::int AS stretch
    FROM missing
)
GROUP BY warehouse_id, stretch
"""


def lake_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the ledger and return the missing, orphaned, changed and duplicated ids."""
    lake_df = read_export(spark, data_dir, "stock_lake")
    return reconciliation.reconcile_lake_with_ledger(
        lake_df, read_ledger_rows(spark, data_dir)
    )


LAKE_SOURCE_RECONCILE_SQL = f"""
WITH copies AS (SELECT id, count(*) AS lake_copies FROM stock_lake GROUP BY id),
differing AS (
    SELECT * REPLACE (coalesce(warehouse_id, '') AS warehouse_id) FROM stock_lake
    EXCEPT SELECT * FROM {sql.LEDGER_BY_DAY}
),
due AS (
    SELECT id FROM {sql.LEDGER_BY_DAY}
    WHERE stock_date >= (SELECT min(stock_date) FROM stock_lake)
      AND stock_date <= (SELECT max(stock_date) FROM stock_lake)
)
SELECT * FROM (
    SELECT id, CASE WHEN lake_copies IS NULL THEN 'missing'
                    WHEN id NOT IN (SELECT id FROM item_stock) THEN 'orphan'
                    WHEN id IN (SELECT id FROM differing) THEN 'changed'
                    WHEN lake_copies > 1 THEN 'duplicated' END AS status,
           coalesce(lake_copies, 0) AS lake_copies
    FROM copies FULL JOIN due USING (id)
)
WHERE status IS NOT NULL
"""


def central_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published summary with the lake's current totals per date and item."""
    central_df, lake_df = (
        read_export(spark, data_dir, name) for name in ("global_stock", "stock_lake")
    )
    return reconciliation.reconcile_central_with_lake(central_df, lake_df)


CENTRAL_LAKE_RECONCILE_SQL = f"""
WITH c AS (
    SELECT *, count(*) OVER same_key AS copies FROM {sql.CENTRAL}
    WHERE stock_date IN (SELECT stock_date FROM stock_lake)
    WINDOW same_key AS (PARTITION BY stock_date, item_name)
    QUALIFY id = max(id) OVER same_key
)
SELECT stock_date, item_name,
       CASE WHEN c.id IS NULL THEN 'unpublished'
            WHEN l.total_rec IS NULL THEN 'unbacked'
            WHEN [l.total_rec, l.opening_stock, l.receipts, l.issues, l.closing_stock, l.closing_value]
               = [c.total_rec, c.opening_stock, c.receipts, c.issues, c.closing_stock, c.closing_value]
            THEN 'equal' ELSE 'differs' END AS status,
       coalesce(copies, 0) AS central_copies,
       coalesce(l.total_rec, 0) - coalesce(c.total_rec, 0) AS rec_gap,
       coalesce(l.closing_stock, 0) - coalesce(c.closing_stock, 0) AS stock_gap,
       coalesce(l.closing_value, 0) - coalesce(c.closing_value, 0) AS value_gap
FROM {sql.summary_sql("stock_lake")} l FULL JOIN c USING (stock_date, item_name)
"""


def item_name_match(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match nonstandard item names from warehouses to the closest name on the price list."""
    price_list_df = read_export(spark, data_dir, "item_master")
    return match_item_names(
        read_ledger_rows(spark, data_dir), price_list_df, max_distance
    )


# DuckDB computes edit distance over bytes, so first re-encode each pair using one byte per character.
ITEM_NAME_MATCH_SQL = f"""
WITH unlisted AS (
    SELECT item_name, {sql.normalized_name_sql("item_name")} AS a, count(*) AS ledger_rows
    FROM item_stock ANTI JOIN item_master USING (item_name)
    GROUP BY item_name
),
listed AS (SELECT item_name AS master_name, {sql.normalized_name_sql("item_name")} AS b FROM item_master),
measured AS (
    SELECT item_name, master_name, levenshtein(translate(a, used, ascii), translate(b, used, ascii)) AS distance
    FROM (
        SELECT *, array_to_string(list_distinct(string_split(a || b, '')), '') AS used,
               array_to_string([chr(code::int) FOR code IN range(1, 128)], '') AS ascii
        FROM unlisted JOIN listed ON abs(length(a) - length(b)) <= 2
    )
),
closest AS (
    SELECT * FROM measured WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY item_name)
)
SELECT item_name, min(master_name) AS master_name, min(distance)::int AS distance,
       count(master_name) AS candidates, ledger_rows
FROM unlisted LEFT JOIN closest USING (item_name)
GROUP BY item_name, ledger_rows
"""
