"""DuckDB SQL fragments shared by the `*_SQL` statements."""

IN_PERIOD = "stock_date::date BETWEEN DATE '2021-06-01' AND DATE '2021-06-03'"
HAS_WAREHOUSE = "replace(warehouse_id, ' ', '') <> ''"

CLOSING_STOCK = "(opening_stock::bigint + receipts - issues)"
CLOSING_VALUE = f"({CLOSING_STOCK} * unit_value)::decimal(38, 2)"

LAKE_COLUMNS = "id, stock_date::date AS stock_date, warehouse_id, item_name, opening_stock, receipts, issues, unit_value"
LEDGER_BY_DAY = f"(SELECT {LAKE_COLUMNS} FROM item_stock)"
UPLOADED_ROWS = (
    f"(SELECT {LAKE_COLUMNS} FROM item_stock WHERE {IN_PERIOD} AND {HAS_WAREHOUSE})"
)
LAKE = "(SELECT * REPLACE (nullif(warehouse_id, '') AS warehouse_id) FROM stock_lake)"
FOREIGN_LAKE = """(
    SELECT local_id::bigint AS id, * EXCLUDE (row_no, local_id) REPLACE (nullif(warehouse_id, '') AS warehouse_id)
    FROM legacy_lake
)"""

DEDUPLICATED_REPORTS = f"""(
    SELECT *, {CLOSING_STOCK} AS closing_stock, {CLOSING_VALUE} AS closing_value
    FROM {LEDGER_BY_DAY}
    QUALIFY id = max(id) OVER (PARTITION BY stock_date, warehouse_id, item_name)
)"""

CENTRAL = "(SELECT * REPLACE (stock_date::date AS stock_date) FROM global_stock)"
LATEST_CENTRAL = f"(SELECT * FROM {CENTRAL} QUALIFY id = max(id) OVER (PARTITION BY stock_date, item_name))"

CHANGED_ROWS = """(
    SELECT * EXCLUDE (change_id, changed_at, op)
    FROM stock_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'delete'
)"""
CHANGED_LEDGER = f"""(
    SELECT * FROM item_stock WHERE id NOT IN (SELECT id FROM stock_changes)
    UNION ALL SELECT * FROM {CHANGED_ROWS}
)"""

VISITS = "(SELECT DISTINCT * FROM website_visits)"
IS_TIMELY = "received_at BETWEEN visited_at AND visited_at + INTERVAL 10 MINUTE"


def normalized_name_sql(column: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({column})), ' '), ' +', ' ', 'g')"


def summary_sql(relation: str) -> str:
    """Build a subquery that aggregates a table or subquery of ledger rows by date and item."""
    return f"""(
        SELECT stock_date::date AS stock_date, item_name, count(*) AS total_rec,
               sum(opening_stock)::bigint AS opening_stock, sum(receipts)::bigint AS receipts,
               sum(issues)::bigint AS issues, sum({CLOSING_STOCK})::bigint AS closing_stock,
               sum({CLOSING_VALUE}) AS closing_value
        FROM {relation}
        GROUP BY 1, 2
    )"""


def publishable_summary_sql(relation: str) -> str:
    """Build a `summary_sql` subquery cast to the central table's types, dropping rows that overflow them."""
    return f"""(
        SELECT * FROM (
            SELECT stock_date, item_name, try_cast(total_rec AS int) AS total_rec,
                   try_cast(opening_stock AS int) AS opening_stock, try_cast(receipts AS int) AS receipts,
                   try_cast(issues AS int) AS issues, try_cast(closing_stock AS int) AS closing_stock,
                   try_cast(closing_value AS decimal(10, 2)) AS closing_value
            FROM {summary_sql(relation)}
        )
        WHERE length(item_name) <= 45 AND COLUMNS(*) IS NOT NULL
    )"""
