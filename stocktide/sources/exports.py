"""A folder of exported tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from stocktide import schemas

SCHEMAS = {
    "item_stock": schemas.LEDGER,
    "stock_lake": schemas.LAKE,
    "global_stock": schemas.CENTRAL,
    "stock_changes": schemas.CHANGES,
    "stock_lines": schemas.LINES,
    "item_master": schemas.PRICE_LIST,
    "warehouse_sites": schemas.SITES,
    "website_visits": schemas.VISITS,
    "legacy_lake": schemas.LOCAL_ROWS,
    "visit_stats": schemas.VISIT_STATS,
}


def export_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_export(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its explicit schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        export_path(data_dir, table_name)
    )
