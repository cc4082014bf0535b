"""Deduplication of ledger reports.

Reruns and corrections report the same warehouse, item and day again under a higher id, and the highest
id takes precedence. Deduplicated reports have one row per warehouse-item pair and day, so a window
partition for a pair is bounded by the number of days, however many duplicates the ledger contains.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.functions.groups import latest_by_id
from stocktide.schemas import WAREHOUSE_ITEM_KEY, REPORTED_MEASURES


def deduplicate_reports(ledger: DataFrame) -> DataFrame:
    """Keep the row with the highest id per day, warehouse and item, with `stock_date` as a date."""
    return ledger.groupBy(stock_day(), *WAREHOUSE_ITEM_KEY).agg(
        *latest_by_id(REPORTED_MEASURES)
    )


def get_latest_reports(ledger: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest report, by date and then id, per warehouse, item and any `extra_keys`.

    The aggregation sorts each partition, so rows are first rebalanced by warehouse and item into even partitions,
    where they reduce to one row per group. Rebalancing on a hash lets Spark split a skewed key across tasks.
    """
    rebalanced = ledger.withColumn("holding_hash", F.hash(*WAREHOUSE_ITEM_KEY)).hint(
        "rebalance", "holding_hash"
    )
    latest = F.max(F.struct(stock_day(), "id", *REPORTED_MEASURES)).alias("latest")
    return (
        rebalanced.groupBy(*WAREHOUSE_ITEM_KEY, *extra_keys)
        .agg(latest)
        .select("*", "latest.*")
        .drop("latest")
    )


def warehouse_item_window() -> WindowSpec:
    return Window.partitionBy(*WAREHOUSE_ITEM_KEY)


def warehouse_item_window_by_day() -> WindowSpec:
    """Return a warehouse-item window ordered by date, with `rangeBetween` offsets in calendar days."""
    return warehouse_item_window().orderBy(F.unix_date("stock_date"))
