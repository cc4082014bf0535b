"""Stock aggregations across warehouses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import month_start, stock_day
from stocktide.functions.groups import grouping_level_name
from stocktide.functions.stock import closing_stock, closing_value, stock_value
from stocktide.functions.text import normalize_name, is_blank
from stocktide.operators.reports import deduplicate_reports
from stocktide.schemas import WAREHOUSE_ITEM_KEY, QUANTITIES


def closing_positions(ledger: DataFrame) -> DataFrame:
    """Return the closing stock and closing value of each ledger row."""
    closing_cols = closing_stock().alias("closing_stock"), closing_value().alias(
        "closing_value"
    )
    return ledger.select("id", stock_day(), *WAREHOUSE_ITEM_KEY, *closing_cols)


def summarize(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate movements, closing stock and closing value by date and item across all warehouses.

    Every row is included and valued at its own unit value. A `weight` of -1 retracts a row, which
    makes the result a delta to an existing summary.
    """
    weight = (F.lit(1) if weight is None else weight).cast("long")
    totals = df.groupBy(stock_day(), "item_name").agg(
        F.sum(weight).alias("total_rec"),
        *(F.sum(weight * F.col(quantity)).alias(quantity) for quantity in QUANTITIES),
        F.sum(stock_value(weight * closing_stock())).alias("closing_value"),
    )
    return totals.select(
        *totals.columns[:-1], closing_stock().alias("closing_stock"), "closing_value"
    )


def summarize_clean(ledger: DataFrame) -> DataFrame:
    """Summarize the ledger after dropping blank names, normalizing the rest and deduplicating reports."""
    non_blank = ledger.filter(~is_blank("warehouse_id") & ~is_blank("item_name"))
    normalized = non_blank.withColumns(
        {name: normalize_name(name) for name in WAREHOUSE_ITEM_KEY}
    )
    return summarize(deduplicate_reports(normalized)).withColumnRenamed(
        "item_name", "item_key"
    )


def preview(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` summary rows, ordered by date and item.

    The earliest date usually has enough items, in which case only that date is aggregated.
    """
    min_date = df.agg(F.min(stock_day())).first()[0]
    first_day_rows = df.filter(stock_day() == F.lit(min_date))
    has_enough_items = (
        first_day_rows.select("item_name").distinct().limit(limit).count() == limit
    )
    return (
        summarize(first_day_rows if has_enough_items else df)
        .orderBy("stock_date", "item_name")
        .limit(limit)
    )


def roll_up_regions(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up daily stock to warehouse, country, region and grand totals, labelled by `group_level`.

    The ledger is pre-aggregated by day and warehouse to keep the join and the rollup small.
    """
    warehouse_totals = ledger.groupBy(stock_day(), "warehouse_id").agg(
        F.count("*").alias("total_rec"),
        F.sum(closing_stock()).alias("closing_stock"),
        F.sum(closing_value()).alias("closing_value"),
    )
    dimensions = ["region_name", "country", "warehouse_id"]
    measures = ["total_rec", "closing_stock", "closing_value"]
    grouping_sets = [
        ["stock_date", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    return (
        warehouse_totals.join(sites.select(*dimensions), "warehouse_id", "left")
        .groupingSets(grouping_sets, "stock_date", *dimensions)
        .agg(
            grouping_level_name(
                {0b000: "warehouse", 0b001: "country", 0b011: "region", 0b111: "all"}
            ),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select("stock_date", "group_level", *dimensions, *measures)
    )


def summarize_months(reports: DataFrame) -> DataFrame:
    """Aggregate opening stock, movements, closing stock and closing value by month and item.

    Movements are additive across days but stock is not, so it is taken from each warehouse's first
    and last report of the month. `reports` must be deduplicated.
    """
    warehouse_item_months = reports.groupBy(month_start(), *WAREHOUSE_ITEM_KEY).agg(
        F.min_by("opening_stock", "stock_date").alias("opening_stock"),
        F.sum("receipts").alias("receipts"),
        F.sum("issues").alias("issues"),
        F.max_by(closing_stock(), "stock_date").alias("closing_stock"),
        F.max_by("unit_value", "stock_date").alias("unit_value"),
    )
    return warehouse_item_months.groupBy("month_start", "item_name").agg(
        F.count("*").alias("warehouses"),
        *(F.sum(name).alias(name) for name in (*QUANTITIES, "closing_stock")),
        F.sum(stock_value(F.col("closing_stock"))).alias("closing_value"),
    )
