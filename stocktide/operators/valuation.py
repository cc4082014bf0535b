"""Inventory valuation and analysis of how stock value is distributed.

Functions that take `reports_df` expect deduplicated reports; see `operators.reports`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import is_on_or_before, month_start
from stocktide.functions.stock import (
    clamp_to_zero,
    closing_stock,
    closing_value,
    stock_value,
)
from stocktide.operators.reports import (
    warehouse_item_window_by_day,
    get_latest_reports,
    warehouse_item_window,
)
from stocktide.operators.running import with_running_totals
from stocktide.period import Period
from stocktide.schemas import (
    WAREHOUSE_ITEM_KEY,
    LAKE_PARTITION_COLUMNS,
    MONEY,
    SUMMARY_KEY,
)


def compare_to_list_price(ledger_df: DataFrame, price_list_df: DataFrame) -> DataFrame:
    """Compare each ledger row's booked value with its value at list price. Unlisted items get nulls.

    There is no broadcast hint because the price list grows with the item count; Spark broadcasts it while it is small.
    """
    prices_df = price_list_df.select(
        "item_name", F.col("unit_value").alias("list_price")
    )
    booked_value = closing_value()
    list_value = stock_value(closing_stock(), "list_price")
    return ledger_df.join(prices_df, "item_name", "left").select(
        "id",
        "item_name",
        "list_price",
        booked_value.alias("booked_value"),
        list_value.alias("list_value"),
        (booked_value - list_value).cast(MONEY).alias("difference"),
    )


def compute_price_spread(reports_df: DataFrame) -> DataFrame:
    """Return the min, median and max price for each date and item whose price differs between warehouses.

    `off_median` counts the warehouses not at the median price. Warehouse counts are pre-aggregated
    by price, so the window that finds the median only processes distinct prices.
    """
    price_window = Window.partitionBy(*SUMMARY_KEY).orderBy("unit_value")
    cumulative_window = price_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices_df = (
        reports_df.filter(F.col("unit_value") > 0)
        .groupBy(*SUMMARY_KEY, "unit_value")
        .agg(F.count("*").alias("holders"))
        .withColumns(
            {
                "last_place": F.sum("holders").over(cumulative_window),
                "warehouses": F.sum("holders").over(full_window),
                "min_value": F.min("unit_value").over(full_window),
                "max_value": F.max("unit_value").over(full_window),
            }
        )
    )
    first_rank = F.col("last_place") - F.col("holders") + 1
    is_median = F.ceil(F.col("warehouses") / 2).between(first_rank, F.col("last_place"))
    return prices_df.filter(
        is_median & (F.col("min_value") < F.col("max_value"))
    ).select(
        *SUMMARY_KEY,
        "warehouses",
        "min_value",
        F.col("unit_value").alias("median_value"),
        "max_value",
        (F.col("warehouses") - F.col("holders")).alias("off_median"),
    )


def build_price_history(reports_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of unit values per warehouse and item.

    `valid_to` is exclusive, and null for the current version.
    """
    date_window = warehouse_item_window_by_day()
    price_changes_df = reports_df.withColumns(
        {
            "previous_value": F.lag("unit_value").over(date_window),
            "place": F.row_number().over(date_window),
            "end_place": F.count("*").over(warehouse_item_window()) + 1,
        }
    ).filter(~F.col("unit_value").eqNullSafe(F.col("previous_value")))
    return price_changes_df.select(
        *WAREHOUSE_ITEM_KEY,
        F.col("stock_date").alias("valid_from"),
        F.lead("stock_date").over(date_window).alias("valid_to"),
        "unit_value",
        "previous_value",
        (
            F.coalesce(F.lead("place").over(date_window), "end_place") - F.col("place")
        ).alias("days_reported"),
    )


def moving_average_cost(reports_df: DataFrame) -> DataFrame:
    """Value the latest stock per warehouse and item at moving average cost.

    Each priced receipt updates the weighted average. The result depends on order, so the receipts
    (at most one per day) are collected into a sorted array and reduced.
    """
    price = F.col("unit_value").cast("double")
    receipt_struct = F.struct(
        "stock_date",
        clamp_to_zero("opening_stock").cast("double").alias("held"),
        "receipts",
        price.alias("price"),
    )

    def update_average_cost(cost: Column, receipt: Column) -> Column:
        return (receipt.held * cost + receipt.receipts * receipt.price) / (
            receipt.held + receipt.receipts
        )

    sorted_receipts = F.sort_array(
        F.collect_list(F.when((F.col("receipts") > 0) & (price > 0), receipt_struct))
    )
    return (
        reports_df.groupBy(*WAREHOUSE_ITEM_KEY)
        .agg(
            F.max("stock_date").alias("stock_date"),
            F.aggregate(
                sorted_receipts, F.min_by(price, "stock_date"), update_average_cost
            ).alias("average_cost"),
            F.max_by(closing_stock(), "stock_date").alias("closing_stock"),
        )
        .withColumn("value_at_cost", F.col("closing_stock") * F.col("average_cost"))
    )


def compute_value_bridge(ledger_df: DataFrame, period: Period) -> DataFrame:
    """Compute each item's opening and closing value for a period, and split the change into volume and price effects.

    Both values use the latest report per warehouse and item as of that point. The volume effect uses the old price
    and the price effect uses the new quantity, so they sum exactly to the total change. A warehouse-item pair first
    reported during the period has no price effect.
    """
    snapshots_df = get_latest_reports(
        ledger_df.filter(is_on_or_before(period.last)),
        period.covers().alias("in_period"),
    )
    warehouse_items_df = snapshots_df.groupBy(*WAREHOUSE_ITEM_KEY).agg(
        F.sum(F.when(F.col("in_period"), 0).otherwise(closing_stock())).alias(
            "old_units"
        ),
        F.min_by("unit_value", "stock_date").alias("old_price"),
        F.max_by(closing_stock(), "stock_date").alias("new_units"),
        F.max_by("unit_value", "stock_date").alias("new_price"),
    )
    old_units = F.col("old_units")
    new_units = F.col("new_units")
    return warehouse_items_df.groupBy("item_name").agg(
        F.sum(stock_value(old_units, "old_price")).alias("opening_value"),
        F.sum(stock_value(new_units - old_units, "old_price")).alias("volume_effect"),
        F.sum(new_units * (F.col("new_price") - F.col("old_price"))).alias(
            "price_effect"
        ),
        F.sum(stock_value(new_units, "new_price")).alias("closing_value"),
    )


def get_top_items_by_value(reports_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` items by closing value per date and warehouse, with their share of the total.

    Totals are joined in rather than computed over the window. This keeps the window a pure top-k, which Spark
    applies in each task before the shuffle, so a large warehouse's rows for a date are never all sent to one task.
    """
    values_df = reports_df.select(
        "stock_date", *WAREHOUSE_ITEM_KEY, closing_value().alias("closing_value")
    ).filter(F.col("closing_value") > 0)
    rank_window = Window.partitionBy(*LAKE_PARTITION_COLUMNS).orderBy(
        F.desc("closing_value"), "item_name"
    )
    top_items_df = values_df.withColumn(
        "item_rank", F.row_number().over(rank_window)
    ).filter(F.col("item_rank") <= top_k)
    totals_df = values_df.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        F.sum("closing_value").cast("double").alias("total")
    )
    return top_items_df.join(totals_df, list(LAKE_PARTITION_COLUMNS)).select(
        *LAKE_PARTITION_COLUMNS,
        "item_rank",
        "item_name",
        "closing_value",
        (F.col("closing_value").cast("double") / F.col("total")).alias("value_share"),
    )


def assign_abc_classes(
    reports_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all items by issued value and assign ABC classes from the cumulative share of higher-ranked items."""
    issued_value = F.when(
        (F.col("issues") > 0) & (F.col("unit_value") > 0), stock_value(F.col("issues"))
    )
    items_df = reports_df.groupBy("item_name").agg(
        F.zeroifnull(F.sum(issued_value)).alias("issued_value")
    )
    ranked_df = with_running_totals(
        items_df, "issued_value", [F.desc("issued_value"), "item_name"]
    )

    def is_prior_share_below(percent: int) -> Column:
        return F.col("amount_before") * 100 < F.col("group_amount") * percent

    abc_class = (
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "item_name",
        "issued_value",
        F.col("position").alias("item_rank"),
        F.col("amount_before").alias("value_before"),
        abc_class.alias("abc_class"),
    )


def compute_turnover(reports_df: DataFrame, price_list_df: DataFrame) -> DataFrame:
    """Compute inventory turnover (issued value / average stock value) per month, warehouse and category."""
    # The days of a month fit in one bitmask, so distinct days can be counted without a second shuffle.
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.day("stock_date"))
    ratio = (
        F.col("issued_value").cast("double")
        * F.col("days_reported")
        / F.col("value_days").cast("double")
    )
    return (
        reports_df.join(
            price_list_df.select("item_name", "category"), "item_name", "left"
        )
        .groupBy(month_start(), "warehouse_id", "category")
        .agg(
            F.bit_count(F.bit_or(day_bit)).alias("days_reported"),
            F.sum(stock_value(F.col("issues"))).alias("issued_value"),
            F.sum(closing_value()).alias("value_days"),
        )
        .withColumn("turnover", F.when(F.col("value_days") > 0, ratio))
    )


def select_audit_sample(reports_df: DataFrame, num_points: int = 20) -> DataFrame:
    """Select items for a physical count from one day's reports, using systematic monetary unit sampling.

    Each warehouse's cumulative closing value, in id order, is split into `num_points` equal intervals and sampled
    at their midpoints. `hits` counts the sample points within an item's range of cumulative value.
    """
    values_df = reports_df.filter(closing_value() > 0).select(
        *WAREHOUSE_ITEM_KEY, "id", closing_value().alias("closing_value")
    )
    cumulative_df = with_running_totals(
        values_df, "closing_value", ["id"], ["warehouse_id"]
    )
    range_start = F.col("amount_before")
    total = F.col("group_amount")

    def count_points_up_to(cumulative_value: Column) -> Column:
        return F.call_function(
            "div", cumulative_value * (2 * num_points) + total, total * 2
        )

    hits = count_points_up_to(
        range_start + F.col("closing_value")
    ) - count_points_up_to(range_start)
    return cumulative_df.select(
        *values_df.columns, hits.cast("int").alias("hits")
    ).filter(F.col("hits") > 0)
