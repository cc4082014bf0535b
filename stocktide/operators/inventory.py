"""Inventory analytics: stock levels, days of cover and transfer proposals.

Functions that take `reports` expect deduplicated reports; see `operators.reports`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import is_on_or_before, stock_day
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
from stocktide.period import Period
from stocktide.schemas import WAREHOUSE_ITEM_KEY

DAYS_PER_WEEK = 7


def stock_as_of(ledger: DataFrame, as_of_date: date) -> DataFrame:
    """Return each item's stock, using each warehouse's latest report on or before `as_of_date`."""
    return (
        get_latest_reports(ledger.filter(is_on_or_before(as_of_date)))
        .groupBy("item_name")
        .agg(
            F.count("*").alias("warehouses"),
            F.count_if(F.col("stock_date") < as_of_date).alias("stale_warehouses"),
            F.min("stock_date").alias("oldest_date"),
            F.sum(closing_stock()).alias("closing_stock"),
            F.sum(closing_value()).alias("closing_value"),
        )
    )


def forward_fill_days(ledger: DataFrame, period: Period) -> DataFrame:
    """Return one row per warehouse, item and day in a period, forward-filling stock over unreported days.

    History before the period is reduced to one row per warehouse-item pair before the shuffle. Each
    report is then exploded over its validity range, which avoids a calendar join.
    """
    valid_from = F.greatest(stock_day(), F.lit(period.first)).alias("valid_from")
    reports = get_latest_reports(
        ledger.filter(is_on_or_before(period.last)), valid_from
    )
    next_valid_from = F.lead("valid_from").over(
        warehouse_item_window().orderBy("valid_from")
    )
    return (
        reports.withColumn(
            "valid_to", F.coalesce(F.date_sub(next_valid_from, 1), F.lit(period.last))
        )
        .withColumn("day", F.explode(F.sequence("valid_from", "valid_to")))
        .select(
            F.col("day").alias("stock_date"),
            *WAREHOUSE_ITEM_KEY,
            closing_stock().alias("closing_stock"),
            "unit_value",
            F.datediff("day", "stock_date").alias("age_days"),
        )
    )


def stockout_spells(reports: DataFrame) -> DataFrame:
    """Find each run of consecutive days on which a warehouse-item pair closed out of stock, and why it ended."""
    stockout_days = (
        reports.withColumn(
            "next_report", F.lead("stock_date").over(warehouse_item_window_by_day())
        )
        .filter(closing_stock() <= 0)
        .withColumn(
            "spell",
            F.date_sub(
                "stock_date", F.row_number().over(warehouse_item_window_by_day())
            ),
        )
    )
    days_to_next = F.datediff(
        F.max_by("next_report", "stock_date"), F.max("stock_date")
    )
    return (
        stockout_days.groupBy(*WAREHOUSE_ITEM_KEY, "spell")
        .agg(
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.when(days_to_next == 1, "restock")
            .when(days_to_next > 1, "gap")
            .otherwise("open")
            .alias("ended_by"),
        )
        .drop("spell")
    )


def find_overnight_discrepancies(reports: DataFrame) -> DataFrame:
    """Find reports whose opening stock differs from the previous day's close (shrinkage, found stock, recounts).

    Reports that follow an unreported day are skipped because that day's movements are unknown.
    """
    window = warehouse_item_window_by_day()
    is_consecutive = F.lag("stock_date").over(window) == F.date_sub("stock_date", 1)
    difference = F.col("opening_stock") - F.col("previous_closing")
    return (
        reports.withColumn(
            "previous_closing",
            F.when(is_consecutive, F.lag(closing_stock()).over(window)),
        )
        .filter(difference != 0)
        .select(
            "stock_date",
            *WAREHOUSE_ITEM_KEY,
            "previous_closing",
            "opening_stock",
            difference.alias("difference"),
            stock_value(difference).alias("difference_value"),
        )
    )


def days_of_cover(reports: DataFrame) -> DataFrame:
    """Compute how many days each report's closing stock lasts at the trailing week's average issue rate."""
    week_window = warehouse_item_window_by_day().rangeBetween(1 - DAYS_PER_WEEK, 0)
    cover_days = (
        clamp_to_zero("closing_stock") * F.col("days_reported") / F.col("week_issues")
    )
    return reports.select(
        "stock_date",
        *WAREHOUSE_ITEM_KEY,
        closing_stock().alias("closing_stock"),
        F.count("*").over(week_window).cast("int").alias("days_reported"),
        F.sum("issues").over(week_window).alias("week_issues"),
    ).withColumn("cover_days", F.when(F.col("week_issues") > 0, cover_days))


def stock_age(reports: DataFrame) -> DataFrame:
    """Bucket each warehouse-item pair's on-hand units by days since receipt, assuming FIFO."""
    newest_first = (
        warehouse_item_window()
        .orderBy(F.desc("stock_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    received = clamp_to_zero("receipts")
    aged_reports = reports.withColumns(
        {
            "on_hand": F.first(closing_stock()).over(newest_first),
            "age": F.datediff(F.first("stock_date").over(newest_first), "stock_date"),
            "received_later": F.sum(received).over(newest_first) - received,
        }
    ).filter(F.col("on_hand") > 0)
    remaining = F.least(
        received, clamp_to_zero(F.col("on_hand") - F.col("received_later"))
    )

    def sum_remaining_units(age_condition: Column) -> Column:
        return F.sum(F.when(age_condition, remaining).otherwise(0))

    return aged_reports.groupBy(*WAREHOUSE_ITEM_KEY).agg(
        F.max("stock_date").alias("stock_date"),
        F.max("on_hand").alias("closing_stock"),
        sum_remaining_units(F.col("age") <= 7).alias("units_0_7"),
        sum_remaining_units(F.col("age").between(8, 30)).alias("units_8_30"),
        sum_remaining_units(F.col("age") > 30).alias("units_over_30"),
        (F.max("on_hand") - F.sum(remaining)).alias("units_undated"),
        F.max(F.when(F.col("issues") > 0, F.col("stock_date"))).alias(
            "last_issue_date"
        ),
    )


def find_issue_outliers(
    reports: DataFrame, min_days: int = 14, threshold: int = 10
) -> DataFrame:
    """Find reports whose issues are more than `threshold` MADs from their warehouse-item pair's median.

    The median and median absolute deviation (MAD) are used so that outliers do not inflate the cutoff.
    """

    def lower_median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").over(
            warehouse_item_window()
        )

    return (
        reports.withColumns(
            {
                "days": F.count("*").over(warehouse_item_window()),
                "median_issues": lower_median("issues").cast("int"),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("gap", F.abs(F.col("issues").cast("long") - F.col("median_issues")))
        .withColumn("median_gap", lower_median("gap").cast("long"))
        .filter(F.col("gap") > threshold * F.greatest("median_gap", F.lit(1)))
        .select(
            "id",
            "stock_date",
            *WAREHOUSE_ITEM_KEY,
            "issues",
            "median_issues",
            "median_gap",
        )
    )


def propose_transfers(reports: DataFrame, as_of_date: date) -> DataFrame:
    """Propose transfers of each item from warehouses holding more than a week's issues to those holding less.

    The largest surplus is allocated to the largest shortfall first. The running totals of surpluses and
    of shortfalls form breakpoints, and each interval between consecutive breakpoints is one transfer.
    This avoids joining sources to destinations, and a window partition has at most one row per warehouse.
    """
    on_hand = F.max(
        F.when(F.col("stock_date") == as_of_date, clamp_to_zero(closing_stock()))
    )
    balances = (
        reports.filter(Period.ending(as_of_date, DAYS_PER_WEEK).covers())
        .groupBy(*WAREHOUSE_ITEM_KEY)
        .agg((on_hand - clamp_to_zero(F.sum("issues"))).alias("balance"))
        .filter(F.col("balance") != 0)
        .select(
            *WAREHOUSE_ITEM_KEY,
            (F.col("balance") > 0).alias("gives"),
            F.abs("balance").alias("amount"),
        )
    )
    item_window = Window.partitionBy("item_name")
    largest_first = item_window.orderBy(F.desc("amount"), "warehouse_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    breakpoint_window = item_window.orderBy(F.desc("cut"), "gives")
    has_surplus = F.col("gives")

    def running_total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount"))).over(largest_first)

    def get_interval_warehouse(condition: Column) -> Column:
        running_window = breakpoint_window.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(F.when(condition, F.col("warehouse_id")), ignorenulls=True).over(
            running_window
        )

    return (
        balances.withColumn(
            "cut",
            F.when(has_surplus, running_total(has_surplus)).otherwise(
                running_total(~has_surplus)
            ),
        )
        .select(
            "item_name",
            get_interval_warehouse(has_surplus).alias("from_warehouse"),
            get_interval_warehouse(~has_surplus).alias("to_warehouse"),
            (F.col("cut") - F.lead("cut", default=0).over(breakpoint_window)).alias(
                "units"
            ),
        )
        .dropna()
        .filter(F.col("units") > 0)
    )
