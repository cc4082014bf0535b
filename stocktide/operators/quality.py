"""Ledger data quality checks: rule violations, duplicate reports, late entries and missing days."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.functions.groups import has_conflicting_values
from stocktide.functions.stock import closing_stock, closing_value
from stocktide.functions.text import is_blank
from stocktide.operators.joins import look_up
from stocktide.operators.sieve import BloomFilter
from stocktide.schemas import WAREHOUSE_ITEM_KEY, MONEY, QUANTITIES, REPORTED_MEASURES
from stocktide.scratch import materialize


def with_rule_violations(
    ledger: DataFrame, sites: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Add a `reasons` array naming the rules each row violates, empty for valid rows."""
    joined = ledger.join(
        sites.select("warehouse_id", F.lit(True).alias("site")), "warehouse_id", "left"
    ).join(
        price_list.select("item_name", F.lit(True).alias("item")), "item_name", "left"
    )
    rules = {
        "blank_warehouse": is_blank("warehouse_id"),
        "unknown_warehouse": ~is_blank("warehouse_id") & F.isnull("site"),
        "blank_item": is_blank("item_name"),
        "unknown_item": ~is_blank("item_name") & F.isnull("item"),
        "negative_quantity": F.least(*QUANTITIES) < 0,
        "negative_closing": closing_stock() < 0,
        "no_price": F.col("unit_value") <= 0,
    }
    violations = F.array(
        *(
            F.when(is_violated, name).otherwise("")
            for name, is_violated in rules.items()
        )
    )
    return joined.select(
        *ledger.columns, F.array_remove(violations, "").alias("reasons")
    )


def find_duplicate_reports(ledger: DataFrame) -> DataFrame:
    """Find duplicate reports per day, warehouse and item, and how much the superseded rows add to the summary.

    Reports are first counted by key hash, so measures are shuffled only for candidate duplicates.
    Rows with the same key pass the Bloom filter together, and an exact count removes false positives.
    """

    def sum_superseded(amount: Column) -> Column:
        return F.sum(amount) - F.max_by(amount, "id")

    key_hash = F.xxhash64(stock_day(), *WAREHOUSE_ITEM_KEY)
    duplicate_hashes = (
        ledger.groupBy(key_hash.alias("key_hash")).count().filter(F.col("count") > 1)
    )
    return (
        BloomFilter.of_hashes(duplicate_hashes, key_hash)
        .hits(ledger)
        .groupBy(stock_day(), *WAREHOUSE_ITEM_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.max("id").alias("kept_id"),
            F.when(has_conflicting_values(REPORTED_MEASURES), "correction")
            .otherwise("rerun")
            .alias("kind"),
            sum_superseded(closing_stock()).alias("excess_stock"),
            sum_superseded(closing_value()).cast(MONEY).alias("excess_value"),
        )
        .filter(F.col("reports") > 1)
    )


def find_late_entries(ledger: DataFrame) -> DataFrame:
    """Find late-arriving rows, entered after their warehouse had already reported a later date.

    A running maximum would sort each warehouse in a single task. The minimum id per warehouse and day gives the
    same result from far fewer rows: a row is late if its id exceeds the minimum id of any later day.
    """
    entries = ledger.select("id", "warehouse_id", stock_day())
    newest_first = Window.partitionBy("warehouse_id").orderBy(F.desc("stock_date"))
    day_bounds = materialize(
        entries.groupBy("warehouse_id", "stock_date")
        .agg(F.min("id").alias("reached_at"))
        .withColumn(
            "left_at",
            F.min("reached_at").over(
                newest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    watermarks = (
        day_bounds.filter(
            F.isnull("left_at") | (F.col("reached_at") < F.col("left_at"))
        )
        .groupBy("warehouse_id")
        .agg(F.collect_list(F.struct("reached_at", "stock_date")).alias("advances"))
    )
    watermark_date = F.array_max(
        F.filter("advances", lambda x: x.reached_at < F.col("id"))
    ).stock_date
    late_entries = entries.join(day_bounds, ["warehouse_id", "stock_date"]).filter(
        F.col("id") > F.col("left_at")
    )
    return (
        look_up(late_entries, watermarks, ["warehouse_id"])
        .select(*entries.columns, watermark_date.alias("reached_date"))
        .withColumn("days_late", F.datediff("reached_date", "stock_date"))
    )


def find_missing_days(ledger: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive days with no rows, within the ledger's overall date range.

    Each site gets sentinel dates just before and after that range, so every run is a gap between two dates.
    """
    reported_days = materialize(ledger.select("warehouse_id", stock_day()).distinct())
    min_date, max_date = reported_days.agg(
        F.min("stock_date"), F.max("stock_date")
    ).first()
    sentinel_dates = (
        [] if min_date is None else [min_date - timedelta(1), max_date + timedelta(1)]
    )
    days = reported_days.join(sites, "warehouse_id", "semi").unionByName(
        sites.select(
            "warehouse_id",
            F.explode(F.lit(sentinel_dates).cast("array<date>")).alias("stock_date"),
        )
    )
    next_date = F.lead("stock_date").over(
        Window.partitionBy("warehouse_id").orderBy("stock_date")
    )
    return (
        days.withColumn("following", next_date)
        .select(
            "warehouse_id",
            F.date_add("stock_date", 1).alias("first_date"),
            F.date_sub("following", 1).alias("last_date"),
            (F.datediff("following", "stock_date") - 1).alias("day_count"),
        )
        .filter(F.col("day_count") > 0)
    )
