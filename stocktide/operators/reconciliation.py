"""Reconciliation of the ledger, the lake and the central table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.operators.central import get_latest_records
from stocktide.operators.consolidation import summarize
from stocktide.period import Period
from stocktide.schemas import (
    MONEY,
    REPORTED_MEASURES,
    SUMMARY,
    SUMMARY_MEASURES,
    SUMMARY_KEY,
)


def reconcile_lake_with_ledger(lake: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ids where the lake differs from the ledger: `missing`, `orphan`, `changed` or `duplicated`.

    Lake rows are reduced to their min and max per id before the join: all copies match the ledger row
    if and only if those two do. Only ledger rows within the lake's date range or id range are read.
    """
    start, end, min_id, max_id = lake.agg(
        F.min("stock_date"), F.max("stock_date"), F.min("id"), F.max("id")
    ).first()
    in_date_range = F.lit(False) if start is None else Period(start, end).covers()
    record = F.struct(
        stock_day(),
        F.coalesce("warehouse_id", F.lit("")).alias("warehouse_id"),
        "item_name",
        *REPORTED_MEASURES,
    )
    lake_by_id = lake.groupBy("id").agg(
        F.count("*").alias("lake_copies"),
        F.min(record).alias("least"),
        F.max(record).alias("greatest"),
    )
    ledger_records = ledger.filter(
        in_date_range | F.col("id").between(min_id, max_id)
    ).select("id", record.alias("original"), in_date_range.alias("is_due"))
    status = (
        F.when(F.isnull("lake_copies"), F.when(F.col("is_due"), "missing"))
        .when(F.isnull("original"), "orphan")
        .when(
            (F.col("least") != F.col("original"))
            | (F.col("greatest") != F.col("original")),
            "changed",
        )
        .when(F.col("lake_copies") > 1, "duplicated")
    )
    return (
        lake_by_id.join(ledger_records, "id", "full")
        .select(
            "id",
            status.alias("status"),
            F.zeroifnull("lake_copies").alias("lake_copies"),
        )
        .filter(F.col("status").isNotNull())
    )


def reconcile_central_with_lake(central: DataFrame, lake: DataFrame) -> DataFrame:
    """Compare the latest published row with the lake's totals, per item and date present in the lake."""
    # One row per calendar day, so this is safe to broadcast regardless of the lake's size.
    lake_days = F.broadcast(lake.select(stock_day().alias("lake_day")).distinct())
    measures = F.struct(
        *(
            F.col(name).cast(SUMMARY[name].dataType).alias(name)
            for name in SUMMARY_MEASURES
        )
    )
    published = get_latest_records(
        central.join(lake_days, stock_day() == F.col("lake_day"), "semi")
    ).select(stock_day(), "item_name", "copies", measures.alias("central"))
    lake_summary = summarize(lake).select(*SUMMARY_KEY, measures.alias("lake"))

    def compute_diff(measure: str) -> Column:
        return F.zeroifnull(f"lake.{measure}") - F.zeroifnull(f"central.{measure}")

    status = (
        F.when(F.isnull("central"), "unpublished")
        .when(F.isnull("lake"), "unbacked")
        .when(F.col("lake") == F.col("central"), "equal")
        .otherwise("differs")
    )
    return lake_summary.join(published, list(SUMMARY_KEY), "full").select(
        *SUMMARY_KEY,
        status.alias("status"),
        F.zeroifnull("copies").alias("central_copies"),
        compute_diff("total_rec").alias("rec_gap"),
        compute_diff("closing_stock").alias("stock_gap"),
        compute_diff("closing_value").cast(MONEY).alias("value_gap"),
    )
