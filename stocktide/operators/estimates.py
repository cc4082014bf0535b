"""Approximate aggregations using bounded-size sketches that can be merged across tasks and groups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import month_start, stock_day
from stocktide.functions.groups import grouping_level_name
from stocktide.functions.stock import closing_value
from stocktide.schemas import MONEY
from stocktide.scratch import materialize

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
ITEM_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
# Amounts below this have at most 15 significant digits, so a double preserves them to the cent.
MAX_EXACT_DOUBLE_AMOUNT = 1e13


def sketch_issued_items(ledger: DataFrame) -> DataFrame:
    """Count rows with issues and build a storable HLL sketch of their item names, per warehouse and month."""
    # Hash the names first because the sketch ignores empty strings.
    item_sketch = F.hll_sketch_agg(F.xxhash64("item_name"), ITEM_SKETCH_BITS)
    return (
        ledger.filter(F.col("issues") > 0)
        .groupBy("warehouse_id", month_start())
        .agg(F.count("*").alias("total_rec"), item_sketch.alias("items"))
    )


def estimate_distinct_items(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct items issued per warehouse-month, warehouse, month and overall."""
    return (
        sketches.cube("warehouse_id", "month_start")
        .agg(
            grouping_level_name(
                {0b00: "warehouse_month", 0b01: "warehouse", 0b10: "month", 0b11: "all"}
            ),
            F.sum("total_rec").alias("total_rec"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("distinct_items"),
        )
        .select(
            "group_level", "warehouse_id", "month_start", "total_rec", "distinct_items"
        )
    )


def closing_value_quantiles(
    ledger: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return each day's row count and approximate closing value quantiles, each an actual value from that day.

    The sketch uses doubles. The ledger is rescanned for exact amounts only if a quantile is too large
    for a double to preserve to the cent.
    """
    values = ledger.select(
        stock_day(),
        closing_value().alias("exact"),
        closing_value().cast("double").alias("rough"),
    )
    percentiles = F.percentile_approx(
        "rough", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (percentiles[i].alias(name) for i, name in enumerate(quantiles))
    daily_stats = materialize(
        values.groupBy("stock_date").agg(
            F.count("*").alias("total_rec"), *quantile_cols
        )
    )
    approx = daily_stats.select(
        "stock_date", F.explode(F.array(*quantiles)).alias("rough")
    )
    if approx.filter(F.abs("rough") >= MAX_EXACT_DOUBLE_AMOUNT).isEmpty():
        return daily_stats.withColumns(
            {name: F.col(name).cast(MONEY) for name in quantiles}
        )
    exact = (
        values.join(approx, approx.columns, "semi")
        .groupBy(*approx.columns)
        .agg(F.min("exact").alias("exact"))
    )
    exact_cols = (
        F.min(F.when(F.col("rough") == F.col(name), F.col("exact"))).alias(name)
        for name in quantiles
    )
    return (
        daily_stats.join(exact, "stock_date")
        .groupBy("stock_date", "total_rec")
        .agg(*exact_cols)
    )
