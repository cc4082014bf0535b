"""Control totals and summary statistics for the lake."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.functions.stock import closing_stock, closing_value
from stocktide.functions.text import is_blank
from stocktide.operators.joins import look_up
from stocktide.schemas import LAKE_PARTITION_COLUMNS, QUANTITIES
from stocktide.scratch import materialize

ID_TOTALS = ("total_rec", "min_id", "max_id")
CONTROL_TOTALS = (*ID_TOTALS, "id_checksum", "closing_value")


def _measure_expressions() -> dict[str, Column]:
    return {
        "total_rec": F.count("*"),
        "distinct_ids": F.count_distinct("id"),
        "min_id": F.min("id"),
        "max_id": F.max("id"),
        "id_checksum": F.sum(F.hash("id")),
        "id_sum": F.sum(F.col("id").cast("decimal(28)")),
        **{quantity: F.sum(quantity) for quantity in QUANTITIES},
        "closing_stock": F.sum(closing_stock()),
        "closing_value": F.sum(closing_value()),
    }


def compute_partition_totals(
    df: DataFrame, measures: Sequence[str] = CONTROL_TOTALS
) -> DataFrame:
    """Aggregate the given measures by date and warehouse.

    The checksum in the control totals detects a missing row even when a duplicate leaves the row count unchanged.
    """
    measure_exprs = _measure_expressions()
    return df.groupBy(stock_day(), "warehouse_id").agg(
        *(measure_exprs[name].alias(name) for name in measures)
    )


def roll_up_totals(
    totals_df: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Roll up partition totals by date or by warehouse."""
    id_bounds = F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id")
    return totals_df.groupBy(group_key).agg(
        F.sum("total_rec").alias("total_rec"), *id_bounds, *extra_aggs
    )


def find_mismatched_totals(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the totals rows that appear in only one input, with `side` identifying that input."""
    combined_df = expected_df.withColumn("side", F.lit("expected")).unionByName(
        actual_df.withColumn("side", F.lit("found"))
    )
    counts_df = combined_df.groupBy(*expected_df.columns).agg(
        F.min("side").alias("side"), F.count("*").alias("sides")
    )
    return counts_df.filter(F.col("sides") == 1).drop("sides")


def describe_columns(lake_df: DataFrame) -> DataFrame:
    """Return one row per lake column with its position, data type, partition column flag and null count."""
    column_stats = (
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in LAKE_PARTITION_COLUMNS).alias("is_partition"),
            F.count_if(F.isnull(field.name)).alias("null_rows"),
        )
        for position, field in enumerate(lake_df.schema, start=1)
    )
    return lake_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def with_version_count(df: DataFrame) -> DataFrame:
    """Add `versions`, the number of rows with the same id. Only the few duplicated ids are joined."""
    duplicate_ids_df = (
        df.groupBy("id")
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    return look_up(df, materialize(duplicate_ids_df), ["id"]).fillna({"versions": 1})


def compute_growth_since_watermarks(
    lake_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Summarize the rows added since each warehouse's previous watermark (`mark`), with its total row count."""
    is_new = F.col("old_mark").isNull() | (F.col("id") > F.col("old_mark"))
    return (
        lake_df.filter(~is_blank("warehouse_id"))
        .join(
            watermarks_df.withColumnRenamed("mark", "old_mark"), "warehouse_id", "left"
        )
        .groupBy("warehouse_id", "old_mark")
        .agg(
            F.max("id").alias("new_mark"),
            F.count_if(is_new).alias("rows_added"),
            F.count_distinct(F.when(is_new, F.col("stock_date"))).alias(
                "dates_touched"
            ),
            F.count("*").alias("lake_rows"),
        )
    )
