"""Range validation, record counts and deduplication for the central table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.functions.groups import has_conflicting_values, latest_by_id
from stocktide.functions.ranges import fits_schema, out_of_range_columns
from stocktide.schemas import CENTRAL, MONEY, SUMMARY, SUMMARY_MEASURES, SUMMARY_KEY


def find_range_violations(summary: DataFrame) -> DataFrame:
    """Return one row for each summary measure or name that does not fit the central table's schema."""
    return summary.filter(~fits_schema(CENTRAL)).select(
        *SUMMARY_KEY, F.inline(out_of_range_columns(CENTRAL))
    )


def count_records_per_date(central: DataFrame, *sum_columns: str) -> DataFrame:
    """Count the central table's rows per date and sum any `sum_columns`."""
    sums = (
        F.sum(F.col(name).cast(SUMMARY[name].dataType)).alias(name)
        for name in sum_columns
    )
    return central.groupBy(stock_day()).agg(F.count("*").alias("records"), *sums)


def count_duplicates_per_key(central: DataFrame) -> DataFrame:
    """Return the row count, distinct id count and total closing value (duplicates included) per date and item."""
    return central.groupBy(stock_day(), "item_name").agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("closing_value").cast(MONEY).alias("closing_value"),
    )


def get_latest_records(central: DataFrame) -> DataFrame:
    """Return the row with the highest id per date and item, with its values unchanged.

    `copies` is the row count for that key, and `conflicting` flags whether those rows' measures differ.
    """
    return (
        central.groupBy(stock_day().alias("day"), "item_name")
        .agg(
            *latest_by_id(["stock_date", *SUMMARY_MEASURES]),
            F.count("*").alias("copies"),
            has_conflicting_values(SUMMARY_MEASURES).alias("conflicting"),
        )
        .select(*CENTRAL.names, "copies", "conflicting")
    )
