"""Parsing of tab-separated text lines into ledger rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.text import is_blank
from stocktide.schemas import (
    WAREHOUSE_ITEM_KEY,
    LEDGER,
    NAME_LENGTH,
    QUANTITIES,
    REPORTED_MEASURES,
)

LOADED = "loaded"
FIELDS = LEDGER.names[1:]

# Accepted formats. Spark's casts alone would also accept padding, plus signs and exponents.
DATE_PATTERN = (
    r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
QUANTITY_PATTERN = r"-?[0-9]+"
PRICE_PATTERN = r"-?[0-9]{1,8}(\.[0-9]{1,2})?"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text`, adding a `status` and all ledger columns except the id.

    The status is the first of `bad_shape`, `bad_date`, `bad_name` and `bad_number` that applies, otherwise
    `loaded`. Rejected lines have null values. Empty numbers default to 0 and a missing time to midnight.
    """
    split_lines = lines.withColumn(
        "fields", F.split("line_text", "\t", len(FIELDS) + 1)
    )
    raw_fields = split_lines.withColumns(
        {name: F.get("fields", i) for i, name in enumerate(FIELDS)}
    )
    parsed = raw_fields.withColumns(
        {
            "stock_date": _parse_typed_field("stock_date", DATE_PATTERN),
            **{
                quantity: _parse_numeric_field(quantity, QUANTITY_PATTERN)
                for quantity in QUANTITIES
            },
            "unit_value": _parse_numeric_field("unit_value", PRICE_PATTERN),
        }
    )
    status = (
        F.when(~F.array_size("fields").eqNullSafe(len(FIELDS)), "bad_shape")
        .when(F.isnull("stock_date"), "bad_date")
        .when(
            reduce(
                or_,
                (
                    is_blank(name) | (F.length(name) > NAME_LENGTH)
                    for name in WAREHOUSE_ITEM_KEY
                ),
            ),
            "bad_name",
        )
        .when(reduce(or_, map(F.isnull, REPORTED_MEASURES)), "bad_number")
        .otherwise(LOADED)
    )
    value_cols = (
        F.when(F.col("status") == LOADED, F.col(name)).alias(name) for name in FIELDS
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *value_cols
    )


def _parse_typed_field(name: str, pattern: str) -> Column:
    """Cast a field to its schema type, returning null if it does not match `pattern` or is out of range."""
    return F.when(
        F.col(name).rlike(rf"\A{pattern}\z"),
        F.col(name).try_cast(LEDGER[name].dataType),
    )


def _parse_numeric_field(name: str, pattern: str) -> Column:
    return F.when(F.col(name) == "", F.lit(0).cast(LEDGER[name].dataType)).otherwise(
        _parse_typed_field(name, pattern)
    )
