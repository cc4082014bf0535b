"""Stock quantity and value calculations for ledger rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.schemas import MONEY


def closing_stock() -> Column:
    """Return the end-of-day stock in units, casting to long first to avoid 32-bit overflow."""
    return F.col("opening_stock").cast("long") + F.col("receipts") - F.col("issues")


def stock_value(units: Column, price_column: str = "unit_value") -> Column:
    """Return the value of `units` at the row's unit price, exact to the cent."""
    return (units * F.col(price_column)).cast(MONEY)


def closing_value() -> Column:
    return stock_value(closing_stock())


def clamp_to_zero(amount: Column | str) -> Column:
    return F.greatest(amount, F.lit(0))
