"""Range checks that verify values fit the narrower column types of a target table."""

from decimal import Decimal
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructType

from stocktide.schemas import MONEY, NAME_LENGTH


class RangeCheck(NamedTuple):
    column_name: str
    amount: Column
    passes: Column


def fits_schema(target_schema: StructType) -> Column:
    """Check whether a row fits `target_schema` without overflow or truncation."""
    return reduce(and_, (check.passes for check in _build_range_checks(target_schema)))


def out_of_range_columns(target_schema: StructType) -> Column:
    """Return a row's out-of-range columns as an array of `column_name` and `amount` (the length, for strings)."""
    violations = (
        F.when(
            ~passes,
            F.struct(
                F.lit(name).alias("column_name"), amount.cast(MONEY).alias("amount")
            ),
        )
        for name, amount, passes in _build_range_checks(target_schema)
    )
    return F.array_compact(F.array(*violations))


def _build_range_checks(target_schema: StructType) -> list[RangeCheck]:
    checks = []
    for field in target_schema:
        amount = F.col(field.name)
        match field.dataType:
            case StringType():
                amount = F.length(amount)
                in_range = amount <= NAME_LENGTH
            case IntegerType():
                in_range = amount.between(-(2**31), 2**31 - 1)
            case DecimalType(precision=precision, scale=scale):
                in_range = F.abs(amount) < Decimal(10 ** (precision - scale))
            case _:
                continue
        checks.append(RangeCheck(field.name, amount, F.coalesce(in_range, F.lit(True))))
    return checks
