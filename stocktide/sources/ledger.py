"""Source ledgers for uploads, and the central copy of the ledger."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import stock_day
from stocktide.period import Period
from stocktide.schemas import LEDGER
from stocktide.sources.folders import Location
from stocktide.sources.parquet import create_empty_dataframe
from stocktide.sources.table import Table

IdRange = tuple[int, int]


@dataclass(frozen=True)
class LedgerFilter:
    """Filter criteria for reading ledger rows. Fields left as None are ignored."""

    period: Period | None = None
    warehouses: Sequence[str] | None = None
    above_id: int | None = None

    def condition(self) -> Column:
        condition = F.lit(True)
        if self.period is not None:
            condition &= self.period.covers()
        if self.warehouses is not None:
            condition &= F.col("warehouse_id").isin(list(self.warehouses))
        if self.above_id is not None:
            condition &= F.col("id") > self.above_id
        return condition


def split_id_range(min_id: int, max_id: int, num_ranges: int) -> list[IdRange]:
    """Split an id range evenly into at most `num_ranges` inclusive ranges that cover each id exactly once."""
    if num_ranges < 1:
        raise ValueError("at least one id range is needed")
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * n // num_ranges
            for n in range(num_ranges + 1)
        }
    )
    return [(start, end - 1) for start, end in pairwise(boundaries)]


def get_id_bounds_per_warehouse(df: DataFrame) -> DataFrame:
    return df.groupBy("warehouse_id").agg(
        F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


class LedgerSource(ABC):
    """A ledger for one or more warehouses. A `live` source may return different results on each read."""

    spark: SparkSession
    live: bool = False
    default_ranges: int = 1

    def read(
        self, row_filter: LedgerFilter, num_ranges: int | None = None
    ) -> DataFrame:
        """Read the matching rows with the ledger schema by finding their id bounds and splitting the read into ranges."""
        bounds = self.id_bounds(row_filter)
        if bounds is None:
            return create_empty_dataframe(self.spark, LEDGER)
        return self.read_ranges(
            row_filter,
            split_id_range(
                *bounds, self.default_ranges if num_ranges is None else num_ranges
            ),
        )

    @abstractmethod
    def id_bounds(self, row_filter: LedgerFilter) -> IdRange | None:
        """Return an id range that covers all matching rows, or None if the result is known to be empty."""

    @abstractmethod
    def warehouse_bounds(
        self, period: Period | None = None, warehouses: Sequence[str] | None = None
    ) -> DataFrame:
        """Return `warehouse_id`, `min_id` and `max_id` for each exact warehouse id with rows in the period."""

    @abstractmethod
    def read_ranges(
        self, row_filter: LedgerFilter, id_ranges: Sequence[IdRange]
    ) -> DataFrame:
        """Read the matching rows within `id_ranges`, with a separate read for each range."""


class ParquetLedger(LedgerSource):
    """A ledger stored in Parquet files.

    Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ predicate, but it can on the id. Ids increase
    over time, so scanning two narrow columns for the id bounds lets every later scan skip historical data.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = path

    def read(
        self, row_filter: LedgerFilter, num_ranges: int | None = None
    ) -> DataFrame:
        needs_bounds = row_filter.period is not None or num_ranges is not None
        return (
            super().read(row_filter, num_ranges)
            if needs_bounds
            else self._scan(row_filter)
        )

    def id_bounds(self, row_filter: LedgerFilter) -> IdRange | None:
        min_id, max_id = self._scan(row_filter).agg(F.min("id"), F.max("id")).first()
        return None if min_id is None else (min_id, max_id)

    def warehouse_bounds(
        self, period: Period | None = None, warehouses: Sequence[str] | None = None
    ) -> DataFrame:
        return get_id_bounds_per_warehouse(self._scan(LedgerFilter(period, warehouses)))

    def read_ranges(
        self, row_filter: LedgerFilter, id_ranges: Sequence[IdRange]
    ) -> DataFrame:
        df = self._scan(row_filter)
        range_dfs = (
            df.filter(F.col("id").between(min_id, max_id))
            for min_id, max_id in id_ranges
        )
        return reduce(DataFrame.unionByName, range_dfs)

    def _scan(self, row_filter: LedgerFilter) -> DataFrame:
        return ledger_at(self.spark, self.path, row_filter.period).filter(
            row_filter.condition()
        )


def ledger_table(spark: SparkSession, path: Location) -> Table:
    """Return a ledger table, partitioned by day, that jobs can load and update."""
    return Table(spark, path, LEDGER, stock_day(), numbered=True)


def ledger_at(
    spark: SparkSession, path: Location, period: Period | None = None
) -> DataFrame:
    """A period, or all, of the ledger at a path that holds a `ledger_table` or plain Parquet files."""
    table = ledger_table(spark, path)
    if table.exists():
        snapshot = table.snapshot()
        return snapshot.read(snapshot.days_in(period))
    return (
        spark.read.schema(LEDGER)
        .parquet(str(path))
        .filter(LedgerFilter(period).condition())
    )
