"""Resolve ledgers and published tables from a location: a path, or a JDBC URL with an optional `#table` suffix."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from stocktide.sources.central import CentralTable, ParquetCentralTable
from stocktide.sources.database import Database
from stocktide.sources.jdbc import (
    STOCK_TABLE,
    VISIT_STATS_TABLE,
    JdbcCentralTable,
    JdbcLedger,
    JdbcVisitStats,
)
from stocktide.sources.ledger import LedgerSource, ParquetLedger, ledger_table
from stocktide.sources.table import Table
from stocktide.sources.visit_stats import ParquetVisitStats, VisitStats

WritableLedger = JdbcLedger | Table


@dataclass(frozen=True)
class LocationResolver:
    """Resolves locations using shared JDBC options. Connections are opened lazily."""

    spark: SparkSession
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 2

    def source(self, location: str) -> LedgerSource:
        """Return a source ledger to upload from."""
        return (
            JdbcLedger(*self._table(location))
            if _is_jdbc_url(location)
            else ParquetLedger(self.spark, location)
        )

    def ledger(self, location: str) -> WritableLedger:
        """Return a writable ledger to create or append to."""
        return (
            JdbcLedger(*self._table(location))
            if _is_jdbc_url(location)
            else ledger_table(self.spark, location)
        )

    def central(self, location: str) -> CentralTable:
        if _is_jdbc_url(location):
            return JdbcCentralTable(*self._table(location))
        return ParquetCentralTable(self.spark, location)

    def visit_stats(self, location: str) -> VisitStats:
        if _is_jdbc_url(location):
            return JdbcVisitStats(*self._table(location, VISIT_STATS_TABLE))
        return ParquetVisitStats(self.spark, location)

    def _table(
        self, location: str, default_table: str = STOCK_TABLE
    ) -> tuple[Database, str]:
        url, _, table = location.partition("#")
        return (
            Database(self.spark, url, self.jdbc_options, self.connections),
            table or default_table,
        )


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")
