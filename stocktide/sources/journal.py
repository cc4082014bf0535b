"""Auxiliary state that tracks a table's input and is committed atomically with the table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from stocktide.operators.sieve import BloomFilter, should_use_bloom_filter
from stocktide.sources.merge import count_rows_per_partition
from stocktide.sources.parquet import is_clustered
from stocktide.sources.table import Snapshot, Table


@dataclass(frozen=True)
class Journal:
    """An unversioned side table. Staged data becomes visible when the parent table commits with the journal's `note`."""

    rows: Snapshot

    @classmethod
    def of(
        cls, parent: Snapshot, name: str, schema: StructType, partition_expr: Column
    ) -> Journal:
        table = Table(
            parent.table.spark, parent.table.folder / name, schema, partition_expr
        )
        return cls(Snapshot(table, parts=parent.notes.get(name, {})))

    @property
    def note(self) -> dict[str, Mapping]:
        return {self.rows.table.folder.name: self.rows.parts}

    def near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return candidate rows that may match `lookup_df` on `keys`, reading only the partitions it maps to."""
        partition_counts = (
            count_rows_per_partition(self.rows, lookup_df) if self.rows.parts else {}
        )
        candidates_df = self.rows.read(partition_counts)
        if partition_counts.keys() & self.rows.parts.keys() and should_use_bloom_filter(
            sum(partition_counts.values())
        ):
            return BloomFilter.of_keys(lookup_df, keys, candidates_df.schema).hits(
                candidates_df
            )
        return candidates_df

    def filled(self, df: DataFrame) -> Journal:
        """Return a journal bulk-loaded with stored rows, skipping the shuffle if they are already clustered by partition."""
        if is_clustered(df, self.rows.table.part):
            return Journal(self.rows.stage(df.limit(0), copying=df))
        return self.extended(df)

    def extended(
        self,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    ) -> Journal:
        """Return a journal with `df` appended. Partitions fragmented by many appends are first rewritten with `compact`."""
        snapshot = self.rows
        if fragmented_partitions := snapshot.scattered_parts():
            snapshot = snapshot.stage(
                compact(snapshot.read(fragmented_partitions)), fragmented_partitions
            )
        return Journal(snapshot.stage(df))
