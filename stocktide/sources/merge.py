"""Merge operations on stored tables. Each reads and rewrites only the affected partitions.

Incoming rows are cached or materialized first, so Spark knows their size and can broadcast the keys
of a small batch. For a large batch, a Bloom filter excludes unaffected target rows from the joins.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import semi_join, anti_join
from stocktide.operators.sieve import BloomFilter, should_use_bloom_filter
from stocktide.scratch import cached
from stocktide.sources.table import Snapshot

# Files below this size are compacted with the new rows, so merges do not accumulate small files.
COPIED_FILE_BYTES = 2**19


class Merge:
    """Finds and replaces the target rows whose key matches a row in `source_df`.

    With `keys_can_move`, a matching row may be in a different partition than the source row, so the
    key columns of the whole table are scanned first.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        source_df: DataFrame,
        keys: Sequence[str],
        keys_can_move: bool = False,
    ):
        self._snapshot = snapshot
        self._incoming = source_df
        self._keys = keys
        row_counts = count_rows_per_partition(snapshot, source_df)
        self._parts, self._sieve = set(row_counts), None
        if snapshot.parts and should_use_bloom_filter(sum(row_counts.values())):
            self._sieve = BloomFilter.of_keys(source_df, keys, snapshot.table.schema)
        if keys_can_move:
            self._parts |= collect_partitions(
                snapshot, semi_join(self._candidates(snapshot.read()), source_df, keys)
            )
        self._stored = snapshot.read(self._parts)

    def matched(self) -> DataFrame:
        return semi_join(self._candidates(self._stored), self._incoming, self._keys)

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Sum the matched target rows and `increments_df` by key. All non-key columns must be additive."""
        sums = (
            F.sum(column).alias(column)
            for column in increments_df.columns
            if column not in self._keys
        )
        return (
            increments_df.unionByName(self.matched(), allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(*sums)
        )

    def commit(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> Snapshot:
        """Replace the matched rows with `df`. Bloom filter misses in large files are copied without a shuffle."""
        retained_df = anti_join(
            self._candidates(self._stored), self._incoming, self._keys
        )
        copy_df = None
        if self._sieve and self._parts & self._snapshot.parts.keys():
            is_large_file = F.col("_metadata.file_size") >= COPIED_FILE_BYTES
            copy_df = self._sieve.misses(self._stored.filter(is_large_file))
            retained_df = retained_df.unionByName(
                self._sieve.misses(self._stored.filter(~is_large_file))
            )
        return self._snapshot.commit(
            retained_df.unionByName(df.select(*retained_df.columns)),
            self._parts,
            notes,
            copy_df,
        )

    def _candidates(self, target_df: DataFrame) -> DataFrame:
        return self._sieve.hits(target_df) if self._sieve else target_df


def collect_partitions(snapshot: Snapshot, df: DataFrame) -> set[str]:
    """Collect the distinct partition values of `df`, expected to be a few dates or bucket numbers."""
    return {
        partition
        for (partition,) in df.select(snapshot.table.part).distinct().collect()
    }


def count_rows_per_partition(snapshot: Snapshot, df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(snapshot.table.part).count().collect())


def upsert(
    snapshot: Snapshot,
    updates_df: DataFrame,
    keys: Sequence[str],
    *,
    delete_when: Column | None = None,
    keys_can_move: bool = False,
) -> Snapshot:
    """Insert or replace rows by key. Updates matching `delete_when` delete the target row instead."""
    with cached(updates_df):
        upserts_df = (
            updates_df if delete_when is None else updates_df.filter(~delete_when)
        )
        return Merge(snapshot, updates_df, keys, keys_can_move).commit(upserts_df)


def apply_increments_once(
    snapshot: Snapshot, increments_df: DataFrame, keys: Sequence[str], batch_id: str
) -> Snapshot:
    """Add `increments_df` to the stored totals, unless `batch_id` matches the last applied batch."""
    if snapshot.notes.get("last_added") == batch_id:
        return snapshot
    with cached(increments_df):
        merge = Merge(snapshot, increments_df, keys)
        return merge.commit(merge.plus(increments_df), {"last_added": batch_id})


def insert_if_absent(
    snapshot: Snapshot, df: DataFrame, keys: Sequence[str]
) -> Snapshot:
    """Deduplicate `df`, append the rows with new keys, and compact inactive partitions.

    Rows with equal keys must be exact duplicates, so they always share a partition. The first key must be
    a non-null id; filtering on its range lets the scan skip most files in those partitions.
    """
    with cached(df.distinct()) as distinct_df:
        bounds_df = distinct_df.agg(
            F.collect_set(snapshot.table.part), F.min(keys[0]), F.max(keys[0])
        )
        partitions, min_id, max_id = bounds_df.first()
        new_df = distinct_df
        if snapshot.parts.keys() & partitions:
            candidates_df = snapshot.read(partitions).filter(
                F.col(keys[0]).between(min_id, max_id)
            )
            new_df = anti_join(
                distinct_df, semi_join(candidates_df, distinct_df, keys), keys
            )
        return snapshot.tidy(busy=partitions).commit(new_df)
