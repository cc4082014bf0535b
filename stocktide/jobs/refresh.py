"""Materialized views maintained incrementally from the ledger's change feed, one batch at a time.

Each view keeps a journal of the postings it has applied; see `operators.changes`. The journal is used to
look up the row a change replaces and to detect stale changes. A batch's postings become visible only once the
table's next version references them, so the table and journal commit atomically. A batch that is duplicated,
arrives late or is retried after a failure is never applied twice.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from stocktide.functions.dates import stock_day
from stocktide.functions.stock import closing_stock
from stocktide.operators import changes as feed
from stocktide.operators.consolidation import summarize
from stocktide.operators.joins import semi_join
from stocktide.operators.reports import get_latest_reports
from stocktide.schemas import WAREHOUSE_ITEM_KEY, SUMMARY, SUMMARY_KEY, build_schema
from stocktide.scratch import cached, copied, materialize
from stocktide.sources.folders import Folder, Location
from stocktide.sources.journal import Journal
from stocktide.sources.merge import Merge
from stocktide.sources.parquet import conform_to_schema, read_in_small_splits
from stocktide.sources.table import Snapshot, Table, hash_bucket, read_table_metadata

ON_HAND_SCHEMA = build_schema(
    warehouse_id=StringType(),
    item_name=StringType(),
    region_name=StringType(),
    id=LongType(),
    stock_date=DateType(),
    closing_stock=LongType(),
    out_of_stock=BooleanType(),
)

# Each table version lists all its partitions, so use larger blocks if a ledger would have more than about 100,000.
IDS_PER_BLOCK = 2**20


class IncrementalView(ABC):
    """A materialized view derived from an opening ledger and all subsequent changes.

    The journal is partitioned into blocks of consecutive ids and the table into hash buckets, so a batch reads only
    those it affects. `ids_per_block` and `buckets` are saved with a new table; an existing table uses its saved values.
    """

    schema: StructType
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, path: Location, ids_per_block: int, buckets: int
    ):
        requested_layout = {"ids_per_block": ids_per_block, "buckets": buckets}
        self.layout = read_table_metadata(Folder(spark, path)).get(
            "layout", requested_layout
        )
        self.table = Table(spark, path, self.schema, self._part(self.layout["buckets"]))

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self) -> None:
        """Initialize the table for the opening ledger if it does not exist."""
        self.table.create()

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Apply a batch of changes and return the updated rows, with deletes flagged by `is_gone`."""
        self.start()
        snapshot = self.table.snapshot()
        journal = self._journal(snapshot)
        with cached(feed.get_latest_changes(changes_df)) as latest_df:
            existing_df = feed.latest_postings(
                journal.near(latest_df, ["id"]).join(latest_df, "id", "semi")
            )
            postings_df = materialize(
                feed.compute_delta_postings(latest_df, existing_df)
            )
        effective_df = postings_df.filter(F.col("weight") != feed.FORGET)
        merge = Merge(
            snapshot,
            effective_df.withColumn("stock_date", stock_day())
            .select(*self.keys)
            .distinct(),
            self.keys,
        )
        updated_df, metadata = self._revise(snapshot, merge, effective_df)
        metadata |= journal.extended(postings_df, feed.latest_postings).note | {
            "layout": self.layout
        }
        merge.commit(updated_df.filter(~F.col("is_gone")), metadata)
        return updated_df

    @abstractmethod
    def _part(self, buckets: int) -> Column:
        """Return the expression that maps a key to its table partition."""

    @abstractmethod
    def _revise(
        self, snapshot: Snapshot, merge: Merge, postings_df: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the updated rows for the keys affected by a batch's postings, and any metadata to commit with them."""

    def _journal(self, snapshot: Snapshot) -> Journal:
        return Journal.of(
            snapshot,
            "postings_by_id",
            feed.POSTING_SCHEMA,
            F.expr(f"id div {self.layout['ids_per_block']}"),
        )


class IncrementalSummary(IncrementalView):
    """The summary per date and item, maintained by applying deltas rather than recomputing the aggregates.

    The `opening` ledger is read once, at initialization, so the journal and summary agree despite concurrent writes.
    """

    schema, keys = SUMMARY, SUMMARY_KEY

    def __init__(
        self,
        path: Location,
        opening: DataFrame,
        ids_per_block: int = IDS_PER_BLOCK,
        buckets: int = 4,
    ):
        super().__init__(opening.sparkSession, path, ids_per_block, buckets)
        self.opening = opening

    def start(self) -> None:
        if self.table.exists():
            return
        empty_snapshot = self.table.snapshot()
        with copied(
            conform_to_schema(
                feed.build_opening_postings(self.opening), feed.POSTING_SCHEMA
            )
        ) as read_postings:
            journal = self._journal(empty_snapshot).filled(
                read_in_small_splits(self.table.spark, read_postings)
            )
            # Aggregate in ledger order: the journal gives each task unrelated blocks, which defeats partial aggregation.
            empty_snapshot.commit(
                summarize(read_postings(self.table.spark)),
                notes=journal.note | {"layout": self.layout},
            )

    def _part(self, buckets: int) -> Column:
        return hash_bucket(["item_name"], buckets, stock_day())

    def _revise(
        self, snapshot: Snapshot, merge: Merge, postings_df: DataFrame
    ) -> tuple[DataFrame, dict]:
        deltas_df = summarize(postings_df, F.col("weight")).withColumn(
            "rows_gained", F.col("total_rec")
        )
        updated_df = merge.plus(deltas_df).select(
            *SUMMARY.names,
            (F.col("total_rec") - F.col("rows_gained")).alias("old_total_rec"),
            (F.col("total_rec") == 0).alias("is_gone"),
        )
        return updated_df, {}


class IncrementalStockOnHand(IncrementalView):
    """The latest report per warehouse and item, initially empty. Deleting a report restores the previous one.

    Rows are bucketed by both warehouse and item, which spreads the largest warehouse across all buckets to avoid skew.
    """

    schema, keys = ON_HAND_SCHEMA, WAREHOUSE_ITEM_KEY

    def __init__(
        self,
        path: Location,
        sites: DataFrame,
        ids_per_block: int = IDS_PER_BLOCK,
        buckets: int = 128,
    ):
        super().__init__(sites.sparkSession, path, ids_per_block, buckets)
        self.regions = sites.select("warehouse_id", "region_name")

    def _part(self, buckets: int) -> Column:
        return hash_bucket(WAREHOUSE_ITEM_KEY, buckets)

    def _revise(
        self, snapshot: Snapshot, merge: Merge, postings_df: DataFrame
    ) -> tuple[DataFrame, dict]:
        # A row whose warehouse or item changed is retracted under its old key, so each key needs only its own postings.
        journal = Journal.of(
            snapshot, "postings_by_holding", feed.POSTING_SCHEMA, self.table.part
        )
        affected_keys_df = postings_df.select(*WAREHOUSE_ITEM_KEY).distinct()
        history_df = semi_join(
            journal.near(affected_keys_df, WAREHOUSE_ITEM_KEY),
            affected_keys_df,
            WAREHOUSE_ITEM_KEY,
        )
        latest_df = _get_latest_per_holding(history_df.unionByName(postings_df))
        updated_df = (
            affected_keys_df.join(
                get_latest_reports(latest_df.filter(F.col("weight") == feed.PUT)),
                list(WAREHOUSE_ITEM_KEY),
                "left",
            )
            .join(self.regions, "warehouse_id", "left")
            .withColumns(
                {"closing_stock": closing_stock(), "out_of_stock": closing_stock() <= 0}
            )
            .select(*ON_HAND_SCHEMA.names, F.isnull("id").alias("is_gone"))
        )
        return updated_df, journal.extended(postings_df, _get_latest_per_holding).note


def _get_latest_per_holding(postings: DataFrame) -> DataFrame:
    return feed.latest_postings(postings, *WAREHOUSE_ITEM_KEY)
