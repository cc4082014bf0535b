"""Base classes for streaming jobs: checkpoint and table storage, and query lifecycle management."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocktide.session import settings
from stocktide.sources import merge
from stocktide.sources.folders import Folder, Location
from stocktide.sources.parquet import limit_listing_parallelism
from stocktide.sources.table import Snapshot, Table

# Keep streaming state on disk instead of on the executor heap, unless the session config overrides this.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that can be stopped at any time and resumes from its checkpoints when restarted on the same folder."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output so far."""

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. "1 minute"); if unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(
            self.spark,
            {
                key: self.spark.conf.get(key, value)
                for key, value in ROCKSDB_STATE_STORE_CONF.items()
            },
        ):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", (self.folder / "progress" / name).path)
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        with limit_listing_parallelism(self.spark):
            running = queries = self.start(stream_df, every)
            try:
                while running:
                    running = [
                        query for query in running if not query.awaitTermination(1)
                    ]
            finally:
                for query in queries:
                    query.stop()


class IdempotentMergeJob(StreamJob):
    """A job that merges each micro-batch into tables idempotently, so batches are safe to retry."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns `apply` needs. Doing this on the stream allows pushdown to the source."""
        return stream_df

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "merge": self.wanted(stream_df).writeStream.foreachBatch(
                lambda batch_df, _: self.apply(batch_df)
            )
        }


class DeduplicatingJob(IdempotentMergeJob):
    """A job that processes each message exactly once, no matter how late a duplicate arrives.

    No watermark can bound the deduplication state, so it is not kept in the executors' state stores. Seen
    messages go to a table partitioned by day, from which a batch reads only its own days and id range.
    """

    seen: Table
    identity: Sequence[str]

    @abstractmethod
    def act_on(self, messages_df: DataFrame, batch_id: str) -> None:
        """Process deduplicated messages, unless `batch_id` has already been processed."""

    def apply(self, batch_df: DataFrame) -> None:
        snapshot = self.seen.snapshot()
        # The job may have stopped after marking the previous batch as seen but before processing it.
        self._hand_over(snapshot)
        self._hand_over(merge.insert_if_absent(snapshot, batch_df, self.identity))

    def _hand_over(self, snapshot: Snapshot) -> None:
        if snapshot.last_write is not None:
            self.act_on(snapshot.last_written(), snapshot.last_write)
