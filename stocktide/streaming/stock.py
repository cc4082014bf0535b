"""Streaming jobs over the ledger's change feed and the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from stocktide.functions.dates import stock_day
from stocktide.jobs.refresh import IncrementalView
from stocktide.jobs.upload import stage_upload
from stocktide.operators.consolidation import summarize
from stocktide.operators.joins import semi_join, anti_join
from stocktide.schemas import CHANGES, LAKE, SUMMARY, SUMMARY_KEY, build_schema
from stocktide.scratch import cached, materialize
from stocktide.sources.folders import Location
from stocktide.sources.journal import Journal
from stocktide.sources.lake import DatePartitionedStore, Lake
from stocktide.sources.merge import Merge
from stocktide.sources.table import Snapshot, Table
from stocktide.streaming.job import DeduplicatingJob, IdempotentMergeJob

SEEN_ROWS_SCHEMA = build_schema(
    id=LongType(), stock_date=DateType(), digest=BinaryType()
)


class ContinuousUploadJob(DeduplicatingJob):
    """Load each insert from the change feed into the lake exactly once.

    Each batch is a regular upload, with quarantine and totals, so the lake stays compatible with batch jobs.
    """

    identity = ["change_id"]

    def __init__(self, lake: Lake, path: Location):
        super().__init__(lake.spark, path)
        self.lake = lake
        self.seen = Table(
            lake.spark, self.folder / "seen", CHANGES, F.col("changed_at").cast("date")
        )

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("op") == "insert")

    def act_on(self, messages_df: DataFrame, batch_id: str) -> None:
        if not self.lake.has_load(batch_id):
            with self.lake.load(batch_id) as load:
                stage_upload(load, messages_df.drop("change_id", "changed_at", "op"))

    def read(self) -> DataFrame:
        return self.lake.read()


class LakeConsolidationJob(IdempotentMergeJob):
    """Incrementally aggregate new lake files into a summary table, counting exact duplicate rows once.

    Rerunning an upload or compacting the lake therefore leaves the summary unchanged. Run it on `read_tick_stream`.
    The first batch reads the whole lake. Later batches list and read only the files of newly logged loads. The load
    log offset, a digest of each counted row and the summary are committed atomically.

    A batch fails if a compaction moves files while they are being read; the job resumes when restarted.
    """

    def __init__(self, lake: Lake, path: Location):
        super().__init__(lake.spark, path)
        self.lake = lake
        self.summary = Table(lake.spark, self.folder / "summary", SUMMARY, stock_day())

    def apply(self, batch_df: DataFrame) -> None:
        snapshot = self.summary.snapshot()
        if (load_offset := snapshot.notes.get("loads")) is None:
            self._add(
                snapshot,
                self.lake.load_count(),
                DatePartitionedStore(self.lake.folder).read(self.lake.dates()),
            )
        elif new_loads := self.lake.loads_after(load_offset):
            self._add(
                snapshot, load_offset + len(new_loads), self.lake.read_added(new_loads)
            )

    def read(self) -> DataFrame:
        return self.summary.read()

    def _add(self, snapshot: Snapshot, load_offset: int, df: DataFrame) -> None:
        seen = Journal.of(snapshot, "seen", SEEN_ROWS_SCHEMA, stock_day())
        digest = F.unhex(F.md5(F.to_json(F.struct(*LAKE.names))))
        with cached(df.distinct().withColumn("digest", digest)) as incoming_df:
            processed_df = semi_join(
                seen.near(incoming_df, SEEN_ROWS_SCHEMA.names),
                incoming_df,
                SEEN_ROWS_SCHEMA.names,
            )
            new_df = materialize(
                anti_join(incoming_df, processed_df, SEEN_ROWS_SCHEMA.names)
            )
        merge = Merge(snapshot, new_df.select(*SUMMARY_KEY).distinct(), SUMMARY_KEY)
        merge.commit(
            merge.plus(summarize(new_df)),
            seen.extended(new_df).note | {"loads": load_offset},
        )


class ChangeFeedJob(IdempotentMergeJob):
    """Apply a change stream to an incremental view: a live summary or a live stock table."""

    def __init__(self, view: IncrementalView):
        super().__init__(view.table.spark, view.table.folder)
        self.follower = view
        view.start()

    def apply(self, batch_df: DataFrame) -> None:
        self.follower.apply(batch_df)

    def read(self) -> DataFrame:
        return self.follower.read()
