"""Streaming jobs over website visits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from stocktide.functions.dates import utc_day
from stocktide.jobs.visit_stats import publish_closed_hours, get_quarantine_table
from stocktide.operators.joins import anti_join
from stocktide.operators.visits import (
    ALLOWED_DELAY,
    HOUR,
    STATS_KEY,
    filter_cart_visits,
    is_timely,
    purchases,
    visit_hour,
    filter_converted_carts,
    filter_abandoned_carts,
)
from stocktide.schemas import VISITS, build_schema
from stocktide.scratch import cached
from stocktide.sources import merge
from stocktide.sources.folders import Folder, Location
from stocktide.sources.table import Table, hash_bucket, read_table_metadata
from stocktide.sources.visit_stats import VisitStats
from stocktide.streaming.job import DeduplicatingJob, IdempotentMergeJob, StreamJob

CLOSED_HOURS_SCHEMA = build_schema(
    interval_timestamp=TimestampType(), last_action=StringType(), duration=LongType()
)
RUNNING_HOURS_SCHEMA = build_schema(
    interval_timestamp=TimestampType(),
    last_action=StringType(),
    visits=LongType(),
    duration=LongType(),
)


def _visit_table(folder: Folder, partition_expr: Column, *columns: str) -> Table:
    return Table(
        folder.spark,
        folder,
        StructType([VISITS[name] for name in columns]),
        partition_expr,
    )


def _aggregate_closed_hours(
    stream_df: DataFrame, allowed_delay: timedelta
) -> DataFrame:
    """Sum the duration of on-time visits per hour and last action, emitting each row when its window closes."""
    return (
        stream_df.filter(is_timely(allowed_delay))
        .withWatermark(
            "visited_at", f"{allowed_delay // timedelta(milliseconds=1)} milliseconds"
        )
        # Grouping deduplicates visits before the shuffle and evicts their state when the window closes.
        .groupBy(F.window("visited_at", "1 hour"), "last_action", "visit_id")
        .agg(F.max("duration").alias("duration"))
        .groupBy("window", "last_action")
        .agg(F.sum("duration").alias("duration"))
        .select(
            F.col("window.start").alias("interval_timestamp"), "last_action", "duration"
        )
    )


class ClosedHoursJob(StreamJob):
    """Compute total duration per hour and last action, appending each row once when its window closes.

    Only visits received within the allowed delay count; the rest go to a side output. The check uses
    the visit's own timestamps, so results do not depend on batch boundaries as long as batches follow
    arrival order, and a future-dated visit cannot advance the watermark and close windows early.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, path)
        self.allowed_delay = allowed_delay

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_df = stream_df.filter(~is_timely(self.allowed_delay))
        outputs = {
            "statistics": _aggregate_closed_hours(stream_df, self.allowed_delay),
            "set_aside": rejected_df,
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", (self.folder / name).path
            )
            for name, df in outputs.items()
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLOSED_HOURS_SCHEMA).parquet(
            (self.folder / "statistics").path
        )

    def set_aside(self) -> DataFrame:
        """Read the visits rejected as late, early or missing a timestamp, including duplicate deliveries."""
        return self.spark.read.schema(VISITS).parquet((self.folder / "set_aside").path)


class PublishedHoursJob(IdempotentMergeJob):
    """Append the same aggregates as `ClosedHoursJob` directly to the visit statistics table as windows close."""

    def __init__(
        self,
        statistics: VisitStats,
        path: Location,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(statistics.spark, path)
        self.statistics = statistics
        self.quarantine = get_quarantine_table(self.folder)
        self.allowed_delay = allowed_delay

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return _aggregate_closed_hours(stream_df, self.allowed_delay)

    def apply(self, batch_df: DataFrame) -> None:
        publish_closed_hours(batch_df, self.statistics, self.quarantine)

    def read(self) -> DataFrame:
        return self.statistics.read()


class RunningHoursJob(DeduplicatingJob):
    """Maintain visit count and total duration per hour and last action, including arbitrarily late visits."""

    identity = ["visit_id"]

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path)
        columns = "visit_id", "visited_at", "last_action", "duration"
        self.seen = _visit_table(self.folder / "seen", utc_day("visited_at"), *columns)
        self.hours = Table(
            spark,
            self.folder / "statistics",
            RUNNING_HOURS_SCHEMA,
            utc_day("interval_timestamp"),
        )

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("visited_at").isNotNull()).select(
            *self.seen.schema.names
        )

    def act_on(self, messages_df: DataFrame, batch_id: str) -> None:
        metrics = F.count("*").alias("visits"), F.sum("duration").alias("duration")
        increments_df = messages_df.groupBy(visit_hour(), "last_action").agg(*metrics)
        merge.apply_increments_once(
            self.hours.snapshot(), increments_df, STATS_KEY, batch_id
        )

    def read(self) -> DataFrame:
        return self.hours.read()


class LongVisitsJob(IdempotentMergeJob):
    """Append visits longer than a threshold, deduplicating against the output table itself."""

    def __init__(
        self, spark: SparkSession, path: Location, longer_than_seconds: int = 600
    ):
        super().__init__(spark, path)
        self.longer_than_seconds = longer_than_seconds
        self.output = _visit_table(
            self.folder / "long_visits", utc_day("received_at"), *VISITS.names
        )

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("duration") > self.longer_than_seconds)

    def apply(self, batch_df: DataFrame) -> None:
        merge.insert_if_absent(self.output.snapshot(), batch_df, ["visit_id"])

    def read(self) -> DataFrame:
        return self.output.read().drop("received_at")


class AbandonedCartsJob(IdempotentMergeJob):
    """Track carts with no purchase by the same visitor in the following hour, based on the data received so far.

    A cart is appended on arrival and deleted when a matching purchase arrives, however late. Carts and purchases are
    partitioned by day and visitor hash bucket; the bucket count (`buckets`) is fixed by the first commit. A batch
    reads only its visitors' partitions within an hour of each visit, and rewrites only those it deletes a cart from.
    """

    def __init__(self, spark: SparkSession, path: Location, buckets: int = 16):
        super().__init__(spark, path)
        self.buckets = read_table_metadata(self.folder / "abandoned").get(
            "buckets", buckets
        )
        partition_expr = hash_bucket(
            ["visitor_id"], self.buckets, utc_day("visited_at")
        )
        columns = "visit_id", "visitor_id", "visited_at", "duration"
        self.abandoned = _visit_table(
            self.folder / "abandoned", partition_expr, *columns
        )
        self.purchases = _visit_table(
            self.folder / "purchases", partition_expr, "visitor_id", "visited_at"
        )

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        is_relevant = (
            F.col("last_action").isin("cart", "purchase")
            & F.col("visited_at").isNotNull()
        )
        return stream_df.filter(is_relevant).select(
            *self.abandoned.schema.names, "last_action"
        )

    def apply(self, batch_df: DataFrame) -> None:
        snapshot = self.abandoned.snapshot()
        with cached(batch_df):
            purchases_snapshot = merge.insert_if_absent(
                self.purchases.snapshot(),
                purchases(batch_df),
                self.purchases.schema.names,
            )
            lookup_times = F.array(
                *(F.col("visited_at") + F.lit(hours * HOUR) for hours in (-1, 0, 1))
            )
            lookup_partitions = merge.collect_partitions(
                snapshot,
                batch_df.select(
                    "visitor_id", F.explode(lookup_times).alias("visited_at")
                ),
            )
            existing_carts_df = snapshot.read(lookup_partitions)
            new_carts_df = anti_join(
                filter_cart_visits(batch_df).distinct(), existing_carts_df, ["visit_id"]
            )
            changed_partitions = merge.collect_partitions(
                snapshot, filter_converted_carts(existing_carts_df, purchases(batch_df))
            )
            abandoned_df = filter_abandoned_carts(
                snapshot.read(changed_partitions).unionByName(new_carts_df),
                purchases_snapshot.read(lookup_partitions),
            )
            snapshot.tidy(busy=lookup_partitions).commit(
                abandoned_df, changed_partitions, {"buckets": self.buckets}
            )

    def read(self) -> DataFrame:
        return self.abandoned.read()
