"""Website visit queries. Streaming queries replay the stored events in arrival order, with one restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import as_utc_instant
from stocktide.operators.visits import compute_hourly_statistics
from stocktide.plans import sql
from stocktide.plans.inputs import restore_visit_stats
from stocktide.scratch import create_scratch_folder
from stocktide.sources.exports import read_export
from stocktide.streaming.job import StreamJob
from stocktide.streaming.replay import replay
from stocktide.streaming.visits import (
    AbandonedCartsJob,
    ClosedHoursJob,
    LongVisitsJob,
    PublishedHoursJob,
    RunningHoursJob,
)


def _replay_visits(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        read_export(job.spark, data_dir, "website_visits"),
        F.unix_micros("received_at"),
    )


def visit_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hourly visit statistics in batch, including counts of visits that fail the timeliness check."""
    return compute_hourly_statistics(read_export(spark, data_dir, "website_visits"))


VISIT_STATS_HOURLY_SQL = f"""
SELECT date_trunc('hour', visited_at) AS interval_timestamp, last_action, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors, sum(duration)::bigint AS duration,
       count(*) FILTER (NOT {sql.IS_TIMELY}) AS untimely_visits
FROM {sql.VISITS}
WHERE visited_at IS NOT NULL
GROUP BY ALL
"""


def visit_stats_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time visits and sum their duration by hour and last action, emitting each window when it closes."""
    return _replay_visits(
        ClosedHoursJob(spark, create_scratch_folder(spark, "closed-hours")), data_dir
    )


VISIT_STATS_CLOSED_SQL = f"""
WITH counted AS (SELECT * FROM {sql.VISITS} WHERE {sql.IS_TIMELY})
SELECT date_trunc('hour', visited_at) AS interval_timestamp, last_action, sum(duration)::bigint AS duration
FROM counted
WHERE interval_timestamp + INTERVAL 1 HOUR <= (SELECT max(visited_at) FROM counted) - INTERVAL 10 MINUTE
GROUP BY ALL
"""


def visit_stats_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append closed hourly windows to the existing narrow-typed statistics table; return its rows and quarantined rows."""
    stats = restore_visit_stats(spark, data_dir)
    old_id = F.when(F.col("id") <= stats.table.snapshot().last_id, F.col("id"))
    job = PublishedHoursJob(stats, create_scratch_folder(spark, "published-hours"))
    status = F.when(old_id.isNull(), "appended").otherwise("kept")
    published_df = _replay_visits(job, data_dir).withColumns(
        {"status": status, "old_id": old_id}
    )
    quarantined_df = job.quarantine.read().withColumn("status", F.lit("quarantined"))
    window_start = as_utc_instant("interval_timestamp").alias("interval_timestamp")
    combined_df = published_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(
        "status", "old_id", window_start, "last_action", "duration"
    )


VISIT_STATS_PUBLISH_SQL = f"""
SELECT 'kept' AS status, id AS old_id, interval_timestamp, last_action, duration::bigint AS duration FROM visit_stats
UNION ALL
SELECT CASE WHEN duration NOT BETWEEN -2147483648 AND 2147483647 OR length(last_action) > 45 THEN 'quarantined'
            ELSE 'appended' END, NULL, closed.*
FROM ({VISIT_STATS_CLOSED_SQL}) closed ANTI JOIN visit_stats held
    ON held.interval_timestamp = closed.interval_timestamp AND held.last_action IS NOT DISTINCT FROM closed.last_action
"""


def visit_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly visit statistics from the stream, updating a window for every late-arriving visit."""
    return _replay_visits(
        RunningHoursJob(spark, create_scratch_folder(spark, "running-hours")), data_dir
    )


VISIT_STATS_UPSERT_SQL = (
    f"SELECT * EXCLUDE (visitors, untimely_visits) FROM ({VISIT_STATS_HOURLY_SQL})"
)


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits in the stream that ended at the cart and were not followed by a purchase within an hour."""
    return _replay_visits(
        AbandonedCartsJob(spark, create_scratch_folder(spark, "carts")), data_dir
    )


ABANDONED_CARTS_STREAM_SQL = f"""
SELECT visit_id, visitor_id, visited_at, duration
FROM {sql.VISITS} cart
WHERE last_action = 'cart' AND visited_at IS NOT NULL AND NOT EXISTS (
    FROM website_visits later
    WHERE later.last_action = 'purchase' AND later.visitor_id = cart.visitor_id
      AND later.visited_at BETWEEN cart.visited_at AND cart.visited_at + INTERVAL 60 MINUTE
)
"""


def long_last_action_stream(
    spark: SparkSession, data_dir: str, longer_than_seconds: int = 600
) -> DataFrame:
    """Filter the stream to long visits and write them, with their last action, to a separate sink."""
    return _replay_visits(
        LongVisitsJob(
            spark, create_scratch_folder(spark, "long-visits"), longer_than_seconds
        ),
        data_dir,
    )


LONG_LAST_ACTION_STREAM_SQL = (
    f"SELECT * EXCLUDE (received_at) FROM {sql.VISITS} WHERE duration > 600"
)
