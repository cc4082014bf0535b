"""Streaming stock queries. Each replays stored rows in order, with one restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.refresh import IncrementalStockOnHand, IncrementalSummary
from stocktide.plans import sql
from stocktide.plans.inputs import create_empty_lake, read_ledger_rows
from stocktide.scratch import create_scratch_folder
from stocktide.sources.exports import read_export
from stocktide.streaming.job import StreamJob
from stocktide.streaming.replay import split_into_batches, replay
from stocktide.streaming.sources import read_tick_stream
from stocktide.streaming.stock import (
    ContinuousUploadJob,
    ChangeFeedJob,
    LakeConsolidationJob,
)


def _replay_changes(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, read_export(job.spark, data_dir, "stock_changes"), F.col("change_id")
    )


def stock_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream change feed inserts into a new lake exactly once and return the lake's contents."""
    return _replay_changes(
        ContinuousUploadJob(
            create_empty_lake(spark), create_scratch_folder(spark, "upload")
        ),
        data_dir,
    )


STOCK_UPLOAD_STREAM_SQL = f"""
SELECT {sql.LAKE_COLUMNS} FROM (SELECT DISTINCT * FROM stock_changes) WHERE op = 'insert' AND {sql.HAS_WAREHOUSE}
"""


def lake_consolidation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate files as they land in the lake, without double-counting reruns."""
    lake = create_empty_lake(spark)
    job = LakeConsolidationJob(lake, create_scratch_folder(spark, "consolidation"))
    for batch_df in split_into_batches(
        read_export(spark, data_dir, "stock_lake"), F.col("id"), waves=2
    ):
        lake.append(batch_df)
        job.run(read_tick_stream(spark))
    return job.read()


LAKE_CONSOLIDATION_STREAM_SQL = (
    f"SELECT * FROM {sql.summary_sql(f'(SELECT DISTINCT * FROM {sql.LAKE})')}"
)


def global_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the summary from the change feed, retracting old values on updates and deletes."""
    summary = IncrementalSummary(
        create_scratch_folder(spark, "summary"), read_ledger_rows(spark, data_dir)
    )
    return _replay_changes(ChangeFeedJob(summary), data_dir)


GLOBAL_STOCK_STREAM_SQL = f"SELECT * FROM {sql.summary_sql(sql.CHANGED_LEDGER)}"


def stock_on_hand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest stock per warehouse and item from the change feed, enriched with the region."""
    on_hand = IncrementalStockOnHand(
        create_scratch_folder(spark, "on-hand"),
        read_export(spark, data_dir, "warehouse_sites"),
    )
    return _replay_changes(ChangeFeedJob(on_hand), data_dir)


STOCK_ON_HAND_STREAM_SQL = f"""
SELECT warehouse_id, item_name, region_name, id, stock_date::date AS stock_date,
       {sql.CLOSING_STOCK} AS closing_stock, {sql.CLOSING_STOCK} <= 0 AS out_of_stock
FROM {sql.CHANGED_ROWS} LEFT JOIN warehouse_sites USING (warehouse_id)
QUALIFY row_number() OVER (PARTITION BY warehouse_id, item_name ORDER BY stock_date::date DESC, id DESC) = 1
"""
