"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stocktide.session import settings
from stocktide.sources.folders import Folder, RemovableFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lets AQE also coalesce small partitions and split skewed ones in the final stage of a cached plan.
ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Parquet files can only be split at row group boundaries.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 2**20)}


def create_scratch_folder(spark: SparkSession, prefix: str) -> RemovableFolder:
    """Create an empty folder under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocktide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return RemovableFolder(Folder(spark, checkpoint_dir), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory once and return a DataFrame backed by those files.

    This truncates the lineage, fixes non-deterministic values, and gives Spark accurate size
    statistics, so a later join broadcasts the result exactly when it is below the session's threshold.
    The files are removed when the application ends.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows")
    folder.remove_at_exit()
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def copied(rows: DataFrame) -> Iterator[Callable[[SparkSession], DataFrame]]:
    """Copy `rows` to a scratch folder, preserving order, and yield a reader function. The copy is deleted on exit."""
    folder = create_scratch_folder(rows.sparkSession, "copy")
    try:
        rows.write.options(**SMALL_ROW_GROUP_OPTIONS).mode("append").parquet(
            folder.path
        )
        yield lambda spark: spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed from their lineage."""
    with settings(rows.sparkSession, ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
