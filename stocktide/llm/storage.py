"""Checkpointing for intermediate results of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.scratch import materialize
from stocktide.session import settings

CHECKPOINT_CONF = {
    # Shuffle files are never read after a checkpoint and would take as much space as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and read it back, so the result survives executor loss.

    Joins with the result are broadcast if Spark finds the files small enough. Otherwise they are shuffle joins,
    and adaptive query execution splits skewed keys across tasks.
    """
    with settings(df.sparkSession, CHECKPOINT_CONF):
        return materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
