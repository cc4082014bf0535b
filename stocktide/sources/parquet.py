"""Helpers for reading and writing partitioned Parquet data."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stocktide.session import settings
from stocktide.sources.folders import Folder

# Write cost grows with directory count as well as size, so avoid coalescing tasks while cores would sit idle.
MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}

# One open writer per output partition lets a task skip sorting. Above this limit it falls back to a sort.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Ledger rows are over 15x larger in task memory than in Parquet. This split size is about a million rows.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "8m"}

# On a mounted file system Hadoop writes a checksum sidecar per file. Parquet pages already have checksums.
NO_SIDECAR_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, and cast them to its types."""
    return df.selectExpr(*(_cast(f"`{field.name}`", field) for field in schema))


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0).selectExpr(*(_cast("NULL", field) for field in schema)).limit(0)
    )


def _cast(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read via `read_fn` with a few row groups per task, for steps that hold all of a task's rows in memory.

    Splits are planned at query time, using the config of the session that opened the files. The files are therefore
    opened in a separate session, and the union rebinds the result to `spark` without changing its config.
    """
    read_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | SMALL_SPLITS
    ).items() - read_session.conf.getAll.items():
        # Application-level settings, such as memory, cannot be set at runtime; they do not affect the scan.
        with suppress(AnalysisException):
            read_session.conf.set(key, value)
    df = read_fn(read_session)
    return create_empty_dataframe(spark, df.schema).filter("false").unionByName(df)


def cluster_by(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns in `folders` to write fewer files; Spark splits skewed partitions."""
    return df.hint("rebalance", *folders)


def is_clustered(df: DataFrame, partition_expr: Column) -> bool:
    """Return whether `df` is clustered well enough by `partition_expr` to write few files without a shuffle.

    A task writes one file per partition value it holds. Perfectly sorted data produces at most one file per
    partition plus one per task; up to twice that many is accepted.
    """
    files_df = df.select(
        F.spark_partition_id().alias("task"), partition_expr.alias("folder")
    ).distinct()
    return files_df.agg(
        F.count("*") <= 2 * (F.count_distinct("folder") + F.count_distinct("task"))
    ).first()[0]


def write_partitions(
    clustered_df: DataFrame, target: Folder, folders: Sequence[str], sort_by: str
) -> None:
    """Write the output of `cluster_by`, sorted to enable data skipping on `sort_by`."""
    writer = clustered_df.sortWithinPartitions(*folders, sort_by).write.options(
        **NO_SIDECAR_FILE_OPTIONS
    )
    with settings(clustered_df.sparkSession, MAX_PARALLELISM_CONF):
        writer.mode("append").partitionBy(*folders).parquet(target.path)


def copy_partitions(df: DataFrame, target: Folder, folders: Sequence[str]) -> None:
    """Write already clustered rows, such as those read from a partitioned dataset, in their input order."""
    with settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.write.options(**NO_SIDECAR_FILE_OPTIONS).mode("append").partitionBy(
            *folders
        ).parquet(target.path)


def read_folders(
    spark: SparkSession,
    schema: StructType,
    folders: Sequence[Folder],
    base: Folder | None = None,
    **options: str,
) -> DataFrame:
    """Read only the given folders, without listing their siblings.

    If `base` is set, partition columns are discovered from the folder names below it.
    """
    if not folders:
        return create_empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).options(**options)
    if base is not None:
        reader = reader.option("basePath", base.path)
    with limit_listing_parallelism(
        spark, nested_folders=0 if base is None else len(folders)
    ):
        return reader.parquet(*(folder.path for folder in folders))


def limit_listing_parallelism(
    spark: SparkSession, nested_folders: int = 0
) -> AbstractContextManager:
    """Limit file listing to one task per core or top-level folder; Spark defaults to one per subfolder."""
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    conf = {
        f"{conf_prefix}.parallelism": str(
            max(spark.sparkContext.defaultParallelism, nested_folders)
        )
    }
    if nested_folders:
        conf[f"{conf_prefix}.threshold"] = "1"
    return settings(spark, conf)
