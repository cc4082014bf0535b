"""Split records into contiguous shards of nearly equal size in bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.columns import unpack_rows, pack_row, text_or_empty
from stocktide.llm.prefix_sums import prefix_sums
from stocktide.llm.storage import stored

# Bytes per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16


def record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size_col: str = "size",
    order_by: str = "doc_id",
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Every record must have a positive size in `size_col`.

    Records are sorted, and their cumulative byte range is split into `num_shards` equal parts. Each record goes to
    the shard containing its midpoint, so no shard deviates from the target size by more than the largest record.
    Slots are consecutive within each shard.

    Null keys sort first. Ties, duplicate rows and identical texts each take a slot and may span a shard boundary,
    so a large group of duplicates cannot skew the shards. With few records, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = records.select(
        pack_row(),
        F.col(order_by).alias("key"),
        F.col(size_col).alias("bytes"),
        F.lit(1).alias("records"),
    )
    shard_id = F.expr(
        f"int((2 * CAST(bytes_before AS decimal(20)) + bytes) * {num_shards} div (2 * bytes_total))"
    )
    sharded = stored(
        prefix_sums(keyed, ["bytes", "records"], ["key"]).select(
            "row", "records_before", shard_id.alias("shard")
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("records_before").alias("start"))
    assigned = sharded.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col("records_before") - F.col("start")
    )
    return unpack_rows(assigned, "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, order_by: Column | str = "doc_id"
) -> None:
    """Write the documents and their `slot` to a new `path` as Parquet, partitioned into `shard=N` directories.

    Shards are planned from record sizes alone. Order by a digest of the text to keep identical texts adjacent.
    """
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    row_id = F.monotonically_increasing_id().alias("number")
    indexed = stored(
        docs.select(
            pack_row(), row_id, sort_key.alias("key"), record_size().alias("size")
        )
    )
    assignments = stored(assign_shards(indexed.drop("row"), num_shards, order_by="key"))
    sharded_docs = unpack_rows(indexed.join(assignments, "number"), "shard", "slot")
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
