"""Exact deduplication that avoids skew by keeping the most frequent texts out of the shuffle.

Texts are duplicates if they are identical after removing whitespace; null, empty and blank texts form one group.
The canonical row of a group is the one with the most code points, then the smallest id (nulls last). If rows tie on
both, as repeated rows do, exactly one is kept.

A Misra-Gries summary finds candidate heavy hitters, which are then counted exactly. The canonical rows of confirmed
heavy hitters are broadcast, so their duplicates are resolved map-side. The remaining rows are shuffled by digest.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.columns import WHITE_SPACE, document_id, pack_row, text_or_empty
from stocktide.llm.storage import stored

MAX_COUNTERS = 4095
BLOCK_ROWS = 2**16
MERGE_FAN_IN = 64


def mark_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return a report with one row per document: doc_id, keep_id, group_size, kept and the SHA-256 `digest`.

    `counters` bounds the size of the summary and the broadcast. A digest is a heavy hitter if it occurs in more than
    1 / (counters + 1) of the rows.
    """
    digests = stored(
        docs.select(
            _text_digest(),
            _dedup_sort_key()
            .withField("tie", F.monotonically_increasing_id())
            .alias("claim"),
        )
    )
    hot_keys = F.broadcast(find_heavy_hitters(digests, counters))
    tail = digests.join(hot_keys, "digest", "left_anti")
    resolved = digests.join(hot_keys, "digest").unionByName(
        tail.join(stored(_select_canonical_rows(tail)), "digest")
    )
    return resolved.select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.tie") == F.col("winner.tie")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the deduplicated documents with all their columns."""
    keyed = docs.select(pack_row(), _text_digest(), _dedup_sort_key().alias("claim"))
    hot_keys = F.broadcast(find_heavy_hitters(stored(keyed.drop("row")), counters))
    pruned = keyed.join(hot_keys, "digest", "left").filter(
        F.col("winner").isNull() | (F.col("winner") == F.col("claim"))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return pruned.withColumn("place", row_number).filter("place = 1").select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the canonical row's sort key and the exact group size of each heavy hitter (at most `counters` rows)."""
    total_rows = digests.count()
    candidates = F.broadcast(
        misra_gries(digests, total_rows, counters).select("digest")
    )
    exact_counts = _select_canonical_rows(digests.join(candidates, "digest"))
    return stored(
        exact_counts.filter(F.col("group_size") > max(1, total_rows // (counters + 1)))
    )


def misra_gries(
    digests: DataFrame, total_rows: int, counters: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return at most `counters` digests, each with a `count` underestimated by at most total_rows / (counters + 1).

    Blocks of consecutive rows are summarised first, and the summaries are merged in a tree. Merging preserves the
    error bound (Agarwal et al., "Mergeable Summaries", 2012), so no heavy hitter is missed.
    """
    block_id = F.expr(f"monotonically_increasing_id() div {block_rows}")
    summary = _merge_counters(
        digests.select("digest", F.lit(1).alias("count"), block_id.alias("block")),
        counters,
    )
    num_blocks = math.ceil(total_rows / block_rows)
    while True:
        num_blocks = max(1, math.ceil(num_blocks / MERGE_FAN_IN))
        summary = _merge_counters(
            summary.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(num_blocks))),
            counters,
        )
        if num_blocks == 1:
            return summary.drop("block")


def _merge_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Sum counts by block and digest, subtract the block's (counters + 1)-th largest, and keep the positive ones."""
    summed = counts.groupBy("block", "digest").agg(F.sum("count").alias("count"))
    by_count_desc = Window.partitionBy("block").orderBy(F.desc("count"))
    block_window = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.zeroifnull(F.nth_value("count", counters + 1).over(block_window))
    return summed.withColumn("count", F.col("count") - decrement).filter("count > 0")


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("group_size")
    )


def _text_digest() -> Column:
    normalised = reduce(
        lambda text, space: F.replace(text, F.lit(space)), WHITE_SPACE, text_or_empty()
    )
    return F.unhex(F.sha2(normalised, 256)).alias("digest")


def _dedup_sort_key() -> Column:
    """Build a sort key that puts the canonical row first: longest text, then smallest id (nulls last)."""
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("nameless"),
        document_id(),
    )
