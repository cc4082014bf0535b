"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to fixed pivot fingerprints. By the triangle inequality,
the difference between two vectors in any coordinate is a lower bound on the distance between the fingerprints, which
prunes nearly all pairs. The remaining candidates are verified exactly and grouped into connected components.

Distance tables are built per bucket to bound the number of fingerprints per task. Bucketing preserves every matching
pair, and oversized buckets are split further, never truncated.

Null texts and texts without words have fingerprint zero and are matched like any other.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.arrays import slice_by_size, concat_ranges
from stocktide.llm.columns import document_id, row_key, text_bytes, pack_row
from stocktide.llm.components import connected_components, spanning_edges
from stocktide.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32
BUCKET_ROWS = 1024
TABLE_ROWS = 2048


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash as a long: the bits set in more than half of its XXH64 shingle hashes.

    A-Z are lower-cased and words are joined by one space. Repeated shingles count each time, and a text with fewer
    than `shingle_words` words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash_udf(text_bytes()).alias("fingerprint")


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: doc_id, fingerprint and component_id, the smallest id in its component."""
    fingerprints = stored(docs.select(document_id(), simhash(shingle_words)))
    components = _assign_components(fingerprints, F.col("doc_id"), max_distance)
    min_ids = stored(
        components.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    return fingerprints.join(
        stored(components.join(min_ids, "root")), "fingerprint"
    ).select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per component, with all its columns, choosing the smallest id (nulls last)."""
    fingerprints = stored(
        docs.select(document_id(), row_key().alias("key"), simhash(shingle_words))
    )
    components = _assign_components(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key"),
        max_distance,
    )
    retained_keys = stored(
        components.groupBy("root").agg(F.min("least")["key"].alias("key"))
    )
    retained_docs = docs.select(pack_row(), row_key().alias("key")).join(
        retained_keys, "key", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        retained_docs.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (high, low) over distinct fingerprints, with the connectivity of all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pivots = np.random.default_rng(0).integers(0, 2**64, NUM_PIVOTS, np.uint64)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for block in slice_by_size(
                pc.list_value_length(buckets).to_numpy(), TABLE_ROWS
            ):
                members = buckets[block].flatten().to_numpy()
                bucket_ids = pc.list_parent_indices(buckets[block]).to_numpy()
                pairs = find_close_pairs(members, bucket_ids, pivots, max_distance)
                yield pa.record_batch(list(spanning_edges(*pairs)), ["high", "low"])

    buckets = _assign_buckets(fingerprints, max_distance, bucket_rows).groupBy("bucket")
    candidate_buckets = buckets.agg(
        F.collect_list("fingerprint").alias("members")
    ).filter(F.size("members") > 1)
    return candidate_buckets.select("members").mapInArrow(
        generate_edges, "high long, low long"
    )


def find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs within `max_distance` in each bucket, using pivot distances to prune candidates."""
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints.view(np.uint64)).astype(
        np.int8
    )
    # Sort by first pivot distance so a row's candidates directly follow it. The stride of 256 keeps buckets separate.
    sort_keys = bucket_ids * 256 + distances[0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    distances = distances[:, order]
    sort_keys = sort_keys[order]
    rows = np.arange(len(fingerprints))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - rows - 1
    )
    left = rows.repeat(candidate_counts)
    right = concat_ranges(rows + 1, candidate_counts)
    for pivot_distances in distances[1:]:
        candidates = np.flatnonzero(
            np.abs(pivot_distances[left] - pivot_distances[right]) <= max_distance
        )
        left, right = left[candidates], right[candidates]
    is_close = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return fingerprints[left[is_close]], fingerprints[right[is_close]]


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows such that any two fingerprints within `max_distance` share a bucket.

    The bits that vary within an oversized bucket are assigned round-robin to max_distance + 1 masks. Close
    fingerprints agree on at least one mask, so each mask and masked value defines a smaller bucket. Final buckets
    hold at most max(bucket_rows, 2 ** max_distance) fingerprints.
    """
    masks_expr = f"""transform(sequence(0, {max_distance}), turn -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, i) -> i % {max_distance + 1} = turn),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks"""
    # Start with all fingerprints in a single bucket.
    members = fingerprints.selectExpr("fingerprint & 0 AS bucket", "fingerprint")
    finalized = []
    while True:
        oversized = stored(
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("rows"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(
                (F.col("rows") > bucket_rows) & (F.bit_count("varying") > max_distance)
            )
            .selectExpr("bucket", masks_expr)
        )
        if not oversized.count():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(members.join(oversized, "bucket", "anti"))
        masked = members.join(oversized, "bucket").withColumn(
            "mask", F.explode("masks")
        )
        members = stored(
            masked.selectExpr(
                "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
            )
        )


def _assign_components(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return one row per distinct fingerprint, with its minimum document rank (`least`) and component `root`."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    )
    roots = connected_components(
        build_similarity_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return stored(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
