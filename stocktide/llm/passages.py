"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in the corpus.

A *window* is a substring of `min_length` bytes within one text. A single suffix array over the corpus would make equal
windows adjacent, but would not fit in memory. Instead, windows are bucketed so that equal ones share a bucket, and
each bucket gets its own suffix array:

1. Every window is assigned an anchor. If the anchor is unique in the corpus, so is the window, and it is skipped.
2. The remaining windows are bucketed by one occurrence of their anchor. Consecutive anchors in duplicated text occur
   in the same locations, so the text is shuffled in long segments, with each byte sent about once.
3. A very frequent anchor would skew its bucket. Its fragments are deduplicated and then searched recursively with
   wider anchors, up to the full window length.
4. An anchor that is still skewed at that width identifies one window, and its distinct fragments get their own bucket.
   Regardless of corpus size, they are just that window, or runs of a single byte in at most `min_length` lengths.

Hashes are used only for bucketing. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.anchors import find_anchor_runs, extract_byte_ranges
from stocktide.llm.arrays import (
    slice_by_size,
    runs_from_flags,
    flag_run_starts,
    find_runs,
)
from stocktide.llm.columns import (
    row_key,
    short_digest,
    text_bytes,
    unpack_rows,
    pack_row,
)
from stocktide.llm.storage import stored
from stocktide.llm.suffix_array import END, flag_long_matches, build_suffix_arrays

MIN_LENGTH = 200
MAX_OCCURRENCES = 32
BUCKET_WINDOWS = 2048
SORT_BATCH_SIZE = 2**20
SEPARATOR = END + 1
SKEWED_BUCKET = -1


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_occurrences: int = MAX_OCCURRENCES,
) -> DataFrame:
    """Add `spans`, the maximal byte ranges (start, end) covered by repeated windows, and `kept`, the remaining bytes.

    A window is repeated if it also occurs at any other position: in another row, in a duplicate of the same row, or in
    the same text, overlapping or not. All its occurrences are removed. Nothing is removed from null or short texts.
    `kept` is binary because a span may end inside a multi-byte character. `max_occurrences` is the threshold above
    which an anchor is treated as skewed, and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    anchor_widths = sorted(
        {max(1, min_length // 3), max(1, min_length * 5 // 6), min_length}
    )
    key = row_key().alias("key")
    repeats = _find_repeated_windows(
        docs.select(key, text_bytes().alias("data")),
        min_length,
        anchor_widths,
        max_occurrences,
    )
    byte_range = F.struct(
        F.col("first").alias("start"), (F.col("stop") + min_length - 1).alias("end")
    )
    ranges_by_key = stored(
        repeats.groupBy("key").agg(
            F.sort_array(F.collect_set(byte_range)).alias("covers")
        )
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    joined = docs.select(pack_row(), key).join(ranges_by_key, "key", "left")
    deduplicated = joined.withColumn(
        "cut", remove_spans_udf(text_bytes("row.text"), "covers")
    )
    return unpack_rows(deduplicated.select("row", "cut.*"), "spans", "kept")


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_widths: Sequence[int], max_occurrences: int
) -> DataFrame:
    """Return (key, first, stop) ranges that together cover exactly the repeated windows of the (key, data) rows."""
    segments = stored(
        _extract_segments(
            texts,
            _assign_buckets(texts, length, anchor_widths[0], max_occurrences),
            length,
        )
    )
    repeats = _search_buckets(segments.filter(F.col("bucket") != SKEWED_BUCKET), length)
    skewed = segments.filter(F.col("bucket") == SKEWED_BUCKET)
    fragments = stored(
        skewed.groupBy("data").count().withColumn("key", short_digest(F.col("data")))
    )
    if not fragments.count():
        return repeats
    fragment_repeats = fragments.filter("count > 1").selectExpr(
        "key", "0L AS first", f"length(data) - {length - 1}L AS stop"
    )
    if len(anchor_widths) > 1:
        fragment_repeats = fragment_repeats.unionByName(
            _find_repeated_windows(
                fragments, length, anchor_widths[1:], max_occurrences
            )
        )
    else:
        fragment_repeats = fragment_repeats.unionByName(
            _search_buckets(_bucket_by_anchor(fragments, length), length)
        )
    occurrences = skewed.select(
        short_digest(F.col("data")).alias("fragment"),
        "key",
        F.col("first").alias("offset"),
    )
    joined = occurrences.join(
        stored(_merge_ranges(fragment_repeats)).withColumnRenamed("key", "fragment"),
        "fragment",
    )
    return repeats.unionByName(
        joined.selectExpr("key", "offset + first AS first", "offset + stop AS stop")
    )


def _bucket_by_anchor(fragments: DataFrame, length: int) -> DataFrame:
    """Convert fragments to segments bucketed by anchor. Each fragment must be one run of a window-length anchor."""
    return (
        find_anchor_runs(fragments, length, length)
        .withColumnRenamed("anchor", "bucket")
        .join(fragments, "key")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges, so a frequent fragment joins to its many occurrences as a single row."""
    window_spec = Window.partitionBy("key").orderBy("first", "stop")
    follows_gap = F.col("first") > F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = ranges.withColumn("gap", follows_gap).withColumn(
        "gaps", F.count_if("gap").over(window_spec)
    )
    return (
        numbered.groupBy("key", "gaps")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
        .drop("gaps")
    )


def _assign_buckets(
    texts: DataFrame, length: int, anchor_width: int, max_occurrences: int
) -> DataFrame:
    """Return each text's runs of candidate duplicate windows, with the bucket assigned to each run."""
    anchor_runs = stored(find_anchor_runs(texts, length, anchor_width))
    location_hash = F.shiftrightunsigned(
        F.xxhash64("key", F.expr(f"first div {BUCKET_WINDOWS}")), 1
    )
    buckets = stored(
        anchor_runs.groupBy("anchor")
        .agg(
            F.count("*").alias("places"),
            F.bool_or("recurs").alias("recurs"),
            F.min(location_hash).alias("home"),
        )
        .filter("places > 1 OR recurs")
        .selectExpr(
            "anchor", f"if(places > {max_occurrences}, {SKEWED_BUCKET}, home) AS bucket"
        )
    )
    assignments = F.sort_array(
        F.collect_set(F.struct("first", "stop", "bucket"))
    ).alias("routes")
    return stored(anchor_runs.join(buckets, "anchor").groupBy("key").agg(assignments))


def _extract_segments(
    texts: DataFrame, assignments: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of the bucketed windows. Adjacent runs in the same bucket are merged unless they are skewed."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for block in slice_by_size(
                pc.list_value_length(input_batch["routes"]).to_numpy(),
                SORT_BATCH_SIZE // length + 1,
            ):
                batch = input_batch[block]
                rows = pc.list_parent_indices(batch["routes"]).to_numpy()
                first, stop, bucket = (
                    field.to_numpy() for field in batch["routes"].flatten().flatten()
                )
                follows_gap = first != np.roll(stop, 1)
                run_starts, run_lengths = runs_from_flags(
                    flag_run_starts(rows, bucket)
                    | follows_gap
                    | (bucket == SKEWED_BUCKET)
                )
                sizes = (
                    stop[run_starts + run_lengths - 1] - first[run_starts] + length - 1
                )
                data = extract_byte_ranges(
                    batch["data"], rows[run_starts], first[run_starts], sizes
                )
                columns = [
                    bucket[run_starts],
                    batch["key"].take(rows[run_starts]),
                    first[run_starts],
                    data,
                ]
                yield pa.record_batch(columns, ["bucket", "key", "first", "data"])

    joined = texts.join(assignments, "key").select("key", "data", "routes")
    return joined.mapInArrow(
        extract_batches, "bucket long, key binary, first long, data binary"
    )


def _search_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Find the windows that occur more than once within a bucket, using that bucket's suffix array."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_size(batch["size"].to_numpy(), SORT_BATCH_SIZE):
                yield _find_bucket_repeats(batch["stretches"][block], length)

    buckets = segments.groupBy("bucket").agg(
        F.collect_list(F.struct("key", "first", "data")).alias("stretches"),
        F.sum(F.length("data")).alias("size"),
    )
    return buckets.mapInArrow(search_batches, "key binary, first long, stop long")


def _find_bucket_repeats(buckets: pa.ListArray, length: int) -> pa.RecordBatch:
    keys, segment_offsets, data = buckets.flatten().flatten()
    sizes = pc.binary_length(data).to_numpy() + 1
    ends = sizes.cumsum()
    symbols = np.frombuffer(b" ".join([*data.to_pylist(), b""]), np.uint8) + np.uint16(
        SEPARATOR + 1
    )
    symbols[ends - 1] = SEPARATOR
    symbols[ends[pc.list_value_length(buckets).to_numpy().cumsum() - 1] - 1] = END
    is_repeated = flag_long_matches(
        symbols, build_suffix_arrays(symbols), length, barrier=SEPARATOR
    )
    starts, counts = find_runs(is_repeated)
    starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
    segment_indices = np.searchsorted(ends, starts, "right")
    first = (
        segment_offsets.to_numpy()[segment_indices]
        + starts
        - (ends - sizes)[segment_indices]
    )
    return pa.record_batch(
        [keys.take(segment_indices), first, first + counts], ["key", "first", "stop"]
    )


def _remove_spans(texts: pa.Array, covers: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into maximal spans, and concatenate the bytes outside those spans."""
    starts, ends = (field.to_numpy() for field in covers.flatten().flatten())
    rows = pc.list_parent_indices(covers).to_numpy()
    max_ends = np.maximum.accumulate((rows << 32) + ends)
    run_starts, run_lengths = runs_from_flags(
        flag_run_starts(rows) | ((rows << 32) + starts > np.roll(max_ends, 1))
    )
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1] % 2**32,
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    def iter_remaining_bytes() -> Iterator[bytes]:
        for text, span_slice in zip(texts, map(slice, offsets, offsets[1:])):
            gaps = map(
                slice,
                [0, *ends[span_slice].tolist()],
                [*starts[span_slice].tolist(), None],
            )
            yield b"".join(map(text.as_py().__getitem__, gaps))

    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [spans, pa.array(iter_remaining_bytes(), pa.binary())], ["spans", "kept"]
    )
