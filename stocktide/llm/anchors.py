"""Anchors (minimizers): hashes that group identical text windows, with one row covering many windows.

A window's anchor is the minimum hash of its fixed-width substrings. It depends only on the window's bytes, so
identical windows have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stocktide.llm.arrays import (
    slice_by_size,
    runs_from_flags,
    concat_ranges,
    flag_run_starts,
    find_runs,
    rolling_hashes,
    rolling_min,
)

SEGMENT_WINDOWS = 2**15
POSITION_MASK = np.uint64(2**32 - 1)


def find_anchor_runs(
    texts_df: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Group all `window_size`-byte windows of each (key, data) row into runs [`first`, `stop`) sharing an `anchor`.

    Each anchor hashes `anchor_width` bytes. `recurs` flags an anchor that repeats within its run, as in periodic
    text; such a run may itself contain duplicate windows.
    """

    def find_runs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window_counts = np.maximum(
                pc.binary_length(batch["data"]).to_numpy().astype(np.int64)
                - window_size
                + 1,
                0,
            )
            segment_counts = -(-window_counts // SEGMENT_WINDOWS)
            row_indices = np.arange(len(batch)).repeat(segment_counts)
            offsets = (
                concat_ranges(np.zeros_like(segment_counts), segment_counts)
                * SEGMENT_WINDOWS
            )
            sizes = (
                np.minimum(window_counts[row_indices] - offsets, SEGMENT_WINDOWS)
                + window_size
                - 1
            )
            for block in slice_by_size(sizes, SEGMENT_WINDOWS):
                data = b"".join(
                    extract_byte_ranges(
                        batch["data"], row_indices[block], offsets[block], sizes[block]
                    )
                )
                segment, first, count, anchor, recurs = _find_segment_runs(
                    data, sizes[block], window_size, anchor_width
                )
                first += offsets[block][segment]
                columns = [
                    batch["key"].take(row_indices[block][segment]),
                    first,
                    first + count,
                    anchor,
                    recurs,
                ]
                yield pa.record_batch(
                    columns, ["key", "first", "stop", "anchor", "recurs"]
                )

    schema = "key binary, first long, stop long, anchor long, recurs boolean"
    return texts_df.select("key", "data").mapInArrow(find_runs_in_batches, schema)


def extract_byte_ranges(
    texts: pa.Array, row_indices: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    """Extract the given byte range from each selected text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    starts = (
        np.frombuffer(offsets_buffer, np.int64)[texts.offset + row_indices] + offsets
    )
    view = memoryview(data_buffer)
    return [
        view[start : start + size].tobytes()
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def _find_segment_runs(
    data: bytes, sizes: np.ndarray, window_size: int, anchor_width: int
) -> tuple[np.ndarray, ...]:
    """Return each run's segment, first window, window count, anchor and recurrence flag for concatenated segments."""
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), anchor_width)
    minimizers = rolling_min(
        hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        window_size - anchor_width + 1,
    )
    ends = sizes.cumsum()
    is_run_start = flag_run_starts(minimizers)
    is_run_start[ends[:-1]] = is_run_start[ends[:-1] - window_size + 1] = True
    starts, counts = runs_from_flags(is_run_start)
    segments = np.searchsorted(ends, starts, "right")
    in_bounds = starts + window_size <= ends[segments]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    segments = segments[in_bounds]
    offsets = starts - (ends - sizes)[segments]
    anchors = hashes[minimizers[starts] & POSITION_MASK].view(np.int64)
    # Periodic text yields the same anchor at successive positions. Merge these runs, but cap their length so they repeat.
    group_starts, group_sizes = find_runs(segments, anchors, offsets // window_size)
    return (
        segments[group_starts],
        offsets[group_starts],
        np.add.reduceat(counts, group_starts),
        anchors[group_starts],
        group_sizes > 1,
    )
