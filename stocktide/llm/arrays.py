"""Runs, ranges and sliding windows over NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np

# Fibonacci hashing constant (2^64 / golden ratio): multiplying by it spreads any difference across the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    flags = np.zeros(len(columns[0]), bool)
    flags[:1] = True
    for column in columns:
        flags[1:] |= column[1:] != column[:-1]
    return flags


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    return runs_from_flags(flag_run_starts(*columns))


def runs_from_flags(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    bounds = np.concatenate((flags, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, in sorted order, and each value's 0-based dense rank.

    Like `np.unique` with `return_index` and `return_inverse`, but uses half the memory.
    """
    order = values.argsort().astype(np.int32)
    is_run_start = flag_run_starts(values[order])
    ranks = np.empty_like(order)
    ranks[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return order[is_run_start], ranks


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive, non-empty slices totalling about `target_size`, exceeding it by at most one item."""
    starts, lengths = find_runs(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    )
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def bisect(
    get_values: Callable, targets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search for the first index in each sorted range whose value is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = get_values(middle) < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each window of `width` symbols. Only the high bits are well mixed."""
    hashes = (symbols + np.uint64(1)) * np.uint64(HASH_MULTIPLIER)
    for step in _doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
            + hashes[step:]
        )
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step
