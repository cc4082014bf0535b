"""Suffix array construction by grouping on Lyndon prefixes (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first symbol. Phase one processes the groups in descending order. Each
member's prefix is appended to that of its previous smaller suffix, which moves up into a new group. Afterwards the
suffixes in a group share the same longest Lyndon prefix. Phase two induces the order of each group from the lower
groups. The algorithm needs neither symbol renaming nor recursion.

Groups must be processed sequentially, so many independent strings are batched to keep the work vectorized in NumPy.
Each step sorts the current members, whereas the paper uses buckets.
"""

from typing import NamedTuple

import numpy as np

from stocktide.llm.arrays import runs_from_flags, concat_ranges, find_runs

END = 0


class _Step(NamedTuple):
    """One group per string: its slot range, its members as runs of a repeated prefix, and the suffix after each run."""

    bottoms: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build suffix arrays for concatenated strings of positive symbols, each terminated by `END`.

    Each suffix array occupies the same index range as its string and contains positions in `symbols`.
    """
    groups = _SuffixGroups(symbols)
    for step in reversed(groups.refine()):
        groups.emit(step)
    return groups.order


def flag_long_matches(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int, barrier: int = END
) -> np.ndarray:
    """Flag suffixes that share a prefix of at least `min_length` symbols with a neighbour in `suffix_array`.

    Symbols less than or equal to `barrier` never match.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    first_symbol_matches = (symbols == symbols[predecessors]) & (symbols > barrier)
    # The longest common prefix (LCP) is reducible if the predecessor also advances by one: lcp[i] = lcp[i + 1] + 1.
    is_reducible = first_symbol_matches & (
        np.roll(predecessors, -1) == predecessors + 1
    )
    lcp = np.zeros_like(suffix_array)
    positions = np.flatnonzero(first_symbol_matches & ~is_reducible)
    neighbours = predecessors[positions]
    for depth in range(1, min_length + 1):
        lcp[positions] = depth
        next_symbols = symbols[positions + depth]
        still_matching = np.flatnonzero(
            (next_symbols == symbols[neighbours + depth]) & (next_symbols > barrier)
        )
        positions = positions[still_matching]
        neighbours = neighbours[still_matching]
    irreducible = np.flatnonzero(~is_reducible).astype(suffix_array.dtype)
    match_ends = (irreducible + lcp[irreducible]).repeat(
        np.diff(irreducible, prepend=-1)
    )
    matched = (
        match_ends - np.arange(len(suffix_array), dtype=suffix_array.dtype)
        >= min_length
    )
    matched[predecessors[matched]] = True
    return matched


class _SuffixGroups:
    """Groups of suffixes, each a contiguous range of slots in `order` identified by its start index."""

    def __init__(self, symbols: np.ndarray):
        positions = np.arange(len(symbols), dtype=np.int32)
        self.ends = np.flatnonzero(symbols == END) + 1
        self.lengths = np.diff(self.ends, prepend=0)
        keys = (np.arange(len(self.ends)) << 32).repeat(self.lengths) + symbols
        self.order = np.argsort(keys).astype(np.int32)
        group_starts, sizes = find_runs(keys[self.order])
        self.slot, self.group, self.size = (np.empty_like(positions) for _ in range(3))
        self.slot[self.order] = positions
        self.group[self.order] = group_starts.repeat(sizes)
        self.size[group_starts] = sizes
        # Doubly linked list of unvisited suffixes in text order. Terminators remain as sentinels between strings.
        self.left = np.roll(positions, 1)
        self.right = np.roll(positions, -1)

    def refine(self) -> list[_Step]:
        """Refine each string's groups in descending order and return the recorded steps."""
        steps = []
        group_ends = self.ends
        lower_bounds = self.ends - self.lengths + 1
        while (active := group_ends > lower_bounds).any():
            group_ends = group_ends[active]
            lower_bounds = lower_bounds[active]
            group_starts = self.group[self.order[group_ends - 1]]
            sizes = group_ends - group_starts
            members = np.sort(self.order[concat_ranges(group_starts, sizes)])
            # All other unvisited suffixes are smaller, so a run's left neighbour is its previous smaller suffix.
            previous = self.left[members]
            run_starts, repeats = runs_from_flags(
                np.concatenate(([True], previous[1:] != members[:-1]))
            )
            prev_smaller = previous[run_starts]
            next_smaller = self.right[members[run_starts + repeats - 1]]
            self.right[prev_smaller], self.left[next_smaller] = (
                next_smaller,
                prev_smaller,
            )
            self._promote(prev_smaller, repeats)
            steps.append(
                _Step(
                    group_starts, sizes, members, repeats.astype(np.int32), next_smaller
                )
            )
            group_ends = group_starts
        return steps

    def emit(self, step: _Step) -> None:
        """Sort a group by prefix repeat count, then by the following suffix, which is already sorted."""
        repeats_left = step.repeats.cumsum().repeat(step.repeats) - np.arange(
            len(step.members)
        )
        keys = (step.bottoms.repeat(step.sizes) + repeats_left) << 32 | self.slot[
            step.followers
        ].repeat(step.repeats)
        self._put(step.members[keys.argsort()], concat_ranges(step.bottoms, step.sizes))

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current groups, in ascending order of repeat count."""
        keys = self.group[suffixes].astype(np.int64) << 32 | repeats
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order].astype(np.intp)
        keys = keys[sort_order]
        run_starts, num_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] = num_remaining = self.size[old_groups] - num_moved
        target_slots = concat_ranges(old_groups + num_remaining, num_moved)
        source_slots = self.slot[suffixes]
        self.order[source_slots] = -1
        displaced = self.order[target_slots]
        self._put(
            displaced[displaced >= 0],
            source_slots[source_slots < (old_groups + num_remaining).repeat(num_moved)],
        )
        self._put(suffixes, target_slots)
        run_starts, sizes = find_runs(keys)
        self.group[suffixes] = target_slots[run_starts].repeat(sizes)
        self.size[target_slots[run_starts]] = sizes

    def _put(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.order[slots], self.slot[suffixes] = suffixes, slots
