"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017), read from a memory-mapped file.

Level i stores the n-grams of i + 1 tokens, grouped by context (their parent node in the previous level):

- `pointers`: the start offset of each context's children.
- `words`: each child's last token, offset by the final value of the preceding context. This makes the level a single
  ascending sequence, so a child is found by a successor query on its context's base plus its token.
- `probabilities`: each child's discounted probability given its context, quantised to one byte on a log scale.
- `backoffs`: each context's backoff weight for the next shorter context, quantised the same way.

The first level has no contexts and stores exact `counts` instead of probabilities and backoffs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from stocktide.llm.arrays import find_runs
from stocktide.llm.elias_fano import EliasFano
from stocktide.llm.ngrams import Ngrams

LOG10_STEP = 0.05
CERTAIN, NEVER = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise to one byte each, accurate to 6% down to 2e-13. The fixed scale keeps codes consistent across tries."""
    steps = np.rint(
        -np.log10(np.maximum(probabilities, 10 ** (-LOG10_STEP * (NEVER - 1))))
        / LOG10_STEP
    )
    return np.where(probabilities > 0, steps, NEVER).astype(np.uint8)


def dequantise(codes: np.ndarray) -> np.ndarray:
    return np.append(10 ** (-LOG10_STEP * np.arange(NEVER)), 0.0)[codes]


class LookupResult(NamedTuple):
    """Each n-gram's first-token count, and its probability and backoff codes with one row per level after the first."""

    counts: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def nothing(cls, order: int, size: int) -> LookupResult:
        shape = (order - 1, size)
        return cls(
            np.zeros(size, np.int64),
            np.full(shape, NEVER, np.uint8),
            np.full(shape, CERTAIN, np.uint8),
        )


class Trie:
    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.arrays = arrays
        encoded_prefixes = ("pointers", "words", "counts")
        self._coded = {
            name: EliasFano(words)
            for name, words in arrays.items()
            if name.startswith(encoded_prefixes)
        }

    @classmethod
    def build(
        cls,
        ngrams: Ngrams,
        counts: np.ndarray,
        boundary_counts: np.ndarray,
        prior_weight: float,
    ) -> Trie:
        """Build the trie for one range partition, smoothed with a Dirichlet prior on the next shorter context.

        Prefixes of the first and last n-gram can span partitions, so `boundary_counts[i]` supplies the global
        counts of those prefixes of i + 1 tokens.
        """
        arrays = {"tokens": ngrams.tokens}
        context_starts = np.zeros(1, int)
        context_counts = None
        for level, column in enumerate(ngrams.columns):
            starts, _ = find_runs(*ngrams.columns[: level + 1])
            node_counts = np.add.reduceat(counts, starts)
            node_counts[[0, -1]] = boundary_counts[level]
            pointers = np.append(np.searchsorted(starts, context_starts), len(starts))
            words = column[starts].astype(np.int64) + 1
            deltas = np.diff(words, prepend=0)
            deltas[pointers[:-1]] = words[pointers[:-1]]
            arrays[f"pointers{level}"] = EliasFano.encode(pointers).words
            arrays[f"words{level}"] = EliasFano.encode(
                np.cumulative_sum(deltas, include_initial=True)
            ).words
            if level == 0:
                arrays["counts"] = EliasFano.encode(
                    np.cumulative_sum(node_counts, include_initial=True)
                ).words
            else:
                denominators = context_counts + prior_weight
                arrays[f"probabilities{level}"] = quantise(
                    node_counts / denominators.repeat(np.diff(pointers))
                )
                arrays[f"backoffs{level}"] = quantise(prior_weight / denominators)
            context_starts = starts
            context_counts = node_counts
        return cls(arrays)

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a local trie file. Remote files cannot be mapped and are read into memory instead."""
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.column_names})

    def write(self, uri: str) -> None:
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in self.arrays.items()
            }
        )
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def look_up(self, ngrams: Ngrams) -> LookupResult:
        """Traverse the trie along the longest matching prefix of each n-gram."""
        result = LookupResult.nothing(*ngrams.columns.shape)
        words = np.searchsorted(self.arrays["tokens"], ngrams.tokens)
        in_vocabulary = self.arrays["tokens"].take(words, mode="clip") == ngrams.tokens
        rows = np.arange(ngrams.columns.shape[1])
        nodes = np.zeros_like(rows)
        for level, column in enumerate(ngrams.columns):
            if level:
                result.backoffs[level - 1, rows] = self.arrays[f"backoffs{level}"][
                    nodes
                ]
            is_candidate = in_vocabulary[column[rows]]
            rows = rows[is_candidate]
            nodes, found = self._children(
                level, nodes[is_candidate], words[column[rows]]
            )
            rows, nodes = rows[found], nodes[found]
            if level:
                result.probabilities[level - 1, rows] = self.arrays[
                    f"probabilities{level}"
                ][nodes]
            else:
                run_starts, run_lengths = find_runs(nodes)
                prefix_sums = self._coded["counts"]
                result.counts[rows] = (
                    prefix_sums[nodes[run_starts] + 1] - prefix_sums[nodes[run_starts]]
                ).repeat(run_lengths)
        return result

    def _children(
        self, level: int, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each (context, word) pair's child node and whether it exists. Adjacent duplicates share a lookup."""
        pointers = self._coded[f"pointers{level}"]
        values = self._coded[f"words{level}"]
        query_starts, query_counts = find_runs(contexts, words)
        context_starts, sibling_counts = find_runs(contexts[query_starts])
        parents = contexts[query_starts[context_starts]]
        bases = values[pointers[parents]].repeat(sibling_counts)
        ends = pointers[parents + 1].repeat(sibling_counts)
        # The values start with a zero, so node i is value i + 1. A context's base is the value before its first child.
        successors, is_exact = values.successor(bases + words[query_starts] + 1)
        return (successors - 1).repeat(query_counts), (
            is_exact & (successors <= ends)
        ).repeat(query_counts)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, possibly s3a or s3n) to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
