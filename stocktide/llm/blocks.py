"""Helpers for processing Arrow batches of text in blocks of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stocktide.llm.arrays import slice_by_size

BLOCK_BYTES = 2**20


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices that each hold about `block_bytes` of text. No text is split, and no block is empty."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, block_bytes)


class TokenizedBlock(NamedTuple):
    """The words of a block's texts, dictionary-encoded against a per-block vocabulary."""

    vocabulary: pa.Array
    indexes: np.ndarray
    texts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Tokenize on ASCII whitespace. The result's `texts` field holds each word's source row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedBlock(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )
