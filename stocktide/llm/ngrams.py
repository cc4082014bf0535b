"""Tokenised texts, sorted tables of their distinct n-grams, and compact serialisation of both for shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from struct import pack, unpack_from
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from stocktide.llm.arrays import bisect, factorize
from stocktide.llm.blocks import block_slices, split_words

# Words are never empty, so the hash of the empty string can serve as the end-of-text token.
END_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b""))


class Ngrams(NamedTuple):
    """A dictionary-encoded table of n-grams.

    `tokens` holds sorted 64-bit word hashes. `columns[i]` holds the index in `tokens` of each n-gram's i-th token.
    """

    tokens: np.ndarray
    columns: np.ndarray

    @classmethod
    def distinct(
        cls, tokens: np.ndarray, columns: Sequence[np.ndarray]
    ) -> tuple[Ngrams, np.ndarray]:
        """Return the sorted distinct n-grams and the row index of each input n-gram."""
        unique_idx, inverse = (
            factorize(columns[0]) if len(columns) == 1 else (None, columns[0])
        )
        for column in columns[1:]:
            unique_idx, inverse = factorize(inverse.astype(np.int64) << 32 | column)
        return (
            cls(tokens, np.array([column[unique_idx] for column in columns])),
            inverse,
        )

    @classmethod
    def union(cls, parts: Sequence[Ngrams]) -> tuple[Ngrams, np.ndarray]:
        """Return the distinct n-grams across all parts and the row index of each input n-gram."""
        tokens, columns = _merge_vocabularies(parts)
        return cls.distinct(tokens, columns)

    def prefix_ranges(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end arrays whose [i, j] entries bound the rows matching probe j's first i + 1 tokens."""
        starts = [np.zeros(probes.shape[1], int)]
        ends = [np.full(probes.shape[1], self.columns.shape[1])]
        for column, targets in zip(self.columns, probes):
            lower = np.searchsorted(self.tokens, targets)
            upper = np.searchsorted(self.tokens, targets, "right")
            starts.append(bisect(column.take, lower, starts[-1], ends[-1]))
            ends.append(bisect(column.take, upper, starts[-1], ends[-1]))
        return np.array(starts[1:]), np.array(ends[1:])

    def pack(self, rows: slice, *extras: np.ndarray) -> bytes:
        """Serialise a slice of rows with only the tokens they reference, followed by any extra arrays."""
        used_ids, columns = np.unique(self.columns[:, rows], return_inverse=True)
        columns[0] = np.diff(columns[0], prepend=0)
        return pack_arrays(
            np.diff(self.tokens[used_ids], prepend=np.uint64(0)), *columns, *extras
        )

    @classmethod
    def unpack(cls, packed: bytes, order: int) -> tuple[Ngrams, list[np.ndarray]]:
        token_deltas, first_column_deltas, *rest = unpack_arrays(packed)
        columns = np.array([first_column_deltas.cumsum(), *rest[: order - 1]], np.int32)
        return cls(token_deltas.cumsum(dtype=np.uint64), columns), rest[order - 1 :]


class TokenizedTexts(NamedTuple):
    """A batch of texts, each an end token followed by its lowercased words. `stream` holds indexes into `tokens`."""

    tokens: np.ndarray
    stream: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> TokenizedTexts:
        parts, lengths = [], []
        for rows in block_slices(texts):
            words = split_words(pc.ascii_lower(texts[rows]))
            counts = np.bincount(words.texts, minlength=len(texts[rows]))
            stream = np.insert(
                words.indexes, counts.cumsum() - counts, len(words.vocabulary)
            )
            parts.append((np.append(words.hashes(), END_TOKEN), stream))
            lengths.append(counts + 1)
        return cls(*_merge_vocabularies(parts), np.concatenate(lengths))

    def ngrams(self, order: int) -> tuple[Ngrams, np.ndarray]:
        """Return the distinct n-grams and the row index of the n-gram starting at each token.

        N-grams that extend past the end of a text are padded with end tokens.
        """
        last_positions = self.lengths.cumsum() - 1
        columns = [self.stream]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][last_positions] = self.stream[0]
        return Ngrams.distinct(self.tokens, columns)

    def pack(self) -> bytes:
        return pack_arrays(
            np.diff(self.tokens, prepend=np.uint64(0)), self.stream, self.lengths
        )

    @classmethod
    def unpack(cls, packed: bytes) -> TokenizedTexts:
        token_deltas, stream, lengths = unpack_arrays(packed)
        return cls(
            token_deltas.cumsum(dtype=np.uint64),
            stream.astype(np.int32),
            lengths.astype(np.int64),
        )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers, encoding each byte plane separately (byte stream split)."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for array in arrays:
        downcast = array.astype(
            np.min_scalar_type(array.max(initial=0)).newbyteorder("<")
        ).ravel()
        parts.append(compressor.compress(pack("<QQ", downcast.itemsize, downcast.size)))
        for plane in downcast.view(np.uint8).reshape(-1, downcast.itemsize).T:
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack_arrays` into flat arrays of the smallest unsigned dtype that fits."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(data):
        width, size = unpack_from("<QQ", data, offset)
        planes = np.frombuffer(data, np.uint8, width * size, offset + 16).reshape(
            width, size
        )
        arrays.append(planes.T.ravel().view(f"<u{width}"))
        offset += 16 + width * size
    return arrays


def _merge_vocabularies(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (tokens, indexes) pairs into one sorted vocabulary and the concatenated, remapped indexes."""
    all_tokens = np.concatenate([tokens for tokens, _ in parts])
    unique_idx, inverse = factorize(all_tokens)
    id_maps = np.split(inverse, np.cumsum([len(tokens) for tokens, _ in parts]))
    return all_tokens[unique_idx], np.concatenate(
        [id_map[ids] for id_map, (_, ids) in zip(id_maps, parts)], axis=-1
    )
