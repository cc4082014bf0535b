"""Context-triggered piecewise hashing (Kornblum, 2006): short fuzzy hashes that stay similar when a text is edited.

A rolling hash over the last few bytes determines chunk boundaries, so an edit changes only the chunks it touches.
Each chunk contributes one character to a signature. The fingerprint format is `block:signature:signature`, for chunks
of about `block` and 2 * `block` bytes, so that texts of somewhat different lengths still share a block size.

A null or empty text has two empty signatures: it matches other empty texts and nothing else.
"""

from collections.abc import Sequence
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.arrays import rolling_hashes
from stocktide.llm.columns import text_bytes

BASE64_ALPHABET = ascii_letters + digits + "+/"
CONTEXT_BYTES = 7
BLOCKS_PER_TEXT = 64
MIN_BLOCK_SIZE = 2
HASH_BATCH_SIZE = 2**16


def fingerprint(text_col: str = "text") -> Column:
    """Compute the fingerprint of a text column. It covers the entire text and depends on nothing else."""

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(value.as_py()) for value in texts), pa.string()
        )

    return piecewise_hash(text_bytes(text_col))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity in [0, 1]: 1 minus the signatures' normalised edit distance at the best common block size.

    Without a common block size, one text is more than twice as long as the other, and the similarity is 0.
    """
    left, right = F.split(left, ":"), F.split(right, ":")

    def similarity(left_idx: int, right_idx: int) -> Column:
        max_length = F.greatest(
            F.length(left[left_idx]), F.length(right[right_idx]), F.lit(1)
        )
        same_block_size = (
            left[0].cast("long") * left_idx == right[0].cast("long") * right_idx
        )
        return F.when(
            same_block_size,
            1 - F.levenshtein(left[left_idx], right[right_idx]) / max_length,
        )

    return F.greatest(
        similarity(1, 1),
        similarity(1, 2),
        similarity(2, 1),
        similarity(2, 2),
        F.lit(0.0),
    )


def compare_versions(docs: DataFrame, version_cols: Sequence[str] = ()) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and a `near_<name>` similarity per version column."""
    fingerprints = {"fingerprint": fingerprint()} | {
        f"{name}_fingerprint": fingerprint(name) for name in version_cols
    }
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in version_cols
    }
    return docs.withColumns(fingerprints).withColumns(scores)


def _compute_fingerprint(data: bytes) -> str:
    block_size = max(MIN_BLOCK_SIZE, 1 << (len(data) // BLOCKS_PER_TEXT).bit_length())
    padded = np.frombuffer(bytes(CONTEXT_BYTES - 1) + data, np.uint8)
    triggers = {block_size: bytearray(), 2 * block_size: bytearray()}
    for offset in range(0, len(data), HASH_BATCH_SIZE):
        hashes = rolling_hashes(
            padded[offset : offset + HASH_BATCH_SIZE + CONTEXT_BYTES - 1], CONTEXT_BYTES
        )
        for size, flags in triggers.items():
            flags += (hashes < 2**64 // size).tobytes()
    return ":".join(
        [
            str(block_size),
            *(
                _compute_signature(data, flags, size)
                for size, flags in triggers.items()
            ),
        ]
    )


def _compute_signature(data: bytes, triggers: bytearray, block_size: int) -> str:
    """Hash each chunk to one signature character.

    Chunk lengths are clamped to between 1/4 and 4 times `block_size`, since repetitive text triggers always or never.
    """
    chars, start = [], 0
    while start < len(data):
        trigger = triggers.find(1, start + block_size // 4, start + 4 * block_size)
        end = trigger + 1 if trigger >= 0 else start + 4 * block_size
        chars.append(BASE64_ALPHABET[crc32(data[start:end]) % len(BASE64_ALPHABET)])
        start = end
    return "".join(chars)
