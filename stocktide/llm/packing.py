"""Best-fit packing of tokenised documents into training sequences, planned from a histogram of chunk lengths.

    chunks = tokenize_and_chunk(docs, tokenizer_file, capacity)
    sequences = assemble_sequences(assign_sequences(chunks, capacity))

The plan is built from one count per length, so its size depends on the capacity rather than the corpus. Each chunk
is then assigned a slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from os import PathLike
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.blocks import block_slices
from stocktide.llm.columns import document_id, unpack_rows, pack_row, text_or_empty
from stocktide.llm.prefix_sums import checkpoint_slices, prefix_sums_over_slices
from stocktide.llm.tokens import (
    ID_BYTES,
    RunEncoder,
    TextEncoder,
    WordEncoder,
    supports_run_encoding,
    pack_ids,
    read_tokenizer,
)

BLOCK_BYTES = 2**21

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class Slots(NamedTuple):
    """Slots for `pieces` equal-length chunks: `per_sequence` in each consecutive sequence, from `first_offset`."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    capacity: int,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into chunks of `capacity` tokens plus any remainder.

    Returns doc_id, piece (0-based chunk index), start, length and `ids` (little-endian uint32). A null or empty text
    yields one chunk containing only `eos_id`. Duplicate rows yield duplicate chunks.

    `by_word` tokenises each distinct word only once, which is several times faster. It produces the same ids for
    tokenizers that drop whitespace, and must be disabled for those that encode it.
    """
    _validate_capacity(capacity)
    driver_tokenizer = read_tokenizer(tokenizer_file)
    word_encoder_cls = (
        RunEncoder
        if by_word and supports_run_encoding(driver_tokenizer)
        else WordEncoder
    )
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((driver_tokenizer, {}))
    packed_eos = pack_ids([eos_id])
    chunk_bytes = capacity * ID_BYTES

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = broadcast_state.value
        encoder = (
            word_encoder_cls(tokenizer, cache) if by_word else TextEncoder(tokenizer)
        )
        for batch in batches:
            for block in block_slices(batch["text"], BLOCK_BYTES):
                rows = []
                encoded = encoder.encode(batch["text"][block])
                for doc_id, ids in zip(batch["doc_id"][block].to_pylist(), encoded):
                    ids += packed_eos
                    for chunk_idx, offset in enumerate(range(0, len(ids), chunk_bytes)):
                        chunk = ids[offset : offset + chunk_bytes]
                        rows.append(
                            (
                                doc_id,
                                chunk_idx,
                                chunk_idx * capacity,
                                len(chunk) // ID_BYTES,
                                chunk,
                            )
                        )
                yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)

    texts = docs.select(document_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length` from 1 to `capacity`.

    Sequences are packed by best-fit decreasing, numbered from 0 and filled without gaps. Chunks of the same length
    are assigned slots in partition and id order; duplicate rows each get their own slot.
    """
    _validate_capacity(capacity)
    sliced = checkpoint_slices(
        chunks.select(pack_row(), "doc_id", "piece", "length", F.lit(1).alias("peers"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(sliced.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_slots(histogram, capacity)],
        pa.schema(dict.fromkeys(Slots._fields, pa.int64())),
    )
    assigned = (
        prefix_sums_over_slices(sliced, ["peers"], ["doc_id", "piece"], ["length"])
        .join(F.broadcast(chunks.sparkSession.createDataFrame(plan)), "length")
        .withColumn("slot", F.col("peers_before") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < pieces")
        .withColumn("sequence_id", F.expr("first_sequence + slot div per_sequence"))
        .withColumn("offset", F.expr("first_offset + slot % per_sequence * length"))
    )
    return unpack_rows(assigned, "sequence_id", "offset")


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    grouped = assigned.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Apply best-fit decreasing to a length histogram. Each step fills a run of sequences with equal free space.

    Each length adds at most three runs, and a run's free space at least halves whenever it is used, so the plan has
    O(capacity * log(capacity)) entries regardless of the number of chunks.
    """
    plan: list[Slots] = []
    runs: list[tuple[int, int, int]] = []
    next_seq = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                free_space, first_seq, num_sequences = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = next_seq
                num_sequences = max(1, remaining // (capacity // length))
                next_seq += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    num_used * per_sequence,
                    per_sequence,
                    first_seq,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_seq, num_used))
            if num_used < num_sequences:
                insort(
                    runs, (free_space, first_seq + num_used, num_sequences - num_used)
                )
    return plan


def _validate_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
