import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from struct import pack
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stocktide.llm import queries
from stocktide.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_sequences,
    plan_slots,
)
from stocktide.llm.tokens import (
    RunEncoder,
    TextEncoder,
    supports_run_encoding,
    read_tokenizer,
)
from tests.llm.support import collect_multiset, make_documents_df, make_edge_case_rows

EDGE_CASE_TEXT = (
    "It's 'S  ΟΔΟΣ e ́ é İ x <|endoftext|>y<|startoftext|> ^ a^b ^^ 12.5%\x85z"
)


def tokenizer_file(name: str = queries.TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def best_fit_sequence_lengths(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)


def contiguous_sequence_lengths(slots) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) slots, asserting there are no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(slots):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*chunks) for chunks in sequences.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return sorted(sum(chunks[-1]) for chunks in sequences.values())


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25), max_size=12))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 40)
        for sequence_index, position in (
            divmod(slot, run.per_sequence) for slot in range(run.pieces)
        )
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert contiguous_sequence_lengths(slots) == best_fit_sequence_lengths(
        Counter(histogram).elements(), 40
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        len(plan_slots({length: 10**9 + 7 * length for length in range(1, 2049)}, 2048))
        < 3 * 2048 * 11
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    rows = [*make_edge_case_rows(), (20, EDGE_CASE_TEXT)]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 256)):
            chunk = token_ids[start : start + 256]
            expected[
                doc_id, chunk_index, start, len(chunk), pack(f"<{len(chunk)}I", *chunk)
            ] += 1
    assert (
        collect_multiset(
            tokenize_and_chunk(
                make_documents_df(spark, rows),
                tokenizer_file(name),
                256,
                by_word=by_word,
            )
        )
        == expected
    )


def test_run_encoder_matches_text_encoder():
    rng = random.Random(0)
    tokenizer = read_tokenizer(tokenizer_file())
    characters = [*map(chr, range(0x500))]
    fragments = [
        *characters[:256],
        *EDGE_CASE_TEXT.split(),
        *["Ab", "й", "'", "ll", " "] * 20,
    ]
    texts = [f"{char} A{char} {char}b ({char}{char}s, c{char}d" for char in characters]
    texts = pa.array(
        texts
        + ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    )
    assert RunEncoder(tokenizer, {}).encode(texts) == TextEncoder(tokenizer).encode(
        texts
    )


def test_case_variants_of_a_word_are_tokenized_once():
    tokenizer = mock.Mock(wraps=read_tokenizer(tokenizer_file()))
    RunEncoder(tokenizer, {}).encode(pa.array(["Été été, ÉTÉ. été Été,"]))
    assert tokenizer.model.tokenize.call_count == len(["été", ",", "."])


def test_run_encoding_requires_compatible_tokenizer():
    tokenizer = read_tokenizer(tokenizer_file())
    assert supports_run_encoding(tokenizer) and not supports_run_encoding(
        read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    )
    tokenizer.add_special_tokens(["[MASK]"])
    assert not supports_run_encoding(tokenizer)


def test_chunks_round_trip_through_packed_sequences(odd):
    chunks_df = (
        tokenize_and_chunk(odd, tokenizer_file(), 512, by_word=True)
        .selectExpr("*", "7 AS slice", "7 AS offset")
        .cache()
    )
    assigned_df = assign_sequences(chunks_df, 512).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(assigned_df).collect()
    }
    assert collect_multiset(
        assigned_df, "doc_id", "piece", "ids", "slice"
    ) == collect_multiset(chunks_df, "doc_id", "piece", "ids", "slice")
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in assigned_df.collect()
    )
    assert max(map(len, sequences.values())) == 4 * 512


def test_packing_query_matches_best_fit_decreasing(spark, corpus):
    slots = (
        queries.packed_pieces(spark, corpus)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert contiguous_sequence_lengths(slots) == best_fit_sequence_lengths(
        [slot.length for slot in slots], 2048
    )


def test_empty_input_returns_no_sequences(nothing):
    assert not collect_multiset(
        assemble_sequences(assign_sequences(queries.build_token_chunks(nothing), 2048))
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_sequences(chunks_df, 8)
