import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.llm import queries
from stocktide.llm.passages import MAX_OCCURRENCES, remove_repeated_passages
from stocktide.llm.suffix_array import END, flag_long_matches, build_suffix_arrays
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_removals(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    """Return each text's removed spans and remaining bytes, using a brute-force count of all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    removals = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        removals.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return removals


def assert_removals_match(result_df, rows: list[tuple], length: int) -> None:
    removals = compute_expected_removals([row[1] for row in rows], length)
    actual = Counter(
        (row.doc_id, tuple(row.spans), row.kept) for row in result_df.collect()
    )
    assert actual == Counter((row[0], *removal) for row, removal in zip(rows, removals))


@given(st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_arrays_match_naive_suffix_sort(strings):
    symbols, expected = [], []
    for string in ([*string, END] for string in strings):
        expected += (
            len(symbols) + start
            for _, start in sorted(
                (string[start:], start) for start in range(len(string))
            )
        )
        symbols += string
    assert build_suffix_arrays(np.array(symbols, np.uint16)).tolist() == expected


@given(st.lists(st.integers(1, 2), max_size=80), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_flags_repeated_windows_as_long_matches(string, length):
    symbols = np.array([*string, END], np.uint16)
    windows = [string[start : start + length] for start in range(len(symbols))]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert (
        flag_long_matches(symbols, build_suffix_arrays(symbols), length).tolist()
        == expected
    )


def test_handles_edge_case_rows_overlaps_and_exact_length_threshold(spark):
    def generate_ascii(seed: int, size: int) -> str:
        return "".join(random.Random(seed).choices("abcdefgh", k=size))

    rows = [
        *make_edge_case_rows(),
        (20, "<" + generate_ascii(1, 200) + ">" + generate_ascii(2, 199)),
        (21, "[" + generate_ascii(1, 200) + "]" + generate_ascii(2, 199)),
        (22, "x" * 200),
        (23, "y" * 201),
        (24, generate_ascii(3, 150)),
        (25, generate_ascii(4, 150)),
        (26, generate_ascii(3, 150) + generate_ascii(4, 150)),
        (27, "é" + generate_ascii(5, 200) + "é"),
        (28, "ĩ" + generate_ascii(5, 200) + "è"),
        (29, generate_text(5, 60_000)[28_000:36_000]),
        (30, "la " * 30_000),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows)).cache()
    assert_removals_match(result_df, rows, 200)
    assert_colliding_columns_preserved(result_df, "spans", "kept")
    spans = {
        row.doc_id: row.spans for row in result_df.select("doc_id", "spans").collect()
    }
    assert [spans[doc_id] for doc_id in (20, 22, 23, 26, 27)] == [
        [(1, 201)],
        [],
        [(0, 201)],
        [],
        [(1, 203)],
    ]


@pytest.mark.parametrize("length, max_places", [(200, 4), (12, 1)])
def test_finds_all_repeats_when_anchors_exceed_occurrence_limit(
    spark, length, max_places
):
    rng = random.Random(0)
    passage = generate_text(0, 90)
    excerpts = (
        passage[rng.randrange(60) : 190 + rng.randrange(200)] for _ in range(60)
    )
    texts = [
        generate_text(i, 30) + excerpt + generate_text(100 + i, 30)
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [passage] * 20 + [
        "".join(rng.choices("ab", (9, 1), k=300)) for _ in range(20)
    ]
    rows = list(enumerate(texts))
    assert_removals_match(
        remove_repeated_passages(make_documents_df(spark, rows), length, max_places),
        rows,
        length,
    )


@pytest.mark.parametrize("length", [200, 50])
def test_removes_single_byte_runs_of_varying_lengths(spark, length):
    # Synthetic separator lines and padding, each with more distinct lengths than the per-anchor occurrence limit.
    sizes = range(length, length + MAX_OCCURRENCES + 8)
    texts = ["-" * size for size in sizes]
    texts += [f"{size}<{' ' * size}>{size}" for size in sizes]
    texts += ["-" * (length - 1), "-" * (length + 1), "-" * (5 * length), "=" * length]
    rows = list(enumerate(texts))
    assert_removals_match(
        remove_repeated_passages(make_documents_df(spark, rows), length), rows, length
    )


def test_repeated_passages_query_reports_removals(spark, samples):
    docs = queries.read_table(spark, str(samples / "sf0.001")).collect()
    expected = Counter(
        (
            doc.doc_id,
            len(doc.text.encode()),
            len(doc.text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, compute_expected_removals([doc.text for doc in docs], 200)
        )
    )
    assert (
        collect_multiset(queries.repeated_passages(spark, str(samples / "sf0.001")))
        == expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert not remove_repeated_passages(nothing).collect()
