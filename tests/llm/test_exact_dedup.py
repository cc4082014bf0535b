from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from stocktide.llm import queries
from stocktide.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_duplicates,
    misra_gries,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    split_words,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + i, "a hot" + " " * (i % 3) + "text", "web") for i in range(30)),
    (None, "wo rd", "web"),
]


def group_duplicates(rows) -> dict[str, list[tuple]]:
    """Group rows by text, ignoring whitespace, with the row to retain first in each group."""
    groups = {}
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups.setdefault("".join(split_words(row[1])), []).append(row)
    return groups


@pytest.mark.parametrize("counters", [1, 4095])
def test_duplicate_report_is_independent_of_detected_heavy_hitters(spark, counters):
    expected = Counter(
        (row[0], group[0][0], len(group), rank == 0, sha256(text.encode()).digest())
        for text, group in group_duplicates(ROWS).items()
        for rank, row in enumerate(group)
    )
    assert (
        collect_multiset(mark_duplicates(make_documents_df(spark, ROWS), counters))
        == expected
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_df = drop_exact_duplicates(make_documents_df(spark, ROWS), counters=3)
    assert collect_multiset(deduped_df, "doc_id", "text", "source") == Counter(
        group[0] for group in group_duplicates(ROWS).values()
    )
    assert_colliding_columns_preserved(deduped_df)


def test_misra_gries_summary_is_bounded_and_retains_heavy_hitters(spark):
    values = [
        "third" if i % 3 == 0 else "fifth" if i % 3 == 1 and i < 1800 else str(i)
        for i in range(3000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "digest string")
    summary = dict(misra_gries(df, 3000, counters=7, block_rows=20).collect())
    exact_counts = Counter(values)
    assert len(summary) <= 7 and {"third", "fifth"} <= summary.keys()
    assert all(
        0 <= exact_counts[value] - summary.get(value, 0) <= 3000 / 8
        for value in exact_counts
    )


def test_exact_duplicates_query_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    expected = connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_multiset(queries.exact_duplicates(spark, corpus)) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert not collect_multiset(mark_duplicates(nothing)) and not collect_multiset(
        drop_exact_duplicates(nothing)
    )
