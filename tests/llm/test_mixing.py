from collections import Counter
from itertools import cycle

import pytest

from stocktide.llm import queries
from stocktide.llm.mixing import allocate_budget, mix, named_weights, cyclic_weights
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_redistributed_targets(sizes: Counter) -> dict:
    """Allocate the budget by cyclic weights 5, 2 and 1, cap at three epochs, and iteratively redistribute the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = weights.keys() - capped
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def assert_allocation_matches_targets(
    report: list, rows: list[tuple], slack: int
) -> None:
    sizes, allocated = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in report:
        allocated[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        for row in report
    )
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(
        abs(allocated[source] - target) <= 0.5 + slack
        for source, target in targets.items()
    )


def test_source_allocations_match_targets_to_nearest_word(spark, corpus):
    report = queries.source_mix(spark, corpus).collect()
    assert_allocation_matches_targets(
        report,
        queries.read_table(spark, corpus).select("doc_id", "text", "source").collect(),
        slack=0,
    )
    assert (
        max(Counter(row.source for row in report if row.taken % row.size).values()) == 1
    )
    assert all(
        abs(row.taken / row.size - row.target / row.source_size) < 1 for row in report
    )


def test_small_sources_are_capped_at_three_epochs_and_mix_matches_allocation(odd):
    report = allocate_budget(odd, queries.SOURCE_WEIGHTS).collect()
    assert_allocation_matches_targets(report, make_edge_case_rows(), slack=1)
    mixed_df = mix(odd.repartition(5), queries.SOURCE_WEIGHTS).cache()
    word_counts = Counter()
    originals = collect_multiset(odd, "doc_id", "text")
    for row in mixed_df.collect():
        word_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text in originals
        )
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in report), Counter()
    )
    assert_colliding_columns_preserved(mixed_df)


def test_named_weights_exclude_unlisted_sources_and_duplicates_are_truncated_equally(
    spark,
):
    rows = [(i, generate_text(i, 10), "ab"[i % 2]) for i in range(20)] + [
        (50, generate_text(50, 25), None)
    ] * 4
    report = allocate_budget(
        make_documents_df(spark, rows), named_weights({"a": 2, None: 1}), share=0.5
    ).collect()
    allocated = {
        source: sorted(row.taken for row in report if row.source == source)
        for source in ("a", "b", None)
    }
    assert allocated == {"a": [10] * 10, "b": [0] * 10, None: [12] * 4}


def test_empty_input_returns_empty_mix(nothing):
    assert not collect_multiset(mix(nothing, queries.SOURCE_WEIGHTS))


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        cyclic_weights([1, -1])
