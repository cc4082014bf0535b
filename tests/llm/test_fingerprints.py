import pytest

from stocktide.llm.fingerprints import compare_versions, fingerprint_similarity
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_edge_case_rows,
    generate_text,
)


def near(spark, pairs: list[tuple]) -> list[float]:
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, text string, other string",
    )
    return [
        row.near_other for row in compare_versions(df, ["other"]).sort("at").collect()
    ]


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    expected = {
        "8:abcd:xy": 1,
        "8:abzd:qq": 0.75,
        "16:xq:r": 0.5,
        "4:ppp:abcde": 0.8,
        "32:abcd:xy": 0,
        "8::": 0,
    }
    df = spark.createDataFrame(
        [("8:abcd:xy", other) for other in expected], "one string, other string"
    )
    assert dict(
        df.select("other", fingerprint_similarity("one", "other")).collect()
    ) == pytest.approx(expected)
    assert dict(
        df.select("other", fingerprint_similarity("other", "one")).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("words", [60, 1000, 40_000])
def test_similarity_decreases_as_more_text_changes(spark, words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    midpoint = len(text) // 2
    versions = [
        text,
        "new " + text,
        text[:midpoint] + other_text[:midpoint],
        other_text,
        text * 5,
    ]
    identical, shifted, half_changed, unrelated, much_longer = near(
        spark, [(text, version) for version in versions]
    )
    assert (
        identical == 1
        and shifted > 0.85
        and 0.35 < half_changed < 0.7
        and unrelated < 0.25
        and much_longer == 0
    )


def test_similarity_distinguishes_repetitive_texts_and_treats_null_as_empty(spark):
    pairs = [
        ("a" * 5000, "b" * 5000),
        ("la " * 2000, "lo " * 2000),
        (None, ""),
        (None, "text"),
    ]
    assert near(spark, pairs) == pytest.approx([0, 0, 1, 0], abs=0.2)


def test_edge_case_fingerprints_are_short_and_depend_only_on_text(odd, nothing):
    fingerprints_df = compare_versions(odd)
    pairs = {
        (text or "", value)
        for text, value in collect_multiset(fingerprints_df, "text", "fingerprint")
    }
    assert (
        len(pairs)
        == len({value for _, value in pairs})
        == len({text or "" for _, text, _ in make_edge_case_rows()})
    )
    assert ("", "2::") in pairs and max(len(value) for _, value in pairs) < 150
    assert_colliding_columns_preserved(fingerprints_df, "fingerprint")
    assert not collect_multiset(compare_versions(nothing))
