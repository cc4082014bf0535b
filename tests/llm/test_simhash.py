import random
from collections import Counter
from itertools import pairwise

import numpy as np
import xxhash

from stocktide.llm import queries
from stocktide.llm.components import connected_components
from stocktide.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    mark_near_duplicates,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_components(fingerprints: list[int]) -> list[set[int]]:
    """Return the fingerprint indices in each connected component."""
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4
    components = []
    unvisited = set(range(len(fingerprints)))
    while unvisited:
        component = {min(unvisited)}
        while (
            expanded := set(
                np.flatnonzero(adjacency[list(component)].any(axis=0)).tolist()
            )
        ) != component:
            component = expanded
        components.append(component)
        unvisited -= component
    return components


def expected_report(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    report = []
    for component in brute_force_components(fingerprints):
        canonical_id = min({rows[i][0] for i in component} - {None}, default=None)
        report += ((rows[i][0], fingerprints[i], canonical_id) for i in component)
    return report


def test_near_duplicates_matches_all_pairs_comparison(spark, corpus):
    expected = expected_report(
        queries.read_table(spark, corpus).select("doc_id", "text").collect()
    )
    assert collect_multiset(queries.near_duplicates(spark, corpus)) == Counter(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    )
    assert len({canonical_id for *_, canonical_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *base_fingerprints,
        *(
            flip_random_bits(value, 4 + i % 2)
            for i, value in enumerate(base_fingerprints)
        ),
    }
    fingerprints |= {
        flip_random_bits(base_fingerprints[0], 6, range(40, 64)) for _ in range(400)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges_df = build_similarity_edges(
        spark.createDataFrame(zip(signed), "fingerprint long"), 4, bucket_rows=40
    )
    components = (
        [signed[i] for i in component] for component in brute_force_components(signed)
    )
    expected = Counter(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert collect_multiset(connected_components(edges_df)) == expected


def test_connected_components_on_permuted_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path_nodes)] + [
        (999, leaf) for leaf in range(100, 300)
    ]
    expected = {(node, 0) for node in range(1, 40)} | {
        (node, 100) for node in (*range(101, 300), 999)
    }
    assert collect_multiset(
        connected_components(spark.createDataFrame(edges, "high long, low long"))
    ) == Counter(expected)


def test_marks_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (0, generate_text(5, 60_000) + " and a few more words", "web"),
        (None, "WORD", "web"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = expected_report(rows)
    assert Counter(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in mark_near_duplicates(docs_df).collect()
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df).cache()
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        zip([-9, 0, 2, 6, 7, 7, None, 11, 2**62])
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_has_no_near_duplicates(nothing):
    assert not collect_multiset(mark_near_duplicates(nothing))
