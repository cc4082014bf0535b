import math
from collections import Counter
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from stocktide.llm import queries
from stocktide.llm.elias_fano import EliasFano
from stocktide.llm.language_model import (
    MAX_SHARDS,
    PRIOR_WEIGHT,
    LanguageModel,
    fit,
    score,
)
from stocktide.llm.ngrams import TokenizedTexts, pack_arrays, unpack_arrays
from stocktide.llm.parcels import BLOCKS_PER_TASK, FAN_OUT, ShardRouter
from stocktide.llm.trie import LOG10_STEP, Trie
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)

END = ""


def build_reference_scorer(train_texts: list[str | None], order: int):
    """Build an in-memory n-gram scorer that returns (token count, known token count, base score, score) for a text."""
    counts = Counter()
    for tokens in ((END, *split_lowercase_words(text), END) for text in train_texts):
        counts.update(zip(tokens[1:]))
        for size in range(2, order + 1):
            counts.update(
                tokens[start : start + size] for start in range(len(tokens) - size + 1)
            )
    unigram_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def quantize(probability: float) -> float:
        return probability and 10 ** (
            LOG10_STEP * round(math.log10(probability) / LOG10_STEP)
        )

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_total
        total = counts[ngram[:-1]] + PRIOR_WEIGHT
        return quantize(counts[ngram] / total) + quantize(
            PRIOR_WEIGHT / total
        ) * estimate_probability(ngram[1:])

    def score_text(text: str | None) -> tuple:
        tokens = (END, *split_lowercase_words(text), END)
        ngrams = [
            tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)
        ]
        base_score = sum(
            math.log10(estimate_probability(ngram[-1:])) for ngram in ngrams
        )
        num_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        return (
            len(ngrams),
            num_known,
            base_score,
            sum(math.log10(min(1, estimate_probability(ngram))) for ngram in ngrams),
        )

    return score_text


def assert_scores_match(actual: list[tuple], rows: list[tuple], scorer) -> None:
    def sort_by_doc_id(report) -> list[tuple]:
        return sorted(
            (-1 if doc_id is None else doc_id, *metrics) for doc_id, *metrics in report
        )

    expected = sort_by_doc_id((row[0], *scorer(row[1])) for row in rows)
    assert sort_by_doc_id(actual) == [pytest.approx(row, rel=1e-9) for row in expected]


@given(
    st.sampled_from([3, 1000, 2**50]).flatmap(
        lambda max_value: st.lists(st.integers(0, max_value), min_size=1, max_size=300)
    )
)
@settings(deadline=None, database=None)
def test_elias_fano_indexing_and_search_match_sorted_list(values):
    values = np.sort(values)
    encoded = EliasFano.encode(values)
    probes = np.concatenate((values, values + 1, values // 2, [0, 2**55]))
    indices, is_match = encoded.successor(probes)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, probes).tolist()
    assert is_match.tolist() == np.isin(probes, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**8, 10_000))
    assert 8 * EliasFano.encode(values).words.nbytes / len(values) < 8 + 2.1


def test_packed_arrays_round_trip():
    arrays = [
        np.array([], np.int64),
        np.arange(70_000),
        np.array([2**64 - 1, 0], np.uint64),
    ]
    assert [array.tolist() for array in unpack_arrays(pack_arrays(*arrays))] == [
        array.tolist() for array in arrays
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_when_hot_context_spans_shards(spark, order, tmp_path):
    train_rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_text(i, 200).replace(" ", " Of the ")) for i in range(60)),
    ]
    rows = [
        *train_rows,
        (500, generate_text(500, 300) + " never seen"),
        (501, "of the"),
    ]
    fit(
        make_documents_df(spark, train_rows),
        tmp_path / "model",
        order,
        block_bytes=20_000,
        shard_bytes=10_000,
    )
    model = LanguageModel.load(spark, tmp_path / "model")
    actual = score(make_documents_df(spark, rows), model, block_bytes=50_000).collect()
    assert_scores_match(
        actual, rows, build_reference_scorer([row[1] for row in train_rows], order)
    )
    assert order == 1 or len({bound[0] for bound in model.bounds}) < len(model.bounds)

    allocated_bytes = pa.total_allocated_bytes()
    trie = Trie.open(f"{model.folder}/{model.files[1]}")
    assert trie.arrays and pa.total_allocated_bytes() <= allocated_bytes


@pytest.mark.parametrize("order, fan_out", [(1, 4), (3, 3)])
def test_multi_hop_routing_preserves_counts_and_scores(spark, order, fan_out):
    train_rows = [
        *make_edge_case_rows()[5:],
        *((100 + i, generate_text(i, 200).replace(" ", " Of the ")) for i in range(60)),
    ]
    rows = [*train_rows, (500, generate_text(500, 300) + " never seen"), (501, None)]
    model = fit(
        make_documents_df(spark, train_rows),
        order=order,
        block_bytes=20_000,
        shard_bytes=14_000,
        fan_out=fan_out,
    )
    assert len(model.files) > fan_out and (
        order == 1 or len({bound[0] for bound in model.bounds}) < len(model.bounds)
    )
    actual = score(
        make_documents_df(spark, rows), model, block_bytes=2_000, fan_out=fan_out
    ).collect()
    assert_scores_match(
        actual, rows, build_reference_scorer([row[1] for row in train_rows], order)
    )


@pytest.mark.parametrize("shards", [1, FAN_OUT, FAN_OUT + 1, MAX_SHARDS])
def test_fan_out_and_blocks_per_task_are_bounded_for_any_shard_count(spark, shards):
    starts = np.arange(shards, dtype=np.uint64) * np.uint64((2**64 - 1) // shards)
    num_blocks = 10**7
    bounds = np.tile(np.append(starts, np.uint64(2**64 - 1)), (2, 1))
    router = ShardRouter(spark, bounds, FAN_OUT, num_blocks)
    ngrams, occurrences = TokenizedTexts.read(
        pa.array([generate_text(1, 60_000)])
    ).ngrams(2)
    assert (
        0 < len(list(router.count_parcels(ngrams, np.bincount(occurrences)))) <= FAN_OUT
    )
    assert 0 < len(router.question_parcels(0, ngrams)) <= FAN_OUT
    assert router.hops <= 2 and num_blocks / (shards * router.lanes) <= BLOCKS_PER_TASK


def test_trie_round_trips_through_object_store(tmp_path):
    with patch.object(fs, "FileSystem") as mock_filesystem:
        mock_filesystem.from_uri.return_value = fs.LocalFileSystem(), str(
            tmp_path / "trie"
        )
        Trie({"tokens": np.arange(3, dtype=np.uint64)}).write(
            "s3a://bucket/100% done/trie"
        )
        assert Trie.open("s3a://bucket/100% done/trie").arrays["tokens"].tolist() == [
            0,
            1,
            2,
        ]
    mock_filesystem.from_uri.assert_called_with("s3://bucket/100%25%20done/trie")


def test_query_trains_on_six_folds_and_beats_unigram_baseline_on_held_out_fold(
    spark, corpus
):
    rows = queries.read_table(spark, corpus).select("doc_id", "text").collect()
    report_df = queries.language_model_scores(spark, corpus).cache()
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert_scores_match(
        report_df.drop("held_out", "train_tokens").collect(),
        rows,
        build_reference_scorer(train_texts, 2),
    )
    held_out_rows = report_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert {row.train_tokens for row in held_out_rows} == {
        sum(len(split_lowercase_words(text)) + 1 for text in train_texts)
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_fit_and_score_handle_empty_input(spark, nothing):
    model = fit(nothing)
    scores_df = score(make_documents_df(spark, [(1, "two words"), (2, None)]), model)
    assert collect_multiset(scores_df) == {(1, 3, 0, 0, 0): 1, (2, 1, 0, 0, 0): 1}
    assert not collect_multiset(score(nothing, model))
