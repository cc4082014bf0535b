from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

from stocktide.llm import queries
from stocktide.llm.prefix_sums import prefix_sums
from stocktide.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import get_executed_plan


def test_prefix_sums_span_partitions_with_skew_ties_and_null_group(spark):
    rows = [("hot", 7, 2)] * 300 + [(None, key, key) for key in range(100)]
    sums_df = prefix_sums(
        spark.createDataFrame(rows, "part string, key int, n int"),
        ["n"],
        ["key"],
        ["part"],
    )
    expected = [("hot", 7, 2 * i, 600) for i in range(300)] + [
        (None, k, sum(range(k)), 4950) for k in range(100)
    ]
    assert collect_multiset(sums_df, "part", "key", "n_before", "n_total") == Counter(
        expected
    )


def test_shards_are_assigned_by_global_cumulative_size(spark, corpus):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, corpus).sort("doc_id").collect()
    }
    sizes = [len(text) + 16 for text in texts.values()]
    rows_per_shard, expected = Counter(), []
    for (doc_id, text), size, end_offset in zip(
        texts.items(), sizes, accumulate(sizes)
    ):
        shard = (2 * end_offset - size) * 40 // (2 * sum(sizes))
        expected.append(
            (doc_id, size, crc32(text), "bytes", shard, rows_per_shard[shard], None)
        )
        rows_per_shard[shard] += 1
    result_df = queries.document_shards(spark, corpus)
    assert (
        collect_multiset(result_df) == Counter(expected) and len(rows_per_shard) == 40
    )
    assert "Python" not in get_executed_plan(result_df)


def test_duplicate_rows_are_distributed_evenly(spark):
    duplicates_df = make_documents_df(spark, [(1, "same")] * 60).withColumn(
        "size", record_size()
    )
    assert set(collect_multiset(assign_shards(duplicates_df, 3), "shard", "slot")) == {
        (s, slot) for s in range(3) for slot in range(20)
    }


def test_write_shards_preserves_edge_case_rows_in_contiguous_slots(
    spark, odd, tmp_path
):
    write_shards(odd, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text", "source") == Counter(
        make_edge_case_rows()
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_multiset(written_df, "shard", "slot").elements()):
        slots_by_shard[shard].append(slot)
    # The long document holds nearly all the bytes. Slightly more precede it than follow it, so its midpoint is in shard 2.
    assert slots_by_shard == {0: list(range(6)), 2: [0], 3: list(range(6))}
    assert_colliding_columns_preserved(written_df, "shard", "slot")


def test_empty_input_produces_no_shards(nothing):
    assert not collect_multiset(
        assign_shards(nothing.withColumn("size", record_size()), 4), "shard", "slot"
    )
