"""Test that joins avoid shuffling the stored rows when a batch has too many keys to broadcast."""

import pytest
from pyspark.sql import functions as F

from stocktide.jobs.ledger import apply_changes
from stocktide.jobs.refresh import IncrementalSummary
from stocktide.operators.consolidation import summarize
from stocktide.operators.sieve import BloomFilter
from stocktide.plans import ledger, live
from stocktide.session import settings
from stocktide.sources.ledger import ledger_table
from stocktide.streaming.replay import replay
from stocktide.streaming.stock import ChangeFeedJob
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    make_large_ledger,
    count_shuffled_rows,
    values,
)

ROWS, CHANGED = 200_000, 5000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def crowded_sieves(monkeypatch):
    """Force every batch to use an undersized Bloom filter with a high false positive rate."""
    monkeypatch.setattr("stocktide.operators.sieve.MIN_KEYS", 0)
    monkeypatch.setattr("stocktide.operators.sieve.WORDS", 4)


@pytest.fixture
def opening(spark):
    return make_large_ledger(spark, ROWS)


@pytest.fixture
def corrected(opening):
    return opening.withColumn(
        "issues", F.when(F.col("id") < CHANGED, 9).otherwise(F.col("issues"))
    )


@pytest.fixture
def corrections(corrected):
    changed_df = corrected.filter(F.col("id") < CHANGED)
    return changed_df.selectExpr(
        "id AS change_id", "stock_date AS changed_at", "'update' AS op", "*"
    )


def test_bloom_filter_is_bounded_and_has_no_false_negatives_for_null_or_cast_keys(
    spark, crowded_sieves
):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = BloomFilter.of_keys(
        spark.range(60).selectExpr("int(nullif(id, 0)) AS key"), ["key"], df.schema
    )
    assert bloom_filter.words.count() == 4
    assert (
        {None, *range(1, 60)}
        < set(values(bloom_filter.hits(df), "key"))
        < set(values(df, "key"))
    )
    assert values(bloom_filter.hits(df).union(bloom_filter.misses(df))) == values(df)


def test_micro_batch_does_not_shuffle_journal(
    spark, tmp_path, opening, corrected, corrections
):
    job = ChangeFeedJob(IncrementalSummary(tmp_path / "summary", opening))
    assert (
        count_shuffled_rows(
            spark, lambda: replay(job, corrections, F.col("change_id"), waves=1)
        )
        < ROWS / 4
    )
    assert values(job.read()) == values(summarize(corrected))


def test_bloom_filter_false_positives_do_not_affect_streaming_summary(
    spark, awkward, crowded_sieves
):
    assert_matches_sql(
        live.global_stock_stream(spark, awkward), live.GLOBAL_STOCK_STREAM_SQL, awkward
    )


def test_merge_copies_unchanged_rows_of_large_files_without_shuffle(
    spark, tmp_path, monkeypatch, opening, corrected, corrections
):
    monkeypatch.setattr("stocktide.sources.merge.COPIED_FILE_BYTES", 1000)
    table = ledger_table(spark, tmp_path / "ledger")
    table.append(opening)
    assert (
        count_shuffled_rows(spark, lambda: apply_changes(table, corrections)) < ROWS / 4
    )
    assert (
        table.read().sort("id").toArrow().to_pydict() == corrected.toArrow().to_pydict()
    )


@pytest.mark.parametrize("copied_file_bytes", [0, 2**30])
def test_bloom_filter_false_positives_do_not_affect_merge(
    spark, awkward, monkeypatch, crowded_sieves, copied_file_bytes
):
    monkeypatch.setattr("stocktide.sources.merge.COPIED_FILE_BYTES", copied_file_bytes)
    assert_matches_sql(
        ledger.ledger_apply_changes(spark, awkward),
        ledger.LEDGER_APPLY_CHANGES_SQL,
        awkward,
    )


def test_refresh_shuffles_summary_only_on_write(spark, tmp_path, opening, corrections):
    unique_item_names = {"item_name": F.concat(F.lit("Item "), "id")}
    summary = IncrementalSummary(
        tmp_path / "summary", opening.withColumns(unique_item_names)
    )
    summary.start()
    updated_rows = []
    batch_df = corrections.withColumns(unique_item_names)
    assert (
        count_shuffled_rows(
            spark, lambda: updated_rows.extend(summary.apply(batch_df).collect())
        )
        < 2 * ROWS
    )
    assert [(row.old_total_rec, row.total_rec, row.issues) for row in updated_rows] == [
        (1, 1, 9)
    ] * CHANGED


def test_summary_initializes_without_shuffling_ledger_sorted_by_id(
    spark, tmp_path, opening, corrected, corrections
):
    summary = IncrementalSummary(tmp_path / "summary", opening, ids_per_block=4000)
    assert count_shuffled_rows(spark, summary.start) < ROWS / 100
    summary.apply(corrections)
    assert values(summary.read()) == values(summarize(corrected))


def test_unsorted_ledger_is_repartitioned_into_one_journal_file_per_block(
    tmp_path, opening, corrected, corrections
):
    summary = IncrementalSummary(
        tmp_path / "summary", opening.repartition(16), ids_per_block=ROWS // 20
    )
    summary.start()
    assert len(get_data_file_mtimes(tmp_path / "summary" / "postings_by_id")) == 20
    summary.apply(corrections)
    assert values(summary.read()) == values(summarize(corrected))


def test_journal_and_summary_are_consistent_for_nondeterministic_ledger(
    spark, tmp_path, corrections
):
    nondeterministic_df = make_large_ledger(spark, 30).withColumn(
        "receipts", (F.unix_millis(F.now()) % 10**6).cast("int")
    )
    summary = IncrementalSummary(tmp_path / "summary", nondeterministic_df)
    deletes_df = corrections.filter(F.col("id") < 30).withColumn("op", F.lit("delete"))
    assert (
        values(summary.apply(deletes_df), "old_total_rec", "total_rec", "receipts")
        == [(1, 0, 0)] * 30
    )
