"""Tests for report shuffle volume and per-task input size on large ledgers."""

import pyarrow.parquet as pq
import pytest

from stocktide.operators.quality import find_duplicate_reports
from stocktide.plans.catalog import QUERIES
from stocktide.plans.inputs import read_ledger_rows, read_ledger_for_grouping
from stocktide.session import settings
from stocktide.sources.exports import export_path
from tests.support import (
    make_df,
    make_large_ledger,
    get_executed_plan,
    report,
    count_shuffled_rows,
    collect_stage_metrics,
    values,
)

ROW_COUNT = 30_000


@pytest.fixture
def exports(spark, tmp_path, monkeypatch):
    """Export a ledger that fits in one default input split but spans many small splits."""
    pq.write_table(
        make_large_ledger(spark, ROW_COUNT).toArrow(),
        export_path(tmp_path, "item_stock"),
        row_group_size=1000,
    )
    monkeypatch.setattr(
        "stocktide.sources.parquet.SMALL_SPLITS",
        {"spark.sql.files.maxPartitionBytes": "16k"},
    )
    return str(tmp_path)


def test_duplicate_detection_shuffles_only_candidate_rows(spark):
    ledger_df = make_large_ledger(spark, ROW_COUNT).unionByName(
        make_df(spark, [report(-1, issues=3), report(-2)])
    )
    duplicates_df = find_duplicate_reports(ledger_df)
    assert count_shuffled_rows(spark, duplicates_df.collect) < 100
    assert values(duplicates_df, "reports", "kept_id", "kind", "excess_stock") == [
        (2, -1, "correction", 10)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "days_of_cover",
        "moving_average_cost",
        "overnight_stock_differences",
        "stockout_risk",
    ],
)
def test_daily_aggregation_scans_ledger_in_small_splits(spark, exports, name):
    stages = collect_stage_metrics(
        spark, lambda: QUERIES[name](spark, exports).toArrow()
    )
    scan_task_counts = [
        stage.numTasks()
        for stage in stages
        if stage.inputRecords() == stage.shuffleWriteRecords() == ROW_COUNT
    ]
    assert scan_task_counts and min(scan_task_counts) > 8


def test_small_splits_preserve_rows_and_session_config(spark, exports):
    with settings(spark, {"spark.sql.files.maxPartitionNum": "4"}):
        original_conf = spark.conf.getAll
        split_df = read_ledger_for_grouping(spark, exports)
        default_df = read_ledger_rows(spark, exports)
        assert split_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert (
            default_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions() < 8
        )
        assert values(split_df) == values(default_df)


@pytest.mark.parametrize(
    "name", ["ledger_daily_fill", "stock_on_hand_as_of", "stock_value_bridge"]
)
def test_latest_report_queries_do_not_sort_in_scan_stage(spark, exports, name):
    plan_text = get_executed_plan(QUERIES[name](spark, exports))
    scan_stage = plan_text[plan_text.rindex("Exchange") :]
    assert "REBALANCE" in scan_stage and "Sort" not in scan_stage
