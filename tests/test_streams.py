import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stocktide.jobs.compaction import compact
from stocktide.jobs.refresh import IncrementalStockOnHand, IncrementalSummary
from stocktide.plans.catalog import get_query_sql
from stocktide.schemas import CHANGES, VISITS
from stocktide.sources.exports import read_export
from stocktide.sources.lake import Lake
from stocktide.sources.table import Snapshot
from stocktide.streaming.replay import replay
from stocktide.streaming.sources import (
    read_tick_stream,
    decode_messages,
    read_file_stream,
)
from stocktide.streaming.stock import (
    ContinuousUploadJob,
    ChangeFeedJob,
    LakeConsolidationJob,
)
from stocktide.streaming.visits import (
    AbandonedCartsJob,
    ClosedHoursJob,
    LongVisitsJob,
    RunningHoursJob,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    get_data_file_mtimes,
    make_df,
    report,
    stopping_at,
    values,
    make_visit_row,
)


def replay_out_of_order(job, data_dir, table):
    """Replay a table in its random storage order, so duplicates and older changes arrive in later micro-batches."""
    return replay(
        job,
        read_export(job.spark, data_dir, table),
        F.col("_metadata.row_index"),
        waves=3,
    )


def deliver_batch(job, rows, schema=VISITS):
    """Write one batch to the job's inbox, process it and return the last progress of the job's first query."""
    inbox = job.folder / "inbox"
    make_df(job.spark, rows, schema).write.mode("append").parquet(inbox.path)
    queries = job.start(read_file_stream(job.spark, inbox, schema))
    for query in queries:
        query.awaitTermination()
    return queries[0].lastProgress


@pytest.mark.parametrize(
    "job, name",
    [
        (RunningHoursJob, "visit_stats_upsert"),
        (LongVisitsJob, "long_last_action_stream"),
        (AbandonedCartsJob, "abandoned_carts_stream"),
    ],
)
def test_visit_jobs_handle_out_of_order_events(spark, tmp_path, awkward, job, name):
    assert_matches_sql(
        replay_out_of_order(job(spark, tmp_path), awkward, "website_visits"),
        get_query_sql(name),
        awkward,
    )


@pytest.mark.parametrize(
    "name", ["stock_upload_stream", "global_stock_stream", "stock_on_hand_stream"]
)
def test_change_jobs_handle_out_of_order_events(spark, tmp_path, awkward, lake, name):
    ledger_df, sites_df = (
        read_export(spark, awkward, table)
        for table in ("item_stock", "warehouse_sites")
    )
    job = {
        "stock_upload_stream": lambda path: ContinuousUploadJob(lake, path),
        "global_stock_stream": lambda path: ChangeFeedJob(
            IncrementalSummary(path, ledger_df)
        ),
        "stock_on_hand_stream": lambda path: ChangeFeedJob(
            IncrementalStockOnHand(path, sites_df)
        ),
    }[name](tmp_path / "job")
    assert_matches_sql(
        replay_out_of_order(job, awkward, "stock_changes"), get_query_sql(name), awkward
    )


def test_hourly_window_closes_exactly_at_watermark_and_evicts_state(spark, tmp_path):
    job = ClosedHoursJob(spark, tmp_path)
    first_visit = make_visit_row(1, "06-01 09:59:59", duration=5)
    future_visit = make_visit_row(2, "06-02", received="06-01 10:00")
    deliver_batch(job, [first_visit, future_visit, make_visit_row(3, "06-01 10:09:59")])
    assert job.read().count() == 0
    on_time_visit = make_visit_row(
        4, "06-01 09:59:59", duration=2, received="06-01 10:09:59"
    )
    late_visit = make_visit_row(
        5, "06-01 09:59:59", duration=100, received="06-01 10:10"
    )
    progress = deliver_batch(
        ClosedHoursJob(spark, tmp_path),
        [first_visit, on_time_visit, late_visit, make_visit_row(6, "06-01 10:10")],
    )
    assert values(job.read(), F.hour("interval_timestamp"), "duration") == [(9, 7)]
    assert values(job.set_aside(), "visit_id") == [2, 5]
    open_window_visit_count = 2
    assert (
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        == open_window_visit_count
    )
    assert all(
        "rocksdbGetCount" in operator.customMetrics
        for operator in progress.stateOperators
    )


def test_late_purchase_permanently_retracts_abandoned_carts_across_midnight(
    spark, tmp_path
):
    job = AbandonedCartsJob(spark, tmp_path)
    carts = [
        make_visit_row(1, "06-01 23:29:59", "cart"),
        make_visit_row(2, "06-01 23:30", "cart"),
        make_visit_row(3, "06-02 00:30", "cart"),
    ]
    deliver_batch(job, carts)
    assert values(job.read(), "visit_id") == [1, 2, 3]
    for batch in [
        make_visit_row(4, "06-02 00:30", "purchase", received="06-05")
    ], carts[:2]:
        deliver_batch(job, batch)
        assert values(job.read(), "visit_id") == [1]


@pytest.mark.parametrize(
    "commit", [1, 2], ids=["before remembering", "between remembering and counting"]
)
def test_batch_retry_after_crash_is_idempotent(spark, tmp_path, commit):
    job = RunningHoursJob(spark, tmp_path)
    batch_df = make_df(
        spark, [make_visit_row(1, "06-01"), make_visit_row(2, "06-01")], VISITS
    )
    with pytest.raises(SimulatedCrash), stopping_at(Snapshot, "publish", commit):
        job.apply(job.wanted(batch_df))
    for _ in range(2):
        job.apply(job.wanted(batch_df))
        assert values(job.read(), "visits") == [2]


def test_consolidation_started_on_empty_lake_ignores_reruns_and_compaction(
    spark, tmp_path, lake: Lake
):
    lake.create()
    job = LakeConsolidationJob(lake, tmp_path / "job")
    (query,) = job.start(read_tick_stream(spark), every="200 milliseconds")
    try:
        for rows in [report(1, warehouse="007")], [
            report(1, warehouse="007"),
            report(1, warehouse="7"),
        ]:
            lake.append(make_df(spark, rows))
            while job.summary.snapshot().notes.get("loads") != lake.load_count():
                query.awaitTermination(1)
    finally:
        query.stop()
    lake.append(make_df(spark, [report(2, warehouse="7", opening=1)]))
    compact(lake)
    job.run(read_tick_stream(spark))
    assert values(job.read(), "total_rec", "closing_stock") == [(3, 21)]


def test_consolidation_reads_only_new_files_and_stores_only_digests(
    spark, tmp_path, lake: Lake
):
    job = LakeConsolidationJob(lake, tmp_path / "job")
    lake.append(make_df(spark, [report(1, "05-31"), report(2)]))
    job.run(read_tick_stream(spark))
    # Simulate corruption so that reading a processed file or listing the old date partition would fail.
    for path in get_data_file_mtimes(lake.folder):
        Path(lake.folder, path).write_text("not parquet")
    Path(lake.folder, "stock_date=2021-05-31", "stray.parquet").write_text(
        "not parquet"
    )
    for id in (3, 4):
        lake.append(make_df(spark, [report(2), report(id)]))
        job.run(read_tick_stream(spark))
    assert values(job.read(), "total_rec") == [1, 3]
    seen_df = spark.read.parquet(
        (job.summary.folder / "seen").path, recursiveFileLookup=True
    )
    assert (seen_df.columns, seen_df.count()) == (["id", "stock_date", "digest"], 4)


def test_only_buckets_with_retracted_carts_are_rewritten(spark, tmp_path):
    def apply_and_get_writes(visits) -> set:
        job = AbandonedCartsJob(spark, tmp_path)
        job.apply(job.wanted(make_df(spark, visits, VISITS)))
        return {
            (partition, write)
            for partition, writes in job.abandoned.snapshot().parts.items()
            for write in writes
        }

    carts = [make_visit_row(id, "06-01 10:00", "cart", visitor=id) for id in range(40)]
    first = apply_and_get_writes(carts)
    second = apply_and_get_writes(
        [
            carts[0],
            make_visit_row(50, "06-01 10:05", "cart", 3),
            make_visit_row(51, "06-01 11:06", "purchase", 3),
        ]
    )
    third = apply_and_get_writes([make_visit_row(52, "06-01 10:30", "purchase", 7)])
    assert first < second and len(second - first) == 1 and len(second - third) == 1
    assert values(AbandonedCartsJob(spark, tmp_path).read(), "visit_id") == [
        *range(7),
        *range(8, 40),
        50,
    ]


def test_topic_messages_are_decoded_with_declared_schema(spark):
    def decode_payload(payload):
        return decode_messages(
            spark.range(1).select(F.lit(payload.encode()).alias("value")), VISITS
        )

    visit = make_visit_row(1, "06-01 10:30", "cart")
    assert values(decode_payload(json.dumps(visit, default=str))) == values(
        make_df(spark, [visit], VISITS)
    )
    # Simulate a truncated message.
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        decode_payload('{"visit_id": ').collect()
