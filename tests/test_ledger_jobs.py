from collections import Counter
from functools import partial
from unittest import mock

import pytest

from stocktide.errors import TotalsMismatchError
from stocktide.jobs.ledger import apply_changes, load_lines, read_lines, validate
from stocktide.jobs.refresh import IncrementalStockOnHand, IncrementalSummary
from stocktide.schemas import CHANGES, PRICE_LIST, SITES
from stocktide.sources.ledger import ledger_table
from stocktide.sources.parquet import read_folders
from stocktide.sources.table import Snapshot
from tests.support import (
    SimulatedCrash,
    make_change_row,
    make_df,
    report,
    stopping_at,
    values,
)


@pytest.fixture
def ledger(spark, tmp_path):
    table = ledger_table(spark, tmp_path / "ledger")
    table.snapshot().commit(
        make_df(spark, [report(1, "06-01"), report(2, "06-02"), report(3, "06-03")])
    )
    return table


@pytest.fixture
def price_list(spark):
    return make_df(spark, [report(0, price="5.99")], PRICE_LIST)


def test_load_lines_preserves_order_and_returns_rejected_lines(spark, tmp_path, ledger):
    valid_lines = [f"2021-06-04\tNorth\tBolt\t{stock}\t\t0\t1.5" for stock in range(30)]
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "count.tsv").write_text("\n".join(["a header", *valid_lines]))
    result = load_lines(read_lines(spark, tmp_path / "drop").repartition(4), ledger)
    assert [stock for _, stock in values(ledger.read(), "id", "opening_stock")] == [
        10,
        10,
        10,
        *range(30),
    ]
    ((file_name, line_text, reason),) = values(
        result.rejected, "file_name", "line_text", "reason"
    )
    assert file_name.endswith("drop/count.tsv") and (line_text, reason) == (
        "a header",
        "bad_shape",
    )


def test_apply_changes_is_idempotent(spark, ledger):
    changes = [
        make_change_row(9, "insert", report(1, "06-05")),
        make_change_row(8, "delete", report(1)),
        make_change_row(7, "delete", report(2, "06-09")),
        make_change_row(6, "update", report(4)),
    ]
    for _ in range(2):
        apply_changes(ledger, make_df(spark, changes, CHANGES))
        assert values(ledger.read()) == values(
            make_df(spark, [report(1, "06-05"), report(3, "06-03"), report(4)])
        )


def test_validation_quarantines_row_once_with_all_reasons(spark, tmp_path, price_list):
    df = make_df(
        spark, [report(1), report(2, warehouse=" ", item="bolt", issues=11, price="0")]
    )
    result = validate(
        df, make_df(spark, [report(0)], SITES), price_list, tmp_path / "checked"
    )
    assert values(result.sound) == values(df)[:1]
    assert values(result.quarantined, "reasons") == [
        ["blank_warehouse", "unknown_item", "negative_closing", "no_price"]
    ]


def test_validation_fails_on_join_fanout_from_duplicate_site(
    spark, tmp_path, price_list
):
    with pytest.raises(TotalsMismatchError):
        validate(
            make_df(spark, [report(1)]),
            make_df(spark, [report(0)] * 2, SITES),
            price_list,
            tmp_path / "checked",
        )


def test_refresh_deletes_empty_groups_and_skips_unaffected_partitions(
    spark, tmp_path, ledger
):
    summary = IncrementalSummary(tmp_path / "summary", ledger.read(), buckets=1)
    summary.start()
    unaffected_partition = summary.table.snapshot().parts["2021-06-03_0"]
    changes_df = make_df(
        spark, [make_change_row(5, "update", report(1, "06-02", opening=7))], CHANGES
    )
    with pytest.raises(SimulatedCrash), stopping_at(Snapshot, "publish"):
        summary.apply(changes_df)
    assert values(
        summary.apply(changes_df), "old_total_rec", "total_rec", "closing_stock"
    ) == [(1, 0, 0), (1, 2, 17)]
    assert summary.apply(changes_df).count() == 0
    assert values(summary.read(), "closing_stock") == [10, 17]
    assert summary.table.snapshot().parts["2021-06-03_0"] == unaffected_partition


def test_delete_restores_previous_report_and_supersedes_stale_update(
    spark, tmp_path, monkeypatch
):
    on_hand = IncrementalStockOnHand(tmp_path / "on-hand", make_df(spark, [], SITES))
    monkeypatch.setattr("stocktide.sources.table.MAX_WRITES_PER_PART", 1)
    batches = [
        (
            [
                make_change_row(1, "insert", report(1, "06-01")),
                make_change_row(2, "insert", report(2, "06-02", issues=10)),
            ],
            [(2, True)],
        ),
        ([make_change_row(4, "delete", report(2, "06-02"))], [(1, False)]),
        ([make_change_row(3, "update", report(2, "06-03"))], [(1, False)]),
        ([make_change_row(5, "delete", report(1, warehouse="Elsewhere"))], []),
    ]
    for batch, expected in batches:
        on_hand.apply(make_df(spark, batch, CHANGES))
        assert values(on_hand.read(), "id", "out_of_stock") == expected
    for journal in "postings_by_id", "postings_by_holding":
        assert [
            len(writes) for writes in on_hand.table.snapshot().notes[journal].values()
        ] == [2]


@pytest.mark.parametrize("kind", ["summary", "on hand"])
def test_small_batch_with_old_id_reads_only_affected_blocks_and_buckets(
    spark, tmp_path, kind
):
    rows = [report(id, item=f"Item {id}") for id in range(80)]
    if kind == "summary":
        open_view = partial(IncrementalSummary, tmp_path / "live", make_df(spark, rows))
        open_view(ids_per_block=10, buckets=16).start()
    else:
        open_view = partial(
            IncrementalStockOnHand, tmp_path / "live", make_df(spark, [], SITES)
        )
        inserts = [make_change_row(row["id"], "insert", row) for row in rows]
        open_view(ids_per_block=10, buckets=16).apply(make_df(spark, inserts, CHANGES))
    view = open_view()
    initial_snapshot = view.table.snapshot()
    batch = [
        make_change_row(100, "update", rows[0] | {"issues": 1}),
        make_change_row(101, "update", rows[79] | {"issues": 2}),
    ]
    with mock.patch(
        "stocktide.sources.table.read_folders", wraps=read_folders
    ) as read_spy:
        view.apply(make_df(spark, batch, CHANGES))
    read_paths = {
        folder.path for call in read_spy.call_args_list for folder in call.args[2]
    }
    paths_per_table = Counter(path.partition("/data/")[0] for path in read_paths)
    rewritten = [
        partition
        for partition, writes in view.table.snapshot().parts.items()
        if writes != initial_snapshot.parts[partition]
    ]
    assert (
        len(initial_snapshot.parts) > 12
        and set(paths_per_table.values()) == {2}
        and len(rewritten) == 2
    )
    assert values(view.read(), "closing_stock") == [8, 9, *[10] * 78]
