import pytest
from pyspark.sql import functions as F

from stocktide.errors import ConcurrentModificationError, StoreNotFoundError
from stocktide.sources import merge
from stocktide.sources.central import ParquetCentralTable
from stocktide.sources.ledger import ledger_table
from stocktide.sources.table import Snapshot, find_superseded_folders
from tests.support import SimulatedCrash, make_df, report, stopping_at, values


@pytest.fixture
def table(spark, tmp_path):
    table = ledger_table(spark, tmp_path / "table")
    table.snapshot().commit(
        make_df(spark, [report(1, "06-01"), report(2, "06-02"), report(30, "06-03")])
    )
    return table


def test_snapshot_finds_latest_version_for_any_history_length(table):
    for version in range(2, 20):
        Snapshot(table, version).publish()
        assert table.snapshot().version == version


def test_crash_before_publish_leaves_table_unchanged(spark, table):
    with pytest.raises(SimulatedCrash), stopping_at(Snapshot, "publish"):
        table.snapshot().commit(make_df(spark, [report(4)]), replacing=["2021-06-01"])
    assert values(table.read(), "id") == [1, 2, 30]


def test_reads_use_snapshot_isolation(spark, table):
    before_df = table.read()
    table.snapshot().commit(make_df(spark, []), replacing=table.snapshot().parts)
    assert (before_df.count(), table.read().count()) == (3, 0)


def test_second_concurrent_commit_is_rejected(spark, table):
    first, second = table.snapshot(), table.snapshot()
    first.commit(make_df(spark, [report(4)]))
    with pytest.raises(ConcurrentModificationError):
        second.commit(make_df(spark, [report(5)]))
    assert values(table.read(), "id") == [1, 2, 4, 30]


def test_deleted_row_id_is_not_reused(spark, table):
    table.snapshot().commit(make_df(spark, []), replacing=["2021-06-03"])
    snapshot = table.snapshot().commit(
        make_df(spark, [report(None, f"06-0{day}") for day in (1, 1, 2, 5)])
    )
    ids = values(snapshot.last_written(), "id")
    assert len(set(ids)) == 4 and min(ids) > 30


def test_folder_cannot_be_opened_as_different_table_type(spark, table):
    with pytest.raises(ValueError, match="another kind of table"):
        ParquetCentralTable(spark, table.folder).read()


def test_create_rejects_folder_with_plain_parquet_files(spark, tmp_path):
    make_df(spark, [report(1)]).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(StoreNotFoundError, match="plain Parquet"):
        ledger_table(spark, tmp_path / "plain").create()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = table.snapshot()
    updates_df = make_df(
        spark, [report(1, "06-05", issues=3), report(2, "06-02", issues=-1)]
    )
    after = merge.upsert(
        before, updates_df, ["id"], delete_when=F.col("issues") < 0, keys_can_move=True
    )
    assert values(after.read(), "id", "issues") == [(1, 3), (30, 0)]
    assert sorted(after.parts) == ["2021-06-03", "2021-06-05"]
    assert after.parts["2021-06-03"] == before.parts["2021-06-03"]


def test_only_rows_with_new_keys_are_inserted(spark, table):
    after = merge.insert_if_absent(
        table.snapshot(), make_df(spark, [report(1), report(7), report(7)]), ["id"]
    )
    assert values(after.last_written(), "id") == [7]
    assert values(after.read(), "id") == [1, 2, 7, 30]


def test_fragmented_partition_is_compacted_once_it_stops_receiving_inserts(
    spark, table, monkeypatch
):
    monkeypatch.setattr("stocktide.sources.table.MAX_WRITES_PER_PART", 1)
    for row, expected_write_count in (
        (report(7), 2),
        (report(8), 3),
        (report(9, "06-02"), 1),
    ):
        after = merge.insert_if_absent(table.snapshot(), make_df(spark, [row]), ["id"])
        assert len(after.parts["2021-06-01"]) == expected_write_count
        assert values(after.last_written(), "id") == [row["id"]]
    assert after.tidy().last_written().count() == 0
    assert values(table.read(), "id") == [1, 2, 7, 8, 9, 30]


def test_superseded_folders_contain_only_replaced_rows(spark, table):
    table.snapshot().commit(make_df(spark, [report(4)]), replacing=["2021-06-01"])
    (folder,) = find_superseded_folders(table.folder)
    assert values(spark.read.parquet(folder.path), "id") == [1]
