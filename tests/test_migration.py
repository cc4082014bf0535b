from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stocktide.errors import StoreNotFoundError, TotalsMismatchError
from stocktide.jobs.central_ledger import REJECTED_ROWS, CentralLedger
from stocktide.jobs.migration import publish_in_place, migrate_lake
from stocktide.period import Period
from stocktide.schemas import LOCAL_ROWS
from stocktide.sources.central import ParquetCentralTable
from stocktide.sources.foreign_lake import ForeignLake
from stocktide.sources.lake import Lake, StagedLoad
from stocktide.sources.table import Snapshot
from tests.support import SimulatedCrash, make_df, report, stopping_at, values

ROWS = [
    *[report(1, warehouse="007", opening=1)] * 2,
    report(1, warehouse="7", opening=10),
    report(2, warehouse=None, opening=100),
    report(2**31 - 1, "06-02", "a/b=%41", opening=1000),
]


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    """Yield a legacy lake written with plain Spark partitioning. Tests must not modify it."""
    path = tmp_path_factory.mktemp("foreign") / "lake"
    df = make_df(spark, ROWS)
    legacy_df = df.withColumns(
        {
            "id": F.col("id").cast("int"),
            "stock_date": F.date_format("stock_date", "yyyy-MM-dd"),
        }
    )
    legacy_df.toDF(*map(str.upper, df.columns)).write.partitionBy(
        "STOCK_DATE", "WAREHOUSE_ID"
    ).parquet(str(path))
    original_mtimes = get_file_mtimes(path)
    yield ForeignLake(spark, path)
    assert get_file_mtimes(path) == original_mtimes


def get_file_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_migration_copies_each_row_once_and_reports_totals_for_both_lakes(
    spark, old, lake
):
    for _ in range(2):
        totals_df = migrate_lake(old, lake)
        assert values(lake.read()) == values(
            make_df(spark, ROWS).withColumn("stock_date", F.to_date("stock_date"))
        )
    warehouse_totals_df = totals_df.filter("warehouse_id = '007'")
    assert values(
        warehouse_totals_df, "lake", "total_rec", "id_sum", "closing_value"
    ) == [("new", 2, 2, 2), ("old", 2, 2, 2)]
    lake.append(make_df(spark, ROWS[3:4]))
    with pytest.raises(TotalsMismatchError):
        migrate_lake(old, lake)


def test_migration_commits_nothing_on_totals_mismatch(old, lake, monkeypatch):
    original_write = StagedLoad.write
    monkeypatch.setattr(
        StagedLoad,
        "write",
        lambda load, df: original_write(load, df.replace(2, 3, "id")),
    )
    with pytest.raises(TotalsMismatchError):
        migrate_lake(old, lake)
    assert lake.dates() == []


def test_publish_in_place_uses_legacy_partitions_unless_present_in_current_lake(
    spark, tmp_path, old, lake
):
    central = ParquetCentralTable(spark, tmp_path / "central")
    publish_in_place(old, central, lake.audit)
    assert values(central.read(), "opening_stock") == [112, 1000]
    lake.append(
        make_df(
            spark,
            [
                report(5, warehouse="7", opening=20),
                report(6, warehouse="", opening=300),
            ],
        )
    )
    publish_in_place(
        old, central, lake.audit, lake, Period.parse("2021-06-01"), mode="replace"
    )
    assert values(central.read(), "opening_stock") == [322, 1000]


def test_read_fails_for_wrong_lake_type_or_missing_path(spark, tmp_path, old, lake):
    lake.append(make_df(spark, ROWS[:1]))
    for invalid_lake in (
        Lake(spark, old.folder),
        ForeignLake(spark, lake.folder),
        ForeignLake(spark, tmp_path / "nowhere"),
    ):
        with pytest.raises(StoreNotFoundError):
            invalid_lake.read()


def test_central_ids_are_stable_across_corrections_stale_rows_and_crashes(
    spark, tmp_path
):
    def make_local_df(*rows):
        records = (
            report(None, day, warehouse) | {"row_no": row_no, "local_id": local_id}
            for row_no, warehouse, local_id, day in rows
        )
        return make_df(
            spark,
            [row | {"stock_date": row["stock_date"].date()} for row in records],
            LOCAL_ROWS,
        )

    def read_state() -> list:
        return values(
            ledger.read(),
            "id",
            "warehouse_id",
            "local_id",
            F.day("stock_date"),
            "first_run",
        )

    ledger = CentralLedger(spark, tmp_path / "ledger")
    initial_df = make_local_df(
        (5, "A", 9, "06-01"),
        (6, "A", 8, "06-01"),
        (7, "B", 9, "06-01"),
        (8, " ", 1, "06-01"),
    )
    assert ledger.merge(initial_df) == 3
    initial_state = read_state()
    updates_df = make_local_df(
        (9, "A", 9, "06-03"), (1, "B", 9, "06-04"), (10, "A", 2, "06-02")
    )
    with pytest.raises(SimulatedCrash), stopping_at(Snapshot, "publish"):
        ledger.merge(updates_df)
    assert read_state() == initial_state
    assert [ledger.merge(updates_df), ledger.merge(updates_df)] == [2, 0]
    assert [row[:3] for row in read_state()[:3]] == [row[:3] for row in initial_state]
    assert [row[1:] for row in read_state()] == [
        ("A", 8, 1, 1),
        ("A", 9, 3, 1),
        ("B", 9, 1, 1),
        ("A", 2, 2, 2),
    ]
    assert values(ledger.audit.rows(REJECTED_ROWS), "row_no") == [8]
