from itertools import count
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from stocktide.errors import ConcurrentModificationError, IncompleteLoadError
from stocktide.period import Period
from stocktide.session import settings
from stocktide.sources.folders import MAX_CONCURRENT_CALLS, Folder
from stocktide.sources.lake import Lake
from tests.support import (
    JUNE,
    SimulatedCrash,
    get_data_file_mtimes,
    make_df,
    report,
    stopping_at,
    values,
)


def test_append_writes_one_file_per_date_and_warehouse_partition(spark, lake):
    rows = [
        report(row_id, "06-01 10:00", warehouse)
        for row_id, warehouse in enumerate(["007", "7", "a/b"] * 5)
    ]
    lake.append(make_df(spark, rows).repartition(5))
    assert sorted(
        str(Path(path).parent) for path in get_data_file_mtimes(lake.folder)
    ) == [
        "stock_date=2021-06-01/warehouse_id=007",
        "stock_date=2021-06-01/warehouse_id=7",
        "stock_date=2021-06-01/warehouse_id=a%2Fb",
    ]


def test_numeric_looking_warehouse_ids_are_read_as_strings(spark, lake):
    lake.append(
        make_df(spark, [report(1, warehouse="007"), report(2, warehouse="1e3")])
    )
    assert values(lake.read(), "warehouse_id") == ["007", "1e3"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    literal_columns = {
        name: F.lit(value) for name, value in report(0).items() if name != "id"
    }
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32kb"}):
        lake.append(
            spark.range(0, 80_000, numPartitions=8).withColumns(literal_columns)
        )
    assert len(get_data_file_mtimes(lake.folder)) > 4
    assert lake.read().count() == 80_000


def test_read_prunes_partitions_outside_period(spark, lake):
    lake.append(make_df(spark, [report(1, "05-31"), report(2, "06-02")]))
    # Corrupt this file so that the read fails unless its partition is pruned.
    next(Path(lake.folder, "stock_date=2021-05-31").rglob("*.parquet")).write_text(
        "not parquet"
    )
    assert values(lake.read(JUNE), "id") == [2]
    assert lake.read(Period.parse("2021-07-01")).count() == 0


def test_null_stock_date_fails_load_and_leaves_lake_unchanged(spark, lake):
    with pytest.raises(Exception, match="needs a stock_date"):
        lake.append(make_df(spark, [report(1), report(2) | {"stock_date": None}]))
    assert lake.dates() == []


def test_plain_parquet_reader_ignores_staged_and_retired_rows(spark, lake):
    lake.append(make_df(spark, [report(1)]))
    with lake.load("second", replacing=lake.paths(JUNE)) as load:
        load.write(make_df(spark, [report(2)]))
    with pytest.raises(SimulatedCrash), lake.load("third") as load:
        load.write(make_df(spark, [report(3)]))
        raise SimulatedCrash
    assert values(spark.read.parquet(lake.folder.path), "id") == [2]
    assert [
        values(Lake(spark, folder).read(), "id") for folder in lake.leftovers()
    ] == [[1], [3]]


def test_load_is_atomic_after_crash_at_any_file_move(spark, tmp_path):
    old_df = make_df(
        spark, [report(1, "05-31"), report(2, "06-01"), report(3, "06-02")]
    )
    new_df = make_df(
        spark, [report(4, "05-31"), report(5, "06-01"), report(6, "06-03")]
    )
    outcomes = set()
    for move_number in count(1):
        lake = Lake(spark, tmp_path / str(move_number))
        lake.append(old_df)
        try:
            with stopping_at(Folder, "move_to", move_number), lake.load(
                "new", replacing=lake.paths(JUNE)
            ) as load:
                load.write(new_df)
            break
        except SimulatedCrash:
            if lake.has_load("new"):
                with pytest.raises(IncompleteLoadError):
                    lake.read()
            lake.recover()
            outcomes.add((lake.has_load("new"), *values(lake.read(), "id")))
    assert move_number > 5
    assert outcomes == {(False, 1, 2, 3), (True, 1, 4, 5, 6)}


def test_replace_aborts_on_concurrent_append(spark, lake):
    lake.append(make_df(spark, [report(1)]))
    with pytest.raises(ConcurrentModificationError), lake.load(
        "rewrite", replacing=lake.paths(JUNE)
    ) as load:
        load.write(lake.read())
        lake.append(make_df(spark, [report(2)]))
    assert values(lake.read(), "id") == [1, 2]


@pytest.mark.parametrize("name", ["taken", "../outside", "_hidden"])
def test_load_rejects_duplicate_or_invalid_name(lake, name):
    with lake.load("taken"):
        pass
    with pytest.raises(ValueError), lake.load(name):
        pass


def test_commit_moves_warehouse_files_concurrently(spark, lake, monkeypatch):
    ledger_df = make_df(
        spark,
        [
            report(row_id, "06-01", f"site {row_id}")
            for row_id in range(MAX_CONCURRENT_CALLS)
        ],
    )
    original_move = Folder.move_to
    barrier = Barrier(MAX_CONCURRENT_CALLS, timeout=30)

    def wait_and_move(source: Folder, target: Folder) -> None:
        if "warehouse_id=" in source.path:
            barrier.wait()
        original_move(source, target)

    lake.append(ledger_df)
    monkeypatch.setattr(Folder, "move_to", wait_and_move)
    lake.append(ledger_df)
    assert lake.read().count() == 2 * MAX_CONCURRENT_CALLS
