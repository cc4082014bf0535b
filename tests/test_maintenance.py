from datetime import date
from pathlib import Path

import pytest

from stocktide.errors import TotalsMismatchError
from stocktide.jobs.compaction import CompactionResult, compact
from stocktide.jobs.query import query_lake
from stocktide.jobs.retention import archive_before
from stocktide.sources.archive import Archive
from stocktide.sources.folders import Folder
from stocktide.sources.lake import Lake, StagedLoad
from tests.support import (
    JUNE,
    SimulatedCrash,
    get_data_file_mtimes,
    make_df,
    report,
    stopping_at,
    values,
)

CUTOFF = date(2021, 6, 1)


@pytest.fixture(autouse=True)
def two_uploads(spark, lake):
    lake.append(
        make_df(spark, [report(1, "04-30"), report(2, "05-31", None), report(3)])
    )
    lake.append(
        make_df(spark, [report(2, "05-31", None), report(3), report(3, issues=1)])
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, tmp_path / "archive")


def test_compaction_removes_exact_duplicates_and_merges_small_files(lake):
    assert compact(lake) == CompactionResult(
        dates=3, folders=2, rows_before=6, files_before=5, rows_after=4, files_after=3
    )
    compacted_mtimes = get_data_file_mtimes(lake.folder)
    assert (
        compact(lake).dates == 0
        and get_data_file_mtimes(lake.folder) == compacted_mtimes
    )
    assert values(lake.read(), "id", "issues") == [(1, 0), (2, 0), (3, 0), (3, 1)]


def test_incremental_compaction_rewrites_only_changed_dates(spark, lake):
    compact(lake)
    lake.append(make_df(spark, [report(1, "04-30")]))
    assert compact(lake) == CompactionResult(
        dates=1, folders=1, rows_before=2, files_before=2, rows_after=1, files_after=1
    )
    assert values(lake.read(), "id") == [1, 2, 3, 3]


def test_compaction_rewrites_only_partitions_with_duplicates_or_small_files(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path / "other lake")
    lake.append(
        make_df(spark, [report(1, warehouse="tidy"), report(2, warehouse="two/files")])
    )
    lake.append(
        make_df(
            spark,
            [
                report(3, warehouse="two/files"),
                *[report(4, warehouse="100% copies")] * 2,
            ],
        )
    )
    original_mtimes = get_data_file_mtimes(lake.folder)
    assert compact(lake) == CompactionResult(
        dates=1, folders=2, rows_before=5, files_before=4, rows_after=4, files_after=3
    )
    (unchanged_path,) = (
        original_mtimes.keys() & get_data_file_mtimes(lake.folder).keys()
    )
    assert "tidy" in unchanged_path and values(lake.read(), "id") == [1, 2, 3, 4]


def test_compaction_skips_dates_outside_period(lake):
    compact(lake, JUNE)
    assert values(lake.read(), "id") == [1, 2, 2, 3, 3]


def test_dates_outside_compacted_period_remain_pending(lake):
    compact(lake, JUNE)
    assert compact(lake).dates == 2 and values(lake.read(), "id") == [1, 2, 3, 3]


def test_compaction_rechecks_date_overwritten_with_same_size(lake):
    compact(lake)
    with lake.load("same", replacing=lake.paths(JUNE)) as load:
        load.write(lake.read(JUNE))
    assert compact(lake).dates == 1


def test_compaction_interrupted_between_dates_keeps_lake_readable_and_resumes(lake):
    with pytest.raises(SimulatedCrash), stopping_at(StagedLoad, "write", 2):
        compact(lake, days_per_load=1)
    assert values(lake.read(), "id") == [1, 2, 3, 3, 3]
    assert compact(lake).dates == 1 and values(lake.read(), "id") == [1, 2, 3, 3]


def test_compaction_interrupted_during_partition_swap_loses_no_rows(lake):
    with pytest.raises(SimulatedCrash), stopping_at(Folder, "merge_into"):
        compact(lake)
    compact(lake)
    assert values(lake.read(), "id") == [1, 2, 3, 3]


def test_retention_archives_old_dates_by_month_and_keeps_newer_files(lake, archive):
    retained_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(lake.folder).items()
        if "2021-06" in path
    }
    assert archive_before(lake, archive, CUTOFF) == [
        date(2021, 4, 30),
        date(2021, 5, 31),
    ]
    assert archive_before(lake, archive, CUTOFF) == []
    assert {
        Path(path).parent.name for path in get_data_file_mtimes(archive.folder)
    } == {"month=2021-04", "month=2021-05"}
    assert values(archive.read(), "id") == [1, 2, 2]
    assert get_data_file_mtimes(lake.folder) == retained_mtimes


@pytest.mark.parametrize("move", [1, 3, 5])
def test_retention_retry_after_crash_archives_each_row_once(lake, archive, move):
    with pytest.raises(SimulatedCrash), stopping_at(Folder, "move_to", move):
        archive_before(lake, archive, CUTOFF)
    archive_before(lake, archive, CUTOFF)
    assert (values(archive.read(), "id"), values(lake.read(), "id")) == (
        [1, 2, 2],
        [3, 3, 3],
    )


def test_retention_keeps_lake_rows_on_archive_totals_mismatch(
    lake, archive, monkeypatch
):
    original_stage = Archive.stage
    monkeypatch.setattr(
        Archive, "stage", lambda self, df: original_stage(self, df.distinct())
    )
    with pytest.raises(TotalsMismatchError):
        archive_before(lake, archive, CUTOFF)
    assert (lake.read().count(), archive.read().count()) == (6, 0)


def test_query_lake_binds_sql_parameters(lake):
    query = "SELECT id FROM lake WHERE stock_date < :day AND warehouse_id = :site"
    assert values(query_lake(lake, query, {"day": CUTOFF, "site": "North"}), "id") == [
        1
    ]
