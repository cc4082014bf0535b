import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from stocktide.jobs.incremental import get_current_watermarks, upload_new_rows
from stocktide.jobs.retention import archive_before
from stocktide.operators.extraction import extract_warehouse_rows
from stocktide.sources.archive import Archive
from stocktide.sources.folders import Folder
from stocktide.sources.ledger import ParquetLedger
from tests.support import (
    JUNE,
    SimulatedCrash,
    make_df,
    make_parquet_ledger,
    report,
    stopping_at,
    values,
)

ROWS = [
    report(1, "05-31"),
    report(2, "06-01"),
    report(3, "06-02", "South/1"),
    report(4, "06-02", ""),
    report(5, "06-03", " "),
    report(6, "06-03 23:59:59"),
]


@pytest.fixture
def source(spark, tmp_path):
    return make_parquet_ledger(spark, tmp_path, ROWS)


@pytest.mark.parametrize("ranges", [1, 2, 9])
def test_extracted_rows_are_independent_of_range_count(source, ranges):
    extracted_df = extract_warehouse_rows(source, "North", JUNE, ranges)
    assert values(extracted_df, "id", "stock_date") == [
        (2, "2021-06-01"),
        (6, "2021-06-03"),
    ]


def test_incremental_upload_ingests_late_rows_and_new_warehouses_once(
    spark, tmp_path, source, lake
):
    lake.append(make_df(spark, [ROWS[1]]))
    upload_new_rows(source, lake)
    assert values(lake.read(), "id") == [2, 3, 6]
    assert upload_new_rows(source, lake).totals().count() == 0
    upload_new_rows(
        make_parquet_ledger(
            spark, tmp_path, [*ROWS, report(7, "04-01"), report(0, warehouse="New")]
        ),
        lake,
    )
    assert values(lake.read(), "id") == [0, 2, 3, 6, 7]
    assert values(get_current_watermarks(lake)) == [
        ("New", 0),
        ("North", 7),
        ("South/1", 3),
    ]


def test_watermarks_are_unchanged_by_archiving_and_failed_upload(
    spark, tmp_path, source, lake
):
    upload_new_rows(source, lake)
    archive_before(lake, Archive(spark, tmp_path / "archive"), date(2021, 7, 1))
    updated_source = make_parquet_ledger(spark, tmp_path, [*ROWS, report(7)])
    with pytest.raises(SimulatedCrash), stopping_at(Folder, "write_json"):
        upload_new_rows(updated_source, lake)
    assert values(get_current_watermarks(lake)) == [("North", 6), ("South/1", 3)]
    upload_new_rows(updated_source, lake)
    assert values(lake.read(), "id") == [7]


class FailingLedger(ParquetLedger):
    def read(self, row_filter, ranges=None):
        failing_id_col = F.when(F.col("id") < 21, F.col("id")).otherwise(
            F.raise_error("connection lost")
        )
        return super().read(row_filter, 2).withColumn("id", failing_id_col)


class SpyLedger(ParquetLedger):
    """Record the row count of each read and raise PermissionError if a read includes the `locked` warehouse."""

    def __init__(self, ledger, locked=None):
        super().__init__(ledger.spark, ledger.path)
        self.locked, self.reads = locked, []

    def read(self, row_filter, ranges=None):
        if self.locked in row_filter.warehouses:
            raise PermissionError(self.locked)
        df = super().read(row_filter)
        self.reads.append(df.count())
        return df
