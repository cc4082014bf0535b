from datetime import date

import pytest

from stocktide.jobs.catch_up import run_catch_up
from stocktide.jobs.retention import archive_before
from stocktide.period import Period
from stocktide.schemas import CENTRAL
from stocktide.sources.archive import Archive
from stocktide.sources.central import ParquetCentralTable
from tests.support import (
    JUNE,
    make_central_row,
    make_df,
    make_parquet_ledger,
    report,
    values,
)

ROWS = [report(1, "06-01"), report(2, "06-02"), report(3, "06-03")]


@pytest.fixture
def central(spark, tmp_path):
    table = ParquetCentralTable(spark, tmp_path / "central")
    table.append(make_df(spark, [make_central_row(None, "05-31", stock=7)], CENTRAL))
    return table


@pytest.fixture
def run(spark, tmp_path, lake, central):
    return lambda rows: run_catch_up(
        make_parquet_ledger(spark, tmp_path, rows), lake, central, open_from=JUNE.first
    ).published


def stock_by_day(central) -> list[int]:
    return [stock for _, stock in values(central.read(), "stock_date", "closing_stock")]


def test_late_arriving_row_republishes_its_date_unless_closed(run, lake, central):
    assert run(ROWS) == [JUNE]
    late_rows = [report(4, "06-01", opening=5), report(5, "05-31")]
    assert run(ROWS + late_rows) == [Period.parse("2021-06-01")]
    assert run(ROWS + late_rows) == []
    assert stock_by_day(central) == [7, 15, 10, 10]
    assert values(lake.read(), "id") == [1, 2, 3, 4, 5]


def test_republished_date_matches_ledger_despite_duplicate_and_missing_lake_rows(
    spark, run, lake, central
):
    ledger_rows = [report(row_id, opening=10**row_id) for row_id in range(1, 5)]
    lake.append(
        make_df(
            spark,
            [
                ledger_rows[0],
                ledger_rows[0],
                ledger_rows[2],
                report(0, warehouse=None, opening=5),
            ],
        )
    )
    assert run(ledger_rows) == [Period.parse("2021-06-01")]
    assert stock_by_day(central) == [7, 11_110]
    assert values(lake.read(), "id") == [1, 2, 3, 4]


def test_partial_or_purged_ledger_does_not_reduce_published_totals(
    spark, tmp_path, run, lake, central
):
    north_row = report(1, opening=100)
    south_row = report(2, warehouse="South", opening=200)
    run([north_row, south_row])
    run([north_row, report(3, opening=5)])
    assert stock_by_day(central) == [7, 305]
    archive_before(lake, Archive(spark, tmp_path / "archive"), date(2021, 6, 2))
    assert run([south_row, report(4, opening=1)]) == [] and stock_by_day(central) == [
        7,
        305,
    ]
