"""Compare sketch-based approximations with exact results."""

from decimal import Decimal

import pytest

from stocktide.operators.estimates import closing_value_quantiles
from stocktide.plans import estimates, sql, uploads
from tests.support import connect_duckdb, make_df, report, values, write_exports


@pytest.fixture(scope="module")
def one_big_group(tmp_path_factory):
    """Export enough rows for a single warehouse and day to force every sketch to approximate."""
    rows = (
        report(2**60 + n * n, item=f"item {n}", opening=n * 7919 % 5000, issues=1)
        for n in range(60_000)
    )
    return write_exports(tmp_path_factory.mktemp("big"), item_stock=rows)


@pytest.fixture(params=["sample", "awkward", "one_big_group"])
def data_dir(request, samples):
    return (
        str(samples / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_split_points_are_existing_ids_within_rank_tolerance(spark, data_dir):
    connection = connect_duckdb(
        data_dir, cuts=uploads.extract_split_points(spark, data_dir)
    )
    ids_by_warehouse = dict(
        connection.execute(
            "SELECT warehouse_id, list(id ORDER BY id) FROM item_stock GROUP BY 1"
        ).fetchall()
    )
    split_points_sql = "SELECT warehouse_id, total_rec, list(split_id ORDER BY cut) FROM cuts GROUP BY ALL"
    warehouse_splits = connection.execute(split_points_sql).fetchall()
    assert len(warehouse_splits) == len(ids_by_warehouse)
    for warehouse, row_count, split_ids in warehouse_splits:
        assert (
            row_count == len(ids_by_warehouse[warehouse])
            and len(split_ids) == 7
            and split_ids == sorted(split_ids)
        )
        for i, split_id in enumerate(split_ids, start=1):
            assert ids_by_warehouse[warehouse].index(split_id) + 1 == pytest.approx(
                row_count * i / 8, abs=0.01 * row_count + 1
            )


def test_approx_distinct_counts_are_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    connection = connect_duckdb(
        data_dir, estimated=estimates.distinct_items_approx(spark, data_dir)
    )
    exact_rows = connection.execute("""
        SELECT ['warehouse_month', 'warehouse', 'month', 'all'][grouping(warehouse_id, month_start) + 1],
               warehouse_id, month_start, count(*), count(DISTINCT item_name)
        FROM (SELECT *, date_trunc('month', stock_date)::date AS month_start FROM item_stock WHERE issues > 0)
        GROUP BY CUBE (warehouse_id, month_start) ORDER BY ALL
    """).fetchall()
    estimated_rows = connection.execute("FROM estimated ORDER BY ALL").fetchall()
    assert [row[:4] for row in estimated_rows] == [row[:4] for row in exact_rows]
    assert [row[4] for row in estimated_rows] == pytest.approx(
        [row[4] for row in exact_rows], rel=0.05, abs=2
    )


def test_quantiles_are_existing_values_within_rank_tolerance(spark, data_dir):
    connection = connect_duckdb(
        data_dir, estimated=estimates.closing_value_quantiles(spark, data_dir)
    )
    daily_values_sql = (
        f"SELECT stock_date::date, list({sql.CLOSING_VALUE}) FROM item_stock GROUP BY 1"
    )
    values_by_day = dict(connection.execute(daily_values_sql).fetchall())
    estimated_rows = connection.execute("FROM estimated").fetchall()
    assert len(estimated_rows) == len(values_by_day)
    for day, row_count, *quantiles in estimated_rows:
        assert row_count == len(values_by_day[day]) and quantiles == sorted(quantiles)
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert quantile in values_by_day[day]
            assert (
                sum(value < quantile for value in values_by_day[day])
                <= (probability + 0.002) * row_count + 1
            )
            assert (
                sum(value <= quantile for value in values_by_day[day])
                >= (probability - 0.002) * row_count - 1
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    ledger_df = make_df(
        spark, [report(1), report(2), report(3, opening=2**31 - 1, price="99999999.99")]
    )
    assert values(closing_value_quantiles(ledger_df), "p50", "p99") == [
        (10, (2**31 - 1) * Decimal("99999999.99"))
    ]
