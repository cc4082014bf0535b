"""Test reports on small inputs against hand-calculated results: ties, gaps, corrections, zeros and negative amounts.

Rows default to warehouse North, item Bolt, opening stock 10, no receipts or issues, and a unit value of 1.00.
"""

from datetime import date
from decimal import Decimal

import pytest

from stocktide.operators import consolidation, inventory, quality, valuation
from stocktide.operators.reports import deduplicate_reports
from stocktide.operators.visits import compute_hourly_statistics
from stocktide.schemas import WAREHOUSE_ITEM_KEY, PRICE_LIST, SITES, VISITS
from tests.support import JUNE, at, make_df, report, values, make_visit_row


def parse_day(day: str) -> date:
    return at(day).date()


@pytest.fixture
def ledger(spark):
    """Return a factory that builds a ledger DataFrame, assigning ids from 1 in argument order."""
    return lambda *rows: make_df(
        spark, [row | {"id": id} for id, row in enumerate(rows, start=1)]
    )


@pytest.fixture
def reports(ledger):
    return lambda *rows: deduplicate_reports(ledger(*rows))


def make_row(*args, **kwargs) -> dict:
    return report(None, *args, **kwargs)


def test_monthly_summary_uses_first_opening_and_last_closing_per_warehouse(reports):
    df = reports(
        make_row("05-02", opening=10, receipts=5),
        make_row("05-31", opening=99),
        make_row("05-31", opening=20, issues=3, price="2.00"),
        make_row("05-10", "South", opening=1, issues=4),
        make_row("06-01", opening=7),
    )
    assert values(consolidation.summarize_months(df)) == [
        (parse_day("05-01"), "Bolt", 2, 11, 5, 7, 14, 31),
        (parse_day("06-01"), "Bolt", 1, 7, 0, 0, 7, 7),
    ]


def test_region_rollup_counts_duplicates_and_separates_unmatched_warehouses_from_totals(
    spark, ledger
):
    sites = [("North", "East", "A"), ("South", "East", None)]
    sites_df = make_df(spark, [dict(zip(SITES.names, site)) for site in sites], SITES)
    df = ledger(
        make_row(),
        make_row(),
        make_row(warehouse="South", issues=12, price="2.00"),
        make_row(warehouse="north", opening=5),
    )
    assert values(consolidation.roll_up_regions(df, sites_df).drop("stock_date")) == [
        ("all", None, None, None, 4, 23, 21),
        ("country", None, None, None, 1, 5, 5),
        ("country", "East", None, None, 1, -2, -4),
        ("country", "East", "A", None, 2, 20, 20),
        ("region", None, None, None, 1, 5, 5),
        ("region", "East", None, None, 3, 18, 16),
        ("warehouse", None, None, "north", 1, 5, 5),
        ("warehouse", "East", None, "South", 1, -2, -4),
        ("warehouse", "East", "A", "North", 2, 20, 20),
    ]


def test_stock_as_of_includes_earlier_reports_and_ignores_later_ones(ledger):
    df = ledger(
        make_row("06-03 23:59:59", opening=99),
        make_row("06-03", opening=4, price="2.50"),
        make_row("06-04", opening=500),
        make_row("04-01", "South", issues=11),
        make_row("06-04", item="Nut"),
    )
    assert values(inventory.stock_as_of(df, parse_day("06-03"))) == [
        ("Bolt", 2, 1, parse_day("04-01"), 3, 9)
    ]


def test_forward_fill_does_not_backfill(ledger):
    df = ledger(
        make_row("05-20", opening=3),
        make_row("06-02", issues=10, price="2.00"),
        make_row("06-03", "South"),
        make_row("06-04"),
    )
    assert values(inventory.forward_fill_days(df, JUNE).drop("item_name")) == [
        (parse_day("06-01"), "North", 3, 1, 12),
        (parse_day("06-02"), "North", 0, 2, 0),
        (parse_day("06-03"), "North", 0, 2, 1),
        (parse_day("06-03"), "South", 10, 1, 0),
    ]


def test_stockout_period_ends_on_restock_or_gap_or_stays_open(reports):
    closing_stock_by_day = {"06-01": 0, "06-02": -1, "06-03": 1, "06-04": 0, "06-06": 0}
    df = reports(
        *(make_row(day, opening=stock) for day, stock in closing_stock_by_day.items())
    )
    assert values(inventory.stockout_spells(df).drop(*WAREHOUSE_ITEM_KEY)) == [
        (parse_day("06-01"), parse_day("06-02"), 2, "restock"),
        (parse_day("06-04"), parse_day("06-04"), 1, "gap"),
        (parse_day("06-06"), parse_day("06-06"), 1, "open"),
    ]


def test_overnight_discrepancies_require_previous_day_report(reports):
    df = reports(
        make_row("06-01", receipts=5, issues=2),
        make_row("06-02", opening=10, price="2.50"),
        make_row("06-03", opening=10),
        make_row("06-05", opening=99),
    )
    assert values(
        inventory.find_overnight_discrepancies(df).drop(*WAREHOUSE_ITEM_KEY)
    ) == [(parse_day("06-02"), 13, 10, -3, Decimal("-7.50"))]


def test_days_of_cover_uses_seven_calendar_day_window(reports):
    df = reports(
        make_row("06-01", issues=2),
        make_row("06-07", issues=4),
        make_row("06-08", issues=12),
        make_row("06-14", issues=-12),
    )
    assert values(inventory.days_of_cover(df).drop(*WAREHOUSE_ITEM_KEY)) == [
        (parse_day("06-01"), 8, 1, 2, 4.0),
        (parse_day("06-07"), 6, 2, 6, 2.0),
        (parse_day("06-08"), -2, 2, 16, 0.0),
        (parse_day("06-14"), 22, 2, 0, None),
    ]


def test_stock_age_assumes_fifo(reports):
    df = reports(
        make_row("05-01", receipts=8, issues=1),
        make_row("05-02", receipts=4),
        make_row("05-24", receipts=2),
        make_row("05-25", receipts=1),
        make_row("06-01", opening=25, receipts=-5),
        make_row("05-01", item="Nut", receipts=50),
        make_row("06-01", item="Nut", opening=3, receipts=2),
        make_row("06-01", item="Pin", issues=10),
    )
    assert values(inventory.stock_age(df).drop("warehouse_id", "stock_date")) == [
        ("Bolt", 20, 1, 6, 8, 5, parse_day("05-01")),
        ("Nut", 5, 2, 0, 3, 0, None),
    ]


def test_outliers_exceed_ten_deviations_from_median_and_require_two_weeks_of_history(
    reports,
):
    issues = [5] * 11 + [15, 16, -6]
    daily_rows = [
        make_row(f"05-{day:02}", issues=units)
        for day, units in enumerate(issues, start=1)
    ]
    df = reports(
        *daily_rows, *(row | {"item_name": "Only 13 days"} for row in daily_rows[1:])
    )
    assert values(inventory.find_issue_outliers(df).drop(*WAREHOUSE_ITEM_KEY)) == [
        (13, parse_day("05-13"), 16, 5, 0),
        (14, parse_day("05-14"), -6, 5, 0),
    ]


def test_list_price_lookup_requires_exact_item_name(spark, ledger):
    df = ledger(
        make_row(price="1.25"), make_row(issues=12, price="2.00"), make_row(item="bolt")
    )
    assert values(
        valuation.compare_to_list_price(
            df, make_df(spark, [make_row(price="1.50")], PRICE_LIST)
        )
    ) == [
        (1, "Bolt", 1.5, 12.5, 15, -2.5),
        (2, "Bolt", 1.5, -4, -3, -1),
        (3, "bolt", None, 10, None, None),
    ]


def test_price_spread_uses_lower_median_and_skips_unpriced_rows(reports):
    bolts = (
        make_row(warehouse=str(site), price=price)
        for site, price in enumerate(["1", "1", "2", "9", "0", "-1"])
    )
    nuts = (
        make_row(warehouse=str(site), item="Nut", price=price)
        for site, price in enumerate(["3", "3", "0"])
    )
    assert values(valuation.compute_price_spread(reports(*bolts, *nuts))) == [
        (parse_day("06-01"), "Bolt", 4, 1, 1, 9, 2)
    ]


def test_price_history_spans_gaps_and_starts_new_interval_when_price_recurs(reports):
    df = reports(
        make_row("06-01"),
        make_row("06-04"),
        make_row("06-05", price="0"),
        make_row("06-09"),
    )
    assert values(valuation.build_price_history(df).drop(*WAREHOUSE_ITEM_KEY)) == [
        (parse_day("06-01"), parse_day("06-05"), 1, None, 2),
        (parse_day("06-05"), parse_day("06-09"), 0, 1, 1),
        (parse_day("06-09"), None, 1, 0, 1),
    ]


def test_moving_average_cost_updates_only_on_priced_receipts(reports):
    df = reports(
        make_row("06-01", receipts=5, price="2.00"),
        make_row("06-02", opening=30, receipts=10, price="4.00"),
        make_row("06-03", receipts=10, price="0"),
        make_row("06-05", issues=6, price="9.00"),
        make_row("06-01", item="Nut"),
        make_row("06-02", item="Nut", opening=-5, receipts=2, price="3.00"),
    )
    assert values(valuation.moving_average_cost(df).drop("warehouse_id")) == [
        ("Bolt", parse_day("06-05"), 2.5, 4, 10.0),
        ("Nut", parse_day("06-02"), 3.0, -3, -9.0),
    ]


def test_value_bridge_splits_change_into_volume_and_price_effects(ledger):
    df = ledger(
        make_row("05-31", price="2.00"),
        make_row("06-03", opening=4, price="3.00"),
        make_row("06-04", opening=999),
        make_row("06-02", "New", opening=5, price="7.00"),
        make_row("05-01", "Idle", opening=1),
    )
    assert values(valuation.compute_value_bridge(df, JUNE)) == [
        ("Bolt", 21, -12 + 35, 4, 48)
    ]


def test_top_items_break_ties_by_code_point_and_report_share_of_positive_value(reports):
    stock_by_item = {"a": 3, "B": 3, "c": 2, "empty": 0, "owed": -50}
    df = reports(
        *(make_row(item=item, opening=units) for item, units in stock_by_item.items())
    )
    top_items_df = valuation.get_top_items_by_value(df, 2)
    assert values(top_items_df.drop("stock_date", "warehouse_id")) == [
        (1, "B", 3, 0.375),
        (2, "a", 3, 0.375),
    ]


def test_abc_class_changes_exactly_at_cumulative_share_threshold(reports):
    item_issues = [("a", 40), ("B", 40), ("c", 15), ("d", 5), ("d", -9), ("e", 0)]
    df = reports(
        *(
            make_row(warehouse=str(site), item=item, issues=units)
            for site, (item, units) in enumerate(item_issues)
        )
    )
    assert values(valuation.assign_abc_classes(df)) == [
        ("B", 40, 1, 0, "A"),
        ("a", 40, 2, 40, "A"),
        ("c", 15, 3, 80, "B"),
        ("d", 5, 4, 95, "C"),
        ("e", 0, 5, 100, "C"),
    ]


def test_turnover_is_issued_value_over_mean_stock_value(spark, reports):
    price_list_df = make_df(
        spark, [make_row() | {"category": "metal"}, make_row(item="Nut")], PRICE_LIST
    )
    df = reports(
        make_row("06-01", issues=2),
        make_row("06-09", issues=2),
        make_row(item="Nut", issues=15),
        make_row(item="?", issues=5),
    )
    assert values(
        valuation.compute_turnover(df, price_list_df).drop(
            "month_start", "warehouse_id"
        )
    ) == [
        (None, 1, 20, 0, None),
        ("metal", 2, 4, 16, 0.5),
    ]


def test_audit_sample_intervals_include_upper_bound(reports):
    # The cumulative values are 1, 2, 3 and 40; the sampling points are 1, 3, 5, ..., 39.
    df = reports(
        *(
            make_row(item=str(i), opening=units)
            for i, units in enumerate([1, 1, -4, 1, 37])
        )
    )
    assert values(valuation.select_audit_sample(df, 20), "id", "hits") == [
        (1, 1),
        (4, 1),
        (5, 18),
    ]


def test_duplicates_are_classified_as_reruns_or_corrections(ledger):
    df = ledger(
        make_row(),
        make_row("06-01 18:00"),
        make_row(),
        make_row("06-02", issues=12, price="2.00"),
        make_row("06-02"),
        make_row("06-03"),
    )
    assert values(quality.find_duplicate_reports(df).drop(*WAREHOUSE_ITEM_KEY)) == [
        (parse_day("06-01"), 3, 3, "rerun", 20, 20),
        (parse_day("06-02"), 2, 5, "correction", -2, -4),
    ]


def test_late_entries_are_detected_per_warehouse_in_whole_days(ledger):
    df = ledger(
        make_row("06-05 18:00"),
        make_row("06-05"),
        make_row("06-01", "South"),
        make_row("06-02", item="Nut"),
        make_row("06-04"),
    )
    assert values(quality.find_late_entries(df)) == [
        (4, "North", parse_day("06-02"), parse_day("06-05"), 3),
        (5, "North", parse_day("06-04"), parse_day("06-05"), 1),
    ]


def test_missing_days_are_detected_across_full_ledger_date_range(spark, ledger):
    df = ledger(
        make_row("06-01", "north"),
        make_row("06-02"),
        make_row("06-05"),
        make_row("06-06", "Unlisted"),
    )
    assert values(
        quality.find_missing_days(
            df, make_df(spark, [make_row(), make_row(warehouse="Idle")], SITES)
        )
    ) == [
        ("Idle", parse_day("06-01"), parse_day("06-06"), 6),
        ("North", parse_day("06-01"), parse_day("06-01"), 1),
        ("North", parse_day("06-03"), parse_day("06-04"), 2),
        ("North", parse_day("06-06"), parse_day("06-06"), 1),
    ]


def test_hourly_statistics_deduplicate_visits_and_count_late_or_early_arrivals(spark):
    visits = [
        *[make_visit_row(1, "06-01 09:00", duration=5, received="06-01 09:10")] * 2,
        make_visit_row(2, "06-01 09:59:59", duration=-2, received="06-01 10:10"),
        make_visit_row(
            3, "06-01 09:30", visitor=None, duration=None, received="06-01 09:29"
        ),
        make_visit_row(4, "06-01 10:00", action=None, visitor=None, duration=None),
        make_visit_row(5, None, received="06-01 09:00"),
    ]
    assert values(compute_hourly_statistics(make_df(spark, visits, VISITS))) == [
        (at("06-01 09:00"), "browse", 3, 1, 3, 2),
        (at("06-01 10:00"), None, 1, 0, None, 0),
    ]
