from datetime import date

import pytest

from stocktide.period import Period
from stocktide.sources.ledger import split_id_range
from tests.support import JUNE, make_df, report, values


def test_period_includes_entire_last_day(spark):
    timestamps = ["05-31 23:59:59.999999", "06-01", "06-03 23:59:59.999999", "06-04"]
    df = make_df(
        spark, [report(id, timestamp) for id, timestamp in enumerate(timestamps)]
    )
    assert values(df.filter(JUNE.covers()), "id") == [1, 2]


def test_parse_accepts_single_date():
    assert Period.parse("2021-06-01") == Period.ending(date(2021, 6, 1))


def test_parse_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2021-06-02..2021-06-01")


def test_split_covers_each_day_once():
    assert [str(period) for period in JUNE.split(2)] == [
        "2021-06-01..2021-06-02",
        "2021-06-03..2021-06-03",
    ]


def test_covering_merges_consecutive_days_into_periods():
    days = [date(2021, 6, day) for day in (5, 2, 1, 3, 2)]
    assert Period.covering(days) == [JUNE, Period.parse("2021-06-05")]


@pytest.mark.parametrize("lowest, highest", [(5, 5), (-7, 12), (2**63 - 10, 2**63 - 1)])
@pytest.mark.parametrize("count", [1, 2, 3, 50])
def test_split_id_range_covers_each_id_once(lowest, highest, count):
    ranges = split_id_range(lowest, highest, count)
    assert len(ranges) == min(count, highest - lowest + 1)
    assert [id for first, last in ranges for id in range(first, last + 1)] == list(
        range(lowest, highest + 1)
    )
