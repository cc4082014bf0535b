"""Date ranges of whole calendar days."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read `2021-06-01..2021-06-03`, or a single day."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def ending(cls, last: date, days: int = 1) -> Period:
        """Return a period of `days` days that ends on `last`, inclusive."""
        return cls(last - timedelta(days - 1), last)

    @classmethod
    def after(cls, day: date, days: int) -> Period:
        """Return a period of `days` days that starts the day after `day`."""
        return cls(day + timedelta(1), day + timedelta(days))

    @classmethod
    def covering(cls, dates: Iterable[date]) -> list[Period]:
        """Merge consecutive dates into the fewest periods that cover exactly those dates, in date order."""
        periods: list[Period] = []
        for day in sorted(set(dates)):
            is_consecutive = periods and periods[-1].day_after == day
            periods.append(cls(periods.pop().first if is_consecutive else day, day))
        return periods

    @property
    def day_after(self) -> date:
        return self.last + timedelta(1)

    def split(self, max_days: int) -> list[Period]:
        """Split this period into consecutive periods of at most `max_days` days."""
        starts = (
            self.first + timedelta(offset)
            for offset in range(0, (self.day_after - self.first).days, max_days)
        )
        return [
            Period(start, min(start + timedelta(max_days - 1), self.last))
            for start in starts
        ]

    def covers(self, column: str = "stock_date") -> Column:
        """Check whether a date or timestamp column falls within the period.

        Comparing the uncast column against a half-open range includes all timestamps on the last day
        and allows predicate pushdown.
        """
        return (F.col(column) >= F.lit(self.first)) & (
            F.col(column) < F.lit(self.day_after)
        )

    def each_day(self) -> Column:
        """Explode each row into one row per day of the period."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"
