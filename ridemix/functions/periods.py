"""Date arithmetic on timezone-naive timestamps.

Trip timestamps have no time zone. Spark's ``date_trunc`` and ``timestampdiff`` convert them using
the session time zone, which shifts values that fall in a DST gap. These helpers avoid that.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    hour,
    inline,
    lit,
    minute,
    sequence,
    struct,
    to_date,
    trunc,
)

from ridemix.functions.numbers import ColumnOrName, as_column

GRAINS = ("minute", "hour", "day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"date range ends ({self.last}) before it starts ({self.first})"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def month(cls, year: int, month: int) -> DateRange:
        """Return the range covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Read ``2020-01-01..2020-01-31``, or ``2020-01-15`` for a single day."""
        first, separator, last = text.partition("..")
        return cls(
            date.fromisoformat(first), date.fromisoformat(last if separator else first)
        )

    def whole_months(self) -> DateRange:
        """Return this range expanded to full calendar months."""
        last_month = DateRange.month(self.last.year, self.last.month)
        return DateRange(self.first.replace(day=1), last_month.last)

    def holds(self, ts: ColumnOrName) -> Column:
        """Check whether a date or timestamp is in the range. Supports predicate pushdown."""
        return to_date(ts).between(date_literal(self.first), date_literal(self.last))

    def holds_text(self, ts: ColumnOrName) -> Column:
        """Check whether a ``yyyy-MM-dd HH:mm:ss`` string is in the range, without parsing it."""
        return as_column(ts).between(f"{self.first} 00:00:00", f"{self.last} 23:59:59")

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        return sequence(date_literal(self.first), date_literal(self.last))


JANUARY_2020 = DateRange.month(2020, 1)
JANUARY_2021 = DateRange.month(2021, 1)


def merge_month_ranges(dates: Iterable[date]) -> list[DateRange]:
    """Return ranges covering exactly the months of the given dates, merging adjacent months."""
    ranges: list[DateRange] = []
    for year, month in sorted({(day.year, day.month) for day in dates}):
        date_range = DateRange.month(year, month)
        if ranges and (date_range.first - ranges[-1].last).days == 1:
            date_range = DateRange(ranges.pop().first, date_range.last)
        ranges.append(date_range)
    return ranges


def date_literal(day: date) -> Column:
    """Create a date literal that is exact for years 1 to 9999."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the local time zone."""
    return lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return to_date(ts).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Create an interval to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL {num_seconds:d} SECONDS")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock minutes from ``start`` to ``end``, with one-second precision."""
    return (as_column(end) - as_column(start)).cast("long") / 60


def period_start(ts: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to ``grain``, returning a timestamp for sub-day grains, else a date.

    Weeks start on Monday.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}; got {grain!r}")
    if grain == "minute":
        return start_of_day(ts) + (hour(ts) * 60 + minute(ts)) * seconds(60)
    if grain == "hour":
        return start_of_day(ts) + hour(ts) * seconds(3600)
    return to_date(ts) if grain == "day" else trunc(to_date(ts), grain)


def explode_periods(day: ColumnOrName, grains: tuple[str, ...]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain (day or coarser)."""
    periods = (
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    )
    return inline(array(*periods))
