"""Dates, periods and calendar labels.

Raw feeds write their times as text in a few spellings:

* trips: ``yyyy-MM-dd HH:mm:ss`` wall-clock time;
* flights: the UTC day, ``yyyy-MM-dd 00:00:00+00:00`` or just ``yyyy-MM-dd``;
* turnstiles: ``MM/dd/yyyy`` plus ``HH:mm:ss`` in a separate column;
* the case indicator: ``yyyyMMdd``, ``yyyy-M-d`` or ``M/d/yyyy``.

Each parser yields the calendar date written in the text, with no time-zone
shift, and NULL when the text does not name a real date.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Display labels: weekday abbreviations Monday first, and full month names.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Period:
    """A closed range of calendar days, both ends included."""

    start: _dt.date
    end: _dt.date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    @classmethod
    def of(cls, start: str, end: str) -> "Period":
        return cls(_dt.date.fromisoformat(start), _dt.date.fromisoformat(end))

    @classmethod
    def spring(cls, year: int) -> "Period":
        """1 March to 30 June, the span of the trip comparison."""
        return cls(_dt.date(year, 3, 1), _dt.date(year, 6, 30))

    @classmethod
    def march_october(cls, year: int) -> "Period":
        """1 March to 31 October, the span of the flight and ridership comparison."""
        return cls(_dt.date(year, 3, 1), _dt.date(year, 10, 31))

    @property
    def year(self) -> int:
        return self.start.year

    def contains(self, date_col: Column | str) -> Column:
        return _col(date_col).between(F.lit(self.start), F.lit(self.end))

    def days(self) -> int:
        return (self.end - self.start).days + 1


def in_period(df, date_col: str, period: Period):
    """Rows whose date lies in ``period``; NULL dates fall out."""
    return df.where(period.contains(date_col))


def text_date_prefilter(text_col: Column | str, period: Period) -> Column:
    """A string-range test that Parquet can evaluate on row-group statistics.

    For text that starts with a zero-padded ``yyyy-MM-dd`` date, string order is
    date order, so ``start <= text < end + 1 day`` keeps every row whose parsed
    date is in the period (the exact date test still runs afterwards).  Trip
    files arrive roughly in pickup order, so most row groups are skipped.
    """
    after_end = (period.end + _dt.timedelta(days=1)).isoformat()
    c = _col(text_col)
    return (c >= F.lit(period.start.isoformat())) & (c < F.lit(after_end))


def parse_pickup_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text as a timestamp; NULL if not valid."""
    return F.try_to_timestamp(_col(text), F.lit(PICKUP_FORMAT))


def parse_pickup_date(text: Column | str) -> Column:
    """The calendar date written in ``yyyy-MM-dd HH:mm:ss`` text; NULL if not valid."""
    return F.to_date(parse_pickup_time(text))


def parse_day_text(text: Column | str) -> Column:
    """The date at the start of a day text (``yyyy-MM-dd`` with or without a time part)."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def parse_mdy_date(text: Column | str) -> Column:
    """``MM/dd/yyyy`` text as a date; NULL if it names no real date."""
    return F.try_to_date(_col(text), "MM/dd/yyyy")


def parse_loose_date(text: Column | str) -> Column:
    """A date whose spelling is not declared: ``yyyyMMdd``, ``yyyy-M-d`` or ``M/d/yyyy``."""
    c = _col(text)
    return F.coalesce(
        F.try_to_date(c, "yyyyMMdd"),
        F.try_to_date(c, "yyyy-M-d"),
        F.try_to_date(c, "M/d/yyyy"),
    )


def reading_time(date_text: Column | str, time_text: Column | str) -> Column:
    """Wall-clock reading time from ``MM/dd/yyyy`` and ``HH:mm:ss`` texts, as timestamp_ntz.

    The date is parsed strictly, the time must be two-digit ``HH:mm:ss``; either
    being invalid gives NULL.  No session time zone is involved.
    """
    d = parse_mdy_date(date_text)
    t = _col(time_text)
    iso = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    return F.when(t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), iso.try_cast("timestamp_ntz"))


def weekday_no(date_col: Column | str) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(date_col))


def month_no(date_col: Column | str) -> Column:
    return F.month(_col(date_col))


def _label(code: Column, names: list[str], first: int) -> Column:
    mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i + first), F.lit(n))])
    return F.try_element_at(mapping, code)


def weekday_label(weekday_number: Column | str) -> Column:
    """'Mon' .. 'Sun' for weekday numbers 0 .. 6; NULL for any other code."""
    return _label(_col(weekday_number), WEEKDAY_NAMES, 0)


def month_label(month_number: Column | str) -> Column:
    """'January' .. 'December' for month numbers 1 .. 12; NULL for any other code."""
    return _label(_col(month_number), MONTH_NAMES, 1)
