"""Column functions: date parsing, periods, calendar labels and numeric casts.

All are built from Spark's own expressions, so they run inside generated code
on the executors and never fail a job on a malformed value.
"""

from citypulse.functions.dates import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    Period,
    in_period,
    month_label,
    month_no,
    parse_day_text,
    parse_loose_date,
    parse_mdy_date,
    parse_pickup_date,
    parse_pickup_time,
    reading_time,
    text_date_prefilter,
    weekday_label,
    weekday_no,
)
from citypulse.functions.numbers import to_count, to_measure

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "Period",
    "in_period",
    "month_label",
    "month_no",
    "parse_day_text",
    "parse_loose_date",
    "parse_mdy_date",
    "parse_pickup_date",
    "parse_pickup_time",
    "reading_time",
    "text_date_prefilter",
    "to_count",
    "to_measure",
    "weekday_label",
    "weekday_no",
]
