"""Putting a current and a baseline daily series side by side.

Two pairings are offered: by calendar day (same month and day, the default) and
by position (the n-th day of one series with the n-th of the other).  Both work
on daily series, whose size is bounded by the number of days in a period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_day(df: DataFrame, date: str, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}_m": F.month(date), f"{prefix}_d": F.dayofmonth(date)})


def _day_in(year: int, m, d):
    """The date with month ``m`` and day ``d`` in ``year``; NULL when it does not exist."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", F.lit(year), m, d), "yyyy-MM-dd")


def align_calendar(
    current: DataFrame,
    baseline: DataFrame,
    year: int,
    current_date: str = "date",
    current_value: str = "count",
    baseline_date: str = "date",
    baseline_value: str = "count",
    carry: Sequence[str] = (),
    how: str = "full",
) -> DataFrame:
    """Pair days with the same month and day.

    Output: ``date`` (the day in ``year``), ``current``, ``baseline`` and the
    ``carry`` columns of the current row.  ``how="full"`` keeps days of either
    series (a missing side is NULL); ``how="left"`` keeps the current series'
    days only.  A 29 February without a partner keeps its own row.
    """
    c = _month_day(current.select(current_date, current_value, *carry), current_date, "_c")
    b = _month_day(baseline.select(baseline_date, baseline_value), baseline_date, "_b")
    b = b.select(
        "_b_m", "_b_d", F.col(baseline_value).alias("_baseline")
    )
    j = c.join(b, (c["_c_m"] == b["_b_m"]) & (c["_c_d"] == b["_b_d"]), how)
    m = F.coalesce(F.col("_c_m"), F.col("_b_m"))
    d = F.coalesce(F.col("_c_d"), F.col("_b_d"))
    return j.select(
        F.coalesce(F.col(current_date), _day_in(year, m, d)).alias("date"),
        F.col(current_value).alias("current"),
        F.col("_baseline").alias("baseline"),
        *[F.col(x) for x in carry],
    )


def align_position(
    current: DataFrame,
    baseline: DataFrame,
    current_date: str = "date",
    current_value: str = "count",
    baseline_date: str = "date",
    baseline_value: str = "count",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pair the n-th day of one series with the n-th of the other, padding the shorter.

    Numbering needs one ordered pass over each series; a daily series has at
    most a few hundred rows, so this is a small single-task step.
    """
    wc = Window.orderBy(current_date)
    wb = Window.orderBy(baseline_date)
    c = current.select(
        F.row_number().over(wc).cast("bigint").alias("position"),
        F.col(current_date).alias("date"),
        F.col(current_value).alias("current"),
        *[F.col(x) for x in carry],
    )
    b = baseline.select(
        F.row_number().over(wb).cast("bigint").alias("position"), F.col(baseline_value).alias("baseline")
    )
    j = c.join(b, "position", "full")
    return j.select("position", "date", "current", "baseline", *carry)
