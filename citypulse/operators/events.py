"""Event tables (one row per trip or flight, no key, repeats count) reduced to days."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three New York airports whose traffic is followed.
NYC_HUBS = ("KJFK", "KLGA", "KEWR")


def touches(endpoints: Sequence[str], hubs: Sequence[str]) -> Column:
    """True when any endpoint equals a hub exactly (case and spaces matter); for filters.

    A NULL endpoint never matches but does not stop another endpoint from
    matching; a hub-to-hub row is still one row.
    """
    return reduce(or_, [F.col(e).isin(list(hubs)) for e in endpoints])


def daily_count(df: DataFrame, date: str = "date", out: str = "count") -> DataFrame:
    """Rows per day; only days with rows appear.

    Partial counts are combined map-side, so a day holding a large share of all
    rows costs one small partial row per task, not a hot shuffle partition.
    """
    return df.groupBy(date).agg(F.count(F.lit(1)).alias(out))


def daily_count_mean(
    df: DataFrame, date: str = "date", measure: str = "passenger_count", count_out: str = "count", mean_out: str = "mean"
) -> DataFrame:
    """Rows per day and the mean of ``measure`` over its non-NULL values, in one pass."""
    return df.groupBy(date).agg(F.count(F.lit(1)).alias(count_out), F.avg(measure).alias(mean_out))


def clean_code(c: Column | str) -> Column:
    """Airport or base code with surrounding white space removed and letters upper-cased; empty is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.trim(col))
    return F.when(cleaned != "", cleaned)
