"""Each mode's 2020 course cut into phases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import Period
from citypulse.plans.series import MODE_PERIODS, MODES, mode_daily

PHASES, LEAST_DAYS = 4, 7
YEAR_OF_WEEKS = 364  # days, so that weekdays match


def best_cuts(levels: np.ndarray, phases: int = PHASES, least: int = LEAST_DAYS) -> list[int]:
    """Where phases begin so that squared distances from their means add up to the least; of equal cuts the earliest.

    Sums that differ by rounding only count as equal.
    """
    days = len(levels)
    if days < phases * least:
        return []
    centred = levels - levels.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    slack = 1e-12 * max(squares[-1], 1e-300)

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    cost = np.array([spread(start, np.array([days]))[0] if days - start >= least else np.inf for start in range(days)])
    choices = []
    for _ in range(phases - 1):  # one more phase in front of those that are cut already
        best, choice = np.full(days, np.inf), np.zeros(days, int)
        for start in range(days - least):
            ends = np.arange(start + least, days)
            total = spread(start, ends) + cost[ends]
            if len(total) and np.isfinite(total.min()):
                choice[start] = ends[np.flatnonzero(total <= total.min() + slack)[0]]
                best[start] = total.min()
        cost = best
        choices.append(choice)
    cuts = [0]
    for choice in reversed(choices):
        cuts.append(int(choice[cuts[-1]]))
    return cuts


def _phases(days: pd.DataFrame) -> pd.DataFrame:
    """Phases of one mode, which has at most one row for each day of the period."""
    days = days.sort_values("date", ignore_index=True)
    cuts = best_cuts(days["level"].to_numpy())
    parts = [days.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(days)])]
    rows = [(p["mode"].iloc[0], i, p["date"].iloc[0], p["date"].iloc[-1], len(p), p["level"].mean()) for i, p in enumerate(parts, 1)]
    return pd.DataFrame(rows, columns=["mode", "phase", "first_day", "last_day", "days", "level"])


def mode_phases(spark: SparkSession, tables: str) -> DataFrame:
    """Four phases of each mode's level in 2020, the day's count as a share of the same weekday's a year before."""
    levels = None
    for mode in MODES:
        period = MODE_PERIODS[mode][1]
        back = dt.timedelta(YEAR_OF_WEEKS)
        daily = mode_daily(spark, tables, mode, [Period(period.start - back, period.end - back), period])
        moved = daily.select(F.when(period.contains("date"), F.col("date")).otherwise(F.date_add("date", YEAR_OF_WEEKS)).alias("day"), "date", "count")
        of = lambda now: F.max(F.when((F.col("day") == F.col("date")) == now, F.col("count")))
        part = moved.groupBy("day").agg((of(True) / of(False)).alias("level")).where("level is not null")
        part = part.select(F.lit(mode).alias("mode"), F.col("day").alias("date"), "level")
        levels = part if levels is None else levels.unionByName(part)
    return levels.groupBy("mode").applyInPandas(_phases, "mode string, phase int, first_day date, last_day date, days bigint, level double")
