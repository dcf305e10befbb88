"""Estimates against exact counts computed by brute force."""

import datetime
import math
import random

from citypulse.plans import analysis
from citypulse.sources.tables import read_table


def test_forecast_matches_its_definition(spark, tables):
    f = {r["date"]: r for r in analysis.ridership_counterfactual_forecast(spark, tables).collect()}
    from citypulse.plans.series import LONG_BASELINE, mode_daily

    base = [(r["date"], r["count"]) for r in mode_daily(spark, tables, "subway", LONG_BASELINE).collect()]
    level = {}
    for d, c in base:
        level.setdefault(d.month, []).append(c)
    level = {m: sum(v) / len(v) for m, v in level.items()}
    ratios = {}
    for d, c in base:
        ratios.setdefault(d.weekday(), []).append(c / level[d.month])
    factor = {w: sum(v) / len(v) for w, v in ratios.items()}
    for d, r in f.items():
        want = level[d.month] * factor[d.weekday()]
        assert math.isclose(r["forecast"], want, rel_tol=1e-9)
        assert math.isclose(r["gap"], r["actual"] - want, rel_tol=1e-9, abs_tol=1e-6)


def _days(year, count):
    start = datetime.date(year, 3, 1)
    return [(start + datetime.timedelta(n), count(start + datetime.timedelta(n))) for n in range(122)]


WEEKDAYS = [1.1, 1.2, 1.1, 1.0, 1.2, 0.8, 0.6]


def test_abnormal_days_of_both_years_are_flagged(spark, monkeypatch):
    wild = {datetime.date(2019, 5, 8), datetime.date(2020, 4, 15)}

    def count(day):
        usual = 10_000 * WEEKDAYS[day.weekday()] * random.Random(day.toordinal()).uniform(0.98, 1.02)
        return int(usual * (2 if day in wild else 1))

    rows = [("taxi", d, n) for year in (2019, 2020) for d, n in _days(year, count)]
    monkeypatch.setattr(analysis, "all_modes_daily", lambda *_: spark.createDataFrame(rows, "mode string, date date, count bigint"))
    flagged = {r["date"] for r in analysis.daily_anomaly_flags(spark, "").where("abnormal").collect()}
    assert flagged == wild


def test_trend_is_free_of_weekday_and_season(spark):
    months = {3: 0.8, 4: 1.1, 5: 1.2, 6: 0.9}
    trend = {2019: lambda d: 50_000, 2020: lambda d: 20_000 + 100 * d.timetuple().tm_yday}
    rows = [
        row for year in (2019, 2020)
        for row in _days(year, lambda d: int(trend[d.year](d) * WEEKDAYS[d.weekday()] * months[d.month]))
    ]
    daily = spark.createDataFrame(rows, "date date, count bigint")
    out = analysis.seasonal_adjustment(daily)
    for r in out.collect():
        inside = 4 < r["date"].day < 26
        if inside:
            assert abs(r["trend"] / trend[r["date"].year](r["date"]) - 1) < 0.05, r
    scans = [analysis.seasonal_adjustment(daily, rounds=n)._jdf.queryExecution().executedPlan().toString().count("Scan") for n in (1, 5)]
    assert scans[0] == scans[1]
