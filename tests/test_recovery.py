"""Station and base recovery jobs against a brute-force computation on hand-built readings.

The readings are made up for the test: several stations and devices with
known daily rates, so each month's entries and each recovery month are known.
"""

import datetime as dt

import pytest

from citypulse.plans import breakdowns

COLUMNS = "ca string, unit string, scp string, station string, linename string, division string, " \
    "date string, time string, description string, entries long, exits long"


def _days(year, first_month, last_month):
    d = dt.date(year, first_month, 1)
    while d.month <= last_month and d.year == year:
        yield d
        d += dt.timedelta(days=1)


# station -> device -> rate(date): entries added per daily reading.
def _rate_a(d):
    if d.year == 2019:
        return 1000
    return {3: 900, 4: 100, 5: 300, 6: 600}.get(d.month, 700)


RATES = {
    "ALPHA": {"A1": _rate_a, "A2": _rate_a},
    "BRAVO": {"B1": lambda d: 2000 if d.year == 2019 else 200},
    "CHARLIE": {"C1": lambda d: 500 if d.year == 2020 or d.month <= 4 else None},
    "DELTA": {"D1": lambda d: 7000 if (d.year, d.month) == (2019, 5) else 400},
}


def readings():
    rows = []
    for station, devices in RATES.items():
        for device, rate in devices.items():
            counter = 10_000
            for year in (2019, 2020):
                for d in _days(year, 3, 10):
                    r = rate(d)
                    if r is None:
                        continue
                    counter += r
                    rows.append(("CA", device, "00-00", station, "L", "D", d.strftime("%m/%d/%Y"), "12:00:00",
                                 "REGULAR", counter, 0))
    return rows


def brute_force_monthly(rows):
    """{(station, year, month): kept entries}, from each device's previous reading."""
    out = {}
    last = {}
    for r in sorted(rows, key=lambda r: (r[1], dt.datetime.strptime(r[6], "%m/%d/%Y"), r[9])):
        device, station = r[1], r[3]
        day = dt.datetime.strptime(r[6], "%m/%d/%Y").date()
        if device in last:
            delta = r[9] - last[device]
            if 0 < delta < 6000:
                key = (station, day.year, day.month)
                out[key] = out.get(key, 0) + delta
        last[device] = r[9]
    return out


@pytest.fixture(scope="module")
def recovery_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("recovery")
    spark.createDataFrame(readings(), COLUMNS).write.parquet(str(folder / "turnstile_readings.parquet"))
    return str(folder)


def test_recovery_month_matches_brute_force(spark, recovery_tables):
    monthly = brute_force_monthly(readings())
    want = {}
    for station in RATES:
        compared = [m for m in range(5, 11) if monthly.get((station, 2019, m), 0) > 0]
        shares = {m: monthly.get((station, 2020, m), 0) / monthly[(station, 2019, m)] for m in compared}
        hit = [m for m in compared if shares[m] >= 0.5]
        first = min(hit) if hit else None
        want[station] = (len(compared), first, shares[first] if first else None)
    got = {
        r["station"]: (r["months_compared"], r["recovery_month"], r["share"])
        for r in breakdowns.station_recovery_month(spark, recovery_tables).collect()
    }
    assert got.keys() == want.keys()
    for station, (n, month, share) in want.items():
        assert got[station][:2] == (n, month), station
        assert (got[station][2] is None) == (share is None)
        if share is not None:
            assert got[station][2] == pytest.approx(share)
    assert want["ALPHA"][1] == 6 and want["BRAVO"][1] is None and want["CHARLIE"][0] == 0


def test_recovery_ranking_matches_brute_force(spark, recovery_tables):
    monthly = brute_force_monthly(readings())
    totals = {}
    for (station, year, _), v in monthly.items():
        e = totals.setdefault(station, {2019: 0, 2020: 0})
        e[year] += v
    share = {s: (e[2020] / e[2019] if e[2019] > 0 else None) for s, e in totals.items()}
    order = sorted(totals, key=lambda s: (share[s] is None, -(share[s] or 0), s))
    got = breakdowns.station_recovery_ranking(spark, recovery_tables).orderBy("rank").collect()
    assert [r["station"] for r in got] == order
    assert [r["rank"] for r in got] == list(range(1, len(order) + 1))
    for r in got:
        assert (r["entries2019"], r["entries2020"]) == (totals[r["station"]][2019], totals[r["station"]][2020])
