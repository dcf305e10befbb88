"""Speeds, zone centrality, demand forecast, phases, fleet change and lost counts against plain calculations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.plans import fleet, lost_counts, phases, taxi_flows
from citypulse.plans.reference_sql import reference_sql
from citypulse.plans.series import reading_deltas, taxi_pickups
from citypulse.sources.tables import read_table
from row_checks import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_speeds_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = duck(tables).execute(reference_sql("taxi_speed_same_routes")).fetchall()
    assert_same_rows(rows_of(taxi_flows.taxi_speed_same_routes(spark, tables)), want)
    assert want


def test_centrality_is_what_a_walk_converges_to(spark, tables):
    trips = taxi_pickups(read_table(spark, tables, "yellow_trips"), None, ["pu_location_id", "do_location_id"])
    trips = trips.where("month(pickup_date) between 3 and 6 and pu_location_id < 264 and do_location_id < 264").selectExpr("year(pickup_date)", "pu_location_id", "do_location_id").collect()
    got = {(r["year"], r["location_id"]): r for r in taxi_flows.taxi_zone_centrality(spark, tables).collect()}
    for year in (2019, 2020):
        pairs = [(a, b) for y, a, b in trips if y == year]
        zones = sorted({z for pair in pairs for z in pair})
        assert {zone for y, zone in got if y == year} == set(zones)
        share, leaving = dict.fromkeys(zones, 1 / len(zones)), {z: sum(a == z for a, _ in pairs) for z in zones}
        for _ in range(120):
            moved = dict.fromkeys(zones, 0.0)
            for a, b in pairs:
                moved[b] += 0.85 * share[a] / leaving[a]
            rest = 1 - sum(moved.values())
            share = {z: moved[z] + rest / len(zones) for z in zones}
        for zone in zones:
            assert got[year, zone]["score"] == pytest.approx(share[zone], abs=1e-9)
            assert got[year, zone]["arrivals"] == sum(b == zone for _, b in pairs)


def test_forecast_knows_only_trips_a_week_old_and_beats_last_week(spark, tables, tmp_path):
    rows = taxi_flows.taxi_zone_demand_forecast(spark, tables).collect()
    trips = read_table(spark, tables, "yellow_trips")
    late = F.col("tpep_pickup_datetime") >= "2020-06-09"
    trips.where(~F.coalesce(late, F.lit(False))).write.parquet(str(tmp_path / "yellow_trips.parquet"))
    before = {(r["date"], r["pu_location_id"]): r["forecast"] for r in taxi_flows.taxi_zone_demand_forecast(spark, str(tmp_path)).collect()}
    assert all(r["forecast"] >= 0 for r in rows) and len(before) == len(rows)
    assert all(r["forecast"] == before[r["date"], r["pu_location_id"]] for r in rows if r["date"].day <= 15)
    counts = {(r[0], r[1]): r[2] for r in taxi_pickups(trips, None, ["pu_location_id"]).groupBy(F.date_add("pickup_date", 7), "pu_location_id").count().collect()}
    error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    naive = sum((counts.get((r["date"], r["pu_location_id"]), 0) - r["actual"]) ** 2 for r in rows)
    assert error < 0.8 * naive


def test_cuts_equal_trying_all():
    rng = random.Random(2)
    for _ in range(40):
        days = rng.randint(8, 16)
        levels = np.array([rng.choice([1, 2, 3]) for _ in range(days)], float)
        cost = lambda cuts: sum(((p := levels[a:b]) - p.mean()) @ (p - p.mean()) for a, b in zip(cuts, [*cuts[1:], days]))
        options = [(0, *c) for c in itertools.combinations(range(2, days - 1), 3) if all(b - a >= 2 for a, b in zip((0, *c), (*c, days)))]
        assert phases.best_cuts(levels, 4, 2) == list(min(options, key=lambda c: (round(cost(list(c)), 9), c)))
    assert phases.best_cuts(np.ones(27)) == [] and phases.best_cuts(np.ones(30)) == [0, 7, 14, 21]


def test_phases_of_all_modes(spark, tables):
    rows = phases.mode_phases(spark, tables).collect()
    assert {(r["mode"], r["phase"]) for r in rows} == {(m, p) for m in ("taxi", "fhv", "flight", "subway") for p in (1, 2, 3, 4)}
    assert all(r["days"] >= 7 for r in rows)


def test_fleet_change_is_exact_for_small_fleets(spark, tables):
    want = duck(tables).execute("""
        WITH seen AS (
            SELECT DISTINCT icao24, year(d) AS y, unnest([0, month(d)]) AS m
            FROM (SELECT icao24, try_cast(left(day, 10) AS DATE) AS d FROM flight_list
                  WHERE origin IN ('KJFK', 'KLGA', 'KEWR') OR destination IN ('KJFK', 'KLGA', 'KEWR'))
            WHERE year(d) IN (2019, 2020) AND month(d) BETWEEN 3 AND 10
        ), both_years AS (SELECT m, icao24, bool_or(y = 2019) AS a, bool_or(y = 2020) AS b FROM seen GROUP BY ALL)
        SELECT m, count_if(a), count_if(b), count_if(a AND NOT b), count_if(b AND NOT a) FROM both_years GROUP BY m
    """).fetchall()
    assert_same_rows(rows_of(fleet.hub_fleet_change_approx(spark, tables)), want)


def test_lost_counts_recover_hidden_entries(spark, tables, tmp_path):
    """Hide one good increment in fifty behind a drop of ten million, and compare the estimates with what was hidden."""
    before = lost_counts.ridership_lost_counts_estimated(spark, tables).agg(F.sum("estimated"), F.sum("lost")).first()
    readings = read_table(spark, tables, "turnstile_readings")
    deltas = reading_deltas(readings).where("delta > 0 and delta < 6000 and month(reading_date) between 3 and 10 and year(reading_date) in (2019, 2020)")
    picked = deltas.where(F.xxhash64("ca", "unit", "scp", "reading_time") % 50 == 0).cache()
    hidden, number = picked.agg(F.sum("delta"), F.count("*")).first()
    drops = picked.groupBy("ca", "unit", "scp").agg(F.collect_list("reading_time").alias("drops"))
    time = F.to_timestamp_ntz(F.concat_ws(" ", "date", "time"), F.lit("MM/dd/yyyy HH:mm:ss"))
    lowered = readings.join(drops, ["ca", "unit", "scp"], "left").withColumn("at", time)
    fallen = F.coalesce(F.size(F.filter("drops", lambda drop: drop <= F.col("at"))), F.lit(0))
    lowered.withColumn("entries", F.col("entries") - 10_000_000 * F.greatest(fallen, F.lit(0)).cast("bigint")).select(readings.columns).write.parquet(str(tmp_path / "turnstile_readings.parquet"))
    after = lost_counts.ridership_lost_counts_estimated(spark, str(tmp_path)).agg(F.sum("estimated"), F.sum("lost")).first()
    assert number > 100 and after[1] - before[1] == pytest.approx(number, rel=0.02)
    assert after[0] - before[0] == pytest.approx(hidden, rel=0.15)
