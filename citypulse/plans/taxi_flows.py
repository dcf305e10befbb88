"""Taxi trips between zones: speeds on the same routes, where trips lead, and next week's demand."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import Period, parse_pickup_time
from citypulse.operators.counters import wall_clock_micros
from citypulse.plans.series import TRIPS_BASELINE, TRIPS_CURRENT, taxi_pickups
from citypulse.sources.tables import read_table

UNKNOWN_ZONES = (264, 265)
FOLLOW = 0.85  # how often a car follows a trip rather than going anywhere
FORECAST_DAYS = Period.of("2020-06-01", "2020-06-30")
FORECAST_HISTORY = Period.of("2019-01-01", "2020-05-25")
AHEAD, HISTORY = 7, 28  # days between a forecast and the last trips it knows, and how many days it looks at


def _known_routes(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    trips = taxi_pickups(read_table(spark, tables, "yellow_trips"), [TRIPS_BASELINE, TRIPS_CURRENT], ["pu_location_id", "do_location_id", *columns])
    return trips.where(~F.col("pu_location_id").isin(*UNKNOWN_ZONES) & ~F.col("do_location_id").isin(*UNKNOWN_ZONES))


def taxi_speed_same_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, the median speeds of both years on the routes that had trips in both, weighted by their trips.

    Comparing the same routes tells emptier streets from another mix of trips.
    """
    trips = _known_routes(spark, tables, ["trip_distance", "tpep_dropoff_datetime"])
    taken = wall_clock_micros(parse_pickup_time("tpep_dropoff_datetime")) - wall_clock_micros(parse_pickup_time("tpep_pickup_datetime"))
    trips = trips.withColumn("taken", taken).where((F.col("taken") > 0) & (F.col("trip_distance") > 0) & (F.col("trip_distance") < float("inf")))
    route = ["month", "pu_location_id", "do_location_id"]
    # Equal speeds are counted before the shuffle, so a busy route doesn't bring all its trips to one task.
    speeds = trips.groupBy(
        F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"), *route[1:], (F.col("trip_distance") / (F.col("taken") / 3.6e9)).alias("mph")
    ).agg(F.count("*").alias("n"))
    medians = speeds.groupBy("year", *route).agg(F.percentile("mph", 0.5, F.col("n")).alias("mph"), F.sum("n").alias("n"))
    of = lambda year: F.max(F.when(F.col("year") == year, F.col("mph")))
    routes = medians.groupBy(*route).agg(of(2019).alias("mph2019"), of(2020).alias("mph2020"), F.sum("n").alias("n"))
    routes = routes.where("mph2019 is not null and mph2020 is not null")
    months = routes.groupBy("month").agg(
        F.count("*").alias("routes"), F.sum("n").alias("trips"),
        *((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("mph2019", "mph2020")),
    )
    return months.withColumn("ratio", F.col("mph2020") / F.col("mph2019"))


def _long_run_shares(flows: pd.DataFrame) -> pd.DataFrame:
    """Where a car is in the long run that follows one year's trips; at most one row per pair of zones comes in."""
    zones = np.union1d(flows["pu_location_id"], flows["do_location_id"])
    trips = np.zeros((len(zones), len(zones)))
    trips[np.searchsorted(zones, flows["pu_location_id"]), np.searchsorted(zones, flows["do_location_id"])] = flows["n"]
    leaving = trips.sum(axis=1, keepdims=True)
    follow = np.where(leaving > 0, trips / np.maximum(leaving, 1), 1 / len(zones))
    score = np.linalg.solve(np.eye(len(zones)) - FOLLOW * follow.T, np.full(len(zones), (1 - FOLLOW) / len(zones)))
    return pd.DataFrame({
        "year": flows["year"].iloc[0], "location_id": zones, "arrivals": trips.sum(axis=0).astype(np.int64), "score": score / score.sum(),
    })


def taxi_zone_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Per year and zone, the share of time a car spends there that keeps following random trips."""
    trips = _known_routes(spark, tables, [])
    flows = trips.groupBy(F.year("pickup_date").alias("year"), "pu_location_id", "do_location_id").agg(F.count("*").alias("n"))
    return flows.groupBy("year").applyInPandas(_long_run_shares, "year int, location_id int, arrivals bigint, score double")


def taxi_zone_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup zone for each day of June 2020, forecast a week ahead, next to what was counted.

    A zone's mean over the four weeks known then is scaled by how busy this weekday was
    in the city, and by how the city's trips grew from week to week.
    """
    span = Period(FORECAST_HISTORY.start, FORECAST_DAYS.end)
    trips = taxi_pickups(read_table(spark, tables, "yellow_trips"), [span], ["pu_location_id"])
    counts = trips.groupBy("pickup_date", "pu_location_id").agg(F.count("*").alias("n"))
    zones = counts.where(FORECAST_HISTORY.contains("pickup_date")).select("pu_location_id").distinct()
    days = F.explode(F.sequence(F.lit(FORECAST_DAYS.start), F.lit(FORECAST_DAYS.end))).alias("date")
    # Each daily count goes to the days whose forecasts may know it.
    first, last = F.greatest(F.date_add("pickup_date", AHEAD), F.lit(FORECAST_DAYS.start)), F.least(F.date_add("pickup_date", AHEAD + HISTORY - 1), F.lit(FORECAST_DAYS.end))
    known = counts.withColumns({"first": first, "last": last}).where("first <= last")
    known = known.withColumn("date", F.explode(F.sequence("first", "last"))).withColumn("ago", F.datediff("date", "pickup_date"))
    weeks = {f"week{w}": F.sum(F.when(F.floor((F.col("ago") - AHEAD) / 7) == w, F.col("n")).otherwise(0)) for w in (0, 2)}
    city = known.groupBy("date").agg(
        F.sum("n").alias("city"), F.sum(F.when(F.col("ago") % 7 == 0, F.col("n")).otherwise(0)).alias("weekday"),
        *(total.alias(name) for name, total in weeks.items()),
    )
    growth = F.when(F.col("week2") > 0, F.least(F.greatest(F.sqrt(F.col("week0") / F.col("week2")), F.lit(0.7)), F.lit(1.4))).otherwise(1.0)
    # From the middle of the last known week to the forecast day it is ten days.
    factor = city.select("date", (7 * F.col("weekday") / F.col("city") * 4 * F.col("week0") / F.col("city") * F.pow(growth, F.lit(10 / 7))).alias("factor"))
    means = known.groupBy("date", "pu_location_id").agg((F.sum("n") / HISTORY).alias("mean")).join(factor, "date")
    actual = counts.select(F.col("pickup_date").alias("date"), "pu_location_id", "n")
    rows = zones.select(days, "pu_location_id").join(means, ["date", "pu_location_id"], "left").join(actual, ["date", "pu_location_id"], "left")
    return rows.select("date", "pu_location_id", F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("forecast"), F.coalesce("n", F.lit(0)).alias("actual"))
