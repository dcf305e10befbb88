"""Airport traffic beyond the plain daily count: flights whose missing end can be
filled in, and how many taxi trips start at the airports for each arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.operators.events import NYC_HUBS, touches
from citypulse.plans.series import (
    LONG_BASELINE,
    LONG_CURRENT,
    TRIPS_BASELINE,
    TRIPS_CURRENT,
    flight_days,
    taxi_pickups,
)
from citypulse.sources.tables import read_table

AIRPORT_SERVICE_ZONES = ("Airports", "EWR")


def neighbouring_airports(flights: DataFrame) -> DataFrame:
    """Where each aircraft came from and went on to, for every time it was first seen.

    Returns ``(icao24, firstseen, came_from, went_to)``: the destination of its
    latest earlier flight and the origin of its earliest later one, NULL where that
    flight has none.  Of flights first seen at one time, the first code in character
    order counts.  The windows run per aircraft and month, and months are linked by
    their first and last flights, so no aircraft's whole history meets in one task.
    """
    known = flights.where("icao24 is not null and firstseen is not null")
    times = known.groupBy("icao24", "firstseen").agg(F.min("origin").alias("origin"), F.min("destination").alias("destination"))
    times = times.withColumn("month", F.substring("firstseen", 1, 7))
    near = Window.partitionBy("icao24", "month").orderBy("firstseen")
    months = Window.partitionBy("icao24").orderBy("month")
    edges = times.groupBy("icao24", "month").agg(
        F.min(F.struct("firstseen", "origin")).alias("first"), F.max(F.struct("firstseen", "destination")).alias("last")
    )
    edges = edges.select("icao24", "month", F.lag("last").over(months).alias("last"), F.lead("first").over(months).alias("first"))
    times = times.withColumns({
        "before": F.lag(F.struct("firstseen", "destination")).over(near), "after": F.lead(F.struct("firstseen", "origin")).over(near),
    })
    return times.join(edges, ["icao24", "month"]).select(
        "icao24", "firstseen",
        F.coalesce("before", "last")["destination"].alias("came_from"), F.coalesce("after", "first")["origin"].alias("went_to"),
    )


def hub_flights_inferred_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of March to October in both years: hub flights as given, and those found by filling in a missing end.

    An aircraft that arrives somewhere starts its next flight there, so a missing
    origin is the destination of the flight before, and a missing destination the
    origin of the flight after.  Filled-in codes are never passed on.
    """
    flights = read_table(spark, tables, "flight_list").select("icao24", "firstseen", "origin", "destination", "day")
    hub = F.coalesce(touches(["origin", "destination"], NYC_HUBS), F.lit(False))
    days = flight_days(flights, [LONG_BASELINE, LONG_CURRENT]).withColumn("hub", hub)
    # Only flights that miss an end need their aircraft; the others are counted per day at once.
    counted = days.where("hub or origin is null or destination is null").groupBy(
        F.col("flight_date").alias("date"), "hub",
        F.when(~F.col("hub"), F.col("icao24")).alias("icao24"), F.when(~F.col("hub"), F.col("firstseen")).alias("firstseen"),
        F.col("origin").isNull().alias("no_origin"), F.col("destination").isNull().alias("no_destination"),
    ).agg(F.count("*").alias("n"))
    filled = counted.join(neighbouring_airports(flights), ["icao24", "firstseen"], "left")
    found = (F.col("no_origin") & F.col("came_from").isin(*NYC_HUBS)) | (F.col("no_destination") & F.col("went_to").isin(*NYC_HUBS))
    return filled.groupBy("date").agg(
        F.sum(F.when(F.col("hub"), F.col("n")).otherwise(0)).alias("flights"),
        F.sum(F.when(~F.col("hub") & found, F.col("n")).otherwise(0)).alias("inferred"),
    ).where("flights + inferred > 0")


def airport_taxi_per_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Per day of March to June in both years: taxi pickups at the airports, flights arriving at the hubs, and their ratio."""
    periods = [TRIPS_BASELINE, TRIPS_CURRENT]
    zones = read_table(spark, tables, "taxi_zones").where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES))
    trips = taxi_pickups(read_table(spark, tables, "yellow_trips"), periods, ["pu_location_id"])
    per_zone = trips.groupBy(F.col("pickup_date").alias("date"), "pu_location_id").agg(F.count("*").alias("pickups"))
    pickups = per_zone.join(zones, F.col("pu_location_id") == F.col("location_id"), "left_semi").select("date", "pickups", F.lit(0).alias("arrivals"))
    flights = read_table(spark, tables, "flight_list").select("day", "destination")
    arriving = flight_days(flights.where(F.col("destination").isin(*NYC_HUBS)), periods)
    arrivals = arriving.groupBy(F.col("flight_date").alias("date")).agg(F.lit(0).alias("pickups"), F.count("*").alias("arrivals"))
    days = pickups.unionByName(arrivals).groupBy("date").agg(F.sum("pickups").alias("pickups"), F.sum("arrivals").alias("arrivals"))
    return days.withColumn("per_arrival", F.when(F.col("arrivals") > 0, F.col("pickups") / F.col("arrivals")))
