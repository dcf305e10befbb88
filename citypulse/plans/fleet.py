"""How the aircraft seen at the hubs changed, from small summaries saved for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.events import NYC_HUBS, touches
from citypulse.plans.series import flight_days
from citypulse.sources.tables import read_table
from citypulse.workspace import new_output_dir

SKETCH_BITS = 14  # a summary holds 16,384 hashes at most; counts below that are exact


def save_fleet_summaries(spark: SparkSession, tables: str, output: str) -> str:
    """Write a theta sketch of the aircraft at a hub for every flight date."""
    flights = flight_days(read_table(spark, tables, "flight_list").select("day", "origin", "destination", "icao24"))
    seen = flights.where(touches(["origin", "destination"], NYC_HUBS)).groupBy("flight_date")
    seen.agg(F.theta_sketch_agg("icao24", SKETCH_BITS).alias("aircraft")).write.parquet(output)
    return output


def fleet_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """One row with the sketch of all aircraft seen from ``start`` to ``end``, both included."""
    return summaries.where(F.col("flight_date").between(start, end)).agg(F.theta_union_agg("aircraft", SKETCH_BITS).alias("aircraft"))


def hub_fleet_change_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Aircraft at the hubs in March to October of 2019 and 2020, those gone and those new, by month and in all (month 0)."""
    saved = spark.read.parquet(save_fleet_summaries(spark, tables, new_output_dir(spark, "fleet_summaries")))
    date = F.col("flight_date")
    saved = saved.where(F.year(date).isin(2019, 2020) & F.month(date).between(3, 10))
    months = saved.withColumn("month", F.explode(F.array(F.lit(0), F.month(date))))
    of = lambda year: F.theta_union_agg(F.when(F.year(date) == year, F.col("aircraft")), SKETCH_BITS)
    fleets = months.groupBy("month").agg(of(2019).alias("then"), of(2020).alias("now"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return fleets.select(
        "month", size("then").alias("aircraft2019"), size("now").alias("aircraft2020"),
        size(F.theta_difference("then", "now")).alias("gone"), size(F.theta_difference("now", "then")).alias("appeared"),
    )
