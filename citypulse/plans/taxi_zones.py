"""Taxi trade by pickup zone: what it took in, and which zones collapsed and recovered alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import Period
from citypulse.plans.series import TRIPS_BASELINE, TRIPS_CURRENT, taxi_pickups
from citypulse.sources.tables import read_table
from citypulse.workspace import checkpoint_dir

COLLAPSE_WEEKS = Period.of("2020-03-02", "2020-06-28")  # 17 full weeks, Monday to Sunday
STARTS = 20  # groupings tried until none of the groups is empty


def taxi_revenue_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and revenue of both years' March to June by month, pickup borough and payment type, with subtotals.

    ``depth`` tells a subtotal (columns finer than it are NULL) from a group whose
    borough or payment type is unknown: 0 is a year, 3 the finest level.
    """
    trips = taxi_pickups(
        read_table(spark, tables, "yellow_trips"), [TRIPS_BASELINE, TRIPS_CURRENT], ["pu_location_id", "payment_type", "total_amount"]
    )
    amount = F.col("total_amount").try_cast("decimal(28,8)")  # sums of decimals don't depend on the order of rows
    parts = trips.groupBy(
        F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"), "pu_location_id", "payment_type"
    ).agg(F.count("*").alias("trips"), F.sum(amount).alias("revenue"))
    boroughs = read_table(spark, tables, "taxi_zones").groupBy(F.col("location_id").alias("pu_location_id")).agg(F.min("borough").alias("borough"))
    finer = F.grouping("month") + F.grouping("borough") + F.grouping("payment_type")
    totals = parts.join(boroughs, "pu_location_id", "left").rollup("year", "month", "borough", "payment_type").agg(
        (3 - finer).cast("int").alias("depth"), F.sum("trips").alias("trips"), F.round(F.sum("revenue"), 2).cast("double").alias("revenue")
    )
    return totals.where("year is not null").select("depth", "year", "month", "borough", "payment_type", "trips", "revenue")


def group_curves(curves: DataFrame, values: list[str], groups: int) -> DataFrame:
    """Add ``zone_group`` by k-means over the columns ``values``, and ``distance`` to the group's mean.

    Starts anew from other centres while a group stays empty although there are
    enough different rows.  ``curves`` is read several times: save it first.
    """
    different = curves.select(*values).distinct().limit(groups).count()
    if not different:
        return curves.select("*", F.lit(0).alias("zone_group"), F.lit(0.0).alias("distance"))
    points = curves.withColumn("_curve", array_to_vector(F.array(*values)))
    for seed in range(STARTS):
        model = KMeans(k=max(2, different), seed=seed, maxIter=300, tol=1e-9, featuresCol="_curve", predictionCol="zone_group").fit(points)
        grouped = model.transform(points).drop("_curve")
        if grouped.select("zone_group").distinct().count() == different:
            break
    means = grouped.groupBy("zone_group").agg(*[F.avg(v).alias(f"_{v}") for v in values])
    squares = [F.pow(F.col(v) - F.col(f"_{v}"), 2) for v in values]
    return grouped.join(means, "zone_group").withColumn("distance", F.sqrt(sum(squares[1:], squares[0]))).drop(*(f"_{v}" for v in values))


def zone_recovery_groups(spark: SparkSession, tables: str, groups: int = 4) -> DataFrame:
    """Pickup zones in groups that lost and regained their trips alike over 17 weeks of 2020.

    A zone's curve is each week's share of its trips in those weeks, so large and
    small zones compare by course, not by volume.
    """
    trips = taxi_pickups(read_table(spark, tables, "yellow_trips"), [COLLAPSE_WEEKS], ["pu_location_id"])
    week = F.floor(F.datediff("pickup_date", F.lit(COLLAPSE_WEEKS.start)) / 7)
    weekly = trips.where("pu_location_id is not null").groupBy("pu_location_id", week.alias("week")).agg(F.count("*").alias("n"))
    weeks = range(COLLAPSE_WEEKS.days() // 7)
    shares = [(F.sum(F.when(F.col("week") == w, F.col("n")).otherwise(0)) / F.sum("n")).alias(f"week{w}") for w in weeks]
    checkpoint_dir(spark)
    curves = weekly.groupBy("pu_location_id").agg(F.sum("n").alias("trips"), *shares).checkpoint()
    return group_curves(curves, [f"week{w}" for w in weeks], groups).select("pu_location_id", "zone_group", "trips", "distance")
