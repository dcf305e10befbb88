"""Subway entries that broken counters hide from the daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.counters import DEVICE_KEY
from citypulse.plans.series import LONG_BASELINE, LONG_CURRENT, PLAUSIBLE_HIGH, PLAUSIBLE_LOW, reading_deltas
from citypulse.sources.tables import read_table


def ridership_lost_counts_estimated(spark: SparkSession, tables: str) -> DataFrame:
    """Per date, the entries counted, how many increments were lost to resets and jumps, and what those held by estimate.

    A small step back is taken for entries of a counter that runs backwards.  Any other lost
    increment is taken to be the mean of the device's good ones in the same month and hour,
    else of all its good ones; a device without any is taken to count nothing.
    """
    deltas = reading_deltas(read_table(spark, tables, "turnstile_readings"))
    good = (F.col("delta") > PLAUSIBLE_LOW) & (F.col("delta") < PLAUSIBLE_HIGH)
    lost = (F.col("delta") < 0) | (F.col("delta") >= PLAUSIBLE_HIGH)
    backwards = (F.col("delta") < -PLAUSIBLE_LOW) & (F.col("delta") > -PLAUSIBLE_HIGH)
    # One row for each device, day and hour; everything else is worked out from these.
    sums = deltas.groupBy(*DEVICE_KEY, "reading_date", F.hour("reading_time").alias("hour")).agg(
        F.sum(F.when(good, F.col("delta"))).alias("counted"), F.count_if(good).alias("kept"), F.count_if(lost).alias("lost"),
        F.coalesce(F.sum(F.when(backwards, -F.col("delta"))), F.lit(0)).alias("backwards"), F.count_if(lost & ~backwards).alias("unknown"),
    ).where("kept > 0 or lost > 0").withColumn("month", F.date_trunc("month", "reading_date"))
    near = sums.where("kept > 0").groupBy(*DEVICE_KEY, "month", "hour").agg(F.sum("counted").alias("near"), F.sum("kept").alias("near_kept"))
    device = near.groupBy(*DEVICE_KEY).agg((F.sum("near") / F.sum("near_kept")).alias("overall"))
    near = near.select(*DEVICE_KEY, "month", "hour", (F.col("near") / F.col("near_kept")).alias("usual"))
    estimates = sums.where("lost > 0").join(near, [*DEVICE_KEY, "month", "hour"], "left").join(device, [*DEVICE_KEY], "left").select(
        "reading_date", F.lit(0).cast("bigint").alias("counted"), "lost", 
        (F.col("backwards") + F.col("unknown") * F.coalesce("usual", "overall", F.lit(0.0))).alias("estimated"),
    )
    counted = sums.select("reading_date", F.coalesce("counted", F.lit(0)).alias("counted"), F.lit(0).cast("bigint").alias("lost"), F.lit(0.0).alias("estimated"))
    days = counted.unionByName(estimates).where(LONG_BASELINE.contains("reading_date") | LONG_CURRENT.contains("reading_date"))
    return days.groupBy(F.col("reading_date").alias("date")).agg(*(F.sum(c).alias(c) for c in ("counted", "lost", "estimated")))
