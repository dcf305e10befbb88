"""Merging late trip rows into stored daily taxi series.

The stored table holds, per pickup date, the trip count and the sum and
number of non-NULL passenger counts, so a late batch can be merged without
touching the raw rows of earlier loads: its own per-day sums are added to the
days it touches and new days are inserted.  The mean is derived on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.plans.series import taxi_pickups
from citypulse.streaming.store import KeyedTable

STORE_SCHEMA = "pickup_date date, trips bigint, passenger_sum double, passenger_n bigint"


def daily_trip_sums(trips: DataFrame) -> DataFrame:
    """Per pickup date: rows, and the sum and number of non-NULL passenger counts."""
    t = taxi_pickups(trips.select("tpep_pickup_datetime", "passenger_count"))
    return t.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passenger_sum"),
        F.count("passenger_count").alias("passenger_n"),
    )


def trip_store(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, STORE_SCHEMA, ["pickup_date"])


def merge_trips(store: KeyedTable, batch_id: str, trips: DataFrame) -> bool:
    """Merge one batch of raw trip rows into the store; False if that batch was merged before."""
    return store.merge(batch_id, daily_trip_sums(trips))


def store_series(store: KeyedTable) -> DataFrame:
    """The stored series as (pickup_date, trips, mean)."""
    return store.current().select(
        "pickup_date", "trips", F.try_divide(F.col("passenger_sum"), F.col("passenger_n")).alias("mean")
    )
