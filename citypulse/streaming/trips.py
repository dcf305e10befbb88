"""Daily trip and flight counts kept current as records arrive as a stream.

Each micro-batch is reduced to per-day changes (rows, passenger sums) and added
to a ``ChangeStore``.  Because the stored value is a sum over batches, a row
that arrives weeks late simply adds to its own day; no watermark is needed and
nothing is dropped for lateness.  The stream's checkpoint and the store's
manifest together make a restart neither lose nor double-count a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.events import NYC_HUBS, touches
from citypulse.operators.indicator import with_indicator
from citypulse.plans.series import LONG_CURRENT, cases_indicator, flight_days, hire_pickups, taxi_pickups
from citypulse.streaming.sources import stream_table
from citypulse.streaming.store import ChangeStore
from citypulse.workspace import stable_dir


# A store is compacted once this many micro-batches have been added since its
# last snapshot, so reading it stays cheap however long the stream runs.
COMPACT_EVERY = 50


def _run(spark: SparkSession, stream: DataFrame, folder: str, store: ChangeStore, reduce) -> None:
    def each(batch: DataFrame, epoch: int) -> None:
        store.add(f"epoch-{epoch}", reduce(batch))
        if store.batches_since_snapshot() >= COMPACT_EVERY:
            store.compact()

    q = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def taxi_daily_stream(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily taxi trips and mean passengers, kept current as trip files arrive (late rows included)."""
    folder = output or stable_dir(spark, "taxi_daily_stream", tables)
    store = ChangeStore(spark, f"{folder}/table", "pickup_date date, trips bigint, passenger_sum double, passenger_n bigint", ["pickup_date"])

    def reduce(batch: DataFrame) -> DataFrame:
        t = taxi_pickups(batch.select("tpep_pickup_datetime", "passenger_count"))
        return t.groupBy("pickup_date").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passenger_sum"),
            F.count("passenger_count").alias("passenger_n"),
        )

    _run(spark, stream_table(spark, tables, "yellow_trips", max_files_per_trigger), folder, store, reduce)
    cur = store.current()
    return cur.select(
        "pickup_date", F.col("trips").cast("bigint").alias("trips"),
        F.try_divide(F.col("passenger_sum"), F.col("passenger_n")).alias("mean"),
    )


def fhv_daily_stream(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily for-hire trips, kept current as trip files arrive (late rows included)."""
    folder = output or stable_dir(spark, "fhv_daily_stream", tables)
    store = ChangeStore(spark, f"{folder}/table", "pickup_date date, trips bigint", ["pickup_date"])

    def reduce(batch: DataFrame) -> DataFrame:
        return hire_pickups(batch.select("pickup_datetime")).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))

    _run(spark, stream_table(spark, tables, "fhv_trips", max_files_per_trigger), folder, store, reduce)
    return store.current().select("pickup_date", F.col("trips").cast("bigint").alias("trips"))


def flights_daily_stream(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily flights touching the hubs in March to October 2020, kept current, next to cumulative cases."""
    folder = output or stable_dir(spark, "flights_daily_stream", tables)
    store = ChangeStore(spark, f"{folder}/table", "date date, count bigint", ["date"])

    def reduce(batch: DataFrame) -> DataFrame:
        f = flight_days(batch.select("day", "origin", "destination"), [LONG_CURRENT])
        f = f.where(touches(["origin", "destination"], NYC_HUBS))
        return f.groupBy(F.col("flight_date").alias("date")).agg(F.count(F.lit(1)).alias("count"))

    _run(spark, stream_table(spark, tables, "flight_list", max_files_per_trigger), folder, store, reduce)
    joined = with_indicator(store.current(), cases_indicator(spark, tables))
    return joined.select(
        F.col("date").alias("date2020"), F.col("count").cast("bigint").alias("count2020"), "positive"
    )
