"""The raw tables with typed times, stored by month, so that later jobs read only the months they need."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import parse_day_text, parse_mdy_date, parse_pickup_time, reading_time
from citypulse.plans.refresh import input_version
from citypulse.sources.tables import read_table
from citypulse.workspace import completed, record_done, stable_dir


def _written(text: str) -> Column:
    """A valid wall-clock text as the time it names, in no time zone."""
    return F.when(parse_pickup_time(text).isNotNull(), F.col(text).try_cast("timestamp_ntz"))


TYPED = {  # per table, its date and the typed columns that are added
    "yellow_trips": lambda: {"pickup_at": _written("tpep_pickup_datetime"), "dropoff_at": _written("tpep_dropoff_datetime"), "date_of_row": F.to_date("pickup_at")},
    "fhv_trips": lambda: {"pickup_at": _written("pickup_datetime"), "dropoff_at": _written("dropoff_datetime"), "date_of_row": F.to_date("pickup_at")},
    "flight_list": lambda: {"first_seen_at": F.col("firstseen").try_cast("timestamp"), "last_seen_at": F.col("lastseen").try_cast("timestamp"), "date_of_row": parse_day_text("day")},
    "turnstile_readings": lambda: {"read_at": reading_time("date", "time"), "date_of_row": parse_mdy_date("date")},
}


def write_monthly_tables(spark: SparkSession, tables: str, output: str | None = None) -> dict[str, str]:
    """Write each table that isn't there yet for the present input; return table name to its folder.

    Every row and column is kept, texts included; ``date_of_row`` is the row's date.  Rows
    without one lie in a part of their own.  A folder counts once it is recorded, so a
    stopped run leaves nothing that looks complete, and the next one goes on after the
    tables that are done.
    """
    root = output or stable_dir(spark, "monthly_tables", tables)
    recorded, done = completed(spark, root), {}
    for name, typed in TYPED.items():
        item = f"{name}@{input_version(spark, tables, (name,))}"
        if item not in recorded:
            path = f"{root}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            rows = read_table(spark, tables, name)
            for column, value in typed().items():
                rows = rows.withColumn(column, value)
            rows = rows.withColumn("month", F.trunc("date_of_row", "month"))
            # Rebalancing gives each month few files, and splits a month that is too large for one task.
            rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
            record_done(spark, root, item, path)
            recorded[item] = path
        done[name] = recorded[item]
    return done


def typed_monthly_tables(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Rows and days of each written table and month; the NULL month holds rows without a date."""
    parts = [
        spark.read.parquet(path).groupBy(F.lit(name).alias("table_name"), F.col("month").cast("date").alias("month")).agg(
            F.count("*").alias("rows"), F.countDistinct("date_of_row").alias("days")
        )
        for name, path in write_monthly_tables(spark, tables, output).items()
    ]
    return reduce(DataFrame.unionByName, parts)
