"""Turnstile readings kept by month, with a summary that each load brings up to date.

Readings may arrive in any order, and a late one changes what lies between its
neighbours.  So all readings are kept, by month.  A load is merged into the months
that it adds readings to; these are written anew, and each is summarised again from
its *steps*, the pairs of successive readings of a device.  Steps from one month into
a later one come from the first and last reading of each device and month, when the
summary is asked for.  The result equals a rebuild over the whole history, however
late a reading arrives.

Each month is read from one folder, however many loads it took.  Windows run per
device and month, so one device with a large share of all readings is spread over
many tasks.  A load counts once it is recorded; what a stopped load wrote is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.operators.counters import DEVICE_KEY
from citypulse.plans.series import timed_readings
from citypulse.workspace import completed, record_all

READING = "ca string, unit string, scp string, reading_time timestamp_ntz, value bigint"
STEP = f"{READING}, since timestamp_ntz, before bigint"
LOAD, MONTH = "load:", "month:"  # what an entry of the manifest is about


class ReadingStore:
    """Readings of all loads under ``folder``, and ``summarise`` of the steps between them.

    ``summarise`` maps steps (columns ``STEP``: a reading, with the time and counter of
    the device's reading before it) to rows; those of several months are united.
    """

    def __init__(
        self, spark: SparkSession, folder: str, summarise: Callable[[DataFrame], DataFrame], dated: str, value: str = "entries"
    ):
        """``dated`` names the summary's column that tells the month of the later reading."""
        self.spark, self.folder, self.value = spark, folder.rstrip("/"), value
        self.summarise, self.dated = summarise, dated
        nothing = spark.createDataFrame([], STEP)
        self.schema = self._derived(nothing.withColumn("part", F.lit(""))).drop("part").schema
        self._done = completed(spark, self.folder)  # one entry per load and month
        self._written: set[str] = set()

    def has(self, load_id: str) -> bool:
        return f"{LOAD}{load_id}" in self._done

    def _months(self) -> dict[str, str]:
        return {item.removeprefix(MONTH): path for item, path in self._done.items() if item.startswith(MONTH)}

    def _derived(self, rows: DataFrame) -> DataFrame:
        """First and last reading of each device and month (``cell``), and the summary of the steps within months."""
        place = F.struct("reading_time", "value")
        cells = rows.groupBy(*DEVICE_KEY, "part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        order = Window.partitionBy(*DEVICE_KEY, "part").orderBy("reading_time", "value")
        steps = rows.withColumns({"since": F.lag("reading_time").over(order), "before": F.lag("value").over(order)})
        summary = self.summarise(steps.where("since is not null").drop("part"))
        cells = cells.select(F.struct(*DEVICE_KEY, F.col("part").alias("month"), "first", "last").alias("cell"), "part")
        summary = summary.select(F.struct(*summary.columns).alias("summary"), F.date_format(self.dated, "yyyy-MM").alias("part"))
        return cells.unionByName(summary, allowMissingColumns=True)

    def apply(self, load_id: str, raw: DataFrame) -> bool:
        """Merge one load of raw readings; False when this load was applied before."""
        if self.has(load_id):
            return False
        path = f"{self.folder}/loads/{uuid.uuid4().hex}"
        identified = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in DEVICE_KEY])
        part = F.date_format("reading_time", "yyyy-MM").alias("part")
        new = timed_readings(raw, self.value).where(identified).select(*DEVICE_KEY, "reading_time", F.col(self.value).cast("bigint").alias("value"))
        touched = [row["part"] for row in new.select(part).distinct().collect()]
        held = {month: folder for month, folder in self._months().items() if month in touched}
        if touched:
            if held:
                new = new.unionByName(self.spark.read.schema(READING).parquet(*[f"{p}/readings/part={m}" for m, p in held.items()]))
            new.select("*", part).write.partitionBy("part").parquet(f"{path}/readings")
            rows = self.spark.read.schema(f"{READING}, part string").parquet(f"{path}/readings")
            self._derived(rows).write.partitionBy("part").parquet(f"{path}/derived")
        self._record({f"{LOAD}{load_id}": path} | {f"{MONTH}{month}": path for month in touched})
        for month, folder in held.items():
            if folder in self._written:  # written by this object, and no longer read by anyone
                self._remove(f"{folder}/readings/part={month}")
        self._written.add(path)
        return True

    def _record(self, items: dict[str, str]) -> None:
        record_all(self.spark, self.folder, items)
        self._done |= items

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def _stored(self) -> DataFrame:
        paths = [f"{path}/derived/part={month}" for month, path in self._months().items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def last_readings(self) -> DataFrame:
        """Time and counter of each device's last reading."""
        cells = self._stored().where("cell is not null").select("cell.*")
        return cells.groupBy(*DEVICE_KEY).agg(F.max("last").alias("last")).select(*DEVICE_KEY, "last.*")

    def summary(self) -> DataFrame:
        """The summaries of all months and of the steps between months."""
        stored = self._stored()
        by_month = Window.partitionBy(*DEVICE_KEY).orderBy("month")  # one row per month of a device
        between = stored.where("cell is not null").select("cell.*").select(
            *DEVICE_KEY, "first.*", F.lag("last.reading_time").over(by_month).alias("since"), F.lag("last.value").over(by_month).alias("before")
        )
        within = stored.where("summary is not null").select("summary.*")
        return within.unionByName(self.summarise(between.where("since is not null")))
