"""Daily turnstile entries kept current load by load, or micro-batch by
micro-batch, from cumulative counters whose readings may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.counters import plausible
from citypulse.plans.series import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from citypulse.streaming.readings import ReadingStore
from citypulse.streaming.sources import stream_table
from citypulse.workspace import stable_dir


class CounterLoader(ReadingStore):
    """Applies loads of raw turnstile readings to a stored daily-entries table."""

    def __init__(
        self, spark: SparkSession, folder: str, value: str = "entries", low: int = PLAUSIBLE_LOW, high: int = PLAUSIBLE_HIGH
    ):
        self.low, self.high = low, high
        super().__init__(spark, folder, self._entries, "date", value)

    def _entries(self, steps: DataFrame) -> DataFrame:
        """Sum of the kept increments per reading date."""
        increments = steps.select(F.to_date("reading_time").alias("date"), (F.col("value") - F.col("before")).alias("delta"))
        return plausible(increments, "delta", self.low, self.high).groupBy("date").agg(F.sum("delta").alias("entries"))

    def daily(self) -> DataFrame:
        """(date, entries) for every reading date with at least one kept increment."""
        return self.summary().groupBy("date").agg(F.sum("entries").alias("entries"))


def ridership_daily_stream(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily turnstile entries from readings arriving as a file stream, each device's readings kept between batches.

    Runs the stream until the input present now is consumed and returns the
    stored table.  Progress (stream checkpoint) and state live under one folder
    per input, so a rerun or a restart after a stop resumes where it ended.
    """
    folder = output or stable_dir(spark, "ridership_daily_stream", tables)
    loader = CounterLoader(spark, f"{folder}/table")
    src = stream_table(spark, tables, "turnstile_readings", max_files_per_trigger)
    q = (
        src.writeStream.foreachBatch(lambda df, epoch: loader.apply(f"epoch-{epoch}", df))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return loader.daily()
