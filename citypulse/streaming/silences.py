"""Turnstiles that fall silent, reported while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.counters import DEVICE_KEY, wall_clock_micros
from citypulse.streaming.readings import ReadingStore
from citypulse.streaming.sources import stream_table
from citypulse.workspace import stable_dir

LEAST_HOURS = 24


def _hours(start: str, end: str) -> "F.Column":
    return (wall_clock_micros(F.col(end)) - wall_clock_micros(F.col(start))) / 3.6e9


class SilenceLog(ReadingStore):
    """Gaps of at least ``least_hours`` between a device's readings, brought up to date by every load."""

    def __init__(self, spark: SparkSession, folder: str, least_hours: float = LEAST_HOURS):
        self.least_hours = least_hours
        super().__init__(spark, folder, self._gaps, "resumed")

    def _gaps(self, steps: DataFrame) -> DataFrame:
        gaps = steps.select(
            *DEVICE_KEY, F.col("since").alias("silent_since"), F.col("reading_time").alias("resumed"),
            _hours("since", "reading_time").alias("hours"), (F.col("value") - F.col("before")).alias("delta"),
        )
        return gaps.where(F.col("hours") >= self.least_hours)

    def silences(self) -> DataFrame:
        """All silences known now; one is open, without an end, while others report and the device doesn't."""
        last = self.last_readings().select(*DEVICE_KEY, F.col("reading_time").alias("silent_since"))
        latest = last.agg(F.max("silent_since").alias("latest"))
        quiet = last.join(F.broadcast(latest)).withColumn("hours", _hours("silent_since", "latest"))  # one row
        still = quiet.where(F.col("hours") >= self.least_hours).drop("latest")
        return self.summary().unionByName(still, allowMissingColumns=True)


def turnstile_silences_stream(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Silences of a day or more from readings arriving as a file stream, however late some arrive.

    Consumes the input present now.  A rerun or a restart after a stop resumes where it ended.
    """
    folder = output or stable_dir(spark, "turnstile_silences_stream", tables)
    log = SilenceLog(spark, f"{folder}/table")
    source = stream_table(spark, tables, "turnstile_readings", max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(lambda readings, epoch: log.apply(f"epoch-{epoch}", readings))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return log.silences()
