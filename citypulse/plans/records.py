"""Row-level jobs: parsed dates, filtered rows, counter increments and the indicator.

These expose the intermediate steps of the daily series as tables of their
own, so each step can be inspected and checked on the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import (
    month_label,
    month_no,
    parse_loose_date,
    parse_mdy_date,
    parse_pickup_date,
    weekday_label,
    weekday_no,
)
from citypulse.operators.counters import plausible
from citypulse.operators.indicator import seeded_cases
from citypulse.operators.reshape import to_long
from citypulse.plans.series import (
    CASES_PERIOD,
    PLAUSIBLE_HIGH,
    PLAUSIBLE_LOW,
    TRIPS_CURRENT,
    cases_indicator,
    hub_flight_rows,
    reading_deltas,
    taxi_pickups,
)
from citypulse.sources.tables import read_table

# Labels of the two case measures in the long case table.
CASES_TOTAL_LABEL = "confirmed cases number"
CASES_NEW_LABEL = "Increased cases number"


def cases_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Case indicator with parsed dates and the 2020-03-01 seed, bounded to March to October 2020."""
    return cases_indicator(spark, tables, CASES_PERIOD).orderBy("date")


def cases_seeded(spark: SparkSession, tables: str) -> DataFrame:
    """Case indicator with parsed dates and the 2020-03-01 seed row when missing; no period bound."""
    return seeded_cases(read_table(spark, tables, "case_counts"))


def case_dates_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Each case row's date text next to the date it names (NULL when it names none)."""
    c = read_table(spark, tables, "case_counts")
    return c.select(
        F.col("date").alias("date_text"), parse_loose_date("date").alias("case_date"), F.col("positive").cast("bigint")
    )


def cases_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative and new cases per date as a long table, seeded but not date-bounded."""
    s = seeded_cases(read_table(spark, tables, "case_counts"))
    return to_long(
        s, ["date"], {CASES_TOTAL_LABEL: "positive", CASES_NEW_LABEL: "positive_increase"}, "metric", "number", "bigint"
    )


def pickup_dates_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct pickup text of the taxi table and the calendar date it writes."""
    y = read_table(spark, tables, "yellow_trips")
    texts = y.select(F.col("tpep_pickup_datetime").alias("pickup_text")).where(F.col("pickup_text").isNotNull()).distinct()
    return texts.select("pickup_text", parse_pickup_date("pickup_text").alias("pickup_date"))


def reading_dates_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct turnstile date text and the date it writes as MM/dd/yyyy."""
    r = read_table(spark, tables, "turnstile_readings")
    texts = r.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_mdy_date("date_text").alias("reading_date"))


def calendar_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Weekday and month numbers and labels of every date that has turnstile readings."""
    r = read_table(spark, tables, "turnstile_readings")
    texts = r.select("date").distinct()
    dates = texts.select(parse_mdy_date("date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select(
        "date",
        weekday_no("date").alias("weekday_no"),
        weekday_label(weekday_no("date")).alias("weekday"),
        month_no("date").alias("month_no"),
        month_label(month_no("date")).alias("month"),
    )


def trips_in_period(spark: SparkSession, tables: str) -> DataFrame:
    """Taxi trips with a valid pickup date in March to June 2020, one row per kept trip."""
    t = taxi_pickups(read_table(spark, tables, "yellow_trips"), [TRIPS_CURRENT])
    return t.select("tpep_pickup_datetime", "pickup_date", "passenger_count")


def hub_flights(spark: SparkSession, tables: str) -> DataFrame:
    """Flights whose origin or destination is KJFK, KLGA or KEWR, over all dates."""
    return hub_flight_rows(read_table(spark, tables, "flight_list"))


def counter_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid turnstile reading with its increment over the device's previous reading."""
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"))
    return d.select("ca", "unit", "scp", "reading_time", "entries", "delta")


def counter_deltas_plausible(spark: SparkSession, tables: str) -> DataFrame:
    """Turnstile readings whose increment is strictly between 0 and 6000."""
    d = counter_deltas(spark, tables)
    return plausible(d, "delta", PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
