"""The daily series of each mode, and the prepared case indicator.

Four modes are reduced to one row per day:

* ``taxi``: yellow-taxi trips per pickup date, with the mean passenger count;
* ``fhv``: for-hire-vehicle trips per pickup date;
* ``flight``: flights touching KJFK, KLGA or KEWR per flight date;
* ``subway``: turnstile entries per reading date, from cumulative counters.

Each mode has a baseline year (2019) and a current year (2020) in its own
period: March to June for trips, March to October for flights and turnstiles.
The current year is joined to the cumulative case count of each day.  The
``*_daily_baseline`` and ``*_daily_with_cases`` jobs write their series as
headered text to a new folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.dates import (
    Period,
    parse_day_text,
    parse_mdy_date,
    parse_pickup_date,
    reading_time,
    text_date_prefilter,
)
from citypulse.operators.counters import DEVICE_KEY, counter_deltas, daily_sum, plausible
from citypulse.operators.events import NYC_HUBS, daily_count, daily_count_mean, touches
from citypulse.operators.indicator import prepare_indicator, with_indicator
from citypulse.sources.tables import read_table
from citypulse.sources.text import read_series, write_series
from citypulse.workspace import new_output_dir

TRIPS_BASELINE = Period.spring(2019)
TRIPS_CURRENT = Period.spring(2020)
LONG_BASELINE = Period.march_october(2019)
LONG_CURRENT = Period.march_october(2020)
CASES_PERIOD = Period.march_october(2020)

# Turnstile increments are kept when strictly between these bounds.
PLAUSIBLE_LOW, PLAUSIBLE_HIGH = 0, 6000

MODES = ("taxi", "fhv", "flight", "subway")
MODE_PERIODS = {
    "taxi": (TRIPS_BASELINE, TRIPS_CURRENT),
    "fhv": (TRIPS_BASELINE, TRIPS_CURRENT),
    "flight": (LONG_BASELINE, LONG_CURRENT),
    "subway": (LONG_BASELINE, LONG_CURRENT),
}


# ---------------------------------------------------------------- row level


def taxi_pickups(
    yellow: DataFrame, periods: Sequence[Period] | None = None, columns: Sequence[str] = ("passenger_count",)
) -> DataFrame:
    """``pickup_date`` and ``columns`` of trips with a valid pickup, optionally in periods."""
    text = F.col("tpep_pickup_datetime")
    df = yellow.select("tpep_pickup_datetime", *columns)
    if periods:
        df = df.where(_any([text_date_prefilter(text, p) for p in periods]))
    df = df.select(parse_pickup_date(text).alias("pickup_date"), *columns, "tpep_pickup_datetime")
    if periods:
        return df.where(_any([p.contains("pickup_date") for p in periods]))
    return df.where(F.col("pickup_date").isNotNull())


def hire_pickups(fhv: DataFrame, periods: Sequence[Period] | None = None) -> DataFrame:
    """(pickup_date) of for-hire trips with a valid pickup, optionally in periods."""
    text = F.col("pickup_datetime")
    df = fhv
    if periods:
        df = df.where(_any([text_date_prefilter(text, p) for p in periods]))
    df = df.withColumn("pickup_date", parse_pickup_date(text))
    if periods:
        return df.where(_any([p.contains("pickup_date") for p in periods]))
    return df.where(F.col("pickup_date").isNotNull())


def flight_days(flights: DataFrame, periods: Sequence[Period] | None = None) -> DataFrame:
    """Flights with their flight date parsed, optionally in periods."""
    df = flights
    if periods:
        df = df.where(_any([text_date_prefilter("day", p) for p in periods]))
    df = df.withColumn("flight_date", parse_day_text("day"))
    if periods:
        return df.where(_any([p.contains("flight_date") for p in periods]))
    return df.where(F.col("flight_date").isNotNull())


def hub_flight_rows(flights: DataFrame, hubs: Sequence[str] = NYC_HUBS) -> DataFrame:
    """Flights whose origin or destination is a hub, one row each, over all dates."""
    return flights.where(touches(["origin", "destination"], hubs)).select(
        "icao24", "callsign", "origin", "destination", "day"
    )


def timed_readings(readings: DataFrame, value: str = "entries", extra: Sequence[str] = ()) -> DataFrame:
    """Device key, reading date and time, and the counter; rows with invalid date or time dropped."""
    return readings.select(
        *DEVICE_KEY,
        *extra,
        parse_mdy_date("date").alias("reading_date"),
        reading_time("date", "time").alias("reading_time"),
        F.col(value),
    ).where(F.col("reading_time").isNotNull())


def reading_deltas(
    readings: DataFrame, value: str = "entries", extra: Sequence[str] = (), periods: Sequence[Period] | None = None
) -> DataFrame:
    """Every valid reading with ``delta``: its counter minus the device's previous one.

    With ``periods``, only readings in the months overlapping them are returned
    (each increment still taken over the whole history), so jobs about a
    period sort only that period's readings.
    """
    spans = [(p.start, p.end) for p in periods] if periods else None
    return counter_deltas(timed_readings(readings, value, extra), DEVICE_KEY, "reading_time", value, spans=spans)


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


# ---------------------------------------------------------------- daily series
# Each returns (date, count[, mean]) with one row per day that has data.


def _periods(period: Period | Sequence[Period]) -> list[Period]:
    return [period] if isinstance(period, Period) else list(period)


def taxi_daily(yellow: DataFrame, period: Period | Sequence[Period]) -> DataFrame:
    trips = taxi_pickups(yellow, _periods(period))
    return daily_count_mean(trips, "pickup_date", "passenger_count").withColumnRenamed("pickup_date", "date")


def hire_daily(fhv: DataFrame, period: Period | Sequence[Period]) -> DataFrame:
    f = fhv.select("pickup_datetime")
    return daily_count(hire_pickups(f, _periods(period)), "pickup_date").withColumnRenamed("pickup_date", "date")


def flights_daily(flights: DataFrame, period: Period | Sequence[Period], hubs: Sequence[str] = NYC_HUBS) -> DataFrame:
    f = flight_days(flights.select("day", "origin", "destination"), _periods(period))
    return daily_count(f.where(touches(["origin", "destination"], hubs)), "flight_date").withColumnRenamed(
        "flight_date", "date"
    )


def ridership_daily(
    readings: DataFrame,
    period: Period | Sequence[Period],
    value: str = "entries",
    low: int = PLAUSIBLE_LOW,
    high: int = PLAUSIBLE_HIGH,
) -> DataFrame:
    """Sum of plausible counter increments per reading date; the window runs before any filter."""
    periods = _periods(period)
    d = reading_deltas(readings, value, periods=periods)
    kept = plausible(d.where(_any([p.contains("reading_date") for p in periods])), "delta", low, high)
    return daily_sum(kept, "reading_date", "delta").withColumnRenamed("reading_date", "date")


def mode_daily(spark: SparkSession, tables: str, mode: str, period: Period | Sequence[Period]) -> DataFrame:
    """(date, count) of one mode in one or more periods (one scan), before any case join."""
    if mode == "taxi":
        return taxi_daily(read_table(spark, tables, "yellow_trips"), period).select("date", "count")
    if mode == "fhv":
        return hire_daily(read_table(spark, tables, "fhv_trips"), period)
    if mode == "flight":
        return flights_daily(read_table(spark, tables, "flight_list"), period)
    if mode == "subway":
        return ridership_daily(read_table(spark, tables, "turnstile_readings"), period)
    raise ValueError(f"unknown mode {mode!r}")


def cases_indicator(spark: SparkSession, tables: str, period: Period = CASES_PERIOD) -> DataFrame:
    return prepare_indicator(read_table(spark, tables, "case_counts"), period)


# ---------------------------------------------------------------- named series


def taxi_series_baseline(spark: SparkSession, tables: str) -> DataFrame:
    s = taxi_daily(read_table(spark, tables, "yellow_trips"), TRIPS_BASELINE)
    return s.select(F.col("date").alias("date2019"), F.col("count").alias("count2019"), F.col("mean").alias("avg2019"))


def taxi_series_current(spark: SparkSession, tables: str) -> DataFrame:
    s = with_indicator(taxi_daily(read_table(spark, tables, "yellow_trips"), TRIPS_CURRENT), cases_indicator(spark, tables))
    return s.select(
        F.col("date").alias("date2020"), F.col("count").alias("count2020"), F.col("mean").alias("avg2020"), "positive"
    )


def hire_series_baseline(spark: SparkSession, tables: str) -> DataFrame:
    s = hire_daily(read_table(spark, tables, "fhv_trips"), TRIPS_BASELINE)
    return s.select(F.col("date").alias("date2019"), F.col("count").alias("count2019"))


def hire_series_current(spark: SparkSession, tables: str) -> DataFrame:
    s = with_indicator(hire_daily(read_table(spark, tables, "fhv_trips"), TRIPS_CURRENT), cases_indicator(spark, tables))
    return s.select(F.col("date").alias("date2020"), F.col("count").alias("count2020"), "positive")


def flights_series_baseline(spark: SparkSession, tables: str) -> DataFrame:
    s = flights_daily(read_table(spark, tables, "flight_list"), LONG_BASELINE)
    return s.select("date", F.col("count").alias("count2019"))


def flights_series_current(spark: SparkSession, tables: str) -> DataFrame:
    s = with_indicator(flights_daily(read_table(spark, tables, "flight_list"), LONG_CURRENT), cases_indicator(spark, tables))
    return s.select(F.col("date").alias("date2020"), F.col("count").alias("count2020"), "positive")


def ridership_series_baseline(spark: SparkSession, tables: str) -> DataFrame:
    s = ridership_daily(read_table(spark, tables, "turnstile_readings"), LONG_BASELINE)
    return s.select("date", F.col("count").alias("count2019"))


def ridership_series_current(spark: SparkSession, tables: str) -> DataFrame:
    s = with_indicator(
        ridership_daily(read_table(spark, tables, "turnstile_readings"), LONG_CURRENT), cases_indicator(spark, tables)
    )
    return s.select(F.col("date").alias("date2020"), F.col("count").alias("count2020"), "positive")


SERIES_SCHEMAS = {
    "taxi_2019": "date2019 date, count2019 bigint, avg2019 double",
    "taxi_2020": "date2020 date, count2020 bigint, avg2020 double, positive bigint",
    "fhv_2019": "date2019 date, count2019 bigint",
    "fhv_2020": "date2020 date, count2020 bigint, positive bigint",
    "flight_2019": "date date, count2019 bigint",
    "flight_2020": "date2020 date, count2020 bigint, positive bigint",
    "mta_2019": "date date, count2019 bigint",
    "mta_2020": "date2020 date, count2020 bigint, positive bigint",
}

SERIES_BUILDERS = {
    "taxi_2019": taxi_series_baseline,
    "taxi_2020": taxi_series_current,
    "fhv_2019": hire_series_baseline,
    "fhv_2020": hire_series_current,
    "flight_2019": flights_series_baseline,
    "flight_2020": flights_series_current,
    "mta_2019": ridership_series_baseline,
    "mta_2020": ridership_series_current,
}


def save_series(spark: SparkSession, series: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write ``series`` sorted by its date to a new folder and return it as read back."""
    schema = T._parse_datatype_string(SERIES_SCHEMAS[name])
    date_col = schema.fields[0].name
    path = output or new_output_dir(spark, name)
    write_series(series, path, order_by=date_col)
    return read_series(spark, path, schema).orderBy(date_col)


def taxi_daily_baseline(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily yellow-taxi trips and mean passengers, 1 March to 30 June 2019, written and returned."""
    return save_series(spark, SERIES_BUILDERS["taxi_2019"](spark, tables), "taxi_2019", output)


def taxi_daily_with_cases(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily yellow-taxi trips and mean passengers, March to June 2020, next to cumulative cases."""
    return save_series(spark, SERIES_BUILDERS["taxi_2020"](spark, tables), "taxi_2020", output)


def fhv_daily_baseline(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily for-hire trips, 1 March to 30 June 2019, written and returned."""
    return save_series(spark, SERIES_BUILDERS["fhv_2019"](spark, tables), "fhv_2019", output)


def fhv_daily_with_cases(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily for-hire trips, March to June 2020, next to cumulative cases."""
    return save_series(spark, SERIES_BUILDERS["fhv_2020"](spark, tables), "fhv_2020", output)


def flights_daily_baseline(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily flights touching KJFK, KLGA or KEWR, March to October 2019."""
    return save_series(spark, SERIES_BUILDERS["flight_2019"](spark, tables), "flight_2019", output)


def flights_daily_with_cases(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily flights touching the hubs, March to October 2020, next to cumulative cases."""
    return save_series(spark, SERIES_BUILDERS["flight_2020"](spark, tables), "flight_2020", output)


def ridership_daily_baseline(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily turnstile entries, March to October 2019, from cumulative counters."""
    return save_series(spark, SERIES_BUILDERS["mta_2019"](spark, tables), "mta_2019", output)


def ridership_daily_with_cases(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Daily turnstile entries, March to October 2020, next to cumulative cases."""
    return save_series(spark, SERIES_BUILDERS["mta_2020"](spark, tables), "mta_2020", output)


def all_modes_daily(spark: SparkSession, tables: str, which: slice = slice(None)) -> DataFrame:
    """(mode, date, count) of every mode over its baseline and current periods, or over some of them.

    Each mode's table is scanned once for both years; turnstile increments are
    computed once over the whole history.
    """
    parts = [
        mode_daily(spark, tables, m, MODE_PERIODS[m][which]).select(F.lit(m).alias("mode"), "date", "count") for m in MODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def both_years(daily: DataFrame, *keys: str) -> DataFrame:
    """Pair the days of both years by month and day: ``keys``, ``date`` (2020), ``current`` and ``baseline``.

    ``daily`` has ``date`` and ``count`` in either year's period; days that only
    2019 has are left out.  One pass over the daily rows, without a join.
    """
    now = F.year("date") == LONG_CURRENT.year
    return daily.groupBy(*keys, F.month("date").alias("_month"), F.dayofmonth("date").alias("_day")).agg(
        F.max(F.when(now, F.col("date"))).alias("date"),
        F.max(F.when(now, F.col("count"))).alias("current"),
        F.max(F.when(~now, F.col("count"))).alias("baseline"),
    ).where("date is not null").select(*keys, "date", "current", "baseline")


def in_mode_period(which: int) -> Column:
    """True when ``date`` lies in the row's mode's baseline (0) or current (1) period."""
    cond = None
    for m in MODES:
        c = (F.col("mode") == m) & MODE_PERIODS[m][which].contains("date")
        cond = c if cond is None else cond | c
    return cond
