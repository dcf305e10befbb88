"""Report tables: the tables behind the year-over-year, against-cases and
weekday-profile charts.

Each report starts from the daily series of ``citypulse.plans.series``, so it
runs over the whole input tables; the series are small (one row per day), so
every step after them is cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.align import align_calendar, align_position
from citypulse.operators.indicator import with_indicator
from citypulse.operators.profile import weekday_profile, weekday_totals
from citypulse.operators.reshape import to_long
from citypulse.plans.records import CASES_TOTAL_LABEL
from citypulse.plans.series import (
    LONG_BASELINE,
    LONG_CURRENT,
    SERIES_BUILDERS,
    SERIES_SCHEMAS,
    cases_indicator,
    ridership_daily,
    ridership_series_current,
    taxi_series_baseline,
)
from citypulse.sources.tables import read_table
from citypulse.sources.text import read_series, write_series
from citypulse.workspace import checkpoint_dir, new_output_dir

CURRENT_YEAR = 2020

# Series labels of the long year-over-year tables.
FLIGHT_LABELS = ("2020 flight number", "2019 flight number")
RIDERSHIP_LABELS = ("2020 MTA ridership number", "2019 MTA ridership number")
TRIP_LABELS = ("2020 order number", "2019 order number")
PASSENGER_LABELS = ("2020 average passengers number", "2019 average passengers number")


def _calendar(current, baseline, cur_date, cur_val, base_date, base_val, carry=(), how="full"):
    return align_calendar(current, baseline, CURRENT_YEAR, cur_date, cur_val, base_date, base_val, carry, how)


#: Gives a daily series by its name, with the columns of ``SERIES_SCHEMAS``.
Series = Callable[[str], DataFrame]


def _built(spark: SparkSession, tables: str) -> Series:
    return lambda name: SERIES_BUILDERS[name](spark, tables)


def _ridership_both_years(spark: SparkSession, tables: str) -> Series:
    """Both years' daily entries, counted together once and saved, as the readings are costly to sort."""
    checkpoint_dir(spark)
    daily = ridership_daily(read_table(spark, tables, "turnstile_readings"), [LONG_BASELINE, LONG_CURRENT]).checkpoint()
    current = with_indicator(daily.where(LONG_CURRENT.contains("date")), cases_indicator(spark, tables))
    return {
        "mta_2020": current.select(F.col("date").alias("date2020"), F.col("count").alias("count2020"), "positive"),
        "mta_2019": daily.where(LONG_BASELINE.contains("date")).select("date", F.col("count").alias("count2019")),
    }.__getitem__


# ---------------------------------------------------------------- alignment


def flights_align_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """2020 and 2019 daily hub flights side by side, paired by month and day."""
    return _calendar(
        _built(spark, tables)("flight_2020"), _built(spark, tables)("flight_2019"),
        "date2020", "count2020", "date", "count2019", ["positive"],
    )


def flights_align_position(spark: SparkSession, tables: str) -> DataFrame:
    """2020 and 2019 daily hub flights side by side, paired by rank of date."""
    return align_position(
        _built(spark, tables)("flight_2020"), _built(spark, tables)("flight_2019"),
        "date2020", "count2020", "date", "count2019", ["positive"],
    )


# ---------------------------------------------------------------- year over year


def flights_yoy_table(series: Series) -> DataFrame:
    """Hub flights 2020 against 2019 by calendar day, long form (date, year, count)."""
    a = _calendar(series("flight_2020"), series("flight_2019"), "date2020", "count2020", "date", "count2019")
    return to_long(a, ["date"], {FLIGHT_LABELS[0]: "current", FLIGHT_LABELS[1]: "baseline"}, "year", "count", "bigint")


def flights_yoy(spark: SparkSession, tables: str) -> DataFrame:
    """Hub flights 2020 against 2019 by calendar day, long form (date, year, count)."""
    return flights_yoy_table(_built(spark, tables))


def ridership_yoy_table(series: Series) -> DataFrame:
    """Turnstile entries 2020 against 2019 by calendar day, long form (date, year, count)."""
    a = _calendar(series("mta_2020"), series("mta_2019"), "date2020", "count2020", "date", "count2019")
    return to_long(a, ["date"], {RIDERSHIP_LABELS[0]: "current", RIDERSHIP_LABELS[1]: "baseline"}, "year", "count", "bigint")


def ridership_yoy(spark: SparkSession, tables: str) -> DataFrame:
    """Turnstile entries 2020 against 2019 by calendar day, long form (date, year, count)."""
    return ridership_yoy_table(_ridership_both_years(spark, tables))


def fhv_yoy_with_cases_table(series: Series) -> DataFrame:
    """For-hire trips 2020 and 2019 with cumulative cases as a third series, long form."""
    a = _calendar(
        series("fhv_2020"), series("fhv_2019"),
        "date2020", "count2020", "date2019", "count2019", ["positive"],
    )
    values = {TRIP_LABELS[0]: "current", TRIP_LABELS[1]: "baseline", CASES_TOTAL_LABEL: "positive"}
    return to_long(a, ["date"], values, "type", "number", "bigint")


def fhv_yoy_with_cases(spark: SparkSession, tables: str) -> DataFrame:
    """For-hire trips 2020 and 2019 with cumulative cases as a third series, long form."""
    return fhv_yoy_with_cases_table(_built(spark, tables))


def taxi_yoy_with_cases_table(series: Series) -> DataFrame:
    """Yellow-taxi trips 2020 and 2019 with cumulative cases as a third series, long form."""
    a = _calendar(
        series("taxi_2020"), series("taxi_2019"),
        "date2020", "count2020", "date2019", "count2019", ["positive"],
    )
    values = {TRIP_LABELS[0]: "current", TRIP_LABELS[1]: "baseline", CASES_TOTAL_LABEL: "positive"}
    return to_long(a, ["date"], values, "type", "number", "bigint")


def taxi_yoy_with_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow-taxi trips 2020 and 2019 with cumulative cases as a third series, long form."""
    return taxi_yoy_with_cases_table(_built(spark, tables))


def passengers_yoy_table(series: Series) -> DataFrame:
    """Mean passengers per taxi trip, 2020 against 2019 by calendar day, long form."""
    a = _calendar(
        series("taxi_2020"), series("taxi_2019"),
        "date2020", "avg2020", "date2019", "avg2019",
    )
    values = {PASSENGER_LABELS[0]: "current", PASSENGER_LABELS[1]: "baseline"}
    return to_long(a, ["date"], values, "type", "number", "double")


def passengers_yoy(spark: SparkSession, tables: str) -> DataFrame:
    """Mean passengers per taxi trip, 2020 against 2019 by calendar day, long form."""
    return passengers_yoy_table(_built(spark, tables))


# ---------------------------------------------------------------- against cases


def flights_vs_cases_table(series: Series) -> DataFrame:
    """Per 2020 day: hub flights in 2020 and on the same calendar day of 2019, and cumulative cases."""
    a = _calendar(
        series("flight_2020"), series("flight_2019"),
        "date2020", "count2020", "date", "count2019", ["positive"], how="left",
    )
    return a.select(
        "date", F.col("current").alias("count2020"), F.col("baseline").alias("count2019"), "positive"
    ).orderBy("positive", "date")


def flights_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Per 2020 day: hub flights in 2020 and on the same calendar day of 2019, and cumulative cases."""
    return flights_vs_cases_table(_built(spark, tables))


def ridership_vs_cases_table(series: Series) -> DataFrame:
    """Per 2020 day: turnstile entries in 2020 and on the same calendar day of 2019, and cumulative cases."""
    a = _calendar(series("mta_2020"), series("mta_2019"), "date2020", "count2020", "date", "count2019", ["positive"], how="left")
    return a.select(
        "date", F.col("current").alias("count2020"), F.col("baseline").alias("count2019"), "positive"
    ).orderBy("positive", "date")


def ridership_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Per 2020 day: turnstile entries in 2020 and on the same calendar day of 2019, and cumulative cases."""
    return ridership_vs_cases_table(_ridership_both_years(spark, tables))


def fhv_vs_cases_table(series: Series) -> DataFrame:
    """For-hire trips per 2020 day next to cumulative cases, ordered by case count."""
    return series("fhv_2020").orderBy("positive", "date2020")


def fhv_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """For-hire trips per 2020 day next to cumulative cases, ordered by case count."""
    return fhv_vs_cases_table(_built(spark, tables))


def taxi_vs_cases_table(series: Series) -> DataFrame:
    """Taxi trips and mean passengers per 2020 day next to cumulative cases, ordered by case count."""
    return series("taxi_2020").orderBy("positive", "date2020")


def taxi_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Taxi trips and mean passengers per 2020 day next to cumulative cases, ordered by case count."""
    return taxi_vs_cases_table(_built(spark, tables))


def passengers_vs_cases_table(series: Series) -> DataFrame:
    """Mean passengers per taxi trip per 2020 day next to cumulative cases, ordered by case count."""
    return series("taxi_2020").select("date2020", "avg2020", "positive").orderBy("positive", "date2020")


def passengers_vs_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Mean passengers per taxi trip per 2020 day next to cumulative cases, ordered by case count."""
    return passengers_vs_cases_table(_built(spark, tables))


# ---------------------------------------------------------------- weekday profile


def ridership_weekday_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum and number of 2020 daily turnstile totals per (month, weekday), Monday = 0."""
    return weekday_totals(ridership_series_current(spark, tables), "date2020", "count2020")


def ridership_weekday_profile_table(series: Series) -> DataFrame:
    """Mean daily 2020 turnstile entries per month and weekday, labelled, in calendar order."""
    return weekday_profile(series("mta_2020"), "date2020", "count2020", "avg_ridership")


def ridership_weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean daily 2020 turnstile entries per month and weekday, labelled, in calendar order."""
    return ridership_weekday_profile_table(_built(spark, tables))


def weekday_profile_head(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the calendar-ordered weekday profile, for a quick look."""
    return ridership_weekday_profile(spark, tables).limit(n)


# ---------------------------------------------------------------- save and reload


def series_write_read(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the 2019 taxi series as headered text to a new folder and load it back typed."""
    path = output or new_output_dir(spark, "series_write_read")
    write_series(taxi_series_baseline(spark, tables), path, order_by="date2019")
    return read_series(spark, path, SERIES_SCHEMAS["taxi_2019"]).orderBy("date2019")
