"""All report tables in one run, from daily series that are saved once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.plans import reports
from citypulse.plans.records import cases_trend
from citypulse.plans.refresh import refresh_all
from citypulse.plans.series import SERIES_SCHEMAS
from citypulse.sources.text import read_series, write_series
from citypulse.workspace import new_output_dir

LABEL_COLUMNS = ("year", "type", "metric")  # name the row's series in long tables


def report_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Each report by its name; the daily series are saved first and read from there."""
    saved = refresh_all(spark, tables)

    def series(name: str) -> DataFrame:
        return read_series(spark, saved[name], SERIES_SCHEMAS[name])

    return {
        "cases_trend": cases_trend(spark, tables),
        "flights_yoy": reports.flights_yoy_table(series),
        "flights_vs_cases": reports.flights_vs_cases_table(series),
        "ridership_yoy": reports.ridership_yoy_table(series),
        "ridership_vs_cases": reports.ridership_vs_cases_table(series),
        "ridership_weekday_profile": reports.ridership_weekday_profile_table(series),
        "fhv_vs_cases": reports.fhv_vs_cases_table(series),
        "fhv_yoy_with_cases": reports.fhv_yoy_with_cases_table(series),
        "taxi_vs_cases": reports.taxi_vs_cases_table(series),
        "passengers_vs_cases": reports.passengers_vs_cases_table(series),
        "taxi_yoy_with_cases": reports.taxi_yoy_with_cases_table(series),
        "passengers_yoy": reports.passengers_yoy_table(series),
    }


def stacked(table: DataFrame, report: str) -> DataFrame:
    """One row for each number of a report: ``(report, item, series, value)``."""
    dates = [f.name for f in table.schema if isinstance(f.dataType, T.DateType)]
    item = F.date_format(dates[0], "yyyy-MM-dd") if dates else F.concat_ws(" ", "month", "weekday")
    label = next((F.col(c) for c in LABEL_COLUMNS if c in table.columns), None)
    numbers = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType)]
    values = [F.struct((F.lit(n) if label is None else label).alias("series"), F.col(n).cast("double").alias("value")) for n in numbers]
    return table.select(F.lit(report).alias("report"), item.alias("item"), F.inline(F.array(*values)))


def report_tables_all(spark: SparkSession, tables: str) -> DataFrame:
    """Write every report table as headered text to a folder of its own, and return them stacked."""
    folder = new_output_dir(spark, "report_tables")
    parts = []
    for name, table in report_tables(spark, tables).items():
        write_series(table, f"{folder}/{name}")
        parts.append(stacked(read_series(spark, f"{folder}/{name}", table.schema), name))
    return reduce(DataFrame.unionByName, parts)
