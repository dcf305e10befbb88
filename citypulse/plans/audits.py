"""Audits of the raw inputs and of the daily method: what a job drops, repeats,
rejects or cannot match, sized so the effect on the series can be judged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.functions.dates import Period, parse_loose_date, parse_mdy_date, parse_pickup_time
from citypulse.operators.indicator import parsed_cases
from citypulse.operators.events import NYC_HUBS, touches
from citypulse.plans.series import (
    LONG_CURRENT,
    MODE_PERIODS,
    MODES,
    cases_indicator,
    flight_days,
    mode_daily,
    reading_deltas,
)
from citypulse.sources.tables import RAW_SCHEMAS, read_table
from citypulse.workspace import new_output_dir

# Trip sources and their pickup-text column.
TRIP_SOURCES = {"yellow": ("yellow_trips", "tpep_pickup_datetime"), "fhv": ("fhv_trips", "pickup_datetime")}
SOURCE_YEARS = Period.of("2019-01-01", "2020-12-31")


def quarantine_reason(text_col: str, years: Period = SOURCE_YEARS):
    """'null', 'invalid' or 'out_of_range' for a pickup text a daily job cannot place; NULL otherwise."""
    ts = parse_pickup_time(text_col)
    return (
        F.when(F.col(text_col).isNull(), F.lit("null"))
        .when(ts.isNull(), F.lit("invalid"))
        .when(~years.contains(F.to_date(ts)), F.lit("out_of_range"))
    )


def trip_timestamp_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Rows per trip table and reason whose pickup cannot be placed in 2019-2020; rejects are written aside.

    The rejected rows, with all their columns and the reason, go to one table
    per source under a new folder; the counts are taken from what was written.
    """
    root = output or new_output_dir(spark, "trip_timestamp_quarantine")
    counts = []
    for source, (table, text_col) in TRIP_SOURCES.items():
        df = read_table(spark, tables, table)
        rejected = df.withColumn("reason", quarantine_reason(text_col)).where(F.col("reason").isNotNull())
        path = f"{root}/{source}"
        rejected.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        counts.append(stored.groupBy(F.lit(source).alias("source"), "reason").agg(F.count(F.lit(1)).alias("rows")))
    return counts[0].unionByName(counts[1])


def trip_duplicates_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup date, all taxi rows, distinct rows and the repeats between them.

    Rows are compared on every column (NULLs equal).  Each distinct row is
    counted once by a group-by over all columns, which combines repeats map-side.
    """
    y = read_table(spark, tables, "yellow_trips")
    cols = y.columns
    per_row = y.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    dated = per_row.withColumn("pickup_date", F.to_date(parse_pickup_time("tpep_pickup_datetime"))).where(
        F.col("pickup_date").isNotNull()
    )
    g = dated.groupBy("pickup_date").agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def counter_anomalies(spark: SparkSession, tables: str, low: int = 0, high: int = 6000) -> DataFrame:
    """Per turnstile device: readings, and how many increments are first, zero, negative, large or kept."""
    d = reading_deltas(read_table(spark, tables, "turnstile_readings"))
    x = F.col("delta")
    return d.groupBy("ca", "unit", "scp").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(x.isNull()).alias("first"),
        F.count_if(x == 0).alias("zero"),
        F.count_if(x < 0).alias("negative"),
        F.count_if(x >= high).alias("large"),
        F.count_if((x > low) & (x < high)).alias("kept"),
    )


def device_outage_days(spark: SparkSession, tables: str, period: Period = LONG_CURRENT) -> DataFrame:
    """(device, date) pairs in the period on which a device that reports in it sent no reading.

    Only the gaps are generated: each device's reading dates are ordered and the
    days between consecutive ones (and before the first, after the last) are
    expanded, so the work follows readings and gaps, never devices times days.
    """
    r = read_table(spark, tables, "turnstile_readings").select("ca", "unit", "scp", parse_mdy_date("date").alias("d"))
    days = r.where(period.contains("d")).distinct()
    w = Window.partitionBy("ca", "unit", "scp").orderBy("d")
    start, end = F.lit(period.start), F.lit(period.end)
    with_prev = days.withColumns({"prev": F.lag("d").over(w), "next": F.lead("d").over(w)})
    before = F.when(
        F.col("prev").isNull() & (F.col("d") > start), F.sequence(start, F.date_sub("d", 1))
    ).when(F.datediff("d", "prev") > 1, F.sequence(F.date_add("prev", 1), F.date_sub("d", 1)))
    after = F.when(F.col("next").isNull() & (F.col("d") < end), F.sequence(F.date_add("d", 1), end))
    gaps = F.concat(F.coalesce(before, F.array().cast("array<date>")), F.coalesce(after, F.array().cast("array<date>")))
    return with_prev.select("ca", "unit", "scp", F.explode(gaps).alias("date"))


def indicator_unmatched_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days of each 2020 mode series that have no case row and so fall out of the case join."""
    ind = cases_indicator(spark, tables).select("date")
    parts = []
    for mode in MODES:
        current = MODE_PERIODS[mode][1]
        s = mode_daily(spark, tables, mode, current)
        parts.append(s.join(ind, "date", "left_anti").select(F.lit(mode).alias("mode"), "date", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def case_increase_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each case row with the change in cumulative count since the previous date, and whether it matches.

    The case table has one row per date, so ordering it is a single small task.
    """
    c = parsed_cases(read_table(spark, tables, "case_counts"))
    w = Window.orderBy("date")
    prev = F.lag("positive").over(w)
    out = c.withColumn("previous", prev).withColumn("derived", F.col("positive") - F.col("previous"))
    return out.select(
        "date", "positive", "positive_increase", "derived",
        F.when(F.col("derived").isNotNull(), F.col("derived") == F.col("positive_increase")).alias("consistent"),
    )


def cases_weekly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly new cases (weeks from Monday) and their ratio to the previous calendar week."""
    c = parsed_cases(read_table(spark, tables, "case_counts"))
    weeks = c.groupBy(F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("positive_increase").alias("new_cases")
    )
    prev = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("new_cases").alias("_prev"))
    j = weeks.join(prev, "week_start", "left")
    return j.select(
        "week_start", "days", "new_cases",
        F.when(F.col("_prev") != 0, F.col("new_cases") / F.col("_prev")).alias("growth"),
    )


def flights_distinct_aircraft_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per 2020 date, hub flights and the exact number of distinct aircraft among them."""
    f = flight_days(read_table(spark, tables, "flight_list").select("day", "origin", "destination", "icao24"), [LONG_CURRENT])
    t = f.where(touches(["origin", "destination"], NYC_HUBS))
    return t.groupBy(F.col("flight_date").alias("date")).agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("icao24").alias("aircraft")
    )


def raw_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and NULLs per documented column of each raw table; a missing or mistyped column fails.

    One aggregation pass per table; NaN counts as a value, not as NULL.
    """
    parts = []
    for name, columns in RAW_SCHEMAS.items():
        df = read_table(spark, tables, name)
        names = [c for c, _ in columns]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_v{i}") for i, c in enumerate(names)])
        stack = ", ".join(f"'{c}', _rows - _v{i}" for i, c in enumerate(names))
        long = agg.selectExpr("_rows", f"stack({len(names)}, {stack}) AS (column_name, nulls)")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"), "nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
