"""The outside indicator: one row per date with a cumulative and a daily count.

Prepared once, it is small (one row per day of a bounded period) and is
broadcast into each join with a daily series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.dates import Period, parse_loose_date

INDICATOR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("positive", T.LongType(), True),
        T.StructField("positive_increase", T.LongType(), True),
    ]
)

# The row added so that the first day of the period survives the date join:
# on 1 March 2020 the published case table had no row yet, and its count was 0.
DEFAULT_SEED = (_dt.date(2020, 3, 1), 0, 0)


def parsed_cases(cases: DataFrame, date: str = "date") -> DataFrame:
    """(date, positive, positive_increase) with the date text parsed; unparsable dates dropped."""
    return cases.select(
        parse_loose_date(F.col(date)).alias("date"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("positive_increase").cast("bigint").alias("positive_increase"),
    ).where(F.col("date").isNotNull())


def seed_rows(df: DataFrame, seed: DataFrame, key: str = "date") -> DataFrame:
    """Add the seed rows whose key is absent from ``df``; existing rows are never replaced.

    Seeding twice equals seeding once.
    """
    missing = seed.join(df.select(key).distinct(), key, "left_anti")
    return df.unionByName(missing)


def seed_frame(spark: SparkSession, seed=DEFAULT_SEED) -> DataFrame:
    return spark.createDataFrame([seed], INDICATOR_SCHEMA)


def seeded_cases(cases: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Parsed indicator plus the seed row when its date is missing; no period bound."""
    parsed = parsed_cases(cases)
    return seed_rows(parsed, seed_frame(cases.sparkSession, seed))


def prepare_indicator(cases: DataFrame, period: Period, seed=DEFAULT_SEED) -> DataFrame:
    """Parsed, seeded and bounded indicator, ready to join on date."""
    return seeded_cases(cases, seed).where(period.contains("date"))


def with_indicator(series: DataFrame, indicator: DataFrame, on: str = "date", value: str = "positive") -> DataFrame:
    """Inner join of a daily series to the indicator's cumulative value on date.

    The indicator is bounded to a period (one row per day of it), so Spark's
    size check broadcasts it and the series is not shuffled for the join; a
    side over ``spark.sql.autoBroadcastJoinThreshold`` would take a shuffle join
    instead.  Days without an indicator row are dropped.
    """
    ind = indicator.select(F.col("date").alias(on), F.col(value))
    return series.join(ind, on, "inner")
