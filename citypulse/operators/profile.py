"""Calendar profile: a daily series summarised per (month, weekday)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.dates import month_label, month_no, weekday_label, weekday_no


def weekday_totals(series: DataFrame, date: str = "date", measure: str = "count") -> DataFrame:
    """(month_no, weekday_no, total, days): sum and number of non-NULL daily values.

    Weekdays are numbered from Monday = 0.  A (month, weekday) with days but no
    value has total NULL and days 0.  Years are not kept apart.
    """
    return (
        series.select(month_no(date).alias("month_no"), weekday_no(date).alias("weekday_no"), F.col(measure))
        .groupBy("month_no", "weekday_no")
        .agg(F.sum(measure).alias("total"), F.count(measure).alias("days"))
    )


def weekday_profile(series: DataFrame, date: str = "date", measure: str = "count", out: str = "mean") -> DataFrame:
    """Mean daily value per month and weekday, labelled, in calendar order.

    Output (month, weekday, ``out``) ordered by month number then weekday number
    (Monday first), not by label.
    """
    t = weekday_totals(series, date, measure)
    return t.select(
        month_label("month_no").alias("month"),
        weekday_label("weekday_no").alias("weekday"),
        F.try_divide(F.col("total").cast("double"), F.col("days")).alias(out),
        "month_no",
        "weekday_no",
    ).orderBy("month_no", "weekday_no").drop("month_no", "weekday_no")
