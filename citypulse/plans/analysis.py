"""Comparisons and statistics across modes: year-over-year ratios, weekly
recovery, smoothing, collapse dates, correlation with cases, regression,
a counterfactual forecast, anomaly flags and a weekday/seasonal decomposition.

Everything here starts from the daily series (one row per mode and day), so
the expensive part is the scans and aggregations that build those series; the
statistics themselves are aggregates and windows over a few hundred rows per
mode, partitioned by mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.functions.dates import weekday_no
from citypulse.operators.indicator import parsed_cases
from citypulse.plans.series import (
    LONG_BASELINE,
    LONG_CURRENT,
    MODES,
    all_modes_daily,
    both_years,
    flights_series_current,
    hire_series_current,
    in_mode_period,
    ridership_daily,
    ridership_series_current,
    taxi_series_current,
)
from citypulse.sources.tables import read_table


CURRENT = slice(1, None)  # only the current year of each mode's periods


def yoy_ratio_all_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Per mode and 2020 day: the count, the same calendar day's 2019 count, and their ratio."""
    paired = both_years(all_modes_daily(spark, tables), "mode")
    return paired.withColumn("ratio", F.when(F.col("baseline") != 0, F.col("current") / F.col("baseline")))


def weekly_recovery_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Per mode and ISO week: 2020 total as a share of the same-numbered 2019 week's total."""
    now, then = in_mode_period(1), in_mode_period(0)
    weeks = all_modes_daily(spark, tables).groupBy("mode", F.weekofyear("date").alias("week")).agg(
        F.sum(F.when(now, F.col("count"))).cast("bigint").alias("current"),
        F.sum(F.when(then, F.col("count"))).cast("bigint").alias("baseline"),
    )
    ratio = F.when(F.col("baseline") != 0, F.col("current") / F.col("baseline"))
    return weeks.where("current is not null").withColumn("ratio", ratio)


def rolling_week_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-day mean of each mode's 2020 daily count, over the days that have counts."""
    w = Window.partitionBy("mode").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return all_modes_daily(spark, tables, CURRENT).select(
        "mode", "date", F.avg("count").over(w).alias("mean7"), F.count("count").over(w).cast("int").alias("days")
    )


def collapse_date_by_mode(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Per mode, the first 2020 day whose count is below ``threshold`` of the same 2019 day, and that ratio."""
    below = yoy_ratio_all_modes(spark, tables).where(F.col("ratio") < threshold).groupBy("mode").agg(
        F.min("date").alias("first_below_half"), F.min_by("ratio", "date").alias("ratio")
    )
    modes = spark.createDataFrame([(m,) for m in MODES], "mode string")
    return modes.join(below, "mode", "left").select("mode", "first_below_half", "ratio")


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for fewer than two or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count(xs)
    ok = (n >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(ok, F.corr(xs, ys))


def case_lag_correlation(spark: SparkSession, tables: str, max_lag: int = 14) -> DataFrame:
    """Per mode and lag k in [-max_lag, max_lag]: correlation of the 2020 count on d with new cases on d + k.

    Each daily row is repeated once per lag and joined to the new-case series
    on the shifted date: an equi-join, with no pairs within a group.
    """
    current = all_modes_daily(spark, tables, CURRENT)
    cases = parsed_cases(read_table(spark, tables, "case_counts")).select(
        F.col("date").alias("_case_date"), F.col("positive_increase").alias("_new")
    )
    shifted = current.select(
        "mode", "count", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"), "date"
    ).withColumn("_target", F.date_add("date", F.col("lag")))
    j = shifted.join(cases, shifted["_target"] == cases["_case_date"], "left")
    pair = F.col("count").isNotNull() & F.col("_new").isNotNull()
    return j.groupBy("mode", "lag").agg(
        F.count_if(pair).alias("pairs"), _pearson(F.col("count"), F.col("_new")).alias("pearson")
    )


def with_cases_all_modes(spark: SparkSession, tables: str) -> DataFrame:
    """(mode, date, count, positive) of the four 2020 series joined to cumulative cases."""
    parts = [
        taxi_series_current(spark, tables).select(F.lit("taxi").alias("mode"), F.col("date2020").alias("date"), F.col("count2020").alias("count"), "positive"),
        hire_series_current(spark, tables).select(F.lit("fhv").alias("mode"), F.col("date2020").alias("date"), F.col("count2020").alias("count"), "positive"),
        flights_series_current(spark, tables).select(F.lit("flight").alias("mode"), F.col("date2020").alias("date"), F.col("count2020").alias("count"), "positive"),
        ridership_series_current(spark, tables).select(F.lit("subway").alias("mode"), F.col("date2020").alias("date"), F.col("count2020").alias("count"), "positive"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _average_rank(col: str, by: str = "mode") -> Column:
    """Rank within ``by`` ordered by ``col``, ties sharing the mean of their ranks."""
    w = Window.partitionBy(by).orderBy(col)
    ties = Window.partitionBy(by, col)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def mode_case_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per mode: days, and Pearson and Spearman correlation of the 2020 count with cumulative cases."""
    s = with_cases_all_modes(spark, tables)
    ranked = s.withColumns({"_rc": _average_rank("count"), "_rp": _average_rank("positive")})
    return ranked.groupBy("mode").agg(
        F.count(F.lit(1)).alias("days"),
        _pearson(F.col("count"), F.col("positive")).alias("pearson"),
        _pearson(F.col("_rc"), F.col("_rp")).alias("spearman"),
    )


def mode_case_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Per mode: least-squares line count = intercept + slope * positive, and its R squared."""
    s = with_cases_all_modes(spark, tables)
    x, y = F.col("positive").cast("double"), F.col("count").cast("double")
    g = s.groupBy("mode").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
    )
    ok = (F.col("days") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return g.select(
        "mode", "days", slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), (F.col("_cov") * F.col("_cov")) / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


# ---------------------------------------------------------------- models learned from 2019


def _subway_both_years(spark: SparkSession, tables: str) -> DataFrame:
    d = ridership_daily(read_table(spark, tables, "turnstile_readings"), [LONG_BASELINE, LONG_CURRENT])
    return d.select("date", F.year("date").alias("year"), F.month("date").alias("month"), weekday_no("date").alias("weekday"), "count")


def ridership_counterfactual_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """2020 daily turnstile entries forecast from the 2019 pattern, next to what was counted.

    The 2019 pattern is a month level times a weekday factor: the level is the
    month's mean daily count, the factor the mean ratio of a weekday's count to
    its month level.  Each counted 2020 day gets level(month) times
    factor(weekday); ``actual`` is the counted value,
    ``gap`` the difference and ``ratio`` actual over forecast.
    """
    d = _subway_both_years(spark, tables)
    base = d.where(F.col("year") == LONG_BASELINE.year)
    level = base.groupBy("month").agg(F.avg("count").alias("level"))
    rel = base.join(level, "month").groupBy("weekday").agg(F.avg(F.col("count") / F.col("level")).alias("factor"))
    days = d.where(F.col("year") == LONG_CURRENT.year).select(
        "date", "month", "weekday", F.col("count").alias("actual")
    )
    f = days.join(level, "month", "left").join(rel, "weekday", "left")
    forecast = F.col("level") * F.col("factor")
    return f.select(
        "date", forecast.alias("forecast"), "actual",
        (F.col("actual") - forecast).alias("gap"),
        F.when(forecast != 0, F.col("actual") / forecast).alias("ratio"),
    )


def daily_anomaly_flags(spark: SparkSession, tables: str, z_limit: float = 3.0, weeks: int = 4) -> DataFrame:
    """Per mode and day of both years: the count, what 2019 leads one to expect, and a flag when abnormal.

    Expected is the median of the 2019 counts on the same weekday up to ``weeks``
    weeks before and after (for a 2020 day, around the day 52 weeks earlier); a
    2019 day never counts towards its own expectation.  ``z`` is the relative
    departure from it over the mode's usual one, which is 1.4826 times the median
    absolute departure of all 2019 days, so a few wild days don't widen it.
    """
    then = in_mode_period(0)
    season = F.when(then, F.unix_date("date")).otherwise(F.unix_date("date") - 364)
    days = all_modes_daily(spark, tables).select("mode", "date", "count", then.alias("_then"), season.alias("_day"))
    near = Window.partitionBy("mode", F.pmod("_day", F.lit(7))).orderBy("_day").rangeBetween(-7 * weeks, 7 * weeks)
    counts = F.collect_list(F.when(F.col("_then"), F.struct("count", "date"))).over(near)  # 2 * weeks + 1 at most
    others = F.array_sort(F.filter(counts, lambda c: c["date"] != F.col("date")))
    middle = (F.get("_others", F.floor((F.size("_others") - 1) / 2))["count"] + F.get("_others", F.floor(F.size("_others") / 2))["count"]) / 2
    days = days.withColumn("_others", others).withColumn("expected", F.when(F.size("_others") > 0, middle))
    apart = F.when(F.col("expected") > 0, F.col("count") / F.col("expected") - 1)
    days = days.withColumn("_apart", apart)
    usual = F.percentile(F.abs(F.when(F.col("_then"), F.col("_apart"))), F.lit(0.5)).over(Window.partitionBy("mode")) * 1.4826
    z = F.when(usual > 0, F.col("_apart") / usual)
    return days.withColumn("z", z).select(
        "mode", "date", "count", "expected", "z", F.coalesce(F.abs("z") > z_limit, F.lit(False)).alias("abnormal")
    )


def seasonal_adjustment(daily: DataFrame, baseline_year: int = LONG_BASELINE.year, rounds: int = 3) -> DataFrame:
    """Split daily counts ``(date, count)`` into weekday factor, season factor and trend.

    The weekday factors of a year are refined over ``rounds`` passes: the mean
    ratio of count to level for each weekday, scaled to average 1, where the level
    is the centred seven-day mean of the counts without the weekday factors.  The
    season factor of a month is its mean in the baseline year relative to that
    year's, so the baseline year counts as season around one level.  ``adjusted``
    is the count without both factors, and ``trend`` its centred seven-day mean.
    Each pass adds windows over the daily rows, never another scan.
    """
    week = Window.partitionBy("year").orderBy(F.unix_date("date")).rangeBetween(-3, 3)
    year, weekday = Window.partitionBy("year"), Window.partitionBy("year", "weekday")
    s = daily.select("date", "count", F.year("date").alias("year"), F.month("date").alias("month"), weekday_no("date").alias("weekday"))
    s = s.withColumn("level", F.col("count").cast("double"))
    for _ in range(rounds):
        s = s.withColumn("ratio", F.col("count") / F.avg("level").over(week))
        s = s.withColumns({"ratio": F.avg("ratio").over(weekday), "share": 1 / F.count("*").over(weekday)})
        mean = F.sum(F.col("ratio") * F.col("share")).over(year) / F.sum("share").over(year)  # each weekday once
        s = s.withColumn("weekday_factor", F.col("ratio") / mean)
        s = s.withColumn("level", F.col("count") / F.col("weekday_factor"))
    base = F.when(F.col("year") == baseline_year, F.col("level"))
    month, everything = Window.partitionBy("month"), Window.partitionBy()  # days only
    s = s.withColumn("season", F.avg(base).over(month)).withColumn("share", 1 / F.count("*").over(month))
    known = F.when(F.col("season").isNotNull(), F.col("share"))
    mean = F.sum(F.col("season") * F.col("share")).over(everything) / F.sum(known).over(everything)  # each month once
    s = s.withColumn("season_factor", F.coalesce(F.col("season") / mean, F.lit(1.0)))
    s = s.withColumn("adjusted", F.col("level") / F.col("season_factor"))
    return s.select("date", "count", "weekday_factor", "season_factor", "adjusted", F.avg("adjusted").over(week).alias("trend"))


def ridership_seasonal_adjusted(spark: SparkSession, tables: str) -> DataFrame:
    """Daily turnstile entries of both years with weekday and seasonal effects removed, leaving the trend."""
    readings = read_table(spark, tables, "turnstile_readings")
    return seasonal_adjustment(ridership_daily(readings, [LONG_BASELINE, LONG_CURRENT]))
