"""Hand-built rows covering the semantics that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citypulse.functions.dates import Period, parse_day_text, parse_loose_date
from citypulse.operators.align import align_calendar, align_position
from citypulse.operators.counters import counter_deltas, plausible
from citypulse.operators.indicator import prepare_indicator, seed_frame, seed_rows, seeded_cases, with_indicator
from citypulse.operators.profile import weekday_profile, weekday_totals
from citypulse.operators.reshape import to_long
from citypulse.plans.series import flights_daily, hire_daily, ridership_daily, taxi_daily

D = dt.date
SPRING_2020 = Period.spring(2020)
LONG_2020 = Period.march_october(2020)


def trips(spark, column="tpep_pickup_datetime"):
    rows = [
        ("2020-02-29 23:59:59", 1.0), ("2020-03-01 00:00:00", 1.0), ("2020-03-01 08:30:00", 4.0),
        ("2020-03-01 09:00:00", None), ("2020-03-02 10:00:00", None), ("2020-03-03 11:00:00", 0.0),
        ("2020-03-03 11:00:00", 0.0), ("2020-06-30 23:59:59", 2.0), ("2020-07-01 00:00:00", 1.0),
        ("junk", 1.0), (None, 1.0), ("0000-00-00 00:00:00", 1.0),
    ]
    return spark.createDataFrame(rows, f"{column} string, passenger_count double")


def test_trip_days_count_and_mean(spark):
    got = sorted(tuple(r) for r in taxi_daily(trips(spark), SPRING_2020).collect())
    assert got == [(D(2020, 3, 1), 3, 2.5), (D(2020, 3, 2), 1, None), (D(2020, 3, 3), 2, 0.0), (D(2020, 6, 30), 1, 2.0)]


def test_hire_days_count_only_the_pickup_text(spark):
    got = sorted(tuple(r) for r in hire_daily(trips(spark, "pickup_datetime"), SPRING_2020).collect())
    assert got == [(D(2020, 3, 1), 3), (D(2020, 3, 2), 1), (D(2020, 3, 3), 2), (D(2020, 6, 30), 1)]


def cases(spark):
    rows = [("20201101", 90, 40), ("6/30/2020", 50, 45), ("2020-3-2", 5, 5), ("not a date", 7, 7)]
    return spark.createDataFrame(rows, "date string, positive bigint, positive_increase bigint")


def test_indicator_seed_parse_and_bound(spark):
    got = sorted(tuple(r) for r in prepare_indicator(cases(spark), LONG_2020).collect())
    assert got == [(D(2020, 3, 1), 0, 0), (D(2020, 3, 2), 5, 5), (D(2020, 6, 30), 50, 45)]


def test_join_drops_days_without_indicator(spark):
    s = taxi_daily(trips(spark), SPRING_2020)
    got = sorted((r["date"], r["positive"]) for r in with_indicator(s, prepare_indicator(cases(spark), LONG_2020)).collect())
    assert got == [(D(2020, 3, 1), 0), (D(2020, 3, 2), 5), (D(2020, 6, 30), 50)]


def test_seeding_twice_equals_once_and_never_overwrites(spark):
    c = spark.createDataFrame([(D(2020, 3, 1), 3, 3)], "date date, positive bigint, positive_increase bigint")
    once = seed_rows(c, seed_frame(spark))
    twice = seed_rows(once, seed_frame(spark))
    assert [tuple(r) for r in twice.collect()] == [(D(2020, 3, 1), 3, 3)]
    assert seeded_cases(cases(spark)).count() == 4


def test_loose_dates(spark):
    texts = ["20200302", "2020-3-2", "2020-03-02", "3/2/2020", "03/02/2020", "2020-13-01", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_loose_date("t")).collect()]
    assert got == [D(2020, 3, 2)] * 5 + [None, None, None]


def test_day_text_in_any_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2020-03-01 00:00:00+00:00",), ("2020-03-01",)], "day string")
        assert [r[0] for r in df.select(parse_day_text("day")).collect()] == [D(2020, 3, 1)] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hub_flights_count_once_and_match_exactly(spark):
    rows = [
        ("2020-03-01 00:00:00+00:00", "KJFK", "EGLL"), ("2020-03-01 00:00:00+00:00", "KLGA", "KEWR"),
        ("2020-03-01 00:00:00+00:00", None, "KEWR"), ("2020-03-01 00:00:00+00:00", "KBOS", None),
        ("2020-03-01 00:00:00+00:00", "kjfk", "KBOS"), ("2020-03-01 00:00:00+00:00", "KJFK ", "KBOS"),
        ("2020-03-02 00:00:00+00:00", "KJFK", "KJFK"), ("2020-03-02", "KBOS", "KLGA"),
        ("2020-03-03 00:00:00+00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "day string, origin string, destination string")
    got = sorted(tuple(r) for r in flights_daily(df, LONG_2020).collect())
    assert got == [(D(2020, 3, 1), 3), (D(2020, 3, 2), 2)]


def readings(spark):
    rows = [
        ("A1", "R1", "00-00-00", "02/29/2020", "20:00:00", 1000),
        ("A1", "R1", "00-00-00", "03/01/2020", "00:00:00", 1100),
        ("A1", "R1", "00-00-00", "03/01/2020", "04:00:00", 1100),
        ("A1", "R1", "00-00-00", "03/01/2020", "08:00:00", 7099),
        ("A1", "R1", "00-00-00", "03/01/2020", "12:00:00", 13099),
        ("A1", "R1", "00-00-00", "03/02/2020", "00:00:00", 10),
        ("A1", "R1", "00-00-00", "03/02/2020", "04:00:00", 35),
        ("A1", "R1", "00-00-01", "03/02/2020", "00:00:00", 500),
        ("A1", "R1", "00-00-01", "03/02/2020", "04:00:00", 507),
        ("A1", "R1", "00-00-01", "03/02/2020", "04:00:00", 503),
        ("A1", "R1", "00-00-01", "03/03/2020", "04:00:00", 507),
        ("A2", "R2", "00-00-00", "12/31/2019", "20:00:00", 200),
        ("A2", "R2", "00-00-00", "03/04/2020", "00:00:00", 240),
    ]
    df = spark.createDataFrame(rows, "ca string, unit string, scp string, date string, time string, entries bigint")
    return df.withColumns({"exits": F.col("entries"), "station": F.lit("S"), "linename": F.lit("L")})


def test_ridership_from_counters(spark):
    got = sorted(tuple(r) for r in ridership_daily(readings(spark), LONG_2020).collect())
    assert got == [(D(2020, 3, 1), 6099), (D(2020, 3, 2), 32), (D(2020, 3, 4), 40)]


@pytest.mark.parametrize("bucket", [None, "month", "day"])
def test_bucketed_deltas_equal_one_window_per_device(spark, bucket):
    from citypulse.plans.series import timed_readings

    r = timed_readings(readings(spark))
    got = counter_deltas(r, bucket=bucket).select("ca", "unit", "scp", "reading_time", "entries", "delta")
    want = counter_deltas(r, bucket=None).select("ca", "unit", "scp", "reading_time", "entries", "delta")
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


@pytest.mark.parametrize("bucket", [None, "month", "day"])
def test_span_limited_deltas_equal_whole_history_ones(spark, tables, bucket):
    from citypulse.plans.series import timed_readings
    from citypulse.sources.tables import read_table

    r = timed_readings(read_table(spark, tables, "turnstile_readings"))
    spans = [(D(2019, 5, 20), D(2019, 6, 3)), (D(2020, 3, 15), D(2020, 4, 10))]
    in_spans = F.col("reading_date").between(F.lit(spans[0][0]), F.lit(spans[0][1])) | F.col("reading_date").between(
        F.lit(spans[1][0]), F.lit(spans[1][1])
    )
    cols = ["ca", "unit", "scp", "reading_time", "entries", "delta"]
    limited = counter_deltas(r, bucket=bucket, spans=spans)
    got = limited.where(in_spans).select(*cols)
    want = counter_deltas(r, bucket=None).where(in_spans).select(*cols)
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
    months = {(x.year, x.month) for a, z in spans for x in (a, z)}
    outside = limited.where(~F.struct(F.year("reading_date"), F.month("reading_date")).isin(
        [F.struct(F.lit(y), F.lit(m)) for y, m in months]
    ))
    assert outside.count() == 0


@pytest.mark.parametrize("bucket", ["day", "week", "month", "quarter", "year"])
def test_spans_keep_whole_buckets_of_odd_readings(spark, bucket):
    from citypulse.plans.series import timed_readings

    odd = [
        (None, "03/02/2020", "00:00:00", 5), ("A3", "02/30/2020", "00:00:00", 5), ("A3", "03/02/2020", "24:00:00", 5),
        ("A3", None, None, 5), ("A3", "03/02/2020", "08:00:00", None),
        ("A3", "03/02/2020", "12:00:00", 9), ("A3", "03/02/2020", "12:00:00", 9),
    ]
    columns = "ca string, unit string, scp string, date string, time string, entries bigint"
    rows = spark.createDataFrame([(ca, "R", "S", *rest) for ca, *rest in odd], columns)
    r = timed_readings(readings(spark).select(rows.columns).unionByName(rows))
    limited = counter_deltas(r, bucket=bucket, spans=[(D(2019, 12, 31), D(2020, 1, 1)), (D(2020, 3, 2), D(2020, 3, 2))])
    starts = [F.date_trunc(bucket, F.lit(d)) for d in (D(2019, 12, 31), D(2020, 1, 1), D(2020, 3, 2))]
    want = counter_deltas(r, bucket=bucket).where(F.date_trunc(bucket, "reading_time").isin(starts))
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, limited.collect()), key=key) == sorted(map(tuple, want.collect()), key=key) != []


def test_plausible_drops_bounds(spark):
    df = spark.createDataFrame([(x,) for x in [None, -5, 0, 1, 5999, 6000, 7000]], "delta bigint")
    assert [r[0] for r in plausible(df).collect()] == [1, 5999]


def series_pair(spark):
    b = spark.createDataFrame([(D(2019, 3, 1), 10), (D(2019, 3, 3), 30)], "date date, count bigint")
    c = spark.createDataFrame([(D(2020, 3, 1), 1), (D(2020, 3, 2), 2), (D(2020, 3, 3), 3)], "date date, count bigint")
    return c, b


def test_alignment_by_calendar_and_position(spark):
    c, b = series_pair(spark)
    cal = sorted(tuple(r) for r in align_calendar(c, b, 2020).collect())
    assert cal == [(D(2020, 3, 1), 1, 10), (D(2020, 3, 2), 2, None), (D(2020, 3, 3), 3, 30)]
    pos = sorted(tuple(r) for r in align_position(c, b).collect())
    assert pos == [(1, D(2020, 3, 1), 1, 10), (2, D(2020, 3, 2), 2, 30), (3, D(2020, 3, 3), 3, None)]
    long = to_long(align_calendar(c, b, 2020), ["date"], {"now": "current", "then": "baseline"}, "year", "count")
    assert long.count() == 6 and long.where("count IS NULL").count() == 1


def test_baseline_only_day_gets_current_year_date(spark):
    c = spark.createDataFrame([(D(2020, 3, 1), 1)], "date date, count bigint")
    b = spark.createDataFrame([(D(2019, 3, 5), 9)], "date date, count bigint")
    got = sorted(tuple(r) for r in align_calendar(c, b, 2020).collect())
    assert got == [(D(2020, 3, 1), 1, None), (D(2020, 3, 5), None, 9)]


def test_weekday_profile(spark):
    rows = [("2020-3-1", 10), ("2020-3-2", 7), ("2020-3-8", 20), ("2020-3-15", None), ("2020-4-6", None), ("2020-11-3", 4)]
    s = spark.createDataFrame(rows, "date string, count bigint").select(parse_loose_date("date").alias("date"), "count")
    got = [tuple(r) for r in weekday_profile(s).collect()]
    assert got == [("March", "Mon", 7.0), ("March", "Sun", 15.0), ("April", "Mon", None), ("November", "Tue", 4.0)]
    totals = {(r[0], r[1]): (r[2], r[3]) for r in weekday_totals(s).collect()}
    assert totals[(3, 6)] == (30, 2) and totals[(4, 0)] == (None, 0)


def test_hourly_profile_keeps_wall_clock_hours_in_any_zone(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from citypulse.plans.breakdowns import taxi_hourly_profile
    from citypulse.sources.tables import RAW_SCHEMAS

    # Made-up trips; one pickup falls in the hour a New York clock skips.
    texts = ["2019-03-10 02:30:00", "2019-03-10 03:15:00", "2020-04-01 23:59:59"]
    cols = {}
    for name, dtype in RAW_SCHEMAS["yellow_trips"]:
        kind = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}[dtype.simpleString()]
        cols[name] = pa.array(texts if name == "tpep_pickup_datetime" else [None] * 3, type=kind)
    pq.write_table(pa.table(cols), tmp_path / "yellow_trips.parquet")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r["year"], r["month"], r["hour"], r["trips"]) for r in taxi_hourly_profile(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(2019, 3, 2, 1), (2019, 3, 3, 1), (2020, 4, 23, 1)]
