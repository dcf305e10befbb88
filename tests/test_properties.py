"""Properties that hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citypulse.functions.dates import Period
from citypulse.operators.align import align_calendar, align_position
from citypulse.operators.counters import counter_deltas
from citypulse.operators.reshape import to_long
from citypulse.plans.series import taxi_daily, taxi_pickups, timed_readings
from citypulse.sources.tables import read_table

SPRING_2020 = Period.spring(2020)


def test_row_order_and_partitioning_do_not_change_results(spark, tables):
    y = read_table(spark, tables, "yellow_trips")
    base = sorted(tuple(r) for r in taxi_daily(y, SPRING_2020).collect())
    shuffled = y.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert sorted(tuple(r) for r in taxi_daily(shuffled, SPRING_2020).collect()) == base
    assert sorted(tuple(r) for r in taxi_daily(y.coalesce(1), SPRING_2020).collect()) == base


def test_daily_counts_sum_to_kept_rows(spark, tables):
    y = read_table(spark, tables, "yellow_trips")
    total = taxi_daily(y, SPRING_2020).agg(F.sum("count")).first()[0]
    assert total == taxi_pickups(y, [SPRING_2020]).count()


counter_steps = st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(steps=counter_steps, start=st.integers(min_value=0, max_value=10**9))
def test_clean_counter_deltas_sum_to_last_minus_first(spark, steps, start):
    rows, total = [], start
    t0 = dt.datetime(2020, 2, 20)
    for i, s in enumerate([0] + steps):
        total += s
        t = t0 + dt.timedelta(hours=4 * i)
        rows.append(("A", "R", "S", t.strftime("%m/%d/%Y"), t.strftime("%H:%M:%S"), total))
    df = spark.createDataFrame(rows, "ca string, unit string, scp string, date string, time string, entries bigint")
    d = counter_deltas(timed_readings(df))
    assert d.agg(F.sum("delta")).first()[0] == total - start
    assert d.where("delta IS NULL").count() == 1


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=20))
def test_unpivot_gives_rows_times_measures(spark, values):
    df = spark.createDataFrame([(i, v, None if v is None else v * 2) for i, v in enumerate(values)], "k int, a int, b int")
    long = to_long(df, ["k"], {"first": "a", "second": "b"}, "label", "value")
    assert long.count() == 2 * len(values)
    assert long.where("value IS NULL").count() == 2 * sum(v is None for v in values)


@settings(max_examples=10, deadline=None)
@given(n=st.integers(min_value=1, max_value=120))
def test_alignment_modes_agree_on_gap_free_series_from_march(spark, n):
    cur = spark.createDataFrame([(dt.date(2020, 3, 1) + dt.timedelta(days=i), i) for i in range(n)], "date date, count bigint")
    base = spark.createDataFrame([(dt.date(2019, 3, 1) + dt.timedelta(days=i), 10 * i) for i in range(n)], "date date, count bigint")
    cal = sorted(tuple(r) for r in align_calendar(cur, base, 2020).collect())
    pos = sorted(tuple(r)[1:] for r in align_position(cur, base).collect())
    assert cal == pos
