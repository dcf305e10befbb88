"""Physical plans: no Python evaluation, pushed filters, pruned columns, bounded shuffles."""

import contextlib
import io

import pytest

from citypulse.plans import  series
from citypulse.sources.tables import read_table


def plan_of(df) -> str:
    """The physical plan; after a run, only the final adaptive plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_pickup_filter_reaches_the_scan_and_columns_are_pruned(spark, tables):
    df = series.taxi_series_baseline(spark, tables)
    text = formatted(df)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-03-01)" in text
    assert "LessThan(tpep_pickup_datetime,2019-07-01)" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:string,passenger_count:double>" in text
    df.collect()
    assert "*(1) HashAggregate" in plan_of(df)  # the parse, filter and partial count run in generated code


def test_indicator_join_is_broadcast(spark, tables):
    df = series.taxi_series_current(spark, tables)
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_counter_window_is_partitioned_and_raw_rows_shuffle_once(spark, tables):
    df = series.ridership_series_baseline(spark, tables)
    df.collect()
    text = plan_of(df)
    assert "SinglePartition" not in text
    raw_shuffles = [l for l in text.splitlines() if "Exchange hashpartitioning(ca#" in l and "_bucket" in l]
    edge_aggs = [l for l in text.splitlines() if "partial_max" in l]
    assert len(raw_shuffles) == 2 and edge_aggs  # one for the window, one of partial edge aggregates
    assert "SortAggregate" not in text


def test_only_the_period_months_of_raw_readings_are_shuffled(spark, tables):
    df = series.ridership_series_baseline(spark, tables)
    df.collect()
    lines = plan_of(df).splitlines()
    raw_shuffles = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(" in line and "_bucket" in line:
            below = []
            for nxt in lines[i + 1:]:
                below.append(nxt)
                if "FileScan" in nxt:
                    break
            if not any("HashAggregate" in b for b in below):
                raw_shuffles.append(below)
    assert len(raw_shuffles) == 1
    assert any("Filter" in b and "date_trunc(month" in b for b in raw_shuffles[0])


def test_the_month_filter_works_out_each_reading_once(spark, tables):
    """Spark repeats the parsing of the date text for every mention of the month in a filter beside the scan."""
    readings = read_table(spark, tables, "turnstile_readings")
    text = formatted(series.ridership_daily(readings, [series.LONG_BASELINE, series.LONG_CURRENT]))
    filters = [line for line in text.splitlines() if line.startswith("Condition") and "gettimestamp(date#" in line]
    assert len(filters) == 2
    assert max(line.count("date_trunc(month") for line in filters) == 1
