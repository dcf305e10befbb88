"""The all-series refresh: equal to the single jobs, resumable, and never rewriting finished series."""

import shutil

from pyspark.sql import functions as F

from citypulse.plans import refresh, series
from citypulse.workspace import completed, record_done
from row_checks import assert_same_rows, rows_of


def test_refresh_equals_single_series_and_resumes(spark, tables, tmp_path):
    out = str(tmp_path / "refresh")
    # A stop after the first series: only taxi_2019 recorded, plus an unrecorded partial attempt.
    first = series.taxi_daily_baseline(spark, tables, str(tmp_path / "refresh" / "taxi_2019" / "attempt-earlier"))
    item = f"taxi_2019@{refresh.input_version(spark, tables, ('yellow_trips',))}"
    record_done(spark, out, item, str(tmp_path / "refresh" / "taxi_2019" / "attempt-earlier"))
    spark.range(1).write.parquet(str(tmp_path / "refresh" / "fhv_2019" / "attempt-stopped"))
    got = refresh.mobility_refresh_all(spark, tables, out)
    done = completed(spark, out)
    assert done[item].endswith("attempt-earlier")
    assert {i.partition("@")[0] for i in done} == {n for names in refresh.SERIES_OF_MODE.values() for n in names}
    again = refresh.mobility_refresh_all(spark, tables, out)
    assert completed(spark, out) == done
    assert_same_rows(rows_of(again), rows_of(got))
    for name, builder in series.SERIES_BUILDERS.items():
        part = got.where(F.col("series") == name).drop("series")
        s = builder(spark, tables)
        cols = s.columns
        mean = F.col(cols[2]) if len(cols) > 2 and cols[2].startswith("avg") else F.lit(None).cast("double")
        pos = F.col("positive") if "positive" in cols else F.lit(None).cast("bigint")
        want = s.select(F.col(cols[0]), F.col(cols[1]), mean, pos)
        assert_same_rows(rows_of(part), rows_of(want))
    assert first.count() == got.where("series = 'taxi_2019'").count()


def test_refresh_notices_changed_input(spark, small_tables, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for name in ("fhv_trips", "flight_list", "turnstile_readings", "case_counts", "yellow_trips"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", folder / f"{name}.parquet")
    out = str(tmp_path / "out")
    total = F.sum(F.when(F.col("series") == "taxi_2019", F.col("count")))
    before = refresh.mobility_refresh_all(spark, str(folder), out).agg(total).first()[0]
    once = spark.read.parquet(f"{small_tables}/yellow_trips.parquet")
    once.unionByName(once).coalesce(1).write.parquet(str(tmp_path / "twice"))
    shutil.copyfile(next((tmp_path / "twice").glob("*.parquet")), folder / "yellow_trips.parquet")
    spark.catalog.refreshByPath(str(folder))
    assert refresh.mobility_refresh_all(spark, str(folder), out).agg(total).first()[0] == 2 * before
    done = completed(spark, out)
    assert len(done) == 10  # both taxi series twice, the others once
    refresh.mobility_refresh_all(spark, str(folder), out)
    assert completed(spark, out) == done


def test_the_case_indicator_is_prepared_once(spark, small_tables, tmp_path, monkeypatch):
    calls, prepare = [], refresh.cases_indicator
    monkeypatch.setattr(refresh, "cases_indicator", lambda *a: calls.append(a) or prepare(*a))
    done = refresh.refresh_all(spark, small_tables, str(tmp_path))
    assert len(done) == 8 and len(calls) == 1
    assert refresh.refresh_all(spark, small_tables, str(tmp_path)) == done and len(calls) == 1
