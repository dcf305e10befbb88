"""Streams and incremental loads equal the batch result, across restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citypulse.plans import records, series, upsert
from citypulse.plans.series import timed_readings
from citypulse.streaming import counters, trips
from citypulse.streaming.counters import CounterLoader
from citypulse.streaming.store import KeyedTable
from row_checks import assert_same_rows, rows_of


def split_table(src_dir, name, dest_dir, parts, first=None):
    """Write a table's rows, in file order, as ``parts`` files of a folder dataset."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = range(parts) if first is None else (range(first) if first > 0 else range(-first, parts))
    for i in chunks:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return dest_dir


def copy_small(src_dir, dest_dir, *names):
    for n in names:
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{n}.parquet")), os.path.join(dest_dir, f"{n}.parquet"))


def test_taxi_stream_equals_batch_across_restart(spark, tables, tmp_path):
    src = str(tmp_path / "in")
    out = str(tmp_path / "out")
    split_table(tables, "yellow_trips", src, 6, first=3)
    trips.taxi_daily_stream(spark, src, out, max_files_per_trigger=1)
    split_table(tables, "yellow_trips", src, 6, first=-3)
    got = trips.taxi_daily_stream(spark, src, out, max_files_per_trigger=1)
    again = trips.taxi_daily_stream(spark, src, out, max_files_per_trigger=1)
    from citypulse.plans.series import taxi_pickups
    from citypulse.sources.tables import read_table

    whole = taxi_pickups(read_table(spark, tables, "yellow_trips")).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("mean")
    )
    want = rows_of(whole)
    assert_same_rows(rows_of(got), want)
    assert_same_rows(rows_of(again), want)


def test_fhv_and_flight_streams_equal_batch(spark, tables, tmp_path):
    src = str(tmp_path / "in")
    split_table(tables, "fhv_trips", src, 4)
    split_table(tables, "flight_list", src, 4)
    copy_small(tables, src, "case_counts")
    fhv = trips.fhv_daily_stream(spark, src, str(tmp_path / "fhv"), max_files_per_trigger=1)
    from citypulse.plans.series import hire_pickups
    from citypulse.sources.tables import read_table

    want = hire_pickups(read_table(spark, tables, "fhv_trips")).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    assert_same_rows(rows_of(fhv), rows_of(want))
    fl = trips.flights_daily_stream(spark, src, str(tmp_path / "fl"), max_files_per_trigger=1)
    assert_same_rows(rows_of(fl), rows_of(series.flights_series_current(spark, tables)))


def batch_ridership(spark, tables):
    d = records.counter_deltas_plausible(spark, tables)
    return d.groupBy(F.to_date("reading_time").alias("date")).agg(F.sum("delta").alias("entries"))


def test_ridership_stream_carries_device_state(spark, tables, tmp_path):
    src = str(tmp_path / "in")
    out = str(tmp_path / "out")
    split_table(tables, "turnstile_readings", src, 8, first=5)
    counters.ridership_daily_stream(spark, src, out, max_files_per_trigger=2)
    split_table(tables, "turnstile_readings", src, 8, first=-5)
    got = counters.ridership_daily_stream(spark, src, out, max_files_per_trigger=2)
    assert_same_rows(rows_of(got), rows_of(batch_ridership(spark, tables)))


def test_counter_loads_in_shuffled_arrival(spark, tmp_path):
    """Readings arrive in loads, some up to two weeks late; the result equals a rebuild."""
    rng = random.Random(7)
    rows = []
    for dev in range(3):
        total = rng.randint(0, 10_000)
        for step in range(120):
            day, hour = 1 + step // 6, (step % 6) * 4
            total += rng.choice([0, 5, 40, 300, 7000, -50]) if rng.random() < 0.97 else -total
            rows.append(("A", f"R{dev}", "00", f"03/{day:02d}/2020" if day <= 31 else f"04/{day - 31:02d}/2020",
                         f"{hour:02d}:00:00", total, total, "REGULAR", "S", "L", "IRT"))
    rows.append(rows[10])  # an exact repeat
    cols = "ca string, unit string, scp string, date string, time string, entries bigint, exits bigint, description string, station string, linename string, division string"
    arrivals = [(i // 25 + (rng.randint(0, 2) if rng.random() < 0.1 else 0), r) for i, r in enumerate(rows)]
    loads = sorted({a for a, _ in arrivals})
    loader = CounterLoader(spark, str(tmp_path / "store"))
    for load in loads:
        part = spark.createDataFrame([r for a, r in arrivals if a == load], cols)
        assert loader.apply(f"load-{load}", part)
    assert not loader.apply(f"load-{loads[-1]}", spark.createDataFrame([rows[0]], cols))
    whole = spark.createDataFrame(rows, cols)
    from citypulse.operators.counters import counter_deltas, plausible

    d = plausible(counter_deltas(timed_readings(whole)))
    want = d.groupBy(F.col("reading_date").alias("date")).agg(F.sum("delta").alias("entries"))
    assert_same_rows(rows_of(loader.daily()), rows_of(want))
    resumed = CounterLoader(spark, str(tmp_path / "store"))
    assert_same_rows(rows_of(resumed.daily()), rows_of(want))


def test_keyed_table_merge_is_idempotent(spark, tables, tmp_path):
    store = upsert.trip_store(spark, str(tmp_path / "store"))
    from citypulse.sources.tables import read_table

    y = read_table(spark, tables, "yellow_trips").withColumn("_pos", F.col("_metadata.row_index"))
    first, late = y.where("_pos < 15000").drop("_pos"), y.where("_pos >= 15000").drop("_pos")
    assert upsert.merge_trips(store, "a", first)
    assert upsert.merge_trips(store, "b", late)
    assert not upsert.merge_trips(store, "b", late)
    reopened = upsert.trip_store(spark, str(tmp_path / "store"))
    from citypulse.plans.series import taxi_pickups

    whole = taxi_pickups(read_table(spark, tables, "yellow_trips")).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("mean")
    )
    assert_same_rows(rows_of(upsert.store_series(reopened)), rows_of(whole))
    assert isinstance(reopened, KeyedTable)


def test_compaction_keeps_sums_and_skips_applied_batches(spark, tmp_path):
    from citypulse.streaming.store import ChangeStore

    schema = "k int, n bigint"
    store = ChangeStore(spark, str(tmp_path / "s"), schema, ["k"])
    for i in range(5):
        store.add(f"b{i}", spark.createDataFrame([(i % 2, i), (7, 1)], schema))
    store.compact()
    assert store.batches_since_snapshot() == 1
    store.add("b5", spark.createDataFrame([(0, 100)], schema))
    assert not store.add("b2", spark.createDataFrame([(0, 1000)], schema))
    want = {0: 0 + 2 + 4 + 100, 1: 1 + 3, 7: 5}
    assert {r["k"]: r["n"] for r in store.current().collect()} == want
    reopened = ChangeStore(spark, str(tmp_path / "s"), schema, ["k"])
    assert {r["k"]: r["n"] for r in reopened.current().collect()} == want


def test_readings_of_a_month_are_read_from_one_folder(spark, tmp_path):
    """However many loads a month takes, only its latest version is read and kept."""
    loader = CounterLoader(spark, str(tmp_path / "store"))
    for day in range(1, 13):
        assert loader.apply(f"day-{day}", _readings(spark, (f"03/{day:02d}/2020", 1000 + 100 * day)))
    assert not loader.apply("day-3", _readings(spark, ("03/03/2020", 99)))
    folders = list((tmp_path / "store" / "loads").glob("*/readings/part=*"))
    assert len(folders) == 1
    assert len(loader.daily().inputFiles()) <= 2 * len(list(folders[0].glob("*.parquet")))
    assert loader.daily().count() == 11
    assert CounterLoader(spark, str(tmp_path / "store")).daily().count() == 11


READINGS = (
    "ca string, unit string, scp string, date string, time string, entries bigint, exits bigint, "
    "description string, station string, linename string, division string"
)


def _readings(spark, *rows):
    """Made-up readings of one device; a row is (date, counter) at noon or (date, counter, time)."""
    return spark.createDataFrame(
        [("A", "R1", "00", r[0], r[2] if len(r) > 2 else "12:00:00", r[1], r[1], "REGULAR", "S", "L", "IRT") for r in rows], READINGS
    )


@pytest.mark.parametrize("loads", [
    [[("03/01/2020", 1000), ("03/03/2020", 1200)], [("04/20/2020", 3000), ("04/21/2020", 3100)], [("03/02/2020", 1100)]],
    [
        [*((f"03/0{d}/2020", 1000 + 100 * d) for d in range(1, 9)), ("01/01/2038", 5000)],
        [("03/09/2020", 1900), ("03/10/2020", 2000)],
        [("03/05/2020", 1550, "16:00:00")],
    ],
    [[("06/15/2020", 900)], [("01/31/2020", 100)], [("03/01/2020", 400)], [("03/01/2020", 250, "08:00:00"), ("12/31/2019", 50)]],
])
def test_readings_of_any_lateness_equal_a_rebuild(spark, tmp_path, loads):
    from citypulse.operators.counters import counter_deltas, plausible

    loader = CounterLoader(spark, str(tmp_path / "store"))
    for number, rows in enumerate(loads):
        loader.apply(f"load-{number}", _readings(spark, *rows))
    whole = plausible(counter_deltas(timed_readings(_readings(spark, *(r for rows in loads for r in rows)))))
    want = whole.groupBy(F.col("reading_date").alias("date")).agg(F.sum("delta").alias("entries"))
    assert_same_rows(rows_of(loader.daily()), rows_of(want))


def test_single_file_table_named_by_uri(spark, tables, tmp_path):
    got = trips.fhv_daily_stream(spark, f"file://{tables}", str(tmp_path / "out"))
    assert got.count() > 0


def test_manifest_order_and_damage(spark, tmp_path, monkeypatch):
    from citypulse import workspace

    folder = str(tmp_path / "store")
    for path in ("first", "second"):
        workspace.record_done(spark, folder, "table", path)
    rows = workspace.read_manifest(spark, folder).collect()
    assert sorted(r["sequence"] for r in rows) == [1, 2]
    assert workspace.completed(spark, folder) == {"table": "second"}
    (tmp_path / "damaged" / "_manifest").mkdir(parents=True)
    (tmp_path / "damaged" / "_manifest" / "part-0.parquet").write_text("no Parquet file")
    with pytest.raises(Exception):
        workspace.completed(spark, str(tmp_path / "damaged"))
