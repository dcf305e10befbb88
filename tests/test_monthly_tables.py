"""Typed monthly tables keep every row once and resume after a stop."""

import pytest
from pyspark.sql import functions as F

from citypulse.plans import monthly_tables
from citypulse.sources.tables import read_table
from row_checks import assert_same_rows, duck, rows_of

DATES = {
    "yellow_trips": "CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE)",
    "fhv_trips": "CAST(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE)",
    "flight_list": "try_cast(left(day, 10) AS DATE)",
    "turnstile_readings": "CAST(try_strptime(date, '%m/%d/%Y') AS DATE)",
}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_every_row_is_kept_once(spark, request, folder, tmp_path):
    tables, out = request.getfixturevalue(folder), str(tmp_path / "out")
    got = rows_of(monthly_tables.typed_monthly_tables(spark, tables, out))
    want = " UNION ALL ".join(
        f"SELECT '{name}', CAST(date_trunc('month', {date}) AS DATE) AS m, count(*), count(DISTINCT {date}) FROM {name} GROUP BY m" for name, date in DATES.items()
    )
    assert_same_rows(got, duck(tables).execute(want).fetchall())
    spark.range(1).write.parquet(f"{out}/yellow_trips/attempt-stopped")
    paths = monthly_tables.write_monthly_tables(spark, tables, out)
    assert_same_rows(rows_of(monthly_tables.typed_monthly_tables(spark, tables, out)), got)
    for name, path in paths.items():
        raw = read_table(spark, tables, name)
        assert raw.exceptAll(spark.read.parquet(path).select(raw.columns)).count() == 0
    times = spark.read.parquet(paths["yellow_trips"]).where("pickup_at is not null")
    assert times.where(F.date_format("pickup_at", "yyyy-MM-dd HH:mm:ss") != F.col("tpep_pickup_datetime")).count() == 0
