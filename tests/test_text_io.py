"""Headered text sources and sinks."""

import datetime as dt

import pytest

from citypulse.sources.tables import read_table
from citypulse.sources.text import import_text, read_csv, read_indicator_csv, read_series, union_all, write_series

D = dt.date


def write(path, text):
    path.write_text(text)
    return str(path)


def test_multi_file_scan_binds_by_name(spark, tmp_path):
    a = write(tmp_path / "a.csv", "day,origin,destination\n2020-03-01,KJFK,EGLL\n")
    b = write(tmp_path / "b.csv", "day,origin,destination\n2020-03-02,KLGA,KBOS\n")
    df = read_csv(spark, [a, b], ["origin", "day"])
    assert sorted(tuple(r) for r in df.collect()) == [("KJFK", "2020-03-01"), ("KLGA", "2020-03-02")]


def test_scan_rejects_a_file_with_other_columns(spark, tmp_path):
    a = write(tmp_path / "a.csv", "day,origin\n2020-03-01,KJFK\n")
    b = write(tmp_path / "b.csv", "origin,when\nKLGA,2020-03-02\n")
    with pytest.raises(Exception):
        read_csv(spark, [a, b]).collect()


def test_union_all_keeps_repeats_and_matches_names(spark):
    x = spark.createDataFrame([(1, "a")], "n int, s string")
    y = spark.createDataFrame([("a", 1)], "s string, n int")
    assert [tuple(r) for r in union_all(x, y, x).collect()] == [(1, "a")] * 3


def test_indicator_csv(spark, tmp_path):
    path = write(tmp_path / "c.csv", "date,positive,positiveIncrease,other\n20200302,5,5,x\n3/3/2020,9,4,y\n2020-3-4,junk,1,z\n")
    got = sorted(tuple(r) for r in read_indicator_csv(spark, path).collect())
    assert got == [(D(2020, 3, 2), 5, 5), (D(2020, 3, 3), 9, 4), (D(2020, 3, 4), None, 1)]


def test_series_round_trip_keeps_nulls_and_refuses_overwrite(spark, tmp_path):
    rows = [(D(2019, 3, 2), 4, None), (D(2019, 3, 1), 3, 1.5333333333333334)]
    schema = "date2019 date, count2019 bigint, avg2019 double"
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "series")
    write_series(df, out, order_by="date2019")
    back = read_series(spark, out, schema).orderBy("date2019")
    assert [tuple(r) for r in back.collect()] == sorted(rows)
    with pytest.raises(Exception):
        write_series(df, out, order_by="date2019")


def test_unpadded_dates_read_as_dates(spark, tmp_path):
    path = write(tmp_path / "s.csv", "date,count2019\n2019-3-1,7\n")
    assert [tuple(r) for r in read_series(spark, path, "date date, count2019 bigint").collect()] == [(D(2019, 3, 1), 7)]


def test_imported_text_keeps_nulls_blanks_and_types(spark, tmp_path):
    # Made-up flights: padded, quoted, empty and missing texts, and numbers that can't be read.
    names = "callsign,number,icao24,registration,typecode,origin,destination,firstseen,lastseen,day,latitude_1,longitude_1,altitude_1,latitude_2,longitude_2,altitude_2"
    for month, line in {"01": '"A ""B"" ",,abc,"",B738,KJFK ,, KLGA,,2019-03-01,1.5,x,,,,', "02": ",,,,,,,,,,,,,,,-2"}.items():
        folder = tmp_path / "flights" / f"month={month}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(f"{names}\n{line}\n")
    saved = import_text(spark, {"flight_list": str(tmp_path / "flights")}, str(tmp_path / "tables"))
    got = sorted((tuple(r) for r in read_table(spark, saved, "flight_list").collect()), key=str)
    first = ('A "B" ', None, "abc", "", "B738", "KJFK ", None, " KLGA", None, "2019-03-01", 1.5, None, None, None, None, None)
    assert got == [first, (*[None] * 15, -2.0)]
