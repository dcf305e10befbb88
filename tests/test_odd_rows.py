"""Every job runs on the table copy with NULLs, repeats and repeated keys, and keeps its columns."""

import pytest

from citypulse.plans import audits


def test_profile_counts_nulls_not_nan(spark, odd_tables):
    p = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"]) for r in audits.raw_table_profile(spark, odd_tables).collect()}
    from citypulse.sources.tables import read_table

    y = read_table(spark, odd_tables, "yellow_trips")
    assert p[("yellow_trips", "passenger_count")] == (y.count(), y.where("passenger_count IS NULL").count())
    assert len({k[0] for k in p}) == 7


def test_profile_fails_on_a_mistyped_column(spark, tmp_path, odd_tables):
    import shutil

    for name in ["yellow_trips", "fhv_trips", "flight_list", "turnstile_readings", "ridership_reported", "taxi_zones"]:
        shutil.copy(f"{odd_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    from citypulse.sources.tables import SchemaMismatch, read_table

    from pyspark.sql import functions as F

    bad = read_table(spark, odd_tables, "case_counts").withColumn("positive", F.col("positive").cast("string"))
    bad.write.parquet(str(tmp_path / "case_counts.parquet"))
    with pytest.raises(SchemaMismatch):
        audits.raw_table_profile(spark, str(tmp_path))
