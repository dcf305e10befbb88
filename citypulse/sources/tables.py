"""The raw input tables and the columns each one must carry.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet``.  Reading checks
that every documented column is present with its documented type, so a job
fails at planning time instead of producing wrong numbers from a changed feed.
Only the columns a job selects are read from storage (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

# Documented columns and types of each raw table.
RAW_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "yellow_trips": [
        ("vendor_id", I), ("tpep_pickup_datetime", S), ("tpep_dropoff_datetime", S),
        ("passenger_count", D), ("trip_distance", D), ("ratecode_id", I),
        ("store_and_fwd_flag", S), ("pu_location_id", I), ("do_location_id", I),
        ("payment_type", I), ("fare_amount", D), ("tip_amount", D), ("tolls_amount", D),
        ("congestion_surcharge", D), ("total_amount", D),
    ],
    "fhv_trips": [
        ("dispatching_base_num", S), ("pickup_datetime", S), ("dropoff_datetime", S),
        ("pu_location_id", I), ("do_location_id", I), ("sr_flag", I),
        ("affiliated_base_number", S),
    ],
    "flight_list": [
        ("callsign", S), ("number", S), ("icao24", S), ("registration", S), ("typecode", S),
        ("origin", S), ("destination", S), ("firstseen", S), ("lastseen", S), ("day", S),
        ("latitude_1", D), ("longitude_1", D), ("altitude_1", D),
        ("latitude_2", D), ("longitude_2", D), ("altitude_2", D),
    ],
    "turnstile_readings": [
        ("ca", S), ("unit", S), ("scp", S), ("station", S), ("linename", S), ("division", S),
        ("date", S), ("time", S), ("description", S), ("entries", L), ("exits", L),
    ],
    "case_counts": [
        ("date", S), ("positive", L), ("positive_increase", L), ("total_test_results", L),
        ("hospitalized_currently", L), ("death", L), ("data_quality_grade", S),
        ("last_update_et", S),
    ],
    "ridership_reported": [
        ("date", S), ("subway_ridership", L), ("subway_pct_change", S), ("bus_ridership", L),
    ],
    "taxi_zones": [("location_id", I), ("borough", S), ("zone", S), ("service_zone", S)],
}


class SchemaMismatch(ValueError):
    """A raw table lacks a documented column or carries it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for column, dtype in RAW_SCHEMAS[name]:
        if column not in have:
            problems.append(f"missing column {column}")
        elif have[column] != dtype:
            problems.append(f"column {column} is {have[column].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """One raw table, checked against its documented columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in RAW_SCHEMAS and validate:
        check_schema(df, name)
    return df


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
