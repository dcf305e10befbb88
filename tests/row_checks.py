"""Comparing results with expected rows and with SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = [
    "yellow_trips", "fhv_trips", "flight_list", "turnstile_readings",
    "case_counts", "ridership_reported", "taxi_zones",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def compare_with_sql(df, sql: str, tables_dir: str, ordered: bool = False):
    want = [tuple(_norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall()]
    got = rows_of(df)
    assert_same_rows(got, want, ordered=ordered)
