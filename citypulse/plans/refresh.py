"""Build and write all eight daily series in one restartable run.

Outputs go to one folder per input (``<output root>/mobility_refresh/<id>``),
one sub-folder per series.  A series counts as done only when its folder is
recorded in the run's manifest, which happens after Spark has committed all of
its files; a run stopped part-way leaves either nothing recorded or an
unrecorded attempt folder, which the next run ignores and replaces with a new
attempt.  Finished series are not recomputed unless their input
changed: a series is recorded with the names, sizes and times of the files that
it was built from.

Each mode's two-year daily series is checkpointed (it is a few hundred rows) and
both outputs are cut from it.  So is the case indicator, which all current years
are joined to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.operators.indicator import with_indicator
from citypulse.plans.series import (
    MODE_PERIODS,
    SERIES_SCHEMAS,
    cases_indicator,
    mode_daily,
    taxi_daily,
)
from citypulse.sources.tables import read_table, table_path
from citypulse.sources.text import import_text, read_series, write_series
from citypulse.workspace import checkpoint_dir, completed, new_output_dir, record_done, stable_dir

# Series names of the eight outputs: mode and year.
SERIES_OF_MODE = {
    "taxi": ("taxi_2019", "taxi_2020"),
    "fhv": ("fhv_2019", "fhv_2020"),
    "flight": ("flight_2019", "flight_2020"),
    "subway": ("mta_2019", "mta_2020"),
}

TABLE_OF_MODE = {
    "taxi": "yellow_trips", "fhv": "fhv_trips", "flight": "flight_list", "subway": "turnstile_readings",
}

STACKED_SCHEMA = "series string, date date, count bigint, mean double, positive bigint"


def _both_years(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    periods = MODE_PERIODS[mode]
    if mode == "taxi":
        d = taxi_daily(read_table(spark, tables, "yellow_trips"), periods)
    else:
        d = mode_daily(spark, tables, mode, periods).withColumn("mean", F.lit(None).cast("double"))
    checkpoint_dir(spark)
    return d.checkpoint()


def _shape(mode: str, name: str, daily: DataFrame, cases: Callable[[], DataFrame]) -> DataFrame:
    baseline, current = MODE_PERIODS[mode]
    schema = T._parse_datatype_string(SERIES_SCHEMAS[name])
    cols = [f.name for f in schema.fields]
    if name.endswith("2019"):
        part = daily.where(baseline.contains("date"))
        values = [F.col("date"), F.col("count")] + ([F.col("mean")] if len(cols) == 3 else [])
    else:
        part = with_indicator(daily.where(current.contains("date")), cases())
        values = [F.col("date"), F.col("count")] + ([F.col("mean")] if len(cols) == 4 else []) + [F.col("positive")]
    return part.select(*[v.alias(c) for v, c in zip(values, cols)])


def input_version(spark: SparkSession, tables: str, names: tuple[str, ...]) -> str:
    """A short text that changes when a file of the named tables is added, replaced or changed."""
    paths = [table_path(tables, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.select(one.alias("file")).agg(F.count("*").alias("n"), F.sum("file").alias("files")).first()
    return f"{found['n']}:{found['files']}"


def refresh_all(spark: SparkSession, tables: str, output: str | None = None) -> dict[str, str]:
    """Write every series not yet done for the present input; return series name to its output folder."""
    root = output or stable_dir(spark, "mobility_refresh", tables)
    recorded = completed(spark, root)
    done = {}

    @cache
    def cases() -> DataFrame:
        return cases_indicator(spark, tables).checkpoint()

    for mode, names in SERIES_OF_MODE.items():
        items = {
            n: f"{n}@{input_version(spark, tables, (TABLE_OF_MODE[mode], *(() if n.endswith('2019') else ('case_counts',))))}"
            for n in names
        }
        done |= {n: recorded[item] for n, item in items.items() if item in recorded}
        todo = [n for n in names if n not in done]
        if not todo:
            continue
        daily = _both_years(spark, tables, mode)
        for name in todo:
            path = f"{root}/{name}/attempt-{uuid.uuid4().hex[:12]}"
            out = _shape(mode, name, daily, cases)
            write_series(out, path, order_by=out.columns[0])
            record_done(spark, root, items[name], path)
            done[name] = path
    return done


def mobility_refresh_all(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """All eight daily series, written once each and stacked: (series, date, count, mean, positive)."""
    done = refresh_all(spark, tables, output)
    parts = []
    for names in SERIES_OF_MODE.values():
        for name in names:
            s = read_series(spark, done[name], SERIES_SCHEMAS[name])
            cols = s.columns
            mean = F.col(cols[2]) if len(cols) > 2 and cols[2].startswith("avg") else F.lit(None).cast("double")
            positive = F.col("positive") if "positive" in cols else F.lit(None).cast("bigint")
            parts.append(s.select(F.lit(name).alias("series"), F.col(cols[0]).alias("date"), F.col(cols[1]).alias("count"), mean.alias("mean"), positive.alias("positive")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_from_text(spark: SparkSession, files: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """The eight daily series built from published text files, given per raw table."""
    return mobility_refresh_all(spark, import_text(spark, files, new_output_dir(spark, "text_import")))
