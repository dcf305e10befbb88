"""Headered delimited text: scanning raw files, loading the indicator, and saving
and reloading daily series.

Raw feeds are published as monthly or yearly CSV files.  They are read with the
header on and every column as text; all files of one scan
must have the same header.  Typing happens afterwards,
with functions that give NULL instead of failing on a malformed value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.dates import parse_loose_date
from citypulse.functions.numbers import to_count, to_measure
from citypulse.sources.tables import RAW_SCHEMAS, table_path


def read_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one or many headered text files as strings, one multi-path scan.

    Each file's header is checked against the first one (``enforceSchema`` off),
    so a file with differently named columns fails loudly instead of being bound
    by position.  ``columns`` keeps only the named columns.
    """
    if isinstance(paths, str):
        paths = [paths]
    # Any null value but "" keeps quoted empty text apart from an empty field.
    df = spark.read.csv(
        list(paths), header=True, inferSchema=False, enforceSchema=False, escape='"', nullValue="\0", emptyValue="", recursiveFileLookup=True
    )
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def read_text_table(spark: SparkSession, paths: str | Sequence[str], name: str) -> DataFrame:
    """Published text files of the raw table ``name`` with that table's columns and types.

    Empty fields are NULL and quoted empty ones empty text; white space stays.
    Numbers that can't be read become NULL.  A field can't hold a line break, so
    that large files can be read in pieces.
    """
    convert = {"string": F.col, "bigint": to_count, "double": to_measure, "int": lambda c: to_count(c).try_cast("int")}
    columns = RAW_SCHEMAS[name]
    text = read_csv(spark, paths, [c for c, _ in columns])
    return text.select(*[convert[t.simpleString()](c).alias(c) for c, t in columns])


def import_text(spark: SparkSession, files: Mapping[str, str | Sequence[str]], tables: str) -> str:
    """Save text files as Parquet tables in the new folder ``tables``, from which every job can start.

    ``files`` gives the files or folders of each raw table; how rows are spread
    over them doesn't matter.
    """
    for name, paths in files.items():
        read_text_table(spark, paths, name).write.parquet(table_path(tables, name))
    return tables


def union_all(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """UNION ALL of many tables, keeping duplicates; by column name unless told otherwise."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def read_indicator_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    date: str = "date",
    total: str = "positive",
    increase: str = "positiveIncrease",
) -> DataFrame:
    """Load three columns of an indicator file as (date, positive, positive_increase).

    The date format is not declared by the publisher, so several spellings are
    accepted; counts that are not whole numbers become NULL.
    """
    raw = read_csv(spark, path, [date, total, increase])
    return raw.select(
        parse_loose_date(F.col(f"`{date}`")).alias("date"),
        to_count(F.col(f"`{total}`")).alias("positive"),
        to_count(F.col(f"`{increase}`")).alias("positive_increase"),
    )


def write_series(
    df: DataFrame,
    path: str,
    order_by: str | Sequence[str] | None = None,
    header: bool = True,
    mode: str = "errorifexists",
) -> str:
    """Write a series as headered CSV files sorted by ``order_by``.

    The default mode refuses to write into an existing folder, so an earlier
    result is never replaced by accident.  The files are committed together:
    the folder's ``_SUCCESS`` marker appears only when all of them are there.
    """
    out = df
    if order_by is not None:
        out = out.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    out.write.csv(path, mode=mode, header=header, nullValue="", emptyValue='""')
    return path


def read_series(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Load a saved series with declared types (dates, whole counts, means).

    Empty fields come back as NULL.  Dates written without zero padding, such as
    ``2019-3-1``, are read as dates too.
    """
    return spark.read.csv(path, schema=schema, header=header, enforceSchema=True, mode="FAILFAST")
