"""Raw tables read as streams."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from citypulse.sources.tables import check_schema, table_path


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream: every file that appears becomes input once.

    A table stored as a folder of files is watched as that folder; a table
    stored as one file is watched through its parent folder, filtered to its
    name.  The schema is taken from the table as it stands and checked.
    """
    path = table_path(tables, name)
    schema = check_schema(spark.read.parquet(path), name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, file = path.rpartition("/")
    # Spark lists the files, so this holds in any store that it reads.
    if [unquote(f).rpartition("/")[2] for f in spark.read.parquet(path).inputFiles()] == [file]:
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
