"""Where jobs put what they write.

Output folders live under one shared root so that every executor can reach
them.  The root is ``citypulse.output.root`` when the session sets it, else a
``citypulse`` folder under the session's checkpoint directory
(``spark.checkpoint.dir``).  Only a local-mode session without either setting
gets a fresh folder of its own under the machine's temporary directory.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_ROOT_KEY = "citypulse.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A local-mode session that names none gets a fresh folder of its own; a
    cluster session without one is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or citypulse.output.root) to a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="citypulse-")
    sc.setCheckpointDir(f"{local}/checkpoints")
    spark.conf.set(OUTPUT_ROOT_KEY, f"{local}/output")
    return local


def output_root(spark: SparkSession) -> str:
    """Root of everything the jobs write."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    return spark.conf.get(OUTPUT_ROOT_KEY, None) or f"{base}/citypulse"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path that no earlier run used: ``<root>/<job>/run-<time>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


# Part of every resumable folder's name; changed whenever the layout of what
# those folders hold changes, so a new layout never resumes from an old one.
STORE_LAYOUT = "6"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder that stays the same across runs of one job over one input, for resuming."""
    digest = uuid.uuid5(uuid.NAMESPACE_URL, f"{STORE_LAYOUT}:{key}").hex[:16]
    return f"{output_root(spark)}/{job}/{digest}"


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("done_at", T.TimestampType(), False),
        T.StructField("sequence", T.LongType(), False),
    ]
)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Items recorded as complete under ``folder``; empty when nothing was recorded yet."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def completed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map of completed item to the folder holding its output.

    The manifest has one small row per completed item (a series, a batch, a
    load), so bringing it to the driver is bounded by the number of items.
    """
    rows = read_manifest(spark, folder).groupBy("item").agg(F.max_by("path", "sequence").alias("path"))
    return {r["item"]: r["path"] for r in rows.collect()}


def record_done(spark: SparkSession, folder: str, item: str, path: str) -> None:
    """Append one manifest row; each append is its own committed file."""
    record_all(spark, folder, {item: path})


def record_all(spark: SparkSession, folder: str, items: dict[str, str]) -> None:
    """Append a manifest row for each item in one file, so that all count or none.

    Rows are ordered by a running number, not by the clock, which may step back.
    """
    last = read_manifest(spark, folder).agg(F.max("sequence")).first()[0]
    entries = F.array(*[F.struct(F.lit(item).alias("item"), F.lit(path).alias("path")) for item, path in items.items()])
    rows = spark.range(0, 1, 1, 1).select(F.explode(entries).alias("entry")).select(
        "entry.*", F.current_timestamp().alias("done_at"), F.lit((last or 0) + 1).cast("bigint").alias("sequence")
    )
    rows.write.mode("append").parquet(f"{folder}/_manifest")
