"""An append-only table of per-key changes, with a manifest of applied batches.

Each batch (a streaming micro-batch or an incremental load) writes the changes
it makes, per key, to a folder of its own and then records that folder in the
manifest.  The table's value is the sum of the changes of recorded batches:

* a batch that is applied again (a restart re-running a micro-batch, or a rerun
  of a load) is found in the manifest and skipped;
* a batch stopped part-way leaves an unrecorded folder, which is never read;
* nothing is ever deleted or rewritten, and each batch writes only the keys it
  touches.

The manifest has one row per batch, so reading it on the driver is bounded by
the number of batches, not by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.workspace import MANIFEST_SCHEMA, read_manifest, record_done


class ChangeStore:
    """Per-key sums of changes written batch by batch under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.values = [f.name for f in self.schema.fields if f.name not in self.keys]
        self._applied: dict[str, str] | None = None

    def applied(self) -> dict[str, str]:
        """Batch id to the folder holding its changes, for every recorded batch."""
        if self._applied is None:
            rows = read_manifest(self.spark, self.folder).collect()
            self._applied = {r["item"]: r["path"] for r in sorted(rows, key=lambda r: r["sequence"])}
        return self._applied

    def has(self, batch_id: str) -> bool:
        return str(batch_id) in self.applied()

    def new_batch_dir(self, batch_id: str) -> str:
        return f"{self.folder}/batches/{batch_id}-{uuid.uuid4().hex[:12]}"

    def add(self, batch_id: str, changes: DataFrame) -> bool:
        """Write one batch's changes and record it; False when the batch was already applied."""
        batch_id = str(batch_id)
        if self.has(batch_id):
            return False
        path = self.new_batch_dir(batch_id)
        changes.select(*self.keys, *self.values).write.mode("errorifexists").parquet(f"{path}/changes")
        self.commit(batch_id, path)
        return True

    def commit(self, batch_id: str, path: str) -> None:
        record_done(self.spark, self.folder, str(batch_id), path)
        self.applied()[str(batch_id)] = path

    SNAPSHOT = "snapshot:"

    def _live_paths(self) -> list[str]:
        """The latest snapshot (if any) and every batch recorded after it."""
        items = list(self.applied().items())
        start = max((i for i, (k, _) in enumerate(items) if k.startswith(self.SNAPSHOT)), default=0)
        return [p for _, p in items[start:]]

    def changes(self) -> DataFrame:
        paths = [f"{p}/changes" for p in self._live_paths()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def batches_since_snapshot(self) -> int:
        return len(self._live_paths())

    def compact(self) -> str:
        """Record the current sums as a snapshot; later reads start from it.

        Earlier batch folders stay where they are (nothing is deleted) but are
        no longer read, so reading costs one folder per batch since the last
        snapshot rather than one per batch ever applied.
        """
        snap = self.current()
        batch_id = f"{self.SNAPSHOT}{uuid.uuid4().hex[:12]}"
        path = self.new_batch_dir(batch_id.replace(":", "-"))
        snap.write.mode("errorifexists").parquet(f"{path}/changes")
        self.commit(batch_id, path)
        return path

    def current(self) -> DataFrame:
        """The table: one row per key with the sum of each value over all applied batches."""
        return self.changes().groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])


__all__ = ["ChangeStore", "MANIFEST_SCHEMA"]


class KeyedTable:
    """A small table keyed by ``keys`` that batches merge into, one new version per batch.

    Merging adds a batch's values to the rows with the same key (update) and
    adds rows for new keys (insert).  Each version is written to its own folder
    and recorded in the manifest with the batch id, so the latest recorded
    version is the table, a batch merged twice is skipped, and a merge stopped
    part-way leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, keys: Sequence[str]):
        self.log = ChangeStore(spark, folder, schema, keys)
        self.spark = spark

    @property
    def keys(self) -> list[str]:
        return self.log.keys

    def has(self, batch_id: str) -> bool:
        return self.log.has(batch_id)

    def current(self) -> DataFrame:
        applied = self.log.applied()
        if not applied:
            return self.spark.createDataFrame([], self.log.schema)
        latest = list(applied.values())[-1]
        return self.spark.read.schema(self.log.schema).parquet(f"{latest}/table")

    def merge(self, batch_id: str, changes: DataFrame) -> bool:
        """Upsert one batch of per-key values; False when the batch was merged before."""
        batch_id = str(batch_id)
        if self.has(batch_id):
            return False
        cur = self.current()
        ch = changes.select(*self.keys, *[F.col(v).alias(f"_new_{v}") for v in self.log.values])
        joined = cur.join(ch, self.keys, "full")
        merged = joined.select(
            *self.keys,
            *[
                (F.coalesce(F.col(v), F.lit(0)) + F.coalesce(F.col(f"_new_{v}"), F.lit(0))).cast(
                    self.log.schema[v].dataType
                ).alias(v)
                for v in self.log.values
            ],
        )
        path = self.log.new_batch_dir(batch_id)
        merged.write.mode("errorifexists").parquet(f"{path}/table")
        self.log.commit(batch_id, path)
        return True
