"""Idempotent sinks for streaming queries.

Update-mode aggregations emit each changed key's running total, not a delta,
so their output must never be summed. :class:`KeyedUpdateLog` stores each
micro-batch's rows under its batch id, each attempt in a new folder, and reads
back one version per key: the one from the latest batch (and, when a batch
was retried, its latest attempt, which holds the same rows). Every so many
batches a snapshot holds the latest version of every key, and a read starts from
the last one. Nothing is ever deleted or overwritten, so neither a retry nor a
stop while a snapshot is written can lose a committed batch.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.sources.workspace import committed_folders

BATCHES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class KeyedUpdateLog:
    """A folder of per-batch updates of a keyed result table.

    Batches are grouped: group ``g`` has the batches from ``g * every`` on and,
    but for the first, a snapshot of all batches before them.
    """
    path: str
    keys: tuple[str, ...]
    every: int = BATCHES_PER_SNAPSHOT

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store this attempt of the batch under its id."""
        group, attempt = int(batch_id) // self.every, attempt_id()
        if group and not self._finished(batch.sparkSession, f"group={group}/snapshot"):
            self._take_snapshot(batch.sparkSession, group)
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
              .withColumn("attempt", F.lit(attempt))
              .write.parquet(f"{self.path}/group={group}/batch={int(batch_id)}/attempt={attempt}"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """One row per key: its version from the latest batch that changed it."""
        versions = self._versions(spark, None)
        if versions is None:
            raise LookupError(f"no batch is stored yet in {self.path}")
        return versions.drop("batch_id", "attempt")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The table as it was before a batch, or None if nothing was stored.

        A retried batch so never meets what its first attempt stored.
        """
        versions = self._versions(spark, batch_id)
        return None if versions is None else versions.drop("batch_id", "attempt")

    def folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """What a read needs: the last snapshot and the batches after it."""
        number = lambda folder, name: int(re.search(rf"/{name}=(\d+)/", folder)[1])
        snapshots = [f for f in self._finished(spark, "group=*/snapshot")
                     if before is None or number(f, "group") <= before // self.every]
        newest = max((number(f, "group") for f in snapshots), default=None)
        batches = self._finished(spark, f"group={'*' if newest is None else newest}/batch=*")
        return ([f for f in snapshots if number(f, "group") == newest][-1:]
                + [f for f in batches if before is None or number(f, "batch") < before])

    def _finished(self, spark: SparkSession, folder: str) -> list[str]:
        return committed_folders(spark, f"{self.path}/{folder}/attempt=*")

    def _versions(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        folders = self.folders(spark, before)
        if not folders:
            return None
        updates = spark.read.parquet(*folders)
        values = [c for c in updates.columns if c not in (*self.keys, "batch_id", "attempt")]
        newest = updates.groupBy(*self.keys).agg(F.max(F.struct("batch_id", "attempt", *values)).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in (*values, "batch_id", "attempt")])

    def _take_snapshot(self, spark: SparkSession, group: int) -> None:
        versions = self._versions(spark, group * self.every)
        if versions is not None:
            versions.write.parquet(f"{self.path}/group={group}/snapshot/attempt={attempt_id()}")


def attempt_id() -> str:
    """A new, time-ordered id for one write attempt."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch_folder(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                       fmt: str = "parquet") -> None:
    """Write one attempt of a micro-batch to a new folder under its batch id.

    Only stateless, per-row outputs should use this: :func:`read_batch_folders`
    keeps the latest attempt of each batch, which a retry writes in full.
    """
    writer = batch.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/batch={int(batch_id)}/attempt={attempt_id()}")


def read_batch_folders(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """The rows of the latest attempt of every batch written by :func:`write_batch_folder`.

    Only writes that finished count. The driver lists one entry per attempt,
    never the data files.
    """
    reader = spark.read.format(fmt).option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    latest: dict[str, str] = {}
    for folder in committed_folders(spark, f"{path}/batch=*/attempt=*"):
        latest[folder.rsplit("/", 1)[0]] = folder
    return reader.load(sorted(latest.values())).drop("batch", "attempt")


def start_console(df: DataFrame, query_name: str, trigger: dict | None = None, output_mode: str = "update",
                  checkpoint: str | None = None):
    """Print each micro-batch of ``df`` to the console with untruncated cells.

    Refreshed every minute by default; ``checkpoint`` makes a restart resume.
    """
    writer = (df.writeStream.format("console").option("truncate", "false").outputMode(output_mode)
              .queryName(query_name).trigger(**(trigger or {"processingTime": "1 minute"})))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
