"""Keep the target in step with successive complete source snapshots.

Each finished extract is announced by a manifest row ``(snapshot_id, path,
taken_at)`` written to a manifest folder after all of its files are in place,
so a partial snapshot is never seen.  A Structured Streaming query reads the
manifest folder; every micro-batch applies one sync run to the newest snapshot
it contains (older ones are superseded, since each snapshot is complete).  The
run time is the snapshot's, and each attempt is a run with a folder of its own, so
a snapshot whose sync failed or stopped halfway is simply synced again; one that was
applied is skipped.  Failed runs are logged and keep the previous state; the stream
itself keeps going.  The streaming checkpoint records which manifests were
consumed, so a restart resumes where it stopped.
"""

from __future__ import annotations

import logging
import os
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.plans.run import run_sync
from mirrorline.sources import sinks
from mirrorline.sources.claims import RunActiveError

MANIFEST_DDL = "snapshot_id bigint, path string, taken_at timestamp"
INTERVAL = "120 seconds"
RETRY_SECONDS = 120.0

log = logging.getLogger(__name__)


def announce_snapshot(spark: SparkSession, manifest_folder: str, snapshot_id: int, path: str,
                      taken_at: datetime) -> None:
    """Publish a finished snapshot to the manifest folder."""
    (spark.createDataFrame([(snapshot_id, path, taken_at)], MANIFEST_DDL).coalesce(1)
     .write.mode("append").json(manifest_folder))


def _apply_batch(root: str, initial_target: str, allow_empty: bool, manifest_folder: str, retry_seconds: float | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One small row per announced snapshot reaches the driver.
        newest = batch.orderBy(F.col("snapshot_id").desc()).limit(1).collect()
        if not newest:
            return
        snap = newest[0]
        while True:
            # A run log that can't be read ends the stream: without it the current state is unknown.
            _, _, last_applied = sinks.current_state(spark, root, initial_target)
            if last_applied is not None and snap["snapshot_id"] <= last_applied:
                return
            try:
                run_sync(spark, snap["path"], root, initial_target, now=snap["taken_at"], snapshot_id=snap["snapshot_id"],
                         allow_empty=allow_empty)
            except RunActiveError:
                if retry_seconds is None:
                    raise  # the snapshot was never tried: the stream must hand it out again
                log.warning("snapshot %s waits for another sync under %s", snap["snapshot_id"], root)
            except Exception:
                # The run log has the error; the previous state stays current and the stream goes on.
                log.exception("sync of snapshot %s failed", snap["snapshot_id"])
            if retry_seconds is None or _superseded(spark, manifest_folder, snap["snapshot_id"]):
                return
            time.sleep(retry_seconds)
    return apply


def _superseded(spark: SparkSession, manifest_folder: str, snapshot_id: int) -> bool:
    newest = spark.read.schema(MANIFEST_DDL).json(manifest_folder).agg(F.max("snapshot_id")).first()[0]
    return newest is not None and newest > snapshot_id


def start(spark: SparkSession, manifest_folder: str, root: str, initial_target: str, interval: str = INTERVAL,
          available_now: bool = False, allow_empty: bool = False, retry_seconds: float = RETRY_SECONDS):
    """Start the continuous sync; returns the streaming query.

    Micro-batches run one after another, so at most one sync is active.  A failed
    snapshot is tried again every ``retry_seconds`` until it succeeds or a newer one
    is announced; with ``available_now`` each snapshot is tried once.
    """
    stream = spark.readStream.schema(MANIFEST_DDL).json(manifest_folder)
    writer = (stream.writeStream.foreachBatch(_apply_batch(
        root, initial_target, allow_empty, manifest_folder, None if available_now else retry_seconds))
              .option("checkpointLocation", os.path.join(root, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def table_counts(spark: SparkSession, root: str, initial_target: str) -> DataFrame:
    """Rows per target table in the current state."""
    folder, _, _ = sinks.current_state(spark, root, initial_target)
    from mirrorline.plans.sync import TABLE_ORDER
    parts = [spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows_after"))
             .select(F.lit(name).alias("table_name"), "rows_after") for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
