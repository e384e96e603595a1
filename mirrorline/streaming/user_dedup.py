"""Maintain the per-email winning user while user rows arrive as a stream.

The winner of a key is ``max(struct(priorities..., row))`` and the candidate
count is ``count(*)``; both are incremental aggregates, so Structured Streaming
keeps one state row per key in its state store and emits, per micro-batch,
only the keys whose winner or count changed (update mode).  Each batch's
changes go to their own ``batch_id=N`` folder; the current winners are the
latest row per key across batches.  Arrival order and batch sizes do not
change the result, and the checkpoint lets a restarted query resume.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.plans import users
from mirrorline.sources.tables import path_exists
from mirrorline.spec import SRC_USER

WINNER_COLUMNS = ["UserId", "Email"]
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def winners_stream(src_stream: DataFrame) -> DataFrame:
    return users.dedup_by_email(src_stream, WINNER_COLUMNS)


def start(spark: SparkSession, source_folder: str, out_folder: str, checkpoint: str,
          file_glob: str | None = None, available_now: bool = True, max_files: int | None = None):
    """Stream user files from ``source_folder``, a table or a folder of files, and keep the winners in ``out_folder``.

    The state holds one row per email key, so it grows with the number of
    distinct addresses; the RocksDB state store keeps it off the JVM heap.  The
    provider is fixed when a checkpoint is first created.
    """
    if not path_exists(spark, checkpoint) and spark.conf.get(STATE_STORE_CONF, None) in (None, "", DEFAULT_STORE):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STORE)
    reader = spark.readStream.schema(SRC_USER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # As a pattern, a path may name a single file as well as a folder of them.
    src = reader.parquet(f"{source_folder[:-1]}[{source_folder[-1]}]")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch owns one folder, written with overwrite, so a batch
        # replayed after a failure replaces its own output instead of adding to it.
        batch.write.mode("overwrite").parquet(os.path.join(out_folder, f"batch_id={batch_id}"))

    writer = (winners_stream(src).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="120 seconds")
    return writer.start()


def current_winners(spark: SparkSession, out_folder: str) -> DataFrame:
    """The latest emitted row per key: the current winner set."""
    changes = spark.read.parquet(out_folder)
    latest = changes.groupBy("email_key").agg(F.max_by(F.struct("UserId", "Email", "candidates"), "batch_id")
                                              .alias("_w"))
    return latest.select("email_key", "_w.UserId", "_w.Email", "_w.candidates")


def run_to_end(spark: SparkSession, source_folder: str, work_folder: str, file_glob: str | None = None,
               max_files: int | None = None) -> DataFrame:
    q = start(spark, source_folder, os.path.join(work_folder, "winners"), os.path.join(work_folder, "checkpoint"),
              file_glob=file_glob, available_now=True, max_files=max_files)
    q.awaitTermination()
    return current_winners(spark, os.path.join(work_folder, "winners"))
