"""Session settings and shared-folder helpers.

All times in the data are UTC, so every job pins the session time zone to UTC.
Lineage is cut with reliable checkpoints or written tables in the shared folder
named by ``spark.checkpoint.dir``; jobs never fall back to a machine-local folder
on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Adaptive execution re-plans joins from run-time
#: sizes (a side only becomes a broadcast when its measured size is under the
#: threshold) and splits skewed shuffle partitions, which the assignment table
#: needs: one field-service account holds a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mirrorline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Source wall-clock times are taken as UTC; make casts follow that."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, as named by ``spark.checkpoint.dir``.

    On a local session with no folder configured (tests, a laptop) a fresh
    folder is created and registered as the checkpoint folder; on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="mirrorline-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    Uses a reliable checkpoint in the shared folder, which survives executor
    loss; never a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def for_each_table(spark: SparkSession, names: Iterable[str], job: Callable[[str], object]) -> list:
    """Run the same job for several tables side by side; the results in the order of ``names``.

    Executors that one table's last tasks leave idle go on with the next table.
    """
    names = list(names)
    with ThreadPoolExecutor(len(names)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job), name) for name in names]]
