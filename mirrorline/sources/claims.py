"""One sync at a time: a run holds the claim on its id while it lasts.

A claim is a small file under the sync root, created only if it isn't there.  The store
decides who was first: creation is atomic on HDFS and on stores with conditional writes.
While the run lasts its claim is written again now and then; one that has not been for
``lease`` seconds belongs to a run that stopped, whose id is passed over.
"""

from __future__ import annotations

import os
import threading
import time
from contextlib import contextmanager

from pyspark.sql import SparkSession

LEASE_SECONDS = 120.0


class RunActiveError(RuntimeError):
    """Another sync run is active under the same root."""


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _age(fs, target) -> float:
    return time.time() - fs.getFileStatus(target).getModificationTime() / 1000


def claim(spark: SparkSession, root: str, next_id: int, last_is_open: bool, lease: float) -> tuple[int, str]:
    """The id claimed, ``next_id`` or later, and the claim's path; RunActiveError while another run lasts."""
    path = lambda run_id: os.path.join(root, "claims", f"run-{run_id}")
    if last_is_open:
        fs, target = _store(spark, path(next_id - 1))
        if fs.exists(target) and _age(fs, target) < lease:
            raise RunActiveError(f"run {next_id - 1} is active under {root}")
    while True:
        fs, target = _store(spark, path(next_id))
        if fs.createNewFile(target):
            return next_id, path(next_id)
        if _age(fs, target) < lease:
            raise RunActiveError(f"run {next_id} is active under {root}")
        next_id += 1


@contextmanager
def held(spark: SparkSession, path: str, lease: float):
    """Keep the claim at ``path`` fresh until the block ends."""
    done = threading.Event()
    fs, target = _store(spark, path)

    def renew() -> None:
        while not done.wait(lease / 4):
            fs.create(target, True).close()

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()
