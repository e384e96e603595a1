"""A lasting history of who could reach which controller, and with what rank.

Syncs overwrite and delete assignments; the history keeps a row for every period in which a
user could reach a controller with one rank.  Each sync that changes access adds a version: the
periods that it ended, and all that are open after it.  Earlier versions are never touched, so
an ended period never changes, and a version counts only once it is complete, so a sync that
stopped halfway can be repeated.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.plans.reviews import access_changes

COLUMNS = ["UserId", "UnitId", "Permission", "valid_from", "valid_to", "is_current"]


def first_periods(pairs: DataFrame) -> DataFrame:
    """Open periods of the access that exists when the history begins; when they began is unknown."""
    never = F.lit(None).cast("timestamp")
    highest = pairs.groupBy("UserId", "UnitId").agg(F.max("Permission").alias("Permission"))
    return highest.select("UserId", "UnitId", "Permission", never.alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("is_current"))


def next_periods(periods: DataFrame, changes: DataFrame, now: datetime) -> DataFrame:
    """The open ``periods`` after ``changes`` at ``now``: some ended, new ones opened, the others as they were."""
    stamp, never = F.lit(now).cast("timestamp"), F.lit(None).cast("timestamp")
    ending = changes.where("change <> 'gained'").select("UserId", "UnitId", F.lit(True).alias("_ends"))
    carried = periods.join(ending, ["UserId", "UnitId"], "left").withColumns({
        "valid_to": F.when(F.col("_ends"), stamp), "is_current": F.col("_ends").isNull()})
    opened = changes.where("change <> 'lost'").select(
        "UserId", "UnitId", F.col("new_permission").alias("Permission"), stamp.alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("is_current"))
    return carried.select(*COLUMNS).unionByName(opened)


def _versions(spark: SparkSession, root: str) -> tuple[list[int], int]:
    """Numbers of the complete versions in order, and the next free number."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return [], 1
    names = [s.getPath().getName() for s in store.listStatus(path)]
    numbers = sorted(int(n.split("=")[1]) for n in names if n.startswith("version="))
    complete = [n for n in numbers if store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version={n}/_SUCCESS"))]
    return complete, (numbers[-1] if numbers else 0) + 1


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All periods, ended and open; None before the first version."""
    complete, _ = _versions(spark, root)
    if not complete:
        return None
    rows = spark.read.option("basePath", root).parquet(*[f"{root}/version={n}" for n in complete])
    return rows.where(~F.col("is_current") | (F.col("version") == complete[-1])).select(*COLUMNS)


def record_access(spark: SparkSession, root: str, before: DataFrame, after: DataFrame, now: datetime) -> DataFrame:
    """Extend the history under ``root`` by a sync that leaves the access ``after``; the whole history.

    ``before`` is the access that a new history begins with.  A sync that changes no access adds nothing.
    """
    def write(rows: DataFrame) -> None:
        rows.write.parquet(os.path.join(root, f"version={_versions(spark, root)[1]}"))

    if read_history(spark, root) is None:
        write(first_periods(before))
    periods = read_history(spark, root).where("is_current")
    changes = access_changes(periods, after)
    if not changes.isEmpty():
        write(next_periods(periods, changes, now))
    return read_history(spark, root)
