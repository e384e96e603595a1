"""Assignments: flags, ranks, orphan removal, newest row per pair and the load rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.functions import permission_rank, to_flag
from mirrorline.operators import integrity
from mirrorline.operators.dedup import distinct_rows, top_per_key
from mirrorline.operators.skew import skew_join


def flags(df: DataFrame, lenient: bool) -> list:
    return [to_flag(df, "SendSMSAlarm", lenient).alias("SendSmsAlarm"),
            to_flag(df, "SendEmailAlarm", lenient).alias("SendEmailAlarm")]


def migrate_rows(src_assignment: DataFrame, now: datetime) -> DataFrame:
    """Rows a strict migration writes: every distinct source row, strict flags."""
    df = distinct_rows(src_assignment)
    stamp = F.lit(now).cast("timestamp")
    return df.select(F.col("SeqKey").alias("Id"), "UserId", "UnitId",
                     permission_rank("AccessLevel").alias("Permission"), *flags(df, lenient=False),
                     stamp.alias("CreatedAt"), stamp.alias("UpdatedAt"))


def newest_per_pair(src_assignment: DataFrame) -> DataFrame:
    """The row with the largest ``SeqKey`` per ``(UserId, UnitId)``, with ``rows`` = distinct SeqKeys.

    Rows with a NULL reference are dropped.  Grouping by the pair spreads the
    rows of a very busy user over many tasks and combines them map-side.
    """
    df = src_assignment.where(F.col("UserId").isNotNull() & F.col("UnitId").isNotNull())
    top = top_per_key(df, ["UserId", "UnitId"], [F.col("SeqKey")],
                      ["SeqKey", "AccessLevel", "SendSMSAlarm", "SendEmailAlarm"])
    return top


def kept_rows(src_assignment: DataFrame, winners: DataFrame, src_controller: DataFrame) -> DataFrame:
    """Rows a sync keeps: user is a winner, unit is a source controller, newest per pair.

    A pair's rows are either all orphans or all kept, because the orphan rules
    look only at the pair itself; so picking the newest row per pair first and
    then dropping orphaned pairs keeps exactly the rows that dropping orphans
    first would.  This order groups by the pair before joining by user, which
    keeps a user with a large share of all rows from landing in one task.
    """
    newest = newest_per_pair(src_assignment)
    kept = integrity.keep_referenced(newest, "UnitId", src_controller.select("UnitId"), "UnitId")
    return skew_join(kept, winners.select(F.col("UserId").alias("_uid")), "UserId", "_uid", "left_semi",
                     spread_by=F.col("UnitId"))


def sync_rows(kept: DataFrame, now: datetime) -> DataFrame:
    stamp = F.lit(now).cast("timestamp")
    return kept.select(F.col("SeqKey").alias("Id"), "UserId", "UnitId",
                       permission_rank("AccessLevel").alias("Permission"), *flags(kept, lenient=True),
                       stamp.alias("CreatedAt"), stamp.alias("UpdatedAt"))
