"""Owner ranks: each controller's owner gets the highest rank on it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.operators import merge
from mirrorline.operators.skew import skew_join
from mirrorline.spec import ASSIGNMENT

OWNER_RANK = 100


def missing_owner_ranks(tgt_controller: DataFrame, tgt_user: DataFrame, tgt_assignment: DataFrame) -> DataFrame:
    """Controllers whose owner lacks the owner rank: whether an assignment is to be raised or added, and its rank so far."""
    owned = tgt_controller.where(F.col("OwnerId").isNotNull()).select("UnitId", F.col("OwnerId").alias("UserId"))
    owned = skew_join(owned, tgt_user.select(F.col("UserId").alias("_known")), "UserId", "_known", "left_semi", spread_by=F.col("UnitId"))
    held = tgt_assignment.groupBy("UnitId", "UserId").agg(F.max("Permission").alias("previous_permission"), F.lit("raise").alias("_held"))
    found = owned.join(held, ["UnitId", "UserId"], "left")
    return found.where(F.coalesce(F.col("previous_permission") < OWNER_RANK, F.lit(True))).select(
        "UnitId", "UserId", F.coalesce("_held", F.lit("add")).alias("action"), "previous_permission")


def grant(missing: DataFrame, tgt_assignment: DataFrame, now: datetime) -> DataFrame:
    """The next assignments: owners hold the owner rank, everything else stays."""
    rank, stamp = F.lit(OWNER_RANK).cast("smallint"), F.lit(now).cast("timestamp")
    raised = missing.where("action = 'raise'").select("UnitId", "UserId", F.lit(True).alias("_raised"))
    kept = tgt_assignment.join(raised, ["UnitId", "UserId"], "left").withColumns({
        "Permission": F.when(F.col("_raised"), rank).otherwise(F.col("Permission")),
        "UpdatedAt": F.when(F.col("_raised"), stamp).otherwise(F.col("UpdatedAt"))})
    added = missing.where("action = 'add'").select(
        "UnitId", "UserId", rank.alias("Permission"), F.lit(False).alias("SendSmsAlarm"), F.lit(False).alias("SendEmailAlarm"),
        stamp.alias("CreatedAt"), stamp.alias("UpdatedAt"))
    numbered = merge.assign_ids(added, "Id", merge.next_id(tgt_assignment, "Id"), [F.col("UnitId")])
    return kept.select(*ASSIGNMENT.columns).unionByName(numbered.select(*ASSIGNMENT.columns))
