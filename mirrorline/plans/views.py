"""The three access views over the target tables, and the flagship reach query.

Each view is a function returning a DataFrame, so Catalyst inlines it into
whatever reads it; :func:`register_views` also publishes them as temporary
views for SQL users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import permission_rank, to_flag
from mirrorline.operators.skew import skew_join
from mirrorline.plans import assignments, users
from mirrorline.spec import USER


def user_full_info(tgt_user: DataFrame) -> DataFrame:
    """Every user with all columns except the password hash."""
    return tgt_user.select(*[c for c in USER.columns if c != "PasswordHash"])


def _bridge(tgt_assignment: DataFrame, tgt_user: DataFrame, tgt_controller: DataFrame,
            active_only: bool) -> DataFrame:
    u = tgt_user.select(F.col("UserId").alias("_uid"), F.col("Name").alias("UserName"),
                        F.col("Email").alias("UserEmail"), F.col("Activated").alias("_ua"))
    c = tgt_controller.select(F.col("UnitId").alias("_unit"), "SystemId", "SimCardNo",
                              F.col("Activated").alias("_ca"))
    if active_only:
        u = u.where(F.col("_ua").eqNullSafe(F.lit(True)))
        c = c.where(F.col("_ca").eqNullSafe(F.lit(True)))
    # One user may hold a large share of all assignments: spread its rows.
    with_user = skew_join(tgt_assignment, u, "UserId", "_uid", "inner", spread_by=F.col("UnitId"))
    return with_user.join(c, F.col("UnitId") == F.col("_unit"), "inner")


def controller_user_permissions(tgt_assignment: DataFrame, tgt_user: DataFrame,
                                tgt_controller: DataFrame) -> DataFrame:
    """Every assignment whose user and controller exist, active or not."""
    j = _bridge(tgt_assignment, tgt_user, tgt_controller, active_only=False)
    return j.select("Id", "UserId", "UserName", "UserEmail", "UnitId", "SystemId", "SimCardNo", "Permission",
                    "SendSmsAlarm", "SendEmailAlarm", "CreatedAt", "UpdatedAt")


def user_controllers(tgt_user: DataFrame, tgt_assignment: DataFrame, tgt_controller: DataFrame) -> DataFrame:
    """Active users on active controllers, through an assignment; ownership alone gives no row."""
    j = _bridge(tgt_assignment, tgt_user, tgt_controller, active_only=True)
    return j.select("UserId", "UserName", "UserEmail", "UnitId", "SystemId", "SimCardNo",
                    F.lit(True).alias("ControllerActivated"), "Permission", F.col("CreatedAt").alias("AssignedAt"))


def reachable_controllers(src_user: DataFrame, src_controller: DataFrame, src_assignment: DataFrame) -> DataFrame:
    """Which active controllers each active user reaches, straight from the dirty extracts.

    Users are the email-dedup winners; assignments are those a sync keeps
    (orphans dropped, newest row per pair).  No target state is needed.
    """
    winners = users.dedup_by_email(src_user, ["UserId", "Email", "UserName", "Name", "Activated"])
    # Joining the newest row per pair to the *active* winners and *active*
    # controllers also applies the orphan rule (an active winner is a winner, an
    # active controller exists), so two joins do the work of four.
    kept = assignments.newest_per_pair(src_assignment)
    active_users = winners.where(to_flag(winners, "Activated", lenient=True)).select(
        F.col("UserId").alias("_uid"), users.display_name().alias("UserName"), F.col("Email").alias("UserEmail"))
    active_units = src_controller.where(to_flag(src_controller, "Activated", lenient=True)).select(
        F.col("UnitId").alias("_unit"), F.col("SystemID").alias("SystemId"), F.col("SIMCardNo").alias("SimCardNo"))
    j = (skew_join(kept, active_users, "UserId", "_uid", "inner", spread_by=F.col("UnitId"))
         .join(active_units, F.col("UnitId") == F.col("_unit"), "inner"))
    return j.select("UserId", "UserName", "UserEmail", "UnitId", "SystemId", "SimCardNo",
                    permission_rank("AccessLevel").alias("Permission"))


def register_views(spark: SparkSession, tgt_user: DataFrame, tgt_assignment: DataFrame,
                   tgt_controller: DataFrame) -> None:
    """Publish the access views for SQL under their usual names."""
    user_full_info(tgt_user).createOrReplaceTempView("UserFullInfo")
    controller_user_permissions(tgt_assignment, tgt_user, tgt_controller).createOrReplaceTempView(
        "ControllerUserPermissions")
    user_controllers(tgt_user, tgt_assignment, tgt_controller).createOrReplaceTempView("UserControllers")
