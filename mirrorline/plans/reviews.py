"""Reviews for people: what the next sync changes, and whom alarms reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.functions.text import is_blank
from mirrorline.operators.integrity import flag_referenced
from mirrorline.operators.skew import skew_join
from mirrorline.plans.users import NO_MOBILE


def access_changes(current: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Pairs of user and controller that are gained, lost or get another rank.

    Both sides have ``UserId``, ``UnitId`` and ``Permission``.  Of a pair that a side
    holds several times the highest rank counts.
    """
    absent = F.lit(None).cast("smallint")
    rows = current.select("UserId", "UnitId", F.col("Permission").alias("previous_permission"),
                          absent.alias("new_permission"), F.lit(True).alias("before")).unionByName(
        upcoming.select("UserId", "UnitId", absent.alias("previous_permission"),
                        F.col("Permission").alias("new_permission"), F.lit(False).alias("before")))
    pairs = rows.groupBy("UserId", "UnitId").agg(
        F.max("previous_permission").alias("previous_permission"), F.max("new_permission").alias("new_permission"),
        F.bool_or("before").alias("_had"), F.bool_or(~F.col("before")).alias("_has"))
    change = (F.when(~F.col("_had"), F.lit("gained")).when(~F.col("_has"), F.lit("lost"))
              .when(~F.col("previous_permission").eqNullSafe(F.col("new_permission")), F.lit("rank")))
    return pairs.select("UserId", "UnitId", change.alias("change"), "previous_permission", "new_permission").where(
        F.col("change").isNotNull())


def column_drift(name: str, current: DataFrame, upcoming: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per column: keys on both sides, how many of them change their value, and how many lose it."""
    both = current.select(key, F.struct(*columns).alias("was")).join(
        upcoming.select(key, F.struct(*columns).alias("becomes")), key)
    was, becomes = F.col("was"), F.col("becomes")
    counts = [F.struct(F.lit(c).alias("column_name"),
                       F.count_if(~was[c].eqNullSafe(becomes[c])).alias("rows_differing"),
                       F.count_if(was[c].isNotNull() & becomes[c].isNull()).alias("rows_emptied")) for c in columns]
    found = both.agg(F.count(F.lit(1)).alias("rows_compared"), F.array(*counts).alias("_columns"))
    return found.select(F.lit(name).alias("table_name"), "rows_compared", F.inline("_columns")).select(
        "table_name", "column_name", "rows_compared", "rows_differing", "rows_emptied")


def alarm_recipients(tgt_controller: DataFrame, tgt_assignment: DataFrame, tgt_user: DataFrame) -> DataFrame:
    """Mobile numbers and emails that each active controller alerts; empty lists if there are none.

    Only active users are alerted, at numbers and addresses that are not blank.
    """
    def usable(c: str):
        return F.when(~is_blank(c) & (F.col(c) != F.lit(NO_MOBILE) if c == "Mobile" else F.lit(True)), F.col(c))

    def each_once(flag: str, value: str):
        return F.sort_array(F.collect_set(F.when(F.col(flag), F.col(value))))

    alerts = tgt_assignment.where(F.col("SendSmsAlarm") | F.col("SendEmailAlarm")).select(
        "UserId", "UnitId", "SendSmsAlarm", "SendEmailAlarm")
    people = tgt_user.where("Activated").select(F.col("UserId").alias("_uid"), usable("Mobile").alias("_mobile"),
                                                usable("Email").alias("_email"))
    # One user may hold a large share of all assignments: spread its rows.
    reached = skew_join(alerts, people, "UserId", "_uid", "inner", spread_by=F.col("UnitId")).groupBy("UnitId").agg(
        each_once("SendSmsAlarm", "_mobile").alias("sms_numbers"), each_once("SendEmailAlarm", "_email").alias("emails"))
    nobody = F.array().cast("array<string>")
    return tgt_controller.where("Activated").select("UnitId", "SystemId").join(reached, "UnitId", "left").select(
        "UnitId", "SystemId", F.coalesce("sms_numbers", nobody).alias("sms_numbers"),
        F.coalesce("emails", nobody).alias("emails"))


def sign_in_gaps(src_user: DataFrame, tgt_user: DataFrame, tgt_identity: DataFrame, tgt_mfa_factor: DataFrame) -> DataFrame:
    """Active users who can't sign in, or whose second factor is missing or no longer asked for; a row per problem."""
    people = tgt_user.where("Activated").select("UserId", "PasswordHash", F.coalesce("MfaEnabled", F.lit(False)).alias("asked"))
    people = flag_referenced(people, "UserId", tgt_identity, "UserId", "linked")
    people = flag_referenced(people, "UserId", tgt_mfa_factor.where("IsEnabled AND IsVerified"), "UserId", "has_factor")
    people = flag_referenced(people, "UserId", src_user.where("RequiresTwoFactorAuth"), "UserId", "required")
    problems = F.array(F.when((F.col("PasswordHash") == "") & ~F.col("linked"), F.lit("no_credential")),
                       F.when(F.col("asked") & ~F.col("has_factor"), F.lit("no_factor")),
                       F.when(~F.col("asked") & F.col("required"), F.lit("factor_not_required")))
    return people.select("UserId", F.explode(F.array_compact(problems)).alias("problem"))
