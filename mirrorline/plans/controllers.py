"""Controllers: manager lookup, field cleaning, tags and the two load rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.functions import fill_timestamp, null_if_empty, null_if_zero, split_tags, to_flag, utc
from mirrorline.operators import merge
from mirrorline.operators.skew import skew_join
from mirrorline.spec import CONTROLLER

#: Source column -> target column for the text fields cleaned with '' as NULL.
TEXT_FIELDS = {
    "FirmwareVersion": "FirmwareVersion",
    "ControllerModel": "ModelType",
    "LinuxTimeZoneId": "TimezoneId",
    "SiteLocation": "Creator",
    "Barcode": "BarCode",
    "CustPO": "PoNumber",
    "Serials": "SpareParts",
    "Notes": "Notes",
}


def with_manager(src_controller: DataFrame, users: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Left join each controller to its manager's raw user row.

    Adds ``manager_company_id`` and ``manager_email`` (NULL when the manager id
    is NULL, 0 or unknown) and any ``extra`` user columns, named ``manager_<col>``.
    The controller side may be skewed towards a few owners, so the join spreads
    the controllers of very large owners over several tasks; the user side
    holds one row per id.
    """
    extra = extra or []
    # Id 0 means "no manager", so a user with id 0 is never a manager.
    m = users.where(F.col("UserId") != F.lit(0)).select(
        F.col("UserId").alias("_mid"), F.col("CompanyId").alias("manager_company_id"),
        F.col("Email").alias("manager_email"), *[F.col(c).alias("manager_" + c) for c in extra])
    return skew_join(src_controller, m, "AccManagerId", "_mid", "left", spread_by=F.col("UnitId")).drop("_mid")


def cleaned_fields() -> list:
    """Scalar fields with '' as NULL and serial number 0 as NULL; status kept."""
    return ([F.col("UnitId"), null_if_zero("SerialNo").alias("SerialNo"), F.col("ProductionStatus").alias("Status")]
            + [null_if_empty(src).alias(dst) for src, dst in TEXT_FIELDS.items()])


def tags() -> F.Column:
    return split_tags("Suburb").alias("Tags")


def target_row(df: DataFrame, owner, company, lenient: bool, created, updated) -> DataFrame:
    """Project a manager-enriched controller onto the target columns."""
    fields = {
        "UnitId": F.col("UnitId"),
        "SerialNo": null_if_zero("SerialNo"),
        "SimCardNo": F.col("SIMCardNo"),
        "OwnerId": owner,
        "CompanyId": company,
        "SystemId": F.col("SystemID"),
        "Status": F.col("ProductionStatus"),
        "Activated": to_flag(df, "Activated", lenient=lenient),
        "DateCreated": created,
        "DateLastUpdated": updated,
        "Tags": split_tags("Suburb"),
        "BillingEmail": null_if_empty("manager_email"),
    }
    fields.update({dst: null_if_empty(src) for src, dst in TEXT_FIELDS.items()})
    return df.select(*[fields[c].alias(c) for c in CONTROLLER.columns])


def migrate_rows(src_controller: DataFrame, src_user: DataFrame) -> DataFrame:
    """Rows a strict migration writes: owner and company taken as they are (0 as NULL)."""
    df = with_manager(src_controller, src_user)
    return target_row(df, null_if_zero("AccManagerId"), null_if_zero("manager_company_id"), False,
                      utc("DateCreated"), utc("DateLastUpdate"))


def resolved_references(src_controller: DataFrame, src_user: DataFrame, winners: DataFrame,
                        companies: DataFrame) -> DataFrame:
    """Controllers with the manager's columns and the sync's owner / company verdicts.

    ``owner_ok``: the manager id is a winner of the email dedup.  ``company_ok``:
    the manager's company id is a current company.  Both are judged separately;
    a deduplication loser's controller loses its owner but keeps the loser's
    company and email.
    """
    flagged_users = src_user.select("UserId", "CompanyId", "Email").join(
        winners.select("UserId").withColumn("_winner", F.lit(True)), "UserId", "left")
    df = with_manager(src_controller, flagged_users, extra=["_winner"])
    company_keys = companies.select(F.col("CompanyId").alias("_cid")).distinct().withColumn("_cok", F.lit(True))
    df = df.join(company_keys, (F.col("manager_company_id") == F.col("_cid"))
                 & (F.col("manager_company_id") != F.lit(0)), "left").drop("_cid")
    return (df.withColumn("owner_ok", F.coalesce(F.col("manager__winner"), F.lit(False)))
              .withColumn("company_ok", F.coalesce(F.col("_cok"), F.lit(False)))
              .drop("manager__winner", "_cok"))


def sync_rows(resolved: DataFrame, now: datetime) -> DataFrame:
    """Controllers as new target rows under the sync rules."""
    owner = F.when(F.col("owner_ok"), null_if_zero("AccManagerId"))
    company = F.when(F.col("company_ok"), null_if_zero("manager_company_id"))
    return target_row(resolved, owner, company, True, fill_timestamp("DateCreated", now=now),
                      fill_timestamp("DateLastUpdate", now=now))


def mirror_controllers(rows: DataFrame, tgt_controller: DataFrame, now: datetime) -> DataFrame:
    """Next controller state with an ``action`` per key; only ``DateCreated`` is kept on update."""
    return merge.mirror(rows, tgt_controller.select(*CONTROLLER.columns), "UnitId", keep=("DateCreated",),
                        stamp="DateLastUpdated", now=F.lit(now).cast("timestamp"))
