"""Companies: derived from production users, plus the hand-kept list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.functions import default_if_empty, null_if_empty, utc
from mirrorline.functions.values import PRODUCTION
from mirrorline.operators import merge
from mirrorline.operators.dedup import top_per_key
from mirrorline.spec import COMPANY

DEFAULT_LOGO = "YourLogoGoesToHere.JPG"


def production_users(src_user: DataFrame) -> DataFrame:
    """Users flagged as production accounts (``Production = 1``); they own companies."""
    return src_user.where(F.col("Production").eqNullSafe(F.lit(PRODUCTION)))


def company_winners(src_user: DataFrame) -> DataFrame:
    """One production user per non-NULL company id: the smallest ``UserId``, with a candidate count."""
    prod = production_users(src_user).where(F.col("CompanyId").isNotNull())
    return top_per_key(prod, ["CompanyId"], [F.col("UserId")], largest=False, count_as="candidates")


def from_users(src_user: DataFrame) -> DataFrame:
    """Company rows derived from the winning production users."""
    w = company_winners(src_user)
    return w.select(
        F.col("CompanyId"), F.col("UserName").alias("CompanyName"), F.col("UserId").alias("ManagerId"),
        null_if_empty("JWCode").alias("JwCode"), F.col("UserName").alias("Desc"),
        null_if_empty("Mobile").alias("Phone"), null_if_empty("Email").alias("Email"),
        default_if_empty("Logo", DEFAULT_LOGO).alias("CompanyLogo"), F.lit(True).alias("Activated"),
        utc("DateCreated").alias("CreatedAt"), utc("LastUpdateDate").alias("UpdatedAt"),
    )


def add_manual(companies: DataFrame, manual: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add hand-kept companies unless their id exists; new ids for rows without one.

    Returns ``(next_state, added)``.  Existing rows win on an id clash.  Rows
    without an id get ``M + 1, M + 2, ...`` in ascending name order (ties by
    creation time, then email), where ``M`` is the largest id once the keyed
    rows are in.
    """
    rows = manual.select(*[c for c in COMPANY.columns if c != "Activated"]).withColumn("Activated", F.lit(True))
    rows = rows.select(*COMPANY.columns)
    keyed = rows.where(F.col("CompanyId").isNotNull())
    keyed = top_per_key(keyed, ["CompanyId"], [F.col("CompanyName"), F.col("CreatedAt"), F.col("Email")],
                        [c for c in COMPANY.columns if c != "CompanyId"], largest=False).select(*COMPANY.columns)
    keyed_new = keyed.join(companies.select("CompanyId"), "CompanyId", "left_anti")
    with_keyed = merge.insert_if_absent(companies.select(*COMPANY.columns), keyed, "CompanyId")
    unkeyed = rows.where(F.col("CompanyId").isNull()).drop("CompanyId")
    order = [F.col("CompanyName").asc_nulls_last(), F.col("CreatedAt").asc_nulls_last(),
             F.col("Email").asc_nulls_last(), F.col("JwCode").asc_nulls_last(), F.col("Phone").asc_nulls_last()]
    numbered = merge.assign_ids(unkeyed, "CompanyId", merge.next_id(with_keyed, "CompanyId"), order)
    added = keyed_new.unionByName(numbered.select(*COMPANY.columns))
    return with_keyed.unionByName(numbered.select(*COMPANY.columns)), added
