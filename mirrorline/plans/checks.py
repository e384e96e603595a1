"""Checks run before a load: orphans, key clashes, constraint audits and violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators import integrity
from mirrorline.operators.dedup import distinct_rows
from mirrorline.operators.validate import (
    count_dangling, count_repeats, length_rows, not_null_rows, repeated_keys,
)
from mirrorline.spec import TARGETS

#: Key and reference constraints of the target, audited by name.
KEY_CONSTRAINTS = (
    ("tgt_user", ("UserId",)), ("tgt_user", ("Email",)), ("tgt_company", ("CompanyId",)),
    ("tgt_company", ("CompanyName",)), ("tgt_controller", ("UnitId",)), ("tgt_assignment", ("Id",)),
    ("tgt_assignment", ("UserId", "UnitId")), ("tgt_identity", ("Id",)),
    ("tgt_identity", ("Provider", "ProviderUserId")), ("tgt_mfa_factor", ("Id",)),
)
REFERENCE_CONSTRAINTS = (
    ("tgt_company", "ManagerId", "tgt_user", "UserId"),
    ("tgt_controller", "OwnerId", "tgt_user", "UserId"),
    ("tgt_controller", "CompanyId", "tgt_company", "CompanyId"),
    ("tgt_assignment", "UserId", "tgt_user", "UserId"),
    ("tgt_assignment", "UnitId", "tgt_controller", "UnitId"),
    ("tgt_identity", "UserId", "tgt_user", "UserId"),
    ("tgt_mfa_factor", "UserId", "tgt_user", "UserId"),
)


def constraint_audit(spark: SparkSession, tables) -> DataFrame:
    """``(constraint_name, violations)`` for every key and reference of the target.

    Each key is checked in one aggregation, and so are all references to the
    same parent; clean constraints report 0.
    """
    keys = [(tables[t], f"{t}.{','.join(cols)}", cols) for t, cols in KEY_CONSTRAINTS]
    refs = [(tables[child], f"{child}.{fk}", fk, tables[parent], parent, pk)
            for child, fk, parent, pk in REFERENCE_CONSTRAINTS]
    found = count_repeats(keys).unionByName(count_dangling(refs))
    names = [cname for _, cname, *_ in keys + refs]
    all_names = spark.createDataFrame([(n,) for n in names], "constraint_name string")
    return all_names.join(found, "constraint_name", "left").select(
        "constraint_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def controller_orphans(migrated_controllers: DataFrame, users: DataFrame, companies: DataFrame) -> DataFrame:
    """``(UnitId, reference, value)`` per owner or company with no parent; NULLs never dangle."""
    owners = integrity.find_orphans(migrated_controllers, "UnitId", "OwnerId", users, "UserId", required=False)
    comps = integrity.find_orphans(migrated_controllers, "UnitId", "CompanyId", companies, "CompanyId",
                                   required=False)
    return owners.unionByName(comps)


def assignment_orphans(src_assignment: DataFrame, users: DataFrame, controllers: DataFrame) -> DataFrame:
    """``(SeqKey, reference, value)`` per missing or dangling required user or unit."""
    df = distinct_rows(src_assignment)
    u = integrity.find_orphans(df, "SeqKey", "UserId", users, "UserId", required=True)
    c = integrity.find_orphans(df, "SeqKey", "UnitId", controllers, "UnitId", required=True)
    return u.unionByName(c)


def orphan_summary(controller_rows: DataFrame, assignment_rows: DataFrame) -> DataFrame:
    """Per child table and reference: orphan rows, distinct values and the smallest value."""
    both = (controller_rows.select(F.lit("src_controller").alias("child_table"), "reference", "value")
            .unionByName(assignment_rows.select(F.lit("src_assignment").alias("child_table"), "reference", "value")))
    return both.groupBy("child_table", "reference").agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("value").alias("distinct_values"),
        F.min("value").alias("smallest_value"))


def orphan_listing(orphans: DataFrame) -> DataFrame:
    """Orphans in the order they are printed: per reference, ascending by value, NULLs first."""
    return orphans.orderBy(F.col("reference"), F.col("value").asc_nulls_first())


def not_null_violations(users: DataFrame, controllers: DataFrame, assignments: DataFrame) -> DataFrame:
    return (not_null_rows(users, "tgt_user", "UserId", ["CompanyId", "Email", "Name", "PasswordHash"])
            .unionByName(not_null_rows(controllers, "tgt_controller", "UnitId", ["SimCardNo", "SystemId"]))
            .unionByName(not_null_rows(assignments, "tgt_assignment", "Id", ["UserId", "UnitId"])))


def unique_violations(users: DataFrame, assignments: DataFrame) -> DataFrame:
    dup = repeated_keys([(users, "tgt_user", ("UserId",)), (users, "tgt_user", ("Email",)),
                         (assignments, "tgt_assignment", ("Id",)),
                         (assignments, "tgt_assignment", ("UserId", "UnitId"))])
    return dup.select("table_name", "key_name", "value", F.col("rows").cast("bigint"))


USER_LIMITS = {c: TARGETS["tgt_user"].lengths[c] for c in ("Email", "Mobile", "Name", "PasswordHash", "Avatar")}
CONTROLLER_LIMITS = dict(TARGETS["tgt_controller"].lengths)


def length_violations(users: DataFrame, controllers: DataFrame) -> DataFrame:
    return (length_rows(users, "tgt_user", "UserId", USER_LIMITS)
            .unionByName(length_rows(controllers, "tgt_controller", "UnitId", CONTROLLER_LIMITS)))


def key_clashes(src_user: DataFrame, src_controller: DataFrame, src_assignment: DataFrame,
                tgt_user: DataFrame, tgt_controller: DataFrame, tgt_assignment: DataFrame) -> DataFrame:
    """Source keys already in the target, once per table."""
    def clash(src: DataFrame, skey: str, tgt: DataFrame, tkey: str, name: str) -> DataFrame:
        keys = integrity.key_set(src, skey, "key_value")
        return (keys.join(tgt.select(F.col(tkey).alias("key_value")), "key_value", "left_semi")
                .select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint")))
    users = src_user.where(F.col("Email").isNotNull())
    return (clash(users, "UserId", tgt_user, "UserId", "tgt_user")
            .unionByName(clash(src_controller, "UnitId", tgt_controller, "UnitId", "tgt_controller"))
            .unionByName(clash(src_assignment, "SeqKey", tgt_assignment, "Id", "tgt_assignment")))


def name_conflicts(companies: DataFrame) -> DataFrame:
    """Company names held by two or more companies, plus the NULL name if any."""
    grouped = companies.groupBy("CompanyName").agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("CompanyId")).alias("company_ids"))
    return grouped.where((F.col("_n") > 1) | F.col("CompanyName").isNull()).select("CompanyName", "company_ids")


def manager_orphans(companies: DataFrame, loaded_users: DataFrame) -> DataFrame:
    """Companies whose non-NULL manager is not a loaded user (advisory)."""
    return integrity.find_orphans(companies, "CompanyId", "ManagerId", loaded_users, "UserId", required=False) \
        .select("CompanyId", F.col("value").alias("ManagerId"))
