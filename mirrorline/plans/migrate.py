"""The strict one-time migration: reset, then users, companies, controllers, assignments.

Each step builds its rows once and stores them; the checks, the report and the write
all read that copy.  It writes only when every check passes; a failure reports the
violations and leaves the target as the earlier steps left it.  Parents of a
step are the target's tables as the steps before it left them.

``python -m mirrorline.plans.migrate EXTRACT TARGET`` runs all steps into a new folder,
``--step users`` (or another) a single one into a folder whose tables exist.  The exit
status is 1 if a step failed.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators import merge
from mirrorline.operators.validate import (
    ValidationError, length_rows, not_null_rows, repeated_keys, stored_length,
)
from mirrorline.plans import assignments, checks, companies, controllers, users, views
from mirrorline.session import build_session, new_run_folder
from mirrorline.sources import sinks
from mirrorline.sources.tables import Tables, table_path
from mirrorline.spec import CONTROLLER, TARGETS


@dataclass
class StepResult:
    step: str
    position: int
    ok: bool
    rows_written: int
    error: str | None = None
    detail: dict | None = None
    #: Folder of the rows that the step built, written or not.
    built: str | None = None
    #: Folder of this attempt's report: all orphans, and the broken rules if it failed.
    report: str | None = None


def user_rows(src_user: DataFrame) -> DataFrame:
    return users.migrate_rows(src_user)


def user_violations(rows: DataFrame) -> DataFrame:
    """Broken rules among the user rows, as ``(rule, rows)``."""
    nn = rows.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c} is NULL")
                    for c in ("CompanyId", "Email", "Name", "PasswordHash")],
                  *[F.count_if(stored_length(c) > F.lit(n)).alias(f"{c} too long")
                    for c, n in (("Email", 100), ("Name", 100), ("Mobile", 50))])
    dup = repeated_keys([(rows, "tgt_user", ("UserId",)), (rows, "tgt_user", ("Email",))])
    return _rules(nn, dup)


def company_rows(src_user: DataFrame, manual_company: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, added)``: companies from production users plus the hand-kept rows added."""
    derived = companies.from_users(src_user)
    return companies.add_manual(derived, manual_company)


def company_violations(rows: DataFrame) -> DataFrame:
    nn = rows.agg(F.count_if(F.col("CompanyName").isNull()).alias("CompanyName is NULL"),
                  F.count_if(stored_length("CompanyName") > F.lit(200)).alias("CompanyName too long"))
    dup = repeated_keys([(rows, "tgt_company", ("CompanyId",)), (rows, "tgt_company", ("CompanyName",))])
    return _rules(nn, dup)


def controller_rows(src_controller: DataFrame, src_user: DataFrame) -> DataFrame:
    return controllers.migrate_rows(src_controller, src_user)


def controller_violations(rows: DataFrame, orphans: DataFrame) -> DataFrame:
    limits = CONTROLLER.lengths
    nn = rows.agg(F.count_if(F.col("SimCardNo").isNull()).alias("SimCardNo is NULL"),
                  F.count_if(F.col("SystemId").isNull()).alias("SystemId is NULL"),
                  *[F.count_if(stored_length(c) > F.lit(n)).alias(f"{c} too long") for c, n in limits.items()])
    dup = repeated_keys([(rows, "tgt_controller", ("UnitId",))])
    return _rules(nn, dup, orphans)


def assignment_rows(src_assignment: DataFrame, now: datetime) -> DataFrame:
    return assignments.migrate_rows(src_assignment, now)


def assignment_violations(rows: DataFrame, orphans: DataFrame) -> DataFrame:
    nn = rows.agg(F.count_if(F.col("UserId").isNull()).alias("UserId is NULL"),
                  F.count_if(F.col("UnitId").isNull()).alias("UnitId is NULL"))
    dup = repeated_keys([(rows, "tgt_assignment", ("Id",)), (rows, "tgt_assignment", ("UserId", "UnitId"))])
    return _rules(nn, dup, orphans)


def _rules(counts: DataFrame, dup: DataFrame, orphans: DataFrame | None = None) -> DataFrame:
    """Union of per-rule counts as ``(rule, rows)``, zero counts left out."""
    cols = counts.columns
    out = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.col(f"`{c}`").cast("bigint").alias("rows")) for c in cols])).alias("_r")
    ).select("_r.*")
    out = out.unionByName(dup.groupBy("key_name").agg(F.sum(F.col("rows") - 1).cast("bigint").alias("rows"))
                          .select(F.concat(F.col("key_name"), F.lit(" repeated")).alias("rule"), "rows"))
    if orphans is not None:
        out = out.unionByName(orphans.groupBy("reference").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                              .select(F.concat(F.col("reference"), F.lit(" orphan")).alias("rule"), "rows"))
    return out.where(F.col("rows") > 0)


def violation_rows(step: str, rows: DataFrame) -> dict[str, DataFrame]:
    """The individual violations of a step, one frame per kind, for the step's report."""
    if step == "users":
        return {"not_null": not_null_rows(rows, "tgt_user", "UserId", ["CompanyId", "Email", "Name", "PasswordHash"]),
                "repeated": repeated_keys([(rows, "tgt_user", ("UserId",)), (rows, "tgt_user", ("Email",))]),
                "too_long": length_rows(rows, "tgt_user", "UserId", {"Email": 100, "Name": 100, "Mobile": 50})}
    if step == "companies":
        return {"missing_name": rows.where(F.col("CompanyName").isNull()).select("CompanyId"),
                "repeated": repeated_keys([(rows, "tgt_company", ("CompanyId",)),
                                           (rows, "tgt_company", ("CompanyName",))]),
                "too_long": length_rows(rows, "tgt_company", "CompanyId", {"CompanyName": 200})}
    if step == "controllers":
        return {"not_null": not_null_rows(rows, "tgt_controller", "UnitId", ["SimCardNo", "SystemId"]),
                "repeated": repeated_keys([(rows, "tgt_controller", ("UnitId",))]),
                "too_long": length_rows(rows, "tgt_controller", "UnitId", CONTROLLER.lengths)}
    return {"not_null": not_null_rows(rows, "tgt_assignment", "Id", ["UserId", "UnitId"]),
            "repeated": repeated_keys([(rows, "tgt_assignment", ("Id",)),
                                       (rows, "tgt_assignment", ("UserId", "UnitId"))])}


def orphan_rows(step: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame | None:
    """Dangling references of a step, ascending by value per reference (NULLs first)."""
    if step == "controllers":
        found = checks.controller_orphans(rows, parents["tgt_user"], parents["tgt_company"])
    elif step == "assignments":
        found = checks.assignment_orphans(rows.select(F.col("Id").alias("SeqKey"), "UserId", "UnitId"),
                                          parents["tgt_user"], parents["tgt_controller"])
    else:
        return None
    return checks.orphan_listing(found)


def _check(violations: DataFrame, step: str) -> None:
    bad = {r["rule"]: r["rows"] for r in violations.collect()}
    if bad:
        raise ValidationError(f"{step}: " + ", ".join(f"{k}: {v}" for k, v in sorted(bad.items())), bad)


@dataclass(frozen=True)
class Step:
    """The load of one table: its source, its rows, and the broken rules among them."""

    source: str
    target: str
    rows: Callable[[Tables, datetime], DataFrame]
    violations: Callable[[DataFrame, DataFrame | None], DataFrame]


#: In the order in which they must run.
STEPS = {
    "users": Step("src_user", "tgt_user", lambda t, now: user_rows(t["src_user"]),
                  lambda rows, orphans: user_violations(rows)),
    "companies": Step("src_user", "tgt_company", lambda t, now: company_rows(t["src_user"], t["manual_company"])[0],
                      lambda rows, orphans: company_violations(rows)),
    "controllers": Step("src_controller", "tgt_controller",
                        lambda t, now: controller_rows(t["src_controller"], t["src_user"]), controller_violations),
    "assignments": Step("src_assignment", "tgt_assignment", lambda t, now: assignment_rows(t["src_assignment"], now), assignment_violations),
}


def run_step(spark: SparkSession, tables: Tables, name: str, out_folder: str, now: datetime,
             parents: dict[str, DataFrame] | Tables) -> StepResult:
    """Load one table into ``out_folder`` if all its rows keep the rules; else report those that don't.

    Each attempt reports into a folder of its own under ``_report/<step>/``, so a failed step
    can be repeated in the same target.  A source without rows loads nothing, and a table that
    has rows already is not loaded again.  Loading companies or assignments also records their
    next free id.
    """
    step, position = STEPS[name], list(STEPS).index(name) + 2
    built = os.path.join(new_run_folder(spark, "migrate-rows"), name)
    step.rows(tables, now).select(*TARGETS[step.target].columns).write.parquet(built)
    rows = spark.read.parquet(built)
    if tables[step.source].isEmpty():
        return StepResult(name, position, True, 0, built=built)
    report = os.path.join(out_folder, "_report", name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    orphans = orphan_rows(name, rows, parents)
    if orphans is not None:
        # Every orphan is listed before the step decides, as an operator expects to see them all.
        orphans.write.parquet(os.path.join(report, "orphans"))
        orphans = spark.read.parquet(os.path.join(report, "orphans"))
    try:
        _check(step.violations(rows, orphans), name)
        count = sinks.load_empty_table(spark, rows, out_folder, step.target)
    except ValidationError as err:
        for kind, frame in violation_rows(name, rows).items():
            frame.write.parquet(os.path.join(report, kind))
        return StepResult(name, position, False, 0, str(err), built=built, report=report)
    detail = None
    if name == "companies":
        # Hand-kept rows that lose to an existing id are attempted but not inserted.
        detail = {"manual_attempted": tables["manual_company"].count(),
                  "manual_inserted": count - companies.company_winners(tables["src_user"]).count()}
    if step.target in COUNTED:
        sinks.write_next_ids(next_id_of(step.target, spark.read.parquet(table_path(out_folder, step.target))), out_folder)
    return StepResult(name, position, True, count, detail=detail, built=built, report=report)


def migrate_all(spark: SparkSession, tables: Tables, out_folder: str, now: datetime) -> list[StepResult]:
    """Create the target in ``out_folder``, then load each table, stopping at the first failure.

    Earlier steps keep what they wrote.  The access views are published over the new
    tables, empty at first and again over what was loaded.
    """
    results = [StepResult("reset", 1, True, 0)]
    sinks.reset_tables(spark, out_folder)

    def written() -> dict[str, DataFrame]:
        found = {n: spark.read.parquet(table_path(out_folder, n)) for n in TARGETS}
        views.register_views(spark, found["tgt_user"], found["tgt_assignment"], found["tgt_controller"])
        return found

    for name in STEPS:
        results.append(run_step(spark, tables, name, out_folder, now, written()))
        if not results[-1].ok:
            break
    loaded = written()
    sinks.write_next_ids(next_ids(loaded["tgt_company"], loaded["tgt_assignment"]), out_folder)
    return results


#: Tables whose ids come from a counter.
COUNTED = {"tgt_company": "CompanyId", "tgt_assignment": "Id"}


def next_id_of(name: str, table: DataFrame) -> DataFrame:
    """``table_name`` and ``next_id`` of one counter-fed table; 1 if it is empty."""
    return merge.next_id(table, COUNTED[name]).select(F.lit(name).alias("table_name"), "next_id")


def next_ids(tgt_company: DataFrame, tgt_assignment: DataFrame) -> DataFrame:
    """Next free id of the counter-fed tables."""
    return next_id_of("tgt_company", tgt_company).unionByName(next_id_of("tgt_assignment", tgt_assignment))


def main(arguments: list[str] | None = None) -> int:
    """Run the migration from the command line; 1 if a step failed."""
    parser = argparse.ArgumentParser(prog="python -m mirrorline.plans.migrate")
    parser.add_argument("extract", help="folder of the source tables")
    parser.add_argument("target", help="folder of the target tables")
    parser.add_argument("--step", choices=STEPS, help="run this step alone")
    chosen = parser.parse_args(arguments)
    spark, now = build_session(), datetime.now(timezone.utc)
    tables = Tables(spark, chosen.extract, chosen.target)
    if chosen.step:
        results = [run_step(spark, tables, chosen.step, chosen.target, now, tables)]
    else:
        results = migrate_all(spark, tables, chosen.target, now)
    for r in results:
        counts = "".join(f", {k} {v}" for k, v in (r.detail or {}).items())
        print(r.step, f"{r.rows_written} rows{counts}" if r.ok else f"failed: {r.error}; see {r.report}")
    return int(not all(r.ok for r in results))


if __name__ == "__main__":
    sys.exit(main())
