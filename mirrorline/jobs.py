"""Job entry points: one function per job, each taking ``(spark, folder)``.

``folder`` holds the extracts (``src_user``, ``src_controller``,
``src_assignment``, ``manual_company``), the current target tables (``tgt_*``)
and the run log (``sync_run``), one Parquet table each.  Every function returns
a DataFrame; the functions that write (migrations, sync runs, landing,
streaming) write into a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they report.

Jobs run as of one run time.  ``RUN_TIME`` is used when no ``now`` is given: the
moment the extracts were taken, so reruns over the same extracts are
reproducible.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import (
    default_if_blank, default_if_empty, derive_roles, fill_timestamp, fill_uuid, permission_rank, split_tags,
    to_flag,
)
from mirrorline.operators import integrity, merge
from mirrorline.operators.dedup import distinct_rows
from mirrorline.operators.deletions import deletion_effects
from mirrorline.operators.ranges import key_ranges
from mirrorline.operators.skew import skew_join
from mirrorline.operators.validate import ValidationError
from mirrorline.plans import (
    assignments, checks, companies, controllers, history, migrate, quarantine, ranks, reviews, users, views,
)
from mirrorline.plans.run import check_state, empty_summary, run_sync, stored_state
from mirrorline.plans.sync import SyncPlan
from mirrorline.session import new_run_folder
from mirrorline.sources import delivery, sinks
from mirrorline.sources.landing import land_sources
from mirrorline.sources.tables import Tables, read_declared, table_path
from mirrorline.spec import TARGETS
from mirrorline.streaming import continuous, status, user_dedup

log = logging.getLogger(__name__)

RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
#: Catalog database in which a reset registers the empty target tables.
TARGET_DATABASE = "mirrorline_target"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _plan(spark: SparkSession, folder: str, now: datetime | None = None, **kw) -> SyncPlan:
    return SyncPlan(_t(spark, folder), now or RUN_TIME, **kw)


def _load(spark: SparkSession, folder: str, step: str, now: datetime | None = None) -> DataFrame:
    """Run one migration step into a fresh folder and return the rows it built.

    The folder gets the table if every row keeps the rules, and else the report of those
    that don't.
    """
    out = new_run_folder(spark, "migrate-step")
    sinks.reset_tables(spark, out)
    tables = _t(spark, folder)
    done = migrate.run_step(spark, tables, step, out, now or RUN_TIME, tables)
    if done.ok:
        log.info("%s: %s rows in %s %s", step, done.rows_written, out, done.detail or "")
    else:
        log.warning("%s; the report is in %s", done.error, done.report)
    return spark.read.parquet(done.built)


def _checked(spark: SparkSession, state: DataFrame, name: str) -> DataFrame:
    """A table's next state, written to a fresh folder if it keeps the rules, or else the broken rules there.

    The next free id of a counter-fed table is recorded beside it.
    """
    out, state = new_run_folder(spark, "next-table"), stored_state(spark, state, name)
    try:
        check_state(spark, state, name)
        sinks.write_run({name: state}, out)
        if name in migrate.COUNTED:
            sinks.write_next_ids(migrate.next_id_of(name, state), out)
        log.info("%s is in %s", name, out)
    except ValidationError as err:
        report = os.path.join(out, "_report")
        spark.createDataFrame(list(err.counts.items()), "rule string, violations bigint").write.parquet(report)
        log.warning("%s; the report is in %s", err, report)
    return state


def _guarded(spark: SparkSession, folder: str, source: str, now: datetime | None, allow_empty: bool, **options) -> SyncPlan:
    """A plan for the sync of one table, refused if its source has no usable row."""
    plan = _plan(spark, folder, now, allow_empty=allow_empty, **options)
    plan.check_not_empty(source)
    return plan


# --- column rules -----------------------------------------------------------

def email_match_keys(spark, folder):
    """Matching key of each user email: lower-cased, stripped of surrounding whitespace."""
    return users.email_keys(read_declared(spark, folder, "src_user"))


def user_display_names(spark, folder):
    """Display name of each user: user name, else short name, else email."""
    return read_declared(spark, folder, "src_user").select("UserId", users.display_name().alias("name"))


def user_mobile_cleaning(spark, folder):
    """Mobile under the migration rule (NULL / '' replaced) and the sync rule (blanks too)."""
    return read_declared(spark, folder, "src_user").select(
        "UserId", default_if_empty("Mobile", users.NO_MOBILE).alias("mobile_migrate"),
        default_if_blank("Mobile", users.NO_MOBILE).alias("mobile_sync"))


def alarm_flag_readings(spark, folder):
    """Alarm flags of each assignment read strictly and leniently."""
    df = distinct_rows(read_declared(spark, folder, "src_assignment"))
    return df.select("SeqKey", to_flag(df, "SendSMSAlarm").alias("sms_strict"),
                     to_flag(df, "SendSMSAlarm", lenient=True).alias("sms_lenient"),
                     to_flag(df, "SendEmailAlarm").alias("email_strict"),
                     to_flag(df, "SendEmailAlarm", lenient=True).alias("email_lenient"))


def user_role_derivation(spark, folder):
    """Roles and managed company ids of each user, first matching rule wins."""
    roles, ids = derive_roles("UserTypeId", "Production", "CompanyId")
    return read_declared(spark, folder, "src_user").select("UserId", roles.alias("Roles"),
                                                           ids.alias("ManagedCompanyIds"))


def controller_tag_parsing(spark, folder):
    """Comma-separated suburb text as a clean tag list; order and repeats kept."""
    return read_declared(spark, folder, "src_controller").select("UnitId", split_tags("Suburb").alias("Tags"))


def permission_rank_mapping(spark, folder):
    """Access level to permission rank: read-only 0, everything else 50."""
    df = distinct_rows(read_declared(spark, folder, "src_assignment"))
    return df.select("SeqKey", "AccessLevel", permission_rank("AccessLevel").alias("Permission"))


def controller_field_cleaning(spark, folder):
    """Scalar controller fields with '' and serial 0 as NULL, under target names."""
    return read_declared(spark, folder, "src_controller").select(*controllers.cleaned_fields())


def user_sync_timestamps(spark, folder, now: datetime | None = None):
    """Creation and update times a sync gives a new user, falling back to the run time."""
    now = now or RUN_TIME
    return read_declared(spark, folder, "src_user").select(
        "UserId", fill_timestamp("DateCreated", now=now).alias("CreatedAt"),
        fill_timestamp("LastUpdateDate", "DateCreated", now=now).alias("UpdatedAt"))


def fresh_identity_ids(spark, folder):
    """A new random UUID for each identity row, fixed once computed (checkpointed)."""
    from mirrorline.session import materialize
    df = read_declared(spark, folder, "tgt_identity").select("Id", fill_uuid().alias("new_id"))
    return materialize(df)


# --- users ------------------------------------------------------------------

def user_sync_candidates(spark, folder):
    """Users a sync considers: email present and not blank."""
    return users.sync_candidates(read_declared(spark, folder, "src_user")).select("UserId", "Email", "email_key")


def production_users(spark, folder):
    """Users flagged as production accounts."""
    return companies.production_users(read_declared(spark, folder, "src_user")).select(
        "UserId", "CompanyId", "UserName")


def dedup_users_by_email(spark, folder):
    """One winning user per email key."""
    return users.dedup_by_email(read_declared(spark, folder, "src_user"), ["UserId", "Email"])


def email_collision_groups(spark, folder):
    """Email keys shared by several users: spellings, winner and losers."""
    src = read_declared(spark, folder, "src_user")
    # Only the users of shared keys are gathered; most keys have one user.
    shared = users.dedup_by_email(src, ["UserId"]).where(F.col("candidates") > 1).select(
        "email_key", F.col("UserId").alias("winner_user_id"), F.col("candidates").alias("rows"))
    rivals = users.sync_candidates(src).select("email_key", "UserId", "Email").join(shared, "email_key")
    loser = F.when(F.col("UserId") != F.col("winner_user_id"), F.col("UserId"))
    return rivals.groupBy("email_key", "rows", "winner_user_id").agg(
        F.count_distinct("Email").alias("spellings"), F.sort_array(F.collect_list(loser)).alias("loser_user_ids")).select(
        "email_key", "rows", "spellings", "winner_user_id", "loser_user_ids")


def dedup_loser_impact(spark, folder):
    """Per deduplication loser: assignments it loses and controllers left without owner."""
    t = _t(spark, folder)
    losers = users.duplicate_accounts(t["src_user"])
    # Pre-aggregate the big tables per user before joining, so a busy user is
    # reduced to one row map-side.
    a = distinct_rows(t["src_assignment"]).groupBy("UserId").agg(F.count(F.lit(1)).alias("assignments_lost"))
    c = t["src_controller"].groupBy(F.col("AccManagerId").alias("UserId")).agg(
        F.count(F.lit(1)).alias("controllers_unowned"))
    j = losers.join(a, "UserId", "left").join(c, "UserId", "left")
    return j.select("UserId", "winner_user_id",
                    F.coalesce("assignments_lost", F.lit(0)).cast("bigint").alias("assignments_lost"),
                    F.coalesce("controllers_unowned", F.lit(0)).cast("bigint").alias("controllers_unowned"))


def email_handover_conflicts(spark, folder):
    """Winners whose exact email another target user holds now."""
    t = _t(spark, folder)
    winners = users.dedup_by_email(t["src_user"], ["UserId", "Email"])
    prev = t["tgt_user"].select(F.col("UserId").alias("previous_user_id"), F.col("Email").alias("_email"))
    j = winners.join(prev, (F.col("Email") == F.col("_email")) & (F.col("UserId") != F.col("previous_user_id")))
    kept = winners.select(F.col("UserId").alias("_kept_id"), F.lit(True).alias("_kept"))
    j = j.join(kept, F.col("previous_user_id") == F.col("_kept_id"), "left")
    return j.select("UserId", "Email", "previous_user_id", F.coalesce("_kept", F.lit(False)).alias("previous_kept"))


def user_change_set(spark, folder):
    """Insert / update / delete per user key of the next sync."""
    return _plan(spark, folder).users_mirror.select("UserId", "action")


def sync_users(spark, folder, now: datetime | None = None, allow_empty: bool = False):
    """Next user state: winners upserted by id, users that left the source deleted.

    A source without usable users is refused unless ``allow_empty``: it would empty the table.
    """
    plan = _guarded(spark, folder, "src_user", now, allow_empty)
    return _checked(spark, merge.next_state(plan.users_mirror), "tgt_user")


def user_upsert(spark, folder, now: datetime | None = None):
    """Winners upserted; no user is deleted."""
    t = _t(spark, folder)
    winners = users.dedup_by_email(t["src_user"])
    return _checked(spark, users.upsert_users(winners, t["tgt_user"], now or RUN_TIME), "tgt_user")


def quiet_resync(spark, folder, now: datetime | None = None, allow_empty: bool = False):
    """User sync that re-stamps a matched row only when a value changed; guarded like ``sync_users``."""
    plan = _guarded(spark, folder, "src_user", now, allow_empty, touch="changed")
    return _checked(spark, merge.next_state(plan.users_mirror), "tgt_user")


def user_full_info(spark, folder):
    """Access view: every user without the password hash."""
    return views.user_full_info(read_declared(spark, folder, "tgt_user"))


# --- companies --------------------------------------------------------------

def companies_from_users(spark, folder):
    """One company per company id from production users; smallest user id manages it."""
    w = companies.company_winners(read_declared(spark, folder, "src_user"))
    return w.select("CompanyId", F.col("UserId").alias("ManagerId"), F.col("UserName").alias("CompanyName"),
                    F.col("candidates").cast("bigint"))


def manual_company_merge(spark, folder):
    """Current companies plus the hand-kept ones whose id is new; ids for rows without one.

    The next state is written, with the next free id beside it; the log says how many of the
    hand-kept rows were attempted and inserted.
    """
    t = _t(spark, folder)
    state = _checked(spark, companies.add_manual(t["tgt_company"], t["manual_company"])[0], "tgt_company")
    log.info("hand-kept companies: %s attempted, %s inserted", t["manual_company"].count(), state.count() - t["tgt_company"].count())
    return state


def _company_rows(t: Tables) -> DataFrame:
    return migrate.company_rows(t["src_user"], t["manual_company"])[0]


def migrate_companies(spark, folder):
    """Companies a migration loads: production-user winners plus hand-kept rows."""
    return _load(spark, folder, "companies")


def company_name_conflicts(spark, folder):
    """Company names missing or shared among the companies a migration would load."""
    return checks.name_conflicts(_company_rows(_t(spark, folder)))


def company_manager_orphans(spark, folder):
    """Migrated companies whose manager is not a migrated user (advisory)."""
    t = _t(spark, folder)
    loaded = migrate.user_rows(t["src_user"])
    return checks.manager_orphans(_company_rows(t), loaded)


def company_manager_cascade(spark, folder):
    """Under the cascade policy: companies whose manager a sync removes, and controllers unlinked."""
    t = _t(spark, folder)
    plan = SyncPlan(t, RUN_TIME, company_policy="cascade")
    gone = plan.companies_removed.select("CompanyId", "ManagerId")
    linked = controllers.with_manager(t["src_controller"], t["src_user"]).groupBy(
        F.col("manager_company_id").alias("CompanyId")).agg(F.count(F.lit(1)).alias("controllers_unlinked"))
    return gone.join(linked, "CompanyId", "left").select(
        "CompanyId", "ManagerId", F.coalesce("controllers_unlinked", F.lit(0)).cast("bigint")
        .alias("controllers_unlinked"))


def next_ids(spark, folder):
    """Next free id of the counter-fed target tables."""
    t = _t(spark, folder)
    return migrate.next_ids(t["tgt_company"], t["tgt_assignment"])


# --- controllers ------------------------------------------------------------

def controller_manager_lookup(spark, folder):
    """Each controller's manager company and email from the raw user table."""
    t = _t(spark, folder)
    return controllers.with_manager(t["src_controller"], t["src_user"]).select(
        "UnitId", "AccManagerId", "manager_company_id", "manager_email")


def _nonzero(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(0))


def controller_reference_nulling(spark, folder):
    """Owner and company references a sync keeps or nulls, judged separately."""
    plan = _plan(spark, folder)
    r = plan.controllers_resolved
    owner = F.when(F.col("owner_ok"), F.nullif("AccManagerId", F.lit(0)))
    company = F.when(F.col("company_ok"), F.nullif("manager_company_id", F.lit(0)))
    return r.select("UnitId", owner.alias("OwnerId"), company.alias("CompanyId"),
                    (_nonzero("AccManagerId") & ~F.col("owner_ok")).alias("owner_nulled"),
                    (_nonzero("manager_company_id") & ~F.col("company_ok")).alias("company_nulled"))


def migrate_controllers(spark, folder):
    """Controllers a migration loads, enriched from the raw manager."""
    return _load(spark, folder, "controllers")


def controller_change_set(spark, folder):
    """Insert / update / delete per controller key of the next sync."""
    t = _t(spark, folder)
    j = merge.align(t["src_controller"].select("UnitId"), t["tgt_controller"].select("UnitId"), "UnitId")
    return j.select("UnitId", merge.action().alias("action"))


def sync_controllers(spark, folder, now: datetime | None = None, allow_empty: bool = False):
    """Next controller state, dangling owner / company set to NULL; an empty source is refused unless ``allow_empty``."""
    plan = _guarded(spark, folder, "src_controller", now, allow_empty)
    return _checked(spark, merge.next_state(plan.controllers_mirror), "tgt_controller")


def owner_changes(spark, folder):
    """Controllers whose owner the next sync changes."""
    t = _t(spark, folder)
    nxt = merge.next_state(_plan(spark, folder).controllers_mirror).select(
        "UnitId", F.col("OwnerId").alias("new_owner_id"))
    cur = t["tgt_controller"].select("UnitId", F.col("OwnerId").alias("previous_owner_id"))
    j = nxt.join(cur, "UnitId")
    return j.where(~F.col("previous_owner_id").eqNullSafe(F.col("new_owner_id"))).select(
        "UnitId", "previous_owner_id", "new_owner_id")


def owner_set_null(spark, folder, now: datetime | None = None):
    """Controllers whose owner a user sync removes: owner nulled and re-stamped."""
    plan = _plan(spark, folder, now)
    current = plan.tables["tgt_controller"].select("UnitId", "OwnerId", "DateLastUpdated").withColumn(
        "previous_owner_id", F.col("OwnerId"))
    nulled = integrity.set_null_on_delete(current, "OwnerId", plan.removed_user_keys, "UserId",
                                          stamp="DateLastUpdated", now=plan.now_col, changed_as="_changed")
    return nulled.where("_changed").select("UnitId", "previous_owner_id", F.col("OwnerId").cast("bigint"),
                                           "DateLastUpdated")


# --- assignments ------------------------------------------------------------

def dedup_assignment_pairs(spark, folder):
    """Newest assignment per user and controller pair."""
    df = read_declared(spark, folder, "src_assignment")
    df = df.where(F.col("UserId").isNotNull() & F.col("UnitId").isNotNull())
    g = df.groupBy("UserId", "UnitId").agg(
        F.max(F.struct("SeqKey", "AccessLevel")).alias("_top"), F.count_distinct("SeqKey").alias("rows"))
    return g.select("UserId", "UnitId", "_top.SeqKey", "_top.AccessLevel", F.col("rows").cast("bigint"))


def assignment_orphan_drop(spark, folder):
    """Assignments whose user won the dedup and whose controller exists."""
    t = _t(spark, folder)
    winners = users.dedup_by_email(t["src_user"], ["UserId"])
    df = distinct_rows(t["src_assignment"]).select("SeqKey", "UserId", "UnitId")
    df = integrity.keep_referenced(df, "UnitId", t["src_controller"].select("UnitId"), "UnitId")
    return integrity.keep_referenced(df, "UserId", winners.select("UserId"), "UserId")


def migrate_assignments(spark, folder, now: datetime | None = None):
    """Assignments a migration loads, with ranks and strict flags."""
    return _load(spark, folder, "assignments", now)


def assignment_change_set(spark, folder):
    """Insert / update / delete per assignment id of the next sync, keys only."""
    return _assignment_changes(_plan(spark, folder))


def _assignment_changes(plan: SyncPlan) -> DataFrame:
    kept = plan.assignments_kept.select(F.col("SeqKey").alias("Id"))
    j = merge.align(kept, plan.tables["tgt_assignment"].select("Id"), "Id")
    return j.select("Id", merge.action().alias("action"))


def sync_assignments(spark, folder, now: datetime | None = None, allow_empty: bool = False):
    """Next assignment state, and the next free id; an empty source is refused unless ``allow_empty``."""
    plan = _guarded(spark, folder, "src_assignment", now, allow_empty)
    return _checked(spark, merge.next_state(plan.assignments_mirror), "tgt_assignment")


def manual_rank_resets(spark, folder):
    """Hand-granted rank 100 rows the next sync resets or removes."""
    plan = _plan(spark, folder)
    kept = assignments.sync_rows(plan.assignments_kept, plan.now).select(
        F.col("Id").alias("_kid"), F.col("Permission").alias("_kp"))
    hand = plan.tables["tgt_assignment"].where(F.col("Permission") == F.lit(100))
    j = hand.join(kept, F.col("Id") == F.col("_kid"), "left")
    return j.select("Id", "UserId", "UnitId",
                    F.when(F.col("_kid").isNotNull(), F.lit("reset")).otherwise(F.lit("deleted")).alias("action"),
                    F.col("_kp").cast("smallint").alias("new_permission"))


# --- references and constraints -----------------------------------------------

def controller_orphans(spark, folder):
    """Controllers whose owner or company has no parent in the target."""
    t = _t(spark, folder)
    rows = migrate.controller_rows(t["src_controller"], t["src_user"])
    return checks.controller_orphans(rows, t["tgt_user"], t["tgt_company"])


def assignment_orphans(spark, folder):
    """Assignments whose required user or unit is missing or has no parent."""
    t = _t(spark, folder)
    return checks.assignment_orphans(t["src_assignment"], t["tgt_user"], t["tgt_controller"])


def orphan_report(spark, folder):
    """Dangling references per child table and reference."""
    return checks.orphan_summary(controller_orphans(spark, folder), assignment_orphans(spark, folder))


def reference_check(spark, folder):
    """Pass / fail verdict of a migration's reference check."""
    both = controller_orphans(spark, folder).select("reference").unionByName(
        assignment_orphans(spark, folder).select("reference"))
    return both.agg(F.count(F.lit(1)).cast("bigint").alias("orphans")).withColumn(
        "ok", F.col("orphans") == F.lit(0))


def migrate_key_clashes(spark, folder):
    """Source keys already in the target."""
    t = _t(spark, folder)
    return checks.key_clashes(t["src_user"], t["src_controller"], t["src_assignment"], t["tgt_user"],
                              t["tgt_controller"], t["tgt_assignment"])


def target_constraint_audit(spark, folder):
    """Violations per key and reference constraint of the current target."""
    return checks.constraint_audit(spark, _t(spark, folder))


def not_null_violations(spark, folder):
    """NULLs in required columns among the rows a strict migration would load."""
    t = _t(spark, folder)
    return checks.not_null_violations(migrate.user_rows(t["src_user"]),
                                      migrate.controller_rows(t["src_controller"], t["src_user"]),
                                      migrate.assignment_rows(t["src_assignment"], RUN_TIME))


def unique_violations(spark, folder):
    """Repeated key values among the rows a strict migration would load."""
    t = _t(spark, folder)
    return checks.unique_violations(migrate.user_rows(t["src_user"]),
                                    migrate.assignment_rows(t["src_assignment"], RUN_TIME))


def length_violations(spark, folder):
    """Values too long for their target column among the rows a migration would load."""
    t = _t(spark, folder)
    return checks.length_violations(migrate.user_rows(t["src_user"]),
                                    migrate.controller_rows(t["src_controller"], t["src_user"]))


def empty_snapshot_guard(spark, folder, allow_empty: bool = False):
    """Per extract: whether a migration loads or skips it and whether a sync may use it."""
    t = _t(spark, folder)
    parts = [(name, df) for name, df in (("src_user", users.sync_candidates(t["src_user"])),
                                         ("src_controller", t["src_controller"]),
                                         ("src_assignment", t["src_assignment"]))]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    empty = F.col("rows") == F.lit(0)
    return out.select("table_name", "rows",
                      F.when(empty, F.lit("skip")).otherwise(F.lit("load")).alias("migrate_action"),
                      F.when(~empty, F.lit("sync")).when(F.lit(allow_empty), F.lit("empty"))
                      .otherwise(F.lit("refuse")).alias("sync_action"))


def account_delete_impact(spark, folder):
    """What goes with each account if it alone is deleted, directly and through the companies it manages."""
    t = _t(spark, folder)
    effects = deletion_effects({name: t[name] for name in TARGETS}, TARGETS, "tgt_user", unenforced=True)
    counted = {"companies": ("tgt_company", "ManagerId"), "assignments": ("tgt_assignment", "UserId"), "identities": ("tgt_identity", "UserId"),
               "mfa_factors": ("tgt_mfa_factor", "UserId"), "controllers_unowned": ("tgt_controller", "OwnerId"),
               "controllers_without_company": ("tgt_controller", "CompanyId")}
    of = lambda table, column: F.when((F.col("table_name") == table) & (F.col("column") == column), F.col("rows"))
    wide = effects.groupBy(F.col("root").alias("UserId")).agg(*[F.sum(of(*place)).alias(c) for c, place in counted.items()])
    return t["tgt_user"].select("UserId").join(wide, "UserId", "left").select("UserId", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counted])


def cascade_user_deletes(spark, folder):
    """Child rows that go with the users a sync removes."""
    return _plan(spark, folder).cascaded_children()


# --- migrations -------------------------------------------------------------

def migrate_users(spark, folder):
    """Users a strict migration loads (no deduplication)."""
    return _load(spark, folder, "users")


def migrate_all(spark, folder, now: datetime | None = None):
    """Full migration into a fresh folder: one row per step attempted."""
    out = new_run_folder(spark, "migrate")
    results = migrate.migrate_all(spark, _t(spark, folder), out, now or RUN_TIME)
    rows = [(r.step, r.position, r.ok, r.rows_written) for r in results]
    return spark.createDataFrame(rows, "step string, position int, ok boolean, rows_written bigint")


def reset_target_schema(spark, folder):
    """Create the six target tables empty in a fresh folder and describe them.

    The tables are registered in the catalog database ``mirrorline_target`` and the
    access views are published as temporary views over them.  One row per
    target column: table, column, type, whether it is required, its default,
    its key role, its length limit, whether it is the update stamp, and the
    table's row count (0).
    """
    out = new_run_folder(spark, "reset")
    sinks.reset_tables(spark, out, database=TARGET_DATABASE)
    t = Tables(spark, folder, out, overrides={name: spark.table(f"{TARGET_DATABASE}.{name}") for name in TARGETS})
    views.register_views(spark, t["tgt_user"], t["tgt_assignment"], t["tgt_controller"])
    rows = []
    for name, spec in TARGETS.items():
        for f in spec.schema.fields:
            role = "primary key" if f.name in spec.key else (
                "unique" if any(f.name in u for u in spec.unique) else (
                    "references " + next(r.parent for r in spec.references if r.column == f.name)
                    if any(r.column == f.name for r in spec.references) else None))
            rows.append((name, f.name, f.dataType.simpleString(), f.name in spec.not_null,
                         spec.defaults.get(f.name), role, spec.lengths.get(f.name), f.name == spec.stamp))
    desc = spark.createDataFrame(rows, "table_name string, column string, data_type string, required boolean, "
                                       "default_value string, key_role string, max_length int, "
                                       "stamped_on_update boolean")
    counts = None
    for name in TARGETS:
        c = t[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"),
                                                                              "rows")
        counts = c if counts is None else counts.unionByName(c)
    return desc.join(counts, "table_name")


def land_source_snapshots(spark, folder):
    """Land the three extracts into a fresh run folder; counts per table."""
    out = new_run_folder(spark, "landing")
    counts, _ = land_sources(spark, folder, os.path.join(out, "landed"), os.path.join(out, "set_aside"))
    return counts


# --- sync runs ----------------------------------------------------------------

def sync_all(spark, folder, now: datetime | None = None):
    """One all-or-nothing sync into a fresh run folder; per-table change counts, or no rows."""
    root = new_run_folder(spark, "sync")
    rec = run_sync(spark, folder, root, folder, now or RUN_TIME)
    return rec.summary if rec.ok else empty_summary(spark)


def sync_run_counts(spark, folder):
    """Per-stage counts of one sync run: one aggregation per table and stage."""
    plan = _plan(spark, folder)
    plan.store(new_run_folder(spark, "run-counts"), "winner_ids")
    t = plan.tables

    def counts(df: DataFrame, **metrics) -> DataFrame:
        found = df.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in metrics.items()])
        return found.unpivot([], list(metrics), "metric", "value")

    def changes(prefix: str, df: DataFrame) -> DataFrame:
        return counts(df, **{f"{prefix}_{done}": F.count_if(F.col("action") == a)
                             for a, done in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))})

    # Whether an assignment has its user and controller depends on the pair alone.
    pairs = distinct_rows(t["src_assignment"]).groupBy("UserId", "UnitId").agg(F.count("*").alias("rows"))
    pairs = integrity.flag_referenced(pairs, "UnitId", t["src_controller"], "UnitId", "has_unit")
    pairs = integrity.flag_referenced(pairs, "UserId", plan.winner_ids, "UserId", "has_user")
    kept = F.col("has_unit") & F.col("has_user")
    user_keys = merge.align(plan.winner_ids, t["tgt_user"].select("UserId"), "UserId").select(merge.action().alias("action"))
    parts = [
        counts(t["src_user"], users_read=F.count("*")),
        counts(users.sync_candidates(t["src_user"]), users_candidates=F.count("*")),
        counts(plan.winner_ids, users_winners=F.count("*")),
        changes("users", user_keys),
        counts(t["src_controller"], controllers_read=F.count("*")),
        counts(plan.controllers_resolved, owners_nulled=F.count_if(_nonzero("AccManagerId") & ~F.col("owner_ok")),
               companies_nulled=F.count_if(_nonzero("manager_company_id") & ~F.col("company_ok"))),
        changes("controllers", controller_change_set(spark, folder)),
        counts(pairs, assignments_read=F.sum("rows"), assignments_orphaned=F.sum(F.when(~kept, F.col("rows"))),
               assignments_duplicate=F.sum(F.when(kept, F.col("rows") - 1)), assignments_kept=F.count_if(kept)),
        changes("assignments", _assignment_changes(plan)),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_change_set(spark, folder):
    """Deliver all changes of one sync as rows, next-state rows as JSON, and apply them to a copy of the target.

    The delivery is published as a whole.  Inserts and updates are checked before anything is
    deleted; if a rule is broken, the log says which and the copy is not written.
    """
    plan = _plan(spark, folder)
    out = new_run_folder(spark, "changes")
    plan.store(os.path.join(out, "winners"), "winners")
    plan.winner_ids = plan.winners.select("UserId")
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    parts = []
    for name, mirrored, key in (("tgt_user", plan.users_mirror, "UserId"),
                                ("tgt_controller", plan.controllers_mirror, "UnitId"),
                                ("tgt_assignment", plan.assignments_mirror, "Id")):
        cols = TARGETS[name].columns
        parts.append(mirrored.select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "action",
            F.when(F.col("action") != F.lit("delete"), F.to_json(F.struct(*cols), opts)).alias("row_values")))
    changes = delivery.delivered(spark, out, delivery.deliver(reduce(DataFrame.unionByName, parts), out))
    try:
        delivery.apply_delivery(spark, changes, {name: plan.tables[name] for name in TARGETS}, os.path.join(out, "applied"), plan.now_col)
        log.info("the changed target is in %s", os.path.join(out, "applied"))
    except ValidationError as err:
        log.warning("changes not applied: %s", err)
    return changes.drop("position")


def continuous_sync(spark, folder):
    """Drain a stream of snapshot manifests through sync runs; rows per table at the end."""
    root = new_run_folder(spark, "continuous")
    manifests = os.path.join(root, "manifests")
    continuous.announce_snapshot(spark, manifests, 1, folder, RUN_TIME)
    q = continuous.start(spark, manifests, root, folder, available_now=True)
    q.awaitTermination()
    return continuous.table_counts(spark, root, folder)


def streaming_user_dedup(spark, folder):
    """Per-email winners maintained by a streaming aggregation over the user extract."""
    work = new_run_folder(spark, "user-dedup")
    return user_dedup.run_to_end(spark, table_path(folder, "src_user"), work)


def sync_status(spark, folder):
    """Health summary of the sync service from its run log."""
    return status.sync_status(read_declared(spark, folder, "sync_run"))


# --- views ------------------------------------------------------------------

def controller_user_permissions(spark, folder):
    """Access view: every assignment with user and controller identifiers."""
    t = _t(spark, folder)
    return views.controller_user_permissions(t["tgt_assignment"], t["tgt_user"], t["tgt_controller"])


def user_controllers(spark, folder):
    """Access view: active users on active controllers."""
    t = _t(spark, folder)
    return views.user_controllers(t["tgt_user"], t["tgt_assignment"], t["tgt_controller"])


def reachable_controllers(spark, folder):
    """Which active controllers each active user reaches, from the dirty extracts alone."""
    t = _t(spark, folder)
    return views.reachable_controllers(t["src_user"], t["src_controller"], t["src_assignment"])



# --- reports of our own ------------------------------------------------------

def controller_company_changes(spark, folder):
    """Controllers whose company reference the next sync changes (NULL compared as a value)."""
    t = _t(spark, folder)
    nxt = merge.next_state(_plan(spark, folder).controllers_mirror).select(
        "UnitId", F.col("CompanyId").alias("new_company_id"))
    cur = t["tgt_controller"].select("UnitId", F.col("CompanyId").alias("previous_company_id"))
    j = nxt.join(cur, "UnitId")
    return j.where(~F.col("previous_company_id").eqNullSafe(F.col("new_company_id"))).select(
        "UnitId", "previous_company_id", "new_company_id")


def sync_dry_run(spark, folder, now: datetime | None = None):
    """What a sync would do, without writing: change counts and broken constraints per table.

    ``violations`` sums the NOT NULL, length, key and reference violations of
    the table's next state; any non-zero value means the run would fail.
    """
    plan = _plan(spark, folder, now)
    v = plan.violations().select(F.split("constraint_name", r"\.").getItem(0).alias("table_name"), "violations")
    per_table = v.groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    return plan.summary().join(per_table, "table_name", "left").select(
        "table_name", "inserted", "updated", "deleted", "rows_after",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def access_changes(spark, folder):
    """Who gains or loses access to which controller in the next sync, or gets another rank."""
    return reviews.access_changes(user_controllers(spark, folder), reachable_controllers(spark, folder))


def target_drift(spark, folder):
    """Per target column: rows whose value the next sync changes or empties, among rows that stay."""
    plan = _plan(spark, folder)
    t = plan.tables
    plan.store(new_run_folder(spark, "drift"), "winners")
    plan.winner_ids = plan.winners.select("UserId")
    stamps = ("UnitId", "DateCreated", "DateLastUpdated")
    return reduce(DataFrame.unionByName, [
        reviews.column_drift("tgt_user", t["tgt_user"], users.sync_rows(plan.winners, plan.now), "UserId",
                             users.SYNC_OVERWRITES),
        reviews.column_drift("tgt_controller", t["tgt_controller"],
                             controllers.sync_rows(plan.controllers_resolved, plan.now), "UnitId",
                             [c for c in TARGETS["tgt_controller"].columns if c not in stamps]),
        reviews.column_drift("tgt_assignment", t["tgt_assignment"], assignments.sync_rows(plan.assignments_kept, plan.now),
                             "Id", ["UserId", "UnitId", "Permission", "SendSmsAlarm", "SendEmailAlarm"]),
    ])


def alarm_recipients(spark, folder):
    """Whom each active controller alerts by text message and by email."""
    t = _t(spark, folder)
    return reviews.alarm_recipients(t["tgt_controller"], t["tgt_assignment"], t["tgt_user"])


# --- upkeep -----------------------------------------------------------------

def run_folder_retention(spark, folder):
    """Run folders older than the last five successful runs, for an operator to free."""
    return status.expired_folders(spark.read.parquet(table_path(folder, "run_folder")),
                                  read_declared(spark, folder, "sync_run"))


def missing_companies(spark, folder):
    """Companies that source users name but the target lacks, with what hangs on them.

    A sync adds no companies, so their controllers stay without one until somebody does.
    """
    t = _t(spark, folder)
    named = t["src_user"].where(_nonzero("CompanyId"))
    managed = controllers.with_manager(t["src_controller"], t["src_user"]).where(_nonzero("manager_company_id"))
    rows = (named.groupBy("CompanyId").agg(F.count(F.lit(1)).alias("users"))
            .join(t["tgt_company"].select("CompanyId"), "CompanyId", "left_anti"))
    return (rows.join(managed.groupBy(F.col("manager_company_id").alias("CompanyId")).agg(F.count(F.lit(1)).alias("controllers")),
                      "CompanyId", "left")
            .join(companies.from_users(t["src_user"]).select("CompanyId", "ManagerId", "CompanyName"), "CompanyId", "left")
            .select("CompanyId", "users", F.coalesce("controllers", F.lit(0)).cast("bigint").alias("controllers"),
                    "ManagerId", "CompanyName"))


def merge_duplicate_accounts(spark, folder, out: str | None = None):
    """Give the assignments and controllers of duplicate accounts to the account that survives.

    Writes ``src_assignment`` and ``src_controller`` in full to ``out`` (a fresh folder by
    default), to be synced in place of the given ones, and returns the references moved.
    """
    t = _t(spark, folder)
    out = out or new_run_folder(spark, "merged-accounts")
    moves_path = os.path.join(new_run_folder(spark, "account-moves"), "moves")
    users.duplicate_accounts(t["src_user"]).write.parquet(moves_path)
    moved = []
    for name, key, ref in (("src_assignment", "SeqKey", "UserId"), ("src_controller", "UnitId", "AccManagerId")):
        moves = spark.read.parquet(moves_path).toDF("_loser", "_winner")
        if name == "src_controller":
            moves = moves.where(F.col("_loser") != F.lit(0))  # 0 stands for no manager
        rows = skew_join(t[name], moves, ref, "_loser", "left", spread_by=F.xxhash64(key))
        rows.select(*[F.coalesce("_winner", c).alias(c) if c == ref else c for c in t[name].columns]).write.parquet(
            table_path(out, name))
        refs = distinct_rows(t[name].select(key, ref))
        moved.append(skew_join(refs, moves, ref, "_loser", "inner", spread_by=F.xxhash64(key)).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), F.col(ref).alias("previous_user_id"),
            F.col("_winner").alias("new_user_id")))
    return reduce(DataFrame.unionByName, moved)


def sync_outages(spark, folder):
    """Periods in which no sync succeeded, with their errors."""
    return status.outages(read_declared(spark, folder, "sync_run"))


def sign_in_gaps(spark, folder):
    """Active users who can't sign in, or who lack the second factor that the source requires."""
    t = _t(spark, folder)
    return reviews.sign_in_gaps(t["src_user"], t["tgt_user"], t["tgt_identity"], t["tgt_mfa_factor"])


def access_history(spark, folder, now: datetime | None = None, root: str | None = None):
    """Periods of access to controllers, carried through the next sync.

    ``root`` is where the history is kept; without one, a new history begins.
    """
    root = root or os.path.join(new_run_folder(spark, "access-history"), "periods")
    return history.record_access(spark, root, user_controllers(spark, folder), reachable_controllers(spark, folder), now or RUN_TIME)


def grant_owner_ranks(spark, folder, now: datetime | None = None):
    """Owners without the owner rank on their controller; the assignments that grant it are written to a fresh folder."""
    t = _t(spark, folder)
    out = os.path.join(new_run_folder(spark, "owner-ranks"), "missing")
    ranks.missing_owner_ranks(t["tgt_controller"], t["tgt_user"], t["tgt_assignment"]).write.parquet(out)
    missing = spark.read.parquet(out)
    _checked(spark, ranks.grant(missing, t["tgt_assignment"], now or RUN_TIME), "tgt_assignment")
    return missing


def migrate_with_quarantine(spark, folder, now: datetime | None = None):
    """Fill an empty target with all rows that fit; those set aside, each with its reason."""
    out = new_run_folder(spark, "migration")
    log.info("the target is in %s", out)
    return quarantine.migrate_what_fits(spark, _t(spark, folder), out, now or RUN_TIME)


def extract_ranges(spark, folder, parts: int = 16):
    """Key ranges of nearly equal size of each source table, for a parallel extract."""
    found = [(name, i, r.lower, r.upper, r.rows) for name, key in (("src_user", "UserId"), ("src_controller", "UnitId"), ("src_assignment", "SeqKey"))
             for i, r in enumerate(key_ranges(read_declared(spark, folder, name), key, parts), 1)]
    return spark.createDataFrame(found, "table_name string, part int, lower_key bigint, upper_key bigint, row_count bigint")
