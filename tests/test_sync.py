"""Sync runs on small hand-made tables: update rules, cascades, failures and repeat runs."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from mirrorline import jobs
from mirrorline.operators import merge
from mirrorline.plans.run import run_sync
from mirrorline.plans.sync import SyncPlan
from mirrorline.sources import sinks
from mirrorline.sources.tables import Tables, table_path
from mirrorline.spec import TARGETS
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, NOW, USER_DEFAULTS, rows, write

TS = datetime(2024, 12, 30, tzinfo=timezone.utc)


def tgt_user(uid, email, **kw):
    base = dict(UserId=uid, CompanyId=1000, Email=email, EmailVerified=True, Mobile="5550000001",
                MobileVerified=True, Name="old", PasswordHash="h", Avatar="pic.png", Roles=["Operator"],
                ManagedCompanyIds=[], Activated=True, MfaEnabled=True, LinkedProviders=["google"],
                LastLoginTime=TS, CreatedAt=TS, UpdatedAt=TS)
    base.update(kw)
    return tuple(base[c] for c in TARGETS["tgt_user"].columns)


def tgt_assignment(i, uid, unit, perm=50):
    return (i, uid, unit, perm, False, False, TS, TS)


def tgt_controller(unit, owner):
    base = dict(UnitId=unit, SerialNo=1, SimCardNo="S", OwnerId=owner, CompanyId=None, SystemId="Y",
                FirmwareVersion=None, ModelType=None, TimezoneId=None, Status=3, Activated=True, DateCreated=TS,
                DateLastUpdated=TS, Creator=None, Tags=[], BillingEmail=None, BarCode=None, PoNumber=None,
                SpareParts=None, Notes=None)
    return tuple(base[c] for c in TARGETS["tgt_controller"].columns)


def small_world(spark, folder, **extra):
    src_user = rows(USER_DEFAULTS, [
        dict(UserId=1, Email="a@e.com", LastLoginTime=None),
        dict(UserId=2, Email="B@e.com"),
        dict(UserId=3, Email=" b@e.com", Activated=False),  # loses to user 2
        dict(UserId=4, Email="new@e.com", DateCreated=None, LastUpdateDate=None, Mobile="  "),
    ])
    src_controller = rows(CONTROLLER_DEFAULTS, [dict(UnitId=10, AccManagerId=1), dict(UnitId=11, AccManagerId=3),
                                                dict(UnitId=12, AccManagerId=99)])
    src_assignment = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=100, UserId=1, UnitId=10, AccessLevel=0),
                                                dict(SeqKey=101, UserId=3, UnitId=10),
                                                dict(SeqKey=102, UserId=2, UnitId=11),
                                                dict(SeqKey=103, UserId=2, UnitId=11),
                                                dict(SeqKey=104, UserId=4, UnitId=77)])
    tables = dict(
        src_user=src_user, src_controller=src_controller, src_assignment=src_assignment,
        tgt_user=[tgt_user(1, "a@e.com"), tgt_user(3, "b@e.com"), tgt_user(9, "gone@e.com")],
        tgt_company=[(1000, "Acme", 9, None, None, None, None, None, True, TS, TS)],
        tgt_controller=[tgt_controller(10, 1), tgt_controller(20, 9)],
        tgt_assignment=[tgt_assignment(100, 1, 10, 100), tgt_assignment(500, 9, 10), tgt_assignment(501, 1, 20)],
        tgt_identity=[("id-1", 9, "google", "g9", None, None, TS, None), ("id-2", 1, "google", "g1", None, None,
                                                                           TS, None)],
        tgt_mfa_factor=[("m-1", 9, "totp", True, True, True, None, TS, TS)],
    )
    tables.update(extra)
    return write(spark, folder, **tables)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_user_update_rules(spark, scratch):
    folder = small_world(spark, scratch)
    nxt = by_key(jobs.sync_users(spark, folder), "UserId")
    assert set(nxt) == {1, 2, 4}
    u1 = nxt[1]
    assert u1.Avatar == "pic.png" and u1.MfaEnabled and u1.LinkedProviders == ["google"]   # kept
    assert u1.LastLoginTime is None and u1.Name == "name" and u1.Roles == ["operator"]    # overwritten
    assert u1.UpdatedAt == NOW.replace(tzinfo=None) and u1.CreatedAt == TS.replace(tzinfo=None)
    u4 = nxt[4]
    assert u4.Mobile == "0000000000" and u4.Avatar is None and not u4.EmailVerified
    assert u4.CreatedAt == NOW.replace(tzinfo=None) and u4.UpdatedAt == NOW.replace(tzinfo=None)
    assert nxt[2].Email == "B@e.com"


def test_change_sets_and_cascades(spark, scratch):
    folder = small_world(spark, scratch)
    actions = {r.UserId: r.action for r in jobs.user_change_set(spark, folder).collect()}
    assert actions == {1: "update", 2: "insert", 4: "insert", 3: "delete", 9: "delete"}
    gone = {(r.child_table, r.child_id) for r in jobs.cascade_user_deletes(spark, folder).collect()}
    assert gone == {("tgt_assignment", "500"), ("tgt_identity", "id-1"), ("tgt_mfa_factor", "m-1")}
    nulled = {r.UnitId: r.previous_owner_id for r in jobs.owner_set_null(spark, folder).collect()}
    assert nulled == {20: 9}


def test_loser_keeps_company_but_loses_owner(spark, scratch):
    folder = small_world(spark, scratch)
    got = by_key(jobs.controller_reference_nulling(spark, folder), "UnitId")
    assert (got[11].OwnerId, got[11].owner_nulled, got[11].CompanyId) == (None, True, 1000)
    assert (got[10].OwnerId, got[10].owner_nulled) == (1, False)
    assert (got[12].OwnerId, got[12].owner_nulled, got[12].company_nulled) == (None, True, False)
    ctrl = by_key(jobs.sync_controllers(spark, folder), "UnitId")
    assert ctrl[11].BillingEmail == " b@e.com"


def test_assignments_orphans_pairs_and_ranks(spark, scratch):
    folder = small_world(spark, scratch)
    nxt = by_key(jobs.sync_assignments(spark, folder), "Id")
    assert set(nxt) == {100, 103}
    assert nxt[100].Permission == 0 and nxt[100].CreatedAt == TS.replace(tzinfo=None)
    resets = {r.Id: (r.action, r.new_permission) for r in jobs.manual_rank_resets(spark, folder).collect()}
    assert resets == {100: ("reset", 0)}


def test_run_laws_and_repeat_changes_only_stamps(spark, scratch):
    folder = small_world(spark, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "target")
    first = run_sync(spark, folder, root, folder, NOW)
    assert first.ok
    summary = by_key(first.summary, "table_name")
    for name in TARGETS:
        current = spark.read.parquet(table_path(folder, name)).count()
        s = summary[name]
        assert s.rows_after == current + s.inserted - s.deleted
    later = NOW + timedelta(minutes=2)
    second = run_sync(spark, folder, root, folder, later)
    assert second.ok
    for name, spec in TARGETS.items():
        cols = [c for c in spec.columns if c != spec.stamp]
        a = spark.read.parquet(table_path(first.output, name)).select(*cols)
        b = spark.read.parquet(table_path(second.output, name)).select(*cols)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    stamps = spark.read.parquet(table_path(second.output, "tgt_user")).select("UpdatedAt").distinct().collect()
    assert [r[0] for r in stamps] == [later.replace(tzinfo=None)]


def test_quiet_resync_is_idempotent(spark, scratch):
    folder = small_world(spark, os.path.join(scratch, "in"))
    once = jobs.quiet_resync(spark, folder)
    again_folder = os.path.join(scratch, "again")
    write(spark, again_folder, **{n: spark.read.parquet(table_path(folder, n))
                                  for n in ("src_user", "src_controller", "src_assignment")},
          tgt_user=once)
    twice = jobs.quiet_resync(spark, again_folder, now=NOW + timedelta(hours=1))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_failed_run_keeps_state(spark, scratch):
    src_user = rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com", PasswordHash=None)])
    folder = small_world(spark, os.path.join(scratch, "in"), src_user=src_user)
    root = os.path.join(scratch, "target")
    rec = run_sync(spark, folder, root, folder, NOW)
    assert not rec.ok and "PasswordHash" in rec.error
    current, next_run, _ = sinks.current_state(spark, root, folder)
    assert current == folder and next_run == 2
    assert jobs.sync_all(spark, folder).isEmpty()


def test_overlong_email_fails_the_run(spark, scratch):
    src_user = rows(USER_DEFAULTS, [dict(UserId=1, Email="x" * 95 + "@e.com")])
    folder = small_world(spark, os.path.join(scratch, "in"), src_user=src_user)
    rec = run_sync(spark, folder, os.path.join(scratch, "t"), folder, NOW)
    assert not rec.ok and "Email length" in rec.error


def test_email_handover_is_valid_on_the_final_state(spark, scratch):
    src_user = rows(USER_DEFAULTS, [dict(UserId=2, Email="a@e.com")])
    folder = small_world(spark, os.path.join(scratch, "in"), src_user=src_user)
    conflicts = [tuple(r) for r in jobs.email_handover_conflicts(spark, folder).collect()]
    assert conflicts == [(2, "a@e.com", 1, False)]
    assert run_sync(spark, folder, os.path.join(scratch, "t"), folder, NOW).ok


def test_empty_snapshot_is_refused_unless_allowed(spark, scratch):
    folder = small_world(spark, os.path.join(scratch, "in"), src_user=rows(USER_DEFAULTS, [dict(UserId=1,
                                                                                                Email=" ")]))
    rec = run_sync(spark, folder, os.path.join(scratch, "t"), folder, NOW)
    assert not rec.ok and "empty snapshot" in rec.error
    guard = {r.table_name: r.sync_action for r in jobs.empty_snapshot_guard(spark, folder).collect()}
    assert guard["src_user"] == "refuse"
    plan = SyncPlan(Tables(spark, folder), NOW, allow_empty=True)
    assert merge.next_state(plan.users_mirror).isEmpty()


def test_company_cascade_policy(spark, scratch):
    folder = small_world(spark, scratch)
    got = [tuple(r) for r in jobs.company_manager_cascade(spark, folder).collect()]
    assert got == [(1000, 9, 2)]
    plan = SyncPlan(Tables(spark, folder), NOW, company_policy="cascade")
    assert plan.companies_next.isEmpty()
    assert plan.controllers_resolved.where(F.col("company_ok")).isEmpty()


def test_sync_status(spark, scratch):
    t = [datetime(2025, 1, 1, 0, m, tzinfo=timezone.utc) for m in range(5)]
    log = spark.createDataFrame(
        [(1, t[0], t[1], True, None), (2, t[1], t[2], False, "boom"), (2, t[1], t[2], False, "boom"),
         (3, t[3], None, None, None)], "run_id bigint, started_at timestamp, finished_at timestamp, ok boolean, "
                                       "error string")
    from mirrorline.streaming.status import sync_status
    r = sync_status(log).first()
    assert (r.status, r.successes, r.last_error, r.running) == ("ok", 1, "boom", True)
    log2 = log.unionByName(spark.createDataFrame([(4, t[4], t[4], True, None)], log.schema))
    r2 = sync_status(log2).first()
    assert (r2.successes, r2.last_error, r2.running) == (2, None, False)


def test_dry_run_agrees_with_the_run(spark, scratch):
    folder = small_world(spark, os.path.join(scratch, "in"))
    dry = {r.table_name: r for r in jobs.sync_dry_run(spark, folder).collect()}
    rec = run_sync(spark, folder, os.path.join(scratch, "t"), folder, NOW)
    assert rec.ok and all(r.violations == 0 for r in dry.values())
    for r in rec.summary.collect():
        d = dry[r.table_name]
        assert (d.inserted, d.updated, d.deleted, d.rows_after) == (r.inserted, r.updated, r.deleted, r.rows_after)
    bad = small_world(spark, os.path.join(scratch, "bad"),
                      src_user=rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com", PasswordHash=None)]))
    assert {r.table_name: r.violations for r in jobs.sync_dry_run(spark, bad).collect()}["tgt_user"] == 1


def test_change_set_json_round_trips_to_the_next_states(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    changes = jobs.write_change_set(spark, folder)
    for name, job, key in (("tgt_user", jobs.sync_users, "UserId"), ("tgt_controller", jobs.sync_controllers,
                                                                      "UnitId"),
                           ("tgt_assignment", jobs.sync_assignments, "Id")):
        schema = TARGETS[name].schema
        staged = (changes.where((F.col("table_name") == name) & (F.col("action") != "delete"))
                  .select(F.from_json("row_values", schema).alias("r")).select("r.*"))
        expected = job(spark, folder)
        assert staged.exceptAll(expected).isEmpty() and expected.exceptAll(staged).isEmpty(), name
        deletes = changes.where((F.col("table_name") == name) & (F.col("action") == "delete"))
        assert deletes.where(F.col("row_values").isNotNull()).isEmpty()
        current = spark.read.parquet(table_path(folder, name)).select(key)
        gone = current.join(expected.select(key), key, "left_anti").count()
        assert deletes.count() == gone


def test_run_counts_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    m = {r.metric: r.value for r in jobs.sync_run_counts(spark, folder).collect()}
    assert m["users_winners"] == m["users_inserted"] + m["users_updated"]
    assert m["assignments_read"] == m["assignments_orphaned"] + m["assignments_duplicate"] + m["assignments_kept"]
    assert m["controllers_read"] == m["controllers_inserted"] + m["controllers_updated"]
    summary = {r.table_name: r for r in jobs.sync_dry_run(spark, folder).collect()}
    assert summary["tgt_user"].rows_after == m["users_winners"]
    assert summary["tgt_assignment"].rows_after == m["assignments_kept"]
    assert summary["tgt_controller"].deleted == m["controllers_deleted"]


def test_single_table_runs_write_or_refuse(spark, scratch):
    from mirrorline.operators.validate import ValidationError
    from mirrorline.plans.run import sync_table
    folder = small_world(spark, os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    assert sync_table(spark, folder, "tgt_user", out, NOW) == 3
    assert sync_table(spark, folder, "tgt_user", os.path.join(scratch, "up"), NOW, mode="upsert") == 5
    # a winner takes the exact email a kept non-winner still holds: the upsert must refuse
    clash = rows(USER_DEFAULTS, [dict(UserId=7, Email="gone@e.com")])
    bad = small_world(spark, os.path.join(scratch, "clash"), src_user=clash)
    target = os.path.join(scratch, "clash_out")
    with pytest.raises(ValidationError, match="Email unique"):
        sync_table(spark, bad, "tgt_user", target, NOW, mode="upsert")
    assert not os.path.exists(table_path(target, "tgt_user"))
    assert sync_table(spark, bad, "tgt_user", target, NOW) == 1


def test_guaranteed_references_hold_on_real_next_states(spark, data_dir):
    from mirrorline.operators.validate import state_violations
    plan = SyncPlan(Tables(spark, os.path.join(data_dir, "sf0.01")), NOW)
    full = {r.constraint_name: r.violations
            for r in state_violations(spark, plan.next_states(), plan.specs()).collect()}
    for ref in plan.GUARANTEED:
        table, column = ref.split(".")
        hits = [v for k, v in full.items() if k.startswith(f"{table}.{column} references")]
        assert hits == [0], ref


def test_dangling_identity_still_fails_the_run(spark, scratch):
    folder = small_world(spark, os.path.join(scratch, "in"),
                         tgt_identity=[("id-x", 555, "google", "gx", None, None, TS, None)])
    rec = run_sync(spark, folder, os.path.join(scratch, "t"), folder, NOW)
    assert not rec.ok and "tgt_identity.UserId references tgt_user" in rec.error


def test_views_need_an_assignment_and_active_flags(spark, scratch):
    users_rows = [tgt_user(1, "a@e.com"), tgt_user(2, "b@e.com", Activated=None), tgt_user(3, "c@e.com")]
    ctrl = [tgt_controller(10, 3), tgt_controller(11, None)]
    ctrl[1] = ctrl[1][:10] + (None,) + ctrl[1][11:]  # controller 11 has a NULL Activated flag
    folder = write(spark, scratch, tgt_user=users_rows, tgt_controller=ctrl,
                   tgt_assignment=[tgt_assignment(1, 1, 10), tgt_assignment(2, 2, 10), tgt_assignment(3, 1, 11),
                                   tgt_assignment(4, 9, 10)])
    reach = [(r.UserId, r.UnitId, r.AssignedAt) for r in jobs.user_controllers(spark, folder).collect()]
    assert reach == [(1, 10, TS.replace(tzinfo=None))]  # user 3 owns unit 10 but has no assignment
    every = sorted(r.Id for r in jobs.controller_user_permissions(spark, folder).collect())
    assert every == [1, 2, 3]
    assert "PasswordHash" not in jobs.user_full_info(spark, folder).columns


def test_status_from_our_own_run_log(spark, scratch):
    from mirrorline.sources.tables import read_declared
    from mirrorline.streaming.status import sync_status
    folder = small_world(spark, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "target")
    assert run_sync(spark, folder, root, folder, NOW).ok
    bad = small_world(spark, os.path.join(scratch, "bad"),
                      src_user=rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com", PasswordHash=None)]))
    assert not run_sync(spark, bad, root, folder, NOW).ok
    r = sync_status(read_declared(spark, root, "sync_run")).first()
    assert (r.successes, r.running) == (1, False) and "PasswordHash" in r.last_error
