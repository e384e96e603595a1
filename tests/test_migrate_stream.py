"""Migrations, id assignment, landing, fresh ids and the streaming jobs."""

import os
import re
from datetime import timedelta

from pyspark.sql import functions as F

from mirrorline import jobs
from mirrorline.operators import merge
from mirrorline.plans import migrate
from mirrorline.plans.checks import assignment_orphans
from mirrorline.sources.landing import land_sources
from mirrorline.sources.sinks import read_next_ids, reset_tables
from mirrorline.sources.tables import Tables, table_path
from mirrorline.streaming import continuous, user_dedup
from mirrorline.plans.sync import TABLE_ORDER
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, NOW, T0, USER_DEFAULTS, rows, write


def test_next_id(spark):
    empty = spark.createDataFrame([], "Id bigint")
    ids = spark.createDataFrame([(3,), (9,), (None,)], "Id bigint")
    assert merge.next_id(empty, "Id").first()[0] == 1
    assert merge.next_id(ids, "Id").first()[0] == 10


def test_assign_ids_matches_sorted_enumeration(spark):
    data = [(f"n{i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "name string, k int").repartition(11)
    start = spark.createDataFrame([(1000,)], "next_id bigint")
    got = merge.assign_ids(df, "id", start, [F.col("name"), F.col("k")], partitions=7)
    expected = {(n, k): 1000 + i for i, (n, k) in enumerate(sorted(data))}
    assert {(r.name, r.k): r.id for r in got.collect()} == expected


def test_manual_companies_existing_rows_win(spark, scratch):
    manual = [(None, "Zed Farms", None, None, None, None, "z@e.com", None, T0, T0),
              (1000, "Clash Co", None, None, None, None, None, None, T0, T0),
              (None, "Alpha Farms", None, None, None, None, None, None, T0, T0)]
    tgt = [(1000, "Acme", None, None, None, None, None, None, True, T0, T0),
           (1002, "Beta", None, None, None, None, None, None, True, T0, T0)]
    folder = write(spark, scratch, manual_company=manual, tgt_company=tgt)
    got = {r.CompanyId: r.CompanyName for r in jobs.manual_company_merge(spark, folder).collect()}
    assert got == {1000: "Acme", 1002: "Beta", 1003: "Alpha Farms", 1004: "Zed Farms"}


def world(spark, folder, owner=1):
    return write(spark, folder,
                 src_user=rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com", Production=1, CompanyId=7),
                                               dict(UserId=2, Email="b@e.com", PasswordHash=None, Logo="")]),
                 src_controller=rows(CONTROLLER_DEFAULTS, [dict(UnitId=10, AccManagerId=owner)]),
                 src_assignment=rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=5, UserId=1, UnitId=10),
                                                           dict(SeqKey=5, UserId=1, UnitId=10)]))


def test_migrate_all_loads_in_order(spark, scratch):
    folder = world(spark, os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    steps = migrate.migrate_all(spark, Tables(spark, folder), out, NOW)
    assert steps[2].detail == {"manual_attempted": 0, "manual_inserted": 0}
    assert spark.read.parquet(os.path.join(out, "next_ids")).count() == 2
    assert [(s.step, s.ok, s.rows_written) for s in steps] == [
        ("reset", True, 0), ("users", True, 2), ("companies", True, 1), ("controllers", True, 1),
        ("assignments", True, 1)]
    users = {r.UserId: r for r in spark.read.parquet(table_path(out, "tgt_user")).collect()}
    assert users[2].PasswordHash == "" and users[2].Avatar is None


def test_migration_stops_at_unknown_owner(spark, scratch):
    folder = world(spark, os.path.join(scratch, "in"), owner=99)
    out = os.path.join(scratch, "out")
    steps = migrate.migrate_all(spark, Tables(spark, folder), out, NOW)
    assert [(s.step, s.ok) for s in steps][-1] == ("controllers", False)
    assert "OwnerId orphan" in steps[-1].error
    assert spark.read.parquet(table_path(out, "tgt_controller")).isEmpty()
    assert spark.read.parquet(table_path(out, "tgt_user")).count() == 2
    listed = spark.read.parquet(os.path.join(steps[-1].report, "orphans")).collect()
    assert [(r.UnitId, r.reference, r.value) for r in listed] == [(10, "OwnerId", 99)]


def test_failed_user_step_reports_each_violation(spark, scratch):
    users = rows(USER_DEFAULTS, [dict(UserId=1, Email="same@e.com"), dict(UserId=2, Email="same@e.com"),
                                 dict(UserId=3, Email="c@e.com", CompanyId=None)])
    folder = write(spark, os.path.join(scratch, "in"), src_user=users)
    out = os.path.join(scratch, "out")
    steps = migrate.migrate_all(spark, Tables(spark, folder), out, NOW)
    assert [(s.step, s.ok) for s in steps] == [("reset", True), ("users", False)]
    report = steps[-1].report
    assert [tuple(r) for r in spark.read.parquet(os.path.join(report, "not_null")).collect()] == [
        ("tgt_user", 3, "CompanyId")]
    assert [(r.key_name, r.value, r.rows) for r in spark.read.parquet(os.path.join(report, "repeated")).collect()] \
        == [("Email", "same@e.com", 2)]
    assert spark.read.parquet(table_path(out, "tgt_user")).isEmpty()


def test_landing_sets_aside_keyless_and_repeated_rows(spark, scratch):
    a = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=1, UserId=1, UnitId=1), dict(SeqKey=1, UserId=1, UnitId=1),
                                   dict(SeqKey=1, UserId=1, UnitId=1), dict(SeqKey=None, UserId=2, UnitId=2),
                                   dict(SeqKey=2, UserId=2, UnitId=2)])
    folder = write(spark, os.path.join(scratch, "in"), src_assignment=a)
    run = os.path.join(scratch, "run")
    counts, frames = land_sources(spark, folder, os.path.join(run, "landed"), os.path.join(run, "aside"))
    got = {r.table_name: (r.rows_read, r.rows_landed, r.rows_set_aside) for r in counts.collect()}
    assert got["src_assignment"] == (5, 2, 3)
    assert frames["src_assignment"].count() == 2
    aside = spark.read.parquet(os.path.join(run, "aside", "src_assignment")).collect()
    assert {(r.SeqKey, r.copies) for r in aside} == {(1, 2), (None, 1)} and len(aside) == 2


def test_landing_keeps_different_rows_that_share_a_key(spark, scratch):
    a = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=1, UserId=1), dict(SeqKey=1, UserId=2), dict(SeqKey=1, UserId=2), dict(SeqKey=2), dict(), dict()])
    folder = write(spark, os.path.join(scratch, "in"), src_assignment=a)
    counts, frames = land_sources(spark, folder, os.path.join(scratch, "landed"), os.path.join(scratch, "aside"))
    assert sorted((r.SeqKey, r.UserId or 0) for r in frames["src_assignment"].collect()) == [(1, 1), (1, 2), (2, 0)]
    assert [tuple(r)[1:] for r in counts.where("table_name = 'src_assignment'").collect()] == [(6, 3, 3)]
    aside = spark.read.parquet(os.path.join(scratch, "aside", "src_assignment")).collect()
    assert {(r.SeqKey, r.UserId, r.copies) for r in aside} == {(1, 2, 1), (None, None, 2)}


def test_landed_copy_and_counts_hold_when_the_source_changes(spark, scratch):
    one = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=1, UserId=1, UnitId=1)])
    folder = write(spark, os.path.join(scratch, "in"), src_assignment=one)
    run = os.path.join(scratch, "run")
    counts, frames = land_sources(spark, folder, os.path.join(run, "landed"), os.path.join(run, "aside"))
    write(spark, folder, src_assignment=one * 3 + rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=2, UserId=1, UnitId=1)]))
    got = {r.table_name: (r.rows_read, r.rows_landed, r.rows_set_aside) for r in counts.collect()}
    assert got == {"src_user": (0, 0, 0), "src_controller": (0, 0, 0), "src_assignment": (1, 1, 0)}
    assert [r.SeqKey for r in frames["src_assignment"].collect()] == [1]


def test_each_migration_step_runs_alone(spark, scratch):
    folder = world(spark, os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    reset_tables(spark, out)

    def step(name, source=folder):
        return migrate.main([source, out, "--step", name])

    # Controllers need their owners and companies first; a failed step can fail again, and then succeed.
    assert [step("controllers"), step("controllers")] == [1, 1]
    assert len(os.listdir(os.path.join(out, "_report", "controllers"))) == 2
    assert spark.read.parquet(table_path(out, "tgt_controller")).isEmpty()
    assert [step(name) for name in migrate.STEPS] == [0, 0, 0, 0]
    assert {tuple(r) for r in read_next_ids(spark, out).collect()} == {("tgt_company", 8), ("tgt_assignment", 6)}
    assert [spark.read.parquet(table_path(out, s.target)).count() for s in migrate.STEPS.values()] == [2, 1, 1, 1]
    # A loaded table is not loaded again.
    assert step("users") == 1
    assert spark.read.parquet(table_path(out, "tgt_user")).count() == 2


def test_a_migration_reports_its_status_and_publishes_the_views(spark, scratch):
    good, bad = (world(spark, os.path.join(scratch, f"in{owner}"), owner=owner) for owner in (1, 99))
    assert migrate.main([bad, os.path.join(scratch, "bad")]) == 1
    assert spark.table("UserFullInfo").count() == 2 and spark.table("UserControllers").isEmpty()
    assert migrate.main([good, os.path.join(scratch, "good")]) == 0
    assert [(r.UserId, r.UnitId) for r in spark.table("ControllerUserPermissions").collect()] == [(1, 10)]


def test_orphans_of_one_busy_user(spark, scratch):
    # A third of the rows name user 9, who doesn't exist.
    a = [dict(SeqKey=k, UserId=9 if k % 3 == 0 else 1, UnitId=10) for k in range(300)] + [dict(SeqKey=300, UserId=None, UnitId=10)]
    src, parents, units = (spark.createDataFrame([tuple(r.values()) for r in part], ddl) for part, ddl in (
        (a, "SeqKey bigint, UserId bigint, UnitId bigint"), ([dict(UserId=1)], "UserId bigint"), ([dict(UnitId=10)], "UnitId bigint")))
    found = {tuple(r) for r in assignment_orphans(src, parents, units).collect()}
    assert found == {(k, "UserId", 9) for k in range(0, 300, 3)} | {(300, "UserId", None)}


def test_fresh_ids_are_v4_distinct_and_stable(spark, data_dir):
    df = jobs.fresh_identity_ids(spark, os.path.join(data_dir, "sf0.01"))
    first = {r.Id: r.new_id for r in df.collect()}
    second = {r.Id: r.new_id for r in df.collect()}
    assert first == second
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(v) for v in first.values())
    assert len(set(first.values())) == len(first) and not set(first.values()) & set(first)


def test_streaming_dedup_any_split_and_restart(spark, data_dir, scratch):
    src = spark.read.parquet(os.path.join(data_dir, "sf0.01", "src_user.parquet"))
    expected = {tuple(r) for r in jobs.dedup_users_by_email(spark, os.path.join(data_dir, "sf0.01")).collect()}
    parts = src.orderBy(F.rand(3)).randomSplit([1.0] * 5, seed=11)
    stream_in = os.path.join(scratch, "stream_in")
    os.makedirs(stream_in)

    def arrive(i, part):
        part.coalesce(1).write.parquet(os.path.join(scratch, f"part{i}"))
        f = [x for x in os.listdir(os.path.join(scratch, f"part{i}")) if x.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"part{i}", f), os.path.join(stream_in, f"src_user-{i}.parquet"))

    out, ckpt = os.path.join(scratch, "winners"), os.path.join(scratch, "checkpoint")
    for i, p in enumerate(parts[:2]):
        arrive(i, p)
    user_dedup.start(spark, stream_in, out, ckpt, max_files=1).awaitTermination()
    partial = {tuple(r) for r in user_dedup.current_winners(spark, out).collect()}
    assert partial != expected
    # the rest arrives after a stop; the restarted query resumes from its checkpoint
    for i, p in enumerate(parts[2:], start=2):
        arrive(i, p)
    user_dedup.start(spark, stream_in, out, ckpt, max_files=1).awaitTermination()
    got = {tuple(r) for r in user_dedup.current_winners(spark, out).collect()}
    assert got == expected


def test_continuous_sync_replay_and_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch, "target")
    manifests = os.path.join(scratch, "manifests")
    continuous.announce_snapshot(spark, manifests, 1, folder, NOW)
    continuous.start(spark, manifests, root, folder, available_now=True).awaitTermination()
    first = {r.table_name: r.rows_after for r in continuous.table_counts(spark, root, folder).collect()}
    # a restart with nothing new, then a replayed announcement of the same snapshot, change nothing
    continuous.start(spark, manifests, root, folder, available_now=True).awaitTermination()
    continuous.announce_snapshot(spark, manifests, 1, folder, NOW + timedelta(minutes=2))
    continuous.start(spark, manifests, root, folder, available_now=True).awaitTermination()
    again = {r.table_name: r.rows_after for r in continuous.table_counts(spark, root, folder).collect()}
    assert first == again
    batch = {r.table_name: r.rows_after for r in jobs.sync_all(spark, folder).collect()}
    assert first == batch and set(first) == set(TABLE_ORDER)
    log = spark.read.parquet(table_path(root, "sync_run"))
    assert log.count() == 1 and log.first().ok


def test_apply_defaults_fills_only_omitted_columns(spark):
    from mirrorline.operators.columns import apply_defaults
    from mirrorline.spec import ASSIGNMENT
    df = spark.createDataFrame([(1, 2, 3, None)], "Id bigint, UserId bigint, UnitId bigint, SendSmsAlarm boolean")
    r = apply_defaults(df, ASSIGNMENT, NOW).first()
    assert r.Permission == 50 and r.SendSmsAlarm is None and r.SendEmailAlarm is False
    assert r.CreatedAt == NOW.replace(tzinfo=None) and r.UpdatedAt == NOW.replace(tzinfo=None)


def test_append_load_aborts_on_key_clash(spark, scratch):
    import pytest
    from mirrorline.operators.validate import ValidationError
    from mirrorline.sources.sinks import append_load
    reset_tables(spark, scratch)
    first = spark.createDataFrame([(1, 2, 3)], "Id bigint, UserId bigint, UnitId bigint")
    assert append_load(spark, first, scratch, "tgt_assignment", NOW) == 1
    clash = spark.createDataFrame([(1, 5, 6), (2, 2, 3)], "Id bigint, UserId bigint, UnitId bigint")
    with pytest.raises(ValidationError):
        append_load(spark, clash, scratch, "tgt_assignment", NOW)
    assert spark.read.parquet(table_path(scratch, "tgt_assignment")).count() == 1


def test_map_columns_fans_out(spark):
    from mirrorline.operators.columns import map_columns
    df = spark.createDataFrame([("n", True)], "UserName string, Activated boolean")
    r = map_columns(df, {"CompanyName": "UserName", "Desc": "UserName", "Activated": F.col("Activated")}).first()
    assert tuple(r) == ("n", "n", True)


def test_declared_schema_rejects_missing_or_unreadable_columns(spark, scratch):
    import pytest
    from mirrorline.sources.tables import SchemaError, read_declared
    good = spark.createDataFrame([(1, 2, 3, 1, 1, "1")], "SeqKey int, UserId bigint, UnitId bigint, "
                                 "AccessLevel int, SendSMSAlarm int, SendEmailAlarm string")
    good.write.parquet(table_path(scratch, "src_assignment"))
    df = read_declared(spark, scratch, "src_assignment")
    assert df.schema["SeqKey"].dataType.simpleString() == "bigint"
    good.drop("UnitId").write.parquet(table_path(os.path.join(scratch, "missing"), "src_assignment"))
    with pytest.raises(SchemaError, match="missing column UnitId"):
        read_declared(spark, os.path.join(scratch, "missing"), "src_assignment")
    good.withColumn("UserId", F.lit("x")).write.parquet(table_path(os.path.join(scratch, "bad"), "src_assignment"))
    with pytest.raises(SchemaError, match="UserId is string"):
        read_declared(spark, os.path.join(scratch, "bad"), "src_assignment")


def test_continuous_sync_logs_a_broken_snapshot_and_goes_on(spark, data_dir, scratch):
    good = os.path.join(data_dir, "sf0.001")
    broken = os.path.join(scratch, "broken")
    for name in ("src_user", "src_controller"):
        spark.read.parquet(table_path(good, name)).write.parquet(table_path(broken, name))
    # made-up damage for the test: the assignment extract lost a column
    spark.read.parquet(table_path(good, "src_assignment")).drop("UnitId").write.parquet(
        table_path(broken, "src_assignment"))
    root, manifests = os.path.join(scratch, "target"), os.path.join(scratch, "manifests")
    continuous.announce_snapshot(spark, manifests, 1, broken, NOW)
    continuous.start(spark, manifests, root, good, available_now=True).awaitTermination()
    log = spark.read.parquet(table_path(root, "sync_run")).collect()
    assert len(log) == 1 and log[0].ok is False and "UnitId" in log[0].error
    continuous.announce_snapshot(spark, manifests, 2, good, NOW + timedelta(minutes=2))
    continuous.start(spark, manifests, root, good, available_now=True).awaitTermination()
    log = sorted(spark.read.parquet(table_path(root, "sync_run")).collect(), key=lambda r: r.run_id)
    assert [r.ok for r in log] == [False, True]


def test_migrate_all_matches_reference_sql_when_steps_pass_and_fail(spark, scratch):
    from mirrorline.plans.oracle import sql_for
    from tests.compare import diff
    for owner in (1, 99):
        folder = world(spark, os.path.join(scratch, f"in{owner}"), owner=owner)
        assert diff(jobs.migrate_all(spark, folder), folder, sql_for("migrate_all")) is None, owner
