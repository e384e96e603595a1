"""The run log decides which state is current, so it must hold under failures; ids and streams over written tables."""

import os
import time
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mirrorline import jobs
from mirrorline.operators.merge import assign_ids
from mirrorline.plans.run import run_sync
from mirrorline.plans.sync import EmptySnapshotError, SyncPlan
from mirrorline.sources import claims, sinks
from mirrorline.sources.tables import Tables, table_path
from mirrorline.spec import TARGETS
from mirrorline.streaming import continuous, user_dedup
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, USER_DEFAULTS, rows, write

NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_a_run_has_one_row_from_its_start_on(spark, scratch):
    assert sinks.read_run_log(spark, scratch) is None
    sinks.record_run(spark, scratch, 1, NOW, None, None, None, None)
    assert [(r.run_id, r.finished_at) for r in sinks.read_run_log(spark, scratch).collect()] == [(1, None)]
    sinks.record_run(spark, scratch, 1, NOW, NOW, False, "x" * 5000, None)
    assert [(r.run_id, r.ok, len(r.error)) for r in sinks.read_run_log(spark, scratch).collect()] == [(1, False, 5000)]


def test_an_unreadable_run_log_raises(spark, scratch):
    os.makedirs(sinks.run_log_path(scratch))
    with open(os.path.join(sinks.run_log_path(scratch), "part-0.parquet"), "w") as f:
        f.write("deliberately corrupted for this test")
    with pytest.raises(Exception):
        sinks.current_state(spark, scratch, "initial")


def test_an_unexpected_failure_is_logged_and_raised(spark, scratch):
    with pytest.raises(Exception):
        run_sync(spark, os.path.join(scratch, "no-such-extract"), os.path.join(scratch, "root"), scratch, NOW)
    row = sinks.read_run_log(spark, os.path.join(scratch, "root")).first()
    assert row.ok is False and row.error and row.finished_at


def small_extract(spark, folder, **tables):
    return write(spark, folder, **{
        "src_user": rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com")]), "src_controller": rows(CONTROLLER_DEFAULTS, [dict(UnitId=10, AccManagerId=1)]),
        "src_assignment": rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=5, UserId=1, UnitId=10)]), **tables})


def test_a_failed_snapshot_succeeds_once_it_is_mended(spark, scratch, monkeypatch):
    folder, root, manifests = (os.path.join(scratch, name) for name in ("in", "root", "manifests"))
    small_extract(spark, folder, src_assignment=[])
    waits = []

    def mend(seconds):
        waits.append(seconds)
        small_extract(spark, folder)

    monkeypatch.setattr(continuous, "time", SimpleNamespace(sleep=mend))
    continuous.announce_snapshot(spark, manifests, 7, folder, NOW)
    batch = spark.createDataFrame([(7, folder, NOW)], continuous.MANIFEST_DDL)
    apply = continuous._apply_batch(root, folder, False, manifests, 5.0)
    apply(batch, 0)
    log = sorted(sinks.read_run_log(spark, root).collect(), key=lambda r: r.run_id)
    assert [(r.run_id, r.ok, r.snapshot_id) for r in log] == [(1, False, 7), (2, True, 7)] and waits[0] == 5.0
    assert {r.table_name: r.rows_after for r in continuous.table_counts(spark, root, folder).collect()}["tgt_assignment"] == 1
    # A replayed batch finds the snapshot applied.
    apply(batch, 1)
    assert sinks.read_run_log(spark, root).count() == 2


def test_a_run_that_stopped_halfway_is_followed_by_another(spark, scratch):
    folder, root = small_extract(spark, os.path.join(scratch, "in")), os.path.join(scratch, "root")
    run_id, _ = claims.claim(spark, root, 1, False, 60)
    spark.range(3).write.parquet(os.path.join(root, "runs", f"run-{run_id}", "landed", "src_user"))
    # Claimed but not logged yet, and then logged without an end.
    for _ in range(2):
        with pytest.raises(claims.RunActiveError):
            run_sync(spark, folder, root, folder, NOW)
        sinks.record_run(spark, root, run_id, NOW, None, None, None, None)
    done = run_sync(spark, folder, root, folder, NOW, lease=0.01)
    assert done.ok and done.run_id == 2


def test_a_finished_run_keeps_one_copy_and_the_counts_of_its_writes(spark, scratch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "root")
    small_extract(spark, folder, src_user=rows(USER_DEFAULTS, [dict(UserId=1, Email="a@e.com"), dict(UserId=2, Email="gone@e.com")]))
    first = run_sync(spark, folder, root, folder, NOW)
    small_extract(spark, folder)
    done = run_sync(spark, folder, root, folder, NOW)
    assert sorted(os.listdir(done.output)) == sorted([*[f"{name}.parquet" for name in TARGETS], "next_ids", "set_aside", "summary"])
    planned = SyncPlan(Tables(spark, folder, first.output), NOW).summary()
    assert sorted(done.summary.collect()) == sorted(planned.collect())
    assert {r.table_name: tuple(r)[1:] for r in planned.collect()}["tgt_user"] == (0, 1, 1, 1)


def test_a_claim_is_renewed_while_its_run_lasts(spark, scratch):
    _, path = claims.claim(spark, scratch, 1, False, 60)
    os.utime(path, (0, 0))
    with claims.held(spark, path, 0.2):
        time.sleep(1)
    assert time.time() - os.path.getmtime(path) < 60


def test_an_empty_source_is_refused_and_nothing_is_written(spark, scratch):
    folder = small_extract(spark, os.path.join(scratch, "in"), src_user=rows(USER_DEFAULTS, [dict(UserId=1, Email=" ")]), src_controller=[], src_assignment=[])
    for job in (jobs.sync_users, jobs.quiet_resync, jobs.sync_controllers, jobs.sync_assignments):
        with pytest.raises(EmptySnapshotError):
            job(spark, folder)
        assert job(spark, folder, allow_empty=True).count() == 0


def test_assigned_ids_are_distinct_without_gaps(spark, scratch):
    rows = spark.range(400_000).withColumn("k", F.xxhash64("id")).withColumn("note", F.sha2(F.col("id").cast("string"), 256))
    rows.write.parquet(os.path.join(scratch, "rows"))
    start = spark.createDataFrame([(5,)], "next_id bigint")
    ids = assign_ids(spark.read.parquet(os.path.join(scratch, "rows")), "new_id", start, [F.col("k")], partitions=7)
    assert tuple(ids.agg(F.count_distinct("new_id"), F.min("new_id"), F.max("new_id")).first()) == (400_000, 5, 400_004)


def test_streaming_dedup_reads_a_table_of_several_files(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(table_path(folder, "src_user")).repartition(3).write.parquet(table_path(scratch, "src_user"))
    got = user_dedup.run_to_end(spark, table_path(scratch, "src_user"), os.path.join(scratch, "work"))
    want = jobs.dedup_users_by_email(spark, folder)
    assert {r.UserId for r in got.collect()} == {r.UserId for r in want.collect()}
