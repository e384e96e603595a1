"""Access, alarm, outage and duplicate-account reports on small hand-made tables."""

import os
from datetime import datetime, timedelta, timezone

from mirrorline import jobs
from mirrorline.plans import reviews
from mirrorline.sources.tables import table_path
from mirrorline.streaming import status
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, USER_DEFAULTS, frame, rows, write


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_access_is_gained_lost_or_ranked_differently(spark):
    ddl = "UserId bigint, UnitId bigint, Permission smallint"
    current = spark.createDataFrame([(1, 1, 50), (1, 1, 100), (1, 2, 50), (2, 1, 0)], ddl)
    upcoming = spark.createDataFrame([(1, 1, 50), (2, 1, 0), (3, 1, 50)], ddl)
    assert _tuples(reviews.access_changes(current, upcoming)) == [
        (1, 1, "rank", 100, 50), (1, 2, "lost", 50, None), (3, 1, "gained", None, 50)]


def test_drift_counts_changed_and_emptied_values(spark):
    ddl = "k bigint, a string, b array<string>"
    current = spark.createDataFrame([(1, "x", ["p", "q"]), (2, "x", None), (3, None, []), (4, "gone", [])], ddl)
    upcoming = spark.createDataFrame([(1, None, ["q", "p"]), (2, "X", None), (3, None, []), (5, "new", [])], ddl)
    assert _tuples(reviews.column_drift("t", current, upcoming, "k", ["a", "b"])) == [("t", "a", 3, 2, 1), ("t", "b", 3, 1, 0)]


def test_alarms_reach_active_users_with_a_usable_address(spark):
    units = spark.createDataFrame([(1, "S1", True), (2, None, True), (3, "S3", False), (4, "S4", None)],
                                  "UnitId bigint, SystemId string, Activated boolean")
    people = spark.createDataFrame([(1, "555", "b@x", True), (2, "0000000000", " ", True), (3, "444", "a@x", True),
                                    (4, "555", None, True), (5, "666", "c@x", False)],
                                   "UserId bigint, Mobile string, Email string, Activated boolean")
    links = spark.createDataFrame([(1, 1, True, True), (2, 1, True, True), (3, 1, None, True), (4, 1, True, None),
                                   (5, 1, True, True), (1, 2, None, False), (1, 3, True, True)],
                                  "UserId bigint, UnitId bigint, SendSmsAlarm boolean, SendEmailAlarm boolean")
    got = {r.UnitId: (r.SystemId, r.sms_numbers, r.emails) for r in reviews.alarm_recipients(units, links, people).collect()}
    assert got == {1: ("S1", ["555"], ["a@x", "b@x"]), 2: (None, [], [])}


def test_outages_span_days_and_end_with_a_success(spark):
    t0 = datetime(2024, 6, 1, 23, tzinfo=timezone.utc)

    def run(i, ok, error=None, finished=True):
        start = t0 + timedelta(hours=12 * i)
        return (i, start, start + timedelta(minutes=1) if finished else None, ok, error)

    log = [run(1, False, "b"), run(2, None, finished=False), run(3, False, "a"), run(4, False, "b"), run(5, True), run(6, True),
           run(7, None, finished=False), run(8, False), run(9, None, finished=False)]
    df = frame(spark, "sync_run", log + log[:3])
    got = sorted((r.first_run_id, r.recovered_at is not None, r.failed_runs, r.crashed_runs, r.errors)
                 for r in status.outages(df).collect())
    assert got == [(1, True, 3, 1, ["a", "b"]), (7, False, 1, 1, [])]
    assert status.outages(df.limit(0)).count() == 0


def test_references_of_duplicate_accounts_move_once(spark, scratch):
    people = rows(USER_DEFAULTS, [dict(UserId=0, Email="a@x"), dict(UserId=1, Email="A@x "), dict(UserId=2, Email="a@x"),
                                  dict(UserId=3, Email=" "), dict(UserId=4, Email="b@x")])
    links = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=k, UserId=u, UnitId=9) for k, u in
                                       ((10, 1), (10, 1), (11, 2), (12, 3), (13, None), (14, 77))])
    units = rows(CONTROLLER_DEFAULTS, [dict(UnitId=20, AccManagerId=1), dict(UnitId=21, AccManagerId=0),
                                       dict(UnitId=22, AccManagerId=4), dict(UnitId=23, AccManagerId=None)])
    given = write(spark, os.path.join(scratch, "given"), src_user=people, src_assignment=links, src_controller=units)
    out = os.path.join(scratch, "out")
    moved = jobs.merge_duplicate_accounts(spark, given, out)
    assert _tuples(moved) == [("src_assignment", 10, 1, 2), ("src_controller", 20, 1, 2)]
    fixed = spark.read.parquet(table_path(out, "src_assignment"))
    assert fixed.columns == list(ASSIGNMENT_DEFAULTS) and fixed.count() == len(links)
    assert {(r.SeqKey, r.UserId) for r in fixed.collect()} == {(10, 2), (11, 2), (12, 3), (13, None), (14, 77)}
    again = write(spark, os.path.join(scratch, "again"), src_user=people, src_assignment=fixed,
                  src_controller=spark.read.parquet(table_path(out, "src_controller")))
    assert jobs.merge_duplicate_accounts(spark, again).count() == 0
