"""Access history, owner ranks and sign-in gaps on small hand-made tables."""

import os
from datetime import datetime

from mirrorline.operators import merge
from mirrorline.plans import history, ranks, reviews
from tests.tables import NOW, T0, frame

PAIRS = "UserId bigint, UnitId bigint, Permission smallint"


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_keeps_ended_periods_and_survives_repeats_and_stops(spark, scratch):
    root = os.path.join(scratch, "periods")
    access = lambda *rows: spark.createDataFrame(rows, PAIRS)
    first, second, third = (datetime(2025, 1, d) for d in (1, 2, 3))
    before, after = access((1, 1, 50), (1, 1, 0), (1, 2, 50), (2, 1, 0)), access((1, 1, 100), (2, 1, 0), (3, 1, 50))
    expected = sorted([
        (1, 1, 50, None, first, False), (1, 1, 100, first, None, True), (1, 2, 50, None, first, False),
        (2, 1, 0, None, None, True), (3, 1, 50, first, None, True)], key=str)
    assert _tuples(history.record_access(spark, root, before, after, first)) == expected
    versions = os.listdir(root)
    assert _tuples(history.record_access(spark, root, before, after, second)) == expected
    assert os.listdir(root) == versions
    # A sync that stopped while it wrote leaves a version without its mark of completion.
    after.write.parquet(os.path.join(root, "version=3"))
    os.rename(os.path.join(root, "version=3", "_SUCCESS"), os.path.join(scratch, "mark"))
    assert _tuples(history.read_history(spark, root)) == expected
    last = _tuples(history.record_access(spark, root, before, access((1, 2, 50), (2, 1, 0), (3, 1, 50)), third))
    assert last == sorted([e for e in expected if e[:3] != (1, 1, 100)] + [(1, 1, 100, first, third, False), (1, 2, 50, third, None, True)], key=str)
    assert _tuples(history.read_history(spark, root).where("is_current").select("UserId", "UnitId", "Permission")) == [(1, 2, 50), (2, 1, 0), (3, 1, 50)]


def test_owner_ranks_are_granted_once(spark):
    units = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 99), (5, None), (6, 11)], "UnitId bigint, OwnerId bigint")
    people = spark.createDataFrame([(10,), (11,)], "UserId bigint")
    held = frame(spark, "tgt_assignment", [(7, 10, 1, 50, True, None, T0, T0), (8, 11, 1, 0, True, True, T0, T0), (9, 11, 3, 100, True, True, T0, T0)])
    missing = ranks.missing_owner_ranks(units, people, held)
    assert _tuples(missing) == [(1, 10, "raise", 50), (2, 10, "add", None), (6, 11, "add", None)]
    after = ranks.grant(missing, held, NOW)
    got = {r.Id: (r.UserId, r.UnitId, r.Permission, r.SendSmsAlarm, r.UpdatedAt == T0) for r in after.collect()}
    assert got == {7: (10, 1, 100, True, False), 8: (11, 1, 0, True, True), 9: (11, 3, 100, True, True),
                   10: (10, 2, 100, False, False), 11: (11, 6, 100, False, False)}
    assert ranks.missing_owner_ranks(units, people, after).isEmpty()
    assert merge.next_id(after, "Id").first()[0] == 12


def test_sign_in_gaps(spark):
    people = spark.createDataFrame([(1, "", None, True), (2, "", True, True), (3, "hash", False, True), (4, "", True, False), (5, "hash", True, True)],
                                   "UserId bigint, PasswordHash string, MfaEnabled boolean, Activated boolean")
    source = spark.createDataFrame([(1, True), (2, True), (3, None), (5, False)], "UserId bigint, RequiresTwoFactorAuth boolean")
    links = spark.createDataFrame([(2,), (2,)], "UserId bigint")
    factors = spark.createDataFrame([(2, True, None), (5, True, False), (5, True, True), (5, True, True)], "UserId bigint, IsEnabled boolean, IsVerified boolean")
    assert _tuples(reviews.sign_in_gaps(source, people, links, factors)) == [
        (1, "factor_not_required"), (1, "no_credential"), (2, "no_factor")]
