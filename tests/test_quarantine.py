"""A migration that sets unloadable rows aside, on small hand-made tables."""

import os

from mirrorline.plans.quarantine import migrate_what_fits
from mirrorline.sources.sinks import read_next_ids
from mirrorline.sources.tables import Tables, table_path
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, NOW, T0, USER_DEFAULTS, rows, write


def _given(spark, folder):
    people = [dict(UserId=1, Email="a@x", UserTypeId=24), dict(UserId=2, Email=" A@x"), dict(UserId=3, Email=None), dict(UserId=4, Email=" \t"),
              dict(UserId=5, Email="b@x", UserName="n" * 101), dict(UserId=6, Email="c@x", UserName="n" * 100 + "  "),
              dict(UserId=7, Email="c@x", CompanyId=None),
              dict(UserId=8, Email="d@x", CompanyId=20, Production=1, UserName="Pond"), dict(UserId=9, Email="e@x", CompanyId=21, Production=1, UserName="Pond"),
              dict(UserId=10, Email="f@x", CompanyId=22, Production=1, UserName=None, JWCode="j" * 21)]
    units = [dict(UnitId=1, AccManagerId=8), dict(UnitId=2, AccManagerId=9), dict(UnitId=3, AccManagerId=2), dict(UnitId=4, SIMCardNo=None),
             dict(UnitId=5, SystemID="s" * 101), dict(UnitId=6, AccManagerId=777)]
    links = [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, None, 1), (4, 2, 1), (5, 1, 4), (6, 1, 99), (7, 6, 2)]
    kept = [(21, "Lake", None, None, None, None, None, None, T0, T0), (None, "Brook", None, None, None, None, None, None, T0, T0)]
    return write(spark, folder, src_user=rows(USER_DEFAULTS, people), src_controller=rows(CONTROLLER_DEFAULTS, units), manual_company=kept,
                 src_assignment=rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=s, UserId=u, UnitId=c) for s, u, c in links]))


def test_rows_that_fit_are_loaded_and_the_others_explained(spark, scratch):
    out = os.path.join(scratch, "target")
    aside = migrate_what_fits(spark, Tables(spark, _given(spark, os.path.join(scratch, "given"))), out, NOW)
    got = {(r.table_name[4:], r.key_value): r.reason for r in aside.collect()}
    assert got == {
        ("user", 2): "duplicate", ("user", 3): "missing", ("user", 4): "missing", ("user", 5): "too_long", ("user", 7): "missing",
        ("company", 21): "duplicate", ("company", 22): "missing",
        ("controller", 4): "missing", ("controller", 5): "too_long",
        ("assignment", 1): "duplicate", ("assignment", 3): "missing", ("assignment", 4): "orphan", ("assignment", 5): "orphan", ("assignment", 6): "orphan"}
    table = lambda name: spark.read.parquet(table_path(out, name))
    assert {r.UserId for r in table("tgt_user").collect()} == {1, 6, 8, 9, 10}
    assert {r.CompanyId: r.CompanyName for r in table("tgt_company").collect()} == {20: "Pond", 23: "Brook"}
    assert {r.UnitId: (r.OwnerId, r.CompanyId) for r in table("tgt_controller").collect()} == {
        1: (8, 20), 2: (9, None), 3: (None, None), 6: (None, None)}
    assert {r.Id for r in table("tgt_assignment").collect()} == {2, 7}
    assert {r.table_name: r.next_id for r in read_next_ids(spark, out).collect()} == {"tgt_company": 24, "tgt_assignment": 8}


def test_empty_sources_load_nothing(spark, scratch):
    out = os.path.join(scratch, "target")
    assert migrate_what_fits(spark, Tables(spark, write(spark, os.path.join(scratch, "given"))), out, NOW).isEmpty()
    assert {r.next_id for r in read_next_ids(spark, out).collect()} == {1}
