"""Column rules and deduplication on small hand-made rows, including odd ones."""

from pyspark.sql import functions as F

from mirrorline import jobs
from mirrorline.functions import (
    default_if_blank, default_if_empty, first_non_empty, normalize_key, permission_rank, split_tags, to_flag,
)
from mirrorline.plans import users
from tests.tables import ASSIGNMENT_DEFAULTS, CONTROLLER_DEFAULTS, USER_DEFAULTS, frame, rows, write


def _one(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_normalize_key_strips_unicode_whitespace(spark):
    data = [("A@example.com",), (" a@example.com\t",), ("\u00a0A@EXAMPLE.COM\u3000",), ("  ",), ("",),
            ("a b@x",)]
    out = _one(spark, data, "e string", normalize_key("e"))
    assert out == ["a@example.com"] * 3 + ["", "", "a b@x"]


def test_mobile_rules_differ_for_blanks(spark):
    data = [(None,), ("",), ("  ",), ("\t",), (" 555 ",)]
    migrate = _one(spark, data, "m string", default_if_empty("m", "0000000000"))
    sync = _one(spark, data, "m string", default_if_blank("m", "0000000000"))
    assert migrate == ["0000000000", "0000000000", "  ", "\t", " 555 "]
    assert sync == ["0000000000", "0000000000", "0000000000", "0000000000", " 555 "]


def test_display_name_falls_back_to_raw_last_value(spark):
    data = [("", "N", "e"), (" ", "N", "e"), (None, "", "e"), (None, None, None), ("", "", "")]
    out = _one(spark, data, "a string, b string, c string", first_non_empty("a", "b", "c"))
    assert out == ["N", " ", "e", None, ""]


def test_flags_by_type(spark):
    df = spark.createDataFrame([(1, "1", True), (2, "true", None), (None, "TRUE", False), (0, "yes", True),
                                (1, " 1", None), (1, None, None)],
                               "i int, s string, b boolean")
    got = df.select(to_flag(df, "i").alias("i_strict"), to_flag(df, "i", True).alias("i_len"),
                    to_flag(df, "s").alias("s_strict"), to_flag(df, "s", True).alias("s_len"),
                    to_flag(df, "b").alias("b")).collect()
    assert [r.i_strict for r in got] == [True, False, False, False, True, True]
    assert [r.i_len for r in got] == [True, False, False, False, True, True]
    assert [r.s_strict for r in got] == [False] * 6
    assert [r.s_len for r in got] == [True, True, False, False, False, False]
    assert [r.b for r in got] == [True, False, False, True, False, False]


def test_tags_keep_order_and_repeats(spark):
    data = [("a, b ,,a",), (" , ",), (None,), ("",), ("north paddock,\tx\n",), ("a.b,c|d",)]
    out = _one(spark, data, "s string", split_tags("s"))
    assert out == [["a", "b", "a"], [], [], [], ["north paddock", "x"], ["a.b", "c|d"]]


def test_permission_rank(spark):
    out = _one(spark, [(0,), (1,), (2,), (100,), (None,)], "a int", permission_rank("a"))
    assert out == [0, 50, 50, 50, 50]


def test_roles_first_rule_wins(spark, scratch):
    data = rows(USER_DEFAULTS, [
        dict(UserId=1, UserTypeId=22, Production=1, CompanyId=5),
        dict(UserId=2, UserTypeId=24, Production=1, CompanyId=5),
        dict(UserId=3, UserTypeId=24, Production=2, CompanyId=0),
        dict(UserId=4, UserTypeId=None, Production=None, CompanyId=5),
        dict(UserId=5, UserTypeId=23, Production=1, CompanyId=None),
    ])
    folder = write(spark, scratch, src_user=data)
    got = {r.UserId: (r.Roles, r.ManagedCompanyIds) for r in jobs.user_role_derivation(spark, folder).collect()}
    assert got == {1: (["super"], []), 2: (["manager", "owner"], [5]), 3: (["manager"], [0]),
                   4: (["operator"], []), 5: (["manager", "owner"], [None])}


def _winner(spark, scratch, people):
    folder = write(spark, scratch, src_user=rows(USER_DEFAULTS, people))
    return {r.email_key: (r.UserId, r.Email, r.candidates) for r in jobs.dedup_users_by_email(spark, folder).collect()}


def test_dedup_prefers_activated(spark, scratch):
    got = _winner(spark, scratch, [dict(UserId=1, Email="x@e.com", Activated=True),
                                   dict(UserId=2, Email="X@e.com", Activated=False, UserTypeId=24)])
    assert got == {"x@e.com": (1, "x@e.com", 2)}


def test_dedup_prefers_manager_type_then_newest(spark, scratch):
    got = _winner(spark, scratch, [dict(UserId=1, Email="x@e.com", UserTypeId=24),
                                   dict(UserId=2, Email="x@e.com", UserTypeId=22),
                                   dict(UserId=3, Email="y@e.com", UserTypeId=23),
                                   dict(UserId=4, Email=" Y@e.com\t", UserTypeId=None)])
    assert got == {"x@e.com": (1, "x@e.com", 2), "y@e.com": (4, " Y@e.com\t", 2)}


def test_dedup_null_activated_ties_with_false(spark, scratch):
    got = _winner(spark, scratch, [dict(UserId=1, Email="x@e.com", Activated=None),
                                   dict(UserId=2, Email="x@e.com", Activated=False)])
    assert got == {"x@e.com": (2, "x@e.com", 2)}


def test_blank_emails_never_compete(spark, scratch):
    got = _winner(spark, scratch, [dict(UserId=1, Email=""), dict(UserId=2, Email=" \u3000"),
                                   dict(UserId=3, Email=None), dict(UserId=4, Email="z@e.com")])
    assert got == {"z@e.com": (4, "z@e.com", 1)}


def test_dedup_ignores_row_order_and_partitioning(spark, scratch):
    people = [dict(UserId=i, Email=f"{'U' if i % 2 else 'u'}{i % 7}@e.com", Activated=(i % 3 == 0),
                   UserTypeId=24 if i % 5 == 0 else 23) for i in range(1, 200)]
    df = frame(spark, "src_user", rows(USER_DEFAULTS, people))
    a = {tuple(r) for r in users.dedup_by_email(df, ["UserId"]).collect()}
    b = {tuple(r) for r in users.dedup_by_email(df.repartition(13).orderBy(F.rand(7)), ["UserId"]).collect()}
    assert a == b
    # brute force: sort each group by the priorities in Python
    best = {}
    for p in people:
        k = p["Email"].lower()
        rank = (p["Activated"], p["UserTypeId"] == 24, p["UserId"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, p["UserId"])
    assert {(r[0], r[1]) for r in a} == {(k, v[1]) for k, v in best.items()}


def test_newest_assignment_per_pair_wins_regardless_of_level(spark, scratch):
    data = rows(ASSIGNMENT_DEFAULTS, [dict(SeqKey=5, UserId=1, UnitId=9, AccessLevel=1),
                                      dict(SeqKey=9, UserId=1, UnitId=9, AccessLevel=0),
                                      dict(SeqKey=9, UserId=1, UnitId=9, AccessLevel=0),
                                      dict(SeqKey=3, UserId=None, UnitId=9)])
    folder = write(spark, scratch, src_assignment=data)
    got = [tuple(r) for r in jobs.dedup_assignment_pairs(spark, folder).collect()]
    assert got == [(1, 9, 9, 0, 2)]


def test_controller_cleaning_keeps_blanks(spark, scratch):
    data = rows(CONTROLLER_DEFAULTS, [dict(UnitId=1, SerialNo=0, ProductionStatus=0, FirmwareVersion="",
                                           Notes=" ", Barcode=" B ")])
    folder = write(spark, scratch, src_controller=data)
    r = jobs.controller_field_cleaning(spark, folder).first()
    assert (r.SerialNo, r.Status, r.FirmwareVersion, r.Notes, r.BarCode) == (None, 0, None, " ", " B ")


def test_whitespace_constant_is_the_documented_set():
    from mirrorline.functions.text import WHITESPACE
    expected = ([0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
                + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])
    assert [ord(c) for c in WHITESPACE] == expected


def test_email_key_uses_full_unicode_lower_case(spark):
    # made-up addresses with letters whose lower case depends on the mapping used
    data = ["İstanbul@X.COM", "ΟΔΟΣ@x.gr", "ẞ@x.de", "Émile@x.fr",
            "AΣ B@x", "ØLE@x.no"]
    out = _one(spark, [(v,) for v in data], "e string", normalize_key("e"))
    assert out == [v.lower() for v in data]


def test_whole_table_scan_and_reference_operators(spark, scratch):
    import os
    from mirrorline.operators import integrity, merge
    from mirrorline.sources.tables import snapshot_scan
    path = os.path.join(scratch, "children")
    spark.createDataFrame([(1, 5), (2, 6), (3, None)], "id bigint, parent bigint").write.parquet(path)
    children = snapshot_scan(spark, path)
    parents = spark.createDataFrame([(5,)], "id bigint")
    assert {r.id for r in snapshot_scan(spark, path, ["id"], "parent is not null").collect()} == {1, 2}
    nulled = integrity.nullify_orphans(children, "parent", parents, "id")
    assert {(r.id, r.parent) for r in nulled.collect()} == {(1, 5), (2, None), (3, None)}
    left = merge.delete_missing(children, children.where("id < 3"), "id")
    assert {r.id for r in left.collect()} == {1, 2}
