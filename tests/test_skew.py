"""The salted join returns exactly the rows of a plain join, with and without hot keys."""

from pyspark.sql import functions as F

from mirrorline.operators.skew import hot_keys, skew_join


def _big(spark):
    # one key holds a third of the rows; a few rows have NULL or unknown keys
    rows = [(i, 42 if i % 3 == 0 else (i % 50) + 1, f"u{i % 7}") for i in range(3000)]
    rows += [(5000, None, "x"), (5001, 999, "y")]
    return spark.createDataFrame(rows, "id bigint, UserId bigint, UnitId string")


def _dim(spark):
    return spark.createDataFrame([(k, f"name{k}") for k in range(1, 51)] + [(42, "busy")],
                                 "UserId bigint, Name string")


def test_hot_keys_found(spark):
    assert [r[0] for r in hot_keys(_big(spark), "UserId", 500).collect()] == [42]


def test_salted_join_equals_plain_join(spark):
    big, dim = _big(spark), _dim(spark)
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(dim, "UserId", how) if how != "left_anti" else big.join(dim, "UserId", how)
        salted = skew_join(big, dim, "UserId", "UserId", how, spread_by=F.col("id"), salts=8, hot_rows=500)
        cols = plain.columns
        assert sorted(salted.columns) == sorted(cols), how
        a, b = plain.select(*sorted(cols)), salted.select(*sorted(cols))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), how


def test_salted_join_with_different_key_names(spark):
    big = _big(spark).withColumnRenamed("UserId", "AccManagerId")
    dim = _dim(spark).withColumnRenamed("UserId", "_mid")
    plain = big.join(dim, F.col("AccManagerId") == F.col("_mid"), "left")
    salted = skew_join(big, dim, "AccManagerId", "_mid", "left", salts=4, hot_rows=500)
    assert plain.exceptAll(salted.select(*plain.columns)).isEmpty()
    assert salted.count() == plain.count()


def test_jobs_agree_with_and_without_salting(spark, data_dir):
    import os
    from mirrorline import jobs
    folder = os.path.join(data_dir, "sf0.01")
    names = ("reachable_controllers", "user_controllers", "controller_user_permissions", "sync_assignments",
             "sync_controllers", "controller_manager_lookup")
    plain = {n: getattr(jobs, n)(spark, folder).collect() for n in names}
    spark.conf.set("mirrorline.skew.hotKeyRows", "50")
    spark.conf.set("mirrorline.skew.salts", "5")
    try:
        salted = {n: getattr(jobs, n)(spark, folder).collect() for n in names}
    finally:
        spark.conf.unset("mirrorline.skew.hotKeyRows")
        spark.conf.unset("mirrorline.skew.salts")
    for n in names:
        assert sorted(map(repr, plain[n])) == sorted(map(repr, salted[n])), n


def test_salting_can_be_switched_off(spark):
    big, dim = _big(spark), _dim(spark)
    for how in ("inner", "left", "left_semi"):
        plain = big.join(dim, "UserId", how)
        off = skew_join(big, dim, "UserId", "UserId", how, hot_rows=0)
        assert sorted(off.columns) == sorted(plain.columns)
        assert plain.exceptAll(off.select(*plain.columns)).isEmpty() and off.count() == plain.count()
