"""Change sets arrive whole or not at all, and deletions follow the declared references."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline.operators.deletions import delete_rows, deletion_effects
from mirrorline.operators.validate import ValidationError
from mirrorline.sources import delivery
from mirrorline.sources.tables import Tables, table_path
from mirrorline.spec import TARGETS, Reference, TableSpec
from tests.tables import NOW, T0, write


def user(key, email, **changed):
    values = dict(UserId=key, CompanyId=1, Email=email, EmailVerified=False, Mobile=None, MobileVerified=False, Name="name", PasswordHash="hash", Avatar=None,
                  Roles=[], ManagedCompanyIds=[], Activated=True, MfaEnabled=False, LinkedProviders=[], LastLoginTime=None, CreatedAt=T0, UpdatedAt=T0)
    return tuple({**values, **changed}[c] for c in TARGETS["tgt_user"].columns)


def changes(spark, users, deleted):
    rows = spark.createDataFrame(users, TARGETS["tgt_user"].schema)
    put = rows.select(F.lit("tgt_user").alias("table_name"), F.col("UserId").alias("key_value"), F.lit("update").alias("action"),
                      F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_values"))
    return put.unionByName(spark.createDataFrame([(t, k, "delete", None) for t, k in deleted], delivery.CHANGES_DDL))


def test_a_failing_task_publishes_nothing(spark, scratch):
    rows = spark.range(0, 400, 1, 4).select(F.lit("tgt_user").alias("table_name"), F.col("id").alias("key_value"), F.lit("delete").alias("action"),
                                            F.when(F.col("id") == 399, F.raise_error(F.lit("made up for this test"))).cast("string").alias("row_values"))
    with pytest.raises(Exception, match="made up for this test"):
        delivery.deliver(rows, scratch)
    assert not os.path.exists(os.path.join(scratch, "published"))
    good = delivery.deliver(rows.where("key_value < 300"), scratch)
    assert delivery.delivered(spark, scratch, good).count() == 300
    assert os.listdir(os.path.join(scratch, "published")) == [f"{good}.json"]


def test_changes_are_applied_in_order_or_not_at_all(spark, scratch):
    units = spark.createDataFrame([(10, 1)], "UnitId bigint, OwnerId bigint")
    units = units.select(*[F.col(f.name) if f.name in units.columns else
                           F.lit({"SimCardNo": "s", "SystemId": "s"}.get(f.name, True if f.name == "Activated" else None)).cast(f.dataType).alias(f.name)
                           for f in TARGETS["tgt_controller"].schema])
    folder = write(spark, os.path.join(scratch, "now"), tgt_user=[user(1, "a@e.com"), user(2, "b@e.com")], tgt_controller=units,
                   tgt_assignment=[(5, 1, 10, 50, True, True, T0, T0), (6, 2, 10, 50, True, True, T0, T0)])
    states = {name: Tables(spark, folder)[name] for name in TARGETS}

    def apply(rows, name):
        out = os.path.join(scratch, name)
        delivered = delivery.delivered(spark, scratch, delivery.deliver(rows, scratch))
        delivery.apply_delivery(spark, delivered, states, out, F.lit(NOW).cast("timestamp"))
        return lambda table: spark.read.parquet(table_path(out, table)).collect()

    # User 3 takes over the address of user 1, who goes with an assignment and leaves a controller.
    after = apply(changes(spark, [user(3, "a@e.com"), user(2, "new@e.com")], [("tgt_user", 1)]), "good")
    assert {(r.UserId, r.Email) for r in after("tgt_user")} == {(2, "new@e.com"), (3, "a@e.com")}
    assert [r.Id for r in after("tgt_assignment")] == [6]
    assert [(r.OwnerId, r.DateLastUpdated) for r in after("tgt_controller")] == [(None, NOW.replace(tzinfo=None))]
    for bad in (changes(spark, [user(3, None)], []), changes(spark, [user(3, "b@e.com")], []), changes(spark, [], [("tgt_other", 1)])):
        with pytest.raises(ValidationError):
            apply(bad, "bad")
    assert not os.path.exists(os.path.join(scratch, "bad"))


def test_the_changed_tables_are_computed_once_for_all_checks(spark, scratch):
    folder = write(spark, os.path.join(scratch, "now"), tgt_user=[user(1, "a@e.com")],
                   tgt_identity=[(f"i{k}", 1, "google", f"g{k}", None, True, T0, T0) for k in range(5)])
    states = {name: Tables(spark, folder)[name] for name in TARGETS}
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        computed.add(1)
        return value

    states["tgt_identity"] = states["tgt_identity"].withColumn("ProviderUserId", counted("ProviderUserId"))
    rows = delivery.delivered(spark, scratch, delivery.deliver(changes(spark, [user(2, "b@e.com")], []), scratch))
    delivery.apply_delivery(spark, rows, states, os.path.join(scratch, "applied", "tables"), F.lit(NOW).cast("timestamp"))
    assert spark.read.parquet(table_path(os.path.join(scratch, "applied", "tables"), "tgt_identity")).count() == 5
    assert computed.value == 5
    assert os.listdir(os.path.join(scratch, "applied")) == ["tables"]


def chain(spark):
    """Four made-up tables: a region has shops, a shop has tills, a till has a repairer who may change."""
    ids = lambda *names: T.StructType([T.StructField(n, T.LongType()) for n in names])
    specs = {"till": TableSpec("till", ids("t", "s", "r"), ("t",), references=(Reference("s", "shop", "s", "cascade"), Reference("r", "region", "r", "set_null"))),
             "shop": TableSpec("shop", ids("s", "r"), ("s",), references=(Reference("r", "region", "r", "cascade"),)),
             "slip": TableSpec("slip", ids("p", "t"), ("p",), references=(Reference("t", "till", "t", "cascade"),)),
             "region": TableSpec("region", ids("r"), ("r",))}
    rows = {"region": [(1,), (2,)], "shop": [(10, 1), (11, 1), (20, 2), (30, None)], "till": [(100, 10, 2), (200, 20, 1), (300, 30, None)],
            "slip": [(k, t) for k, t in enumerate([100, 100, 200, 300, None])]}
    return {n: spark.createDataFrame(rows[n], specs[n].schema) for n in specs}, specs


def test_a_deletion_goes_down_the_whole_chain(spark):
    tables, specs = chain(spark)
    after = delete_rows(tables, specs, {"region": tables["region"].where("r = 1")}, F.current_timestamp())
    assert {n: sorted(tuple(r) for r in df.collect()) for n, df in after.items() if n != "slip"} == {
        "region": [(2,)], "shop": [(20, 2), (30, None)], "till": [(200, 20, None), (300, 30, None)]}
    assert {r.p for r in after["slip"].collect()} == {2, 3, 4}


def test_effects_are_counted_for_each_row_alone(spark):
    tables, specs = chain(spark)
    found = {tuple(r) for r in deletion_effects(tables, specs, "region").collect()}
    assert found == {(1, "shop", "r", 2), (2, "shop", "r", 1), (1, "till", "s", 1), (2, "till", "s", 1), (1, "till", "r", 1), (2, "till", "r", 1),
                     (1, "slip", "t", 2), (2, "slip", "t", 1)}


def test_a_circle_of_references_is_refused(spark):
    tables, specs = chain(spark)
    specs["region"] = TableSpec("region", specs["region"].schema, ("r",), references=(Reference("r", "slip", "p", "cascade"),))
    with pytest.raises(ValueError):
        delete_rows(tables, specs, {}, F.current_timestamp())
