"""A migration that loads what fits and sets the rest aside.

The strict migration stops at the first table with a faulty row.  This one fills all four
tables in one run: each row that can't be loaded is set aside under the first reason that
applies, and what depends on it is judged against what was really loaded.

* ``missing``: a required value is NULL, or a user's email is blank.
* ``too_long``: a value exceeds the limit of its column.
* ``orphan``: an assignment's user or controller was not loaded.
* ``duplicate``: another row holds the same email, company name, or user and controller.

Controllers lose a reference to an owner or company that was not loaded, and stay.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import normalize_key
from mirrorline.operators.dedup import top_per_key
from mirrorline.operators.skew import skew_join
from mirrorline.operators.validate import stored_length
from mirrorline.plans import migrate, users
from mirrorline.session import new_run_folder
from mirrorline.sources import sinks
from mirrorline.sources.tables import Tables, table_path
from mirrorline.spec import COMPANY, CONTROLLER, TARGETS, USER

SET_ASIDE = "set_aside"


def _fault(required: Sequence[str], limits: Mapping[str, int], also_missing: Column | None = None) -> Column:
    """``missing`` or ``too_long`` for a row that breaks a rule of its own, else NULL."""
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in required])
    if also_missing is not None:
        missing = missing | also_missing
    found = F.when(missing, F.lit("missing"))
    if limits:
        found = found.when(reduce(Column.__or__, [F.coalesce(stored_length(c) > n, F.lit(False)) for c, n in limits.items()]), F.lit("too_long"))
    return found


def _marked(rows: DataFrame, column: str, parents: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with ``mark``: true where ``column`` names a row of ``parents``.  A parent may have very many rows."""
    keys = parents.select(F.col(key).alias("_parent"), F.lit(True).alias(mark))
    return skew_join(rows, keys, column, "_parent", "left", spread_by=F.col(rows.columns[0])).drop("_parent")


def migrate_what_fits(spark: SparkSession, tables: Tables, out_folder: str, now: datetime) -> DataFrame:
    """Create the target in ``out_folder`` and fill it; the rows set aside, as ``table_name``, ``key_value`` and ``reason``.

    They are kept as table ``set_aside`` of that folder, beside the next free ids.
    """
    sinks.reset_tables(spark, out_folder)
    judged_folder = new_run_folder(spark, "judged-rows")
    aside = []

    def load(name: str, judged: DataFrame, same: Sequence[str], best: Sequence[str] = (), largest: bool = True) -> DataFrame:
        """Load the rows without a ``reason``, of those alike in ``same`` the best one; the loaded table."""
        key = TARGETS[name].key[0]
        # Written once: the load, the duplicates and the reasons all read this copy.
        judged.write.parquet(os.path.join(judged_folder, name))
        judged = spark.read.parquet(os.path.join(judged_folder, name))
        fit = judged.where(F.col("reason").isNull())
        kept = top_per_key(fit, same, [*[F.col(c) for c in best], F.col(key)], TARGETS[name].columns, largest) if same else fit
        sinks.load_empty_table(spark, kept.select(*TARGETS[name].columns), out_folder, name)
        loaded = spark.read.parquet(table_path(out_folder, name))
        found = judged.where(F.col("reason").isNotNull()).select(key, "reason")
        if same:
            found = found.unionByName(fit.select(key).join(loaded.select(key), key, "left_anti").withColumn("reason", F.lit("duplicate")))
        aside.append(found.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "reason"))
        return loaded

    source = tables["src_user"]
    active, manager, _ = users.survivor_priorities(source)
    people = source.select(*users.migrate_columns(source), normalize_key("Email").alias("email_key"), active.alias("_active"), manager.alias("_manager"))
    people = people.withColumn("reason", _fault(("CompanyId", "Email", "Name", "PasswordHash"), USER.lengths, F.col("email_key") == ""))
    loaded_users = load("tgt_user", people, ["email_key"], ["_active", "_manager"])

    owners, _ = migrate.company_rows(source, tables["manual_company"])
    loaded_companies = load("tgt_company", owners.withColumn("reason", _fault(["CompanyName"], COMPANY.lengths)), ["CompanyName"], largest=False)

    units = migrate.controller_rows(tables["src_controller"], source).withColumn("reason", _fault(("SimCardNo", "SystemId"), CONTROLLER.lengths))
    units = _marked(_marked(units, "OwnerId", loaded_users, "UserId", "_owner"), "CompanyId", loaded_companies, "CompanyId", "_company")
    units = units.withColumns({"OwnerId": F.when(F.col("_owner"), F.col("OwnerId")), "CompanyId": F.when(F.col("_company"), F.col("CompanyId"))})
    loaded_units = load("tgt_controller", units, [])

    links = migrate.assignment_rows(tables["src_assignment"], now)
    links = _marked(_marked(links, "UserId", loaded_users, "UserId", "_user"), "UnitId", loaded_units, "UnitId", "_unit")
    orphan = F.col("_user").isNull() | F.col("_unit").isNull()
    links = links.withColumn("reason", _fault(("UserId", "UnitId"), {}).when(orphan, F.lit("orphan")))
    loaded_links = load("tgt_assignment", links, ["UserId", "UnitId"])

    sinks.write_next_ids(migrate.next_ids(loaded_companies, loaded_links), out_folder)
    reduce(DataFrame.unionByName, aside).write.parquet(table_path(out_folder, SET_ASIDE))
    return spark.read.parquet(table_path(out_folder, SET_ASIDE))
