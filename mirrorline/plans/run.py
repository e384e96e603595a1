"""Run a sync end to end against a target kept as run folders plus a run log."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.validate import ValidationError, raise_if_violated, state_violations
from mirrorline.plans.migrate import next_ids
from mirrorline.plans.sync import SyncPlan
from mirrorline.session import new_run_folder
from mirrorline.sources import claims, sinks
from mirrorline.sources.landing import land_sources
from mirrorline.sources.tables import SchemaError, Tables, table_path
from mirrorline.spec import TARGETS

SUMMARY_DDL = "table_name string, inserted bigint, updated bigint, deleted bigint, rows_after bigint"


@dataclass
class RunRecord:
    run_id: int
    ok: bool
    output: str | None
    error: str | None
    summary: DataFrame | None


def run_sync(spark: SparkSession, source_folder: str, root: str, initial_target: str, now: datetime,
             snapshot_id: int | None = None, allow_empty: bool = False, company_policy: str = "unenforced",
             touch: str = "always", lease: float = claims.LEASE_SECONDS) -> RunRecord:
    """One all-or-nothing sync of the extracts in ``source_folder``.

    The current state is the folder of the latest successful run in the run log
    under ``root`` (``initial_target`` before the first run).  The sources are
    landed once into the run folder, and the dedup winners are stored there too.  All six
    next states are written to the run folder, which counts their changes, then validated
    as written; the run's success in the log makes them current.  A successful run keeps
    one copy of each table and the rows set aside.  The log holds the run from its start on.
    A failed run is logged with its error, changes nothing and keeps all it wrote for
    inspection; errors other than broken rules and schemas are raised after that.

    Every run has an id and a folder of its own, so a failed or stopped one can simply be
    repeated.  While a run is active, another under the same root is refused with
    :class:`~mirrorline.sources.claims.RunActiveError`; a run that stopped without an end
    blocks the next for ``lease`` seconds at most.
    """
    started = datetime.now(timezone.utc)
    _, run_id, _ = sinks.current_state(spark, root, initial_target)
    run_id, claim = claims.claim(spark, root, run_id, sinks.last_run_is_open(spark, root), lease)
    with claims.held(spark, claim, lease):
        # Read again under the claim: the run before may have ended in between.
        current, _, _ = sinks.current_state(spark, root, initial_target)
        return _claimed_run(spark, source_folder, root, current, run_id, started, now, snapshot_id,
                            allow_empty=allow_empty, company_policy=company_policy, touch=touch)


def _claimed_run(spark: SparkSession, source_folder: str, root: str, current: str, run_id: int, started: datetime,
                 now: datetime, snapshot_id: int | None, **options) -> RunRecord:
    out = os.path.join(root, "runs", f"run-{run_id}")
    sinks.record_run(spark, root, run_id, started, None, None, None, None, snapshot_id)
    try:
        _, landed = land_sources(spark, source_folder, os.path.join(out, "landed"), os.path.join(out, "set_aside"))
        tables = Tables(spark, source_folder, current, overrides=landed)
        plan = SyncPlan(tables, now, **options)
        plan.check_not_empty()
        staged = os.path.join(out, "staged")
        plan.store(staged, "winners")
        plan.winner_ids = plan.winners.select("UserId")
        plan.store(staged, "removed_users", "removed_units")
        changes = sinks.write_mirrors(spark, plan.mirrors(), out)
        states = {name: spark.read.parquet(table_path(out, name)) for name in TARGETS}
        plan.validate(states)
        sinks.write_next_ids(next_ids(states["tgt_company"], states["tgt_assignment"]), out)
        spark.createDataFrame(changes, SUMMARY_DDL).coalesce(1).write.parquet(os.path.join(out, "summary"))
        summary = spark.read.parquet(os.path.join(out, "summary"))
    except Exception as err:
        expected = isinstance(err, (ValidationError, SchemaError))
        error = str(err) if expected else f"{type(err).__name__}: {err}"
        sinks.record_run(spark, root, run_id, started, datetime.now(timezone.utc), False, error, None, snapshot_id)
        if not expected:
            raise
        return RunRecord(run_id, False, None, error, None)
    sinks.record_run(spark, root, run_id, started, datetime.now(timezone.utc), True, None, out, snapshot_id)
    # The tables are complete now: what they were made from would only double the storage.
    sinks.remove_written(spark, [os.path.join(out, "landed"), staged])
    return RunRecord(run_id, True, out, None, summary)


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY_DDL)


def write_state(spark: SparkSession, state: DataFrame, name: str, out: str,
                parents: dict[str, DataFrame] | None = None) -> int:
    """Validate one table's next state and write it to ``out``, or write nothing.

    NOT NULL, length and key rules are always checked; references are checked
    against ``parents`` when given.  A violation raises
    :class:`~mirrorline.operators.validate.ValidationError` with the counts per
    rule, before the table is written.
    """
    state = stored_state(spark, state, name)
    check_state(spark, state, name, parents)
    state.write.parquet(table_path(out, name))
    return spark.read.parquet(table_path(out, name)).count()


def stored_state(spark: SparkSession, state: DataFrame, name: str) -> DataFrame:
    """A next state computed once, for its checks, its write and whoever reads it."""
    path = table_path(new_run_folder(spark, "next-state"), name)
    state.select(*TARGETS[name].columns).write.parquet(path)
    return spark.read.parquet(path)


def check_state(spark: SparkSession, state: DataFrame, name: str, parents: dict[str, DataFrame] | None = None) -> None:
    """Raise if the state of table ``name`` breaks a rule."""
    states = {name: state, **(parents or {})}
    specs = {n: TARGETS[n] for n in states}
    counts = state_violations(spark, states, specs, check_references=bool(parents))
    own = counts.where(F.col("constraint_name").startswith(name + "."))
    raise_if_violated(own, f"next state of {name}")


def sync_table(spark: SparkSession, folder: str, name: str, out: str, now: datetime, mode: str = "mirror",
               allow_empty: bool = False) -> int:
    """Sync a single target table from the extracts in ``folder`` and write it to ``out``.

    ``name`` is ``tgt_user``, ``tgt_controller`` or ``tgt_assignment``.  For
    users, ``mode`` may be ``"mirror"`` (upsert and delete), ``"upsert"`` (no
    deletes) or ``"quiet"`` (re-stamp only changed rows).  An empty snapshot is
    refused unless ``allow_empty``.
    """
    from mirrorline.operators import merge
    from mirrorline.plans import users as user_plans

    plan = SyncPlan(Tables(spark, folder), now, touch="changed" if mode == "quiet" else "always",
                    allow_empty=allow_empty)
    plan.check_not_empty()
    if name == "tgt_user":
        if mode == "upsert":
            state = user_plans.upsert_users(plan.winners, plan.tables["tgt_user"], now).drop("action")
        else:
            state = merge.next_state(plan.users_mirror)
    elif name == "tgt_controller":
        state = merge.next_state(plan.controllers_mirror)
    elif name == "tgt_assignment":
        state = merge.next_state(plan.assignments_mirror)
    else:
        raise ValueError(f"{name} is not synced on its own")
    return write_state(spark, state, name, out)
