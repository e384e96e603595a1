"""One sync run: users, cascades, controllers and assignments with one run time.

:class:`SyncPlan` builds the next state of all six target tables lazily, in the
order the run applies them: user deletes cascade to assignments, sign-in
identities and second factors, and null controller owners, before controllers
and assignments are mirrored.  :func:`run_sync` writes all next states to a fresh
run folder, validates them there and records the run in the run log, which is also
the commit record: the current state is the folder of the latest successful
run.  A failed run writes nothing that readers follow.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.operators import integrity, merge
from mirrorline.operators.validate import ValidationError, raise_if_violated, state_violations
from mirrorline.plans import assignments, controllers, users
from mirrorline.sources.tables import Tables
from mirrorline.spec import ASSIGNMENT, COMPANY, TARGETS, Reference

TABLE_ORDER = ("tgt_user", "tgt_company", "tgt_controller", "tgt_assignment", "tgt_identity", "tgt_mfa_factor")


class EmptySnapshotError(ValidationError):
    """A source snapshot has no usable rows; syncing it would empty the target."""


@dataclass
class SyncPlan:
    """Lazy next states of one sync run.

    ``company_policy`` decides the company manager reference: ``"unenforced"``
    (default) leaves companies alone; ``"cascade"`` deletes companies whose
    manager the run removes, before controllers read the company keys.
    ``touch="changed"`` re-stamps a matched user only when a value changed.
    """

    tables: Tables
    now: datetime
    company_policy: str = "unenforced"
    touch: str = "always"
    allow_empty: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def store(self, folder: str, *names: str) -> None:
        """Compute the named intermediates once, as Parquet in ``folder``, for all that reads them later."""
        for name in names:
            path = os.path.join(folder, name)
            getattr(self, name).write.parquet(path)
            setattr(self, name, self.tables.spark.read.parquet(path))

    @property
    def now_col(self):
        return F.lit(self.now).cast("timestamp")

    # users ---------------------------------------------------------------
    @cached_property
    def winners(self) -> DataFrame:
        return users.dedup_by_email(self.tables["src_user"])

    @cached_property
    def winner_ids(self) -> DataFrame:
        """Ids of the winners only; a narrow aggregate when the full winners are not needed."""
        return users.dedup_by_email(self.tables["src_user"], ["UserId"]).select("UserId")

    @cached_property
    def users_mirror(self) -> DataFrame:
        return users.mirror_users(self.winners, self.tables["tgt_user"], self.now, touch=self.touch)

    @cached_property
    def removed_users(self) -> DataFrame:
        """Target users that are no winner: the run deletes them."""
        return self.tables["tgt_user"].select("UserId").join(self.winner_ids, "UserId", "left_anti")

    @cached_property
    def removed_user_keys(self) -> DataFrame:
        """``removed_users`` as the cascades join it; adaptive execution picks the join from its size."""
        return self.removed_users

    # companies -----------------------------------------------------------
    @cached_property
    def companies_removed(self) -> DataFrame:
        """Companies whose manager this run removes (deleted only under the cascade policy)."""
        return integrity.cascaded(self.tables["tgt_company"], "ManagerId", self.removed_users, "UserId")

    @cached_property
    def companies_next(self) -> DataFrame:
        current = self.tables["tgt_company"].select(*COMPANY.columns)
        if self.company_policy == "cascade":
            return integrity.cascade_delete(current, "ManagerId", self.removed_users, "UserId")
        return current

    # controllers ---------------------------------------------------------
    @cached_property
    def controllers_resolved(self) -> DataFrame:
        return controllers.resolved_references(self.tables["src_controller"], self.tables["src_user"],
                                               self.winner_ids, self.companies_next)

    @cached_property
    def controllers_mirror(self) -> DataFrame:
        rows = controllers.sync_rows(self.controllers_resolved, self.now)
        return controllers.mirror_controllers(rows, self.tables["tgt_controller"], self.now)

    @cached_property
    def removed_units(self) -> DataFrame:
        """Target controllers missing from the source: the run deletes them."""
        return self.tables["tgt_controller"].select("UnitId").join(
            self.tables["src_controller"].select("UnitId"), "UnitId", "left_anti")

    # assignments ---------------------------------------------------------
    @cached_property
    def assignments_kept(self) -> DataFrame:
        return assignments.kept_rows(self.tables["src_assignment"], self.winner_ids, self.tables["src_controller"])

    @cached_property
    def assignments_cascaded(self) -> DataFrame:
        """Ids of target assignments that go with a user or controller this run removes.

        The removed-key sets are broadcast when their size is proven small, so
        the large assignment table is only scanned here, not shuffled.
        """
        tgt = self.tables["tgt_assignment"].select("Id", "UserId", "UnitId")
        by_user = integrity.cascaded(tgt, "UserId", self.removed_user_keys, "UserId")
        by_unit = integrity.cascaded(tgt, "UnitId", self.removed_units, "UnitId")
        return by_user.select("Id").unionByName(by_unit.select("Id")).distinct()

    @cached_property
    def assignments_mirror(self) -> DataFrame:
        """Mirror against the current table; ``action`` is relative to it.

        A target row whose user or unit this run removes goes with the cascade,
        so a kept row with the same id is created afresh (new ``CreatedAt``).
        The cascade victims are flagged on the target before the one full outer
        join by id, so the large table is shuffled once.
        """
        tgt = self.tables["tgt_assignment"].select(*ASSIGNMENT.columns)
        victims = self.assignments_cascaded.select(F.col("Id").alias("_vid"), F.lit(True).alias("_victim"))
        flagged = tgt.join(victims, F.col("Id") == F.col("_vid"), "left").drop("_vid")
        rows = assignments.sync_rows(self.assignments_kept, self.now)
        joined = merge.align(rows, flagged, "Id")
        survived = F.col(merge.SRC) & F.col(merge.TGT) & ~F.coalesce(F.col("t__victim"), F.lit(False))
        cols = []
        for c in ASSIGNMENT.columns:
            if c == "Id":
                cols.append(F.col("Id"))
            elif c == "CreatedAt":
                cols.append(F.when(survived, F.col("t_CreatedAt")).otherwise(F.col("s_CreatedAt")).alias(c))
            else:
                cols.append(F.col("s_" + c).alias(c))
        return joined.select(*cols, merge.action().alias("action"))

    # children of users ---------------------------------------------------
    def cascaded_children(self) -> DataFrame:
        """``(child_table, child_id, UserId)`` for every child row of a removed user."""
        parts = []
        for name in ("tgt_assignment", "tgt_identity", "tgt_mfa_factor"):
            t = self.tables[name]
            gone = integrity.cascaded(t, "UserId", self.removed_user_keys, "UserId")
            parts.append(gone.select(F.lit(name).alias("child_table"), F.col("Id").cast("string").alias("child_id"),
                                     F.col("UserId")))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    # next states ---------------------------------------------------------
    def _kept_or_deleted(self, name: str, fk: str, deletes: bool = True) -> DataFrame:
        """A table that a sync only deletes from: its rows, those of removed users marked as deleted."""
        rows = self.tables[name].select(*TARGETS[name].columns)
        if not deletes:
            return rows.withColumn("action", F.lit("keep"))
        marked = integrity.flag_referenced(rows, fk, self.removed_user_keys, "UserId", "_gone")
        return marked.withColumn("action", F.when(F.col("_gone"), F.lit("delete")).otherwise(F.lit("keep"))).drop("_gone")

    def mirrors(self) -> dict[str, DataFrame]:
        """Per target table its next rows and those it loses, with what the run does to each as ``action``."""
        if "mirrors" not in self._cache:
            self._cache["mirrors"] = {
                "tgt_user": self.users_mirror,
                "tgt_company": self._kept_or_deleted("tgt_company", "ManagerId", self.company_policy == "cascade"),
                "tgt_controller": self.controllers_mirror,
                "tgt_assignment": self.assignments_mirror,
                "tgt_identity": self._kept_or_deleted("tgt_identity", "UserId"),
                "tgt_mfa_factor": self._kept_or_deleted("tgt_mfa_factor", "UserId"),
            }
        return self._cache["mirrors"]

    def next_states(self) -> dict[str, DataFrame]:
        return {name: merge.next_state(rows) for name, rows in self.mirrors().items()}

    def specs(self) -> dict:
        if self.company_policy != "cascade":
            return TARGETS
        enforced = replace(COMPANY, references=(Reference("ManagerId", "tgt_user", "UserId", "cascade"),))
        return {**TARGETS, "tgt_company": enforced}

    #: Foreign keys that hold by construction of the next states: a controller's
    #: owner is kept only when it is a winner (a next user) and its company only
    #: when it is in the next company table; a kept assignment's user is a winner
    #: and its unit a source controller (a next controller).  Checking them would
    #: shuffle the two largest tables by their most skewed keys for nothing.
    GUARANTEED = ("tgt_controller.OwnerId", "tgt_controller.CompanyId", "tgt_assignment.UserId",
                  "tgt_assignment.UnitId")

    def violations(self, states: dict[str, DataFrame] | None = None) -> DataFrame:
        return state_violations(self.tables.spark, states or self.next_states(), self.specs(),
                                guaranteed=self.GUARANTEED)

    def summary(self) -> DataFrame:
        """``(table_name, inserted, updated, deleted, rows_after)`` relative to the current tables, without writing."""
        return reduce(DataFrame.unionByName, [rows.agg(*merge.change_counts()).select(F.lit(name).alias("table_name"), "*")
                                              for name, rows in self.mirrors().items()])

    def check_not_empty(self, *names: str) -> None:
        """Refuse a snapshot without usable rows in any of the named sources, by default all three (one small job)."""
        if self.allow_empty:
            return
        usable = {"src_user": lambda: users.sync_candidates(self.tables["src_user"]),
                  "src_controller": lambda: self.tables["src_controller"],
                  "src_assignment": lambda: self.tables["src_assignment"]}
        names = names or tuple(usable)
        probes = [usable[name]().limit(1).select(F.lit(name).alias("table_name")) for name in names]
        present = {r[0] for r in reduce(DataFrame.unionByName, probes).collect()}
        empty = [n for n in names if n not in present]
        if empty:
            raise EmptySnapshotError("empty snapshot for " + ", ".join(empty) + "; pass allow_empty=True")

    def validate(self, states: dict[str, DataFrame] | None = None) -> None:
        raise_if_violated(self.violations(states), "sync run")
