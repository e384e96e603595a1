"""Writing target tables, run folders, change sets and the run log.

Tables are written as Parquet under a folder, one sub-folder per table.  A run
never overwrites the folder it reads: each sync writes a fresh run folder, and
the run log records which folder holds the current state.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.columns import apply_defaults
from mirrorline.operators.merge import change_counts, next_state
from mirrorline.operators.validate import ValidationError, raise_if_violated, state_violations
from mirrorline.session import for_each_table
from mirrorline.spec import TARGETS
from mirrorline.sources.tables import path_exists, table_path

RUN_LOG = "sync_run"
#: The run log holds the declared run columns plus the folder a successful run wrote.
RUN_LOG_DDL = "run_id bigint, started_at timestamp, finished_at timestamp, ok boolean, error string, " \
              "output string, snapshot_id bigint"


def load_empty_table(spark: SparkSession, df: DataFrame, folder: str, name: str) -> int:
    """Load ``df`` into table ``name`` of ``folder``, which must exist without rows; the number of rows loaded."""
    path = table_path(folder, name)
    if not spark.read.schema(TARGETS[name].schema).parquet(path).isEmpty():
        raise ValidationError(f"{name} has rows already", {"rows already": 1})
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path).count()


def append_load(spark: SparkSession, df: DataFrame, folder: str, name: str, now: datetime | None = None) -> int:
    """Plain insert into table ``name`` of ``folder``: defaults, checks, then append.

    Any NULL in a required column, over-long value or key clash with the rows
    already in the table aborts the load before anything is written.
    """
    spec = TARGETS[name]
    rows = apply_defaults(df, spec, now)
    path = table_path(folder, name)
    if path_exists(spark, path):
        current = spark.read.schema(spec.schema).parquet(path)
    else:
        current = spark.createDataFrame([], spec.schema)
    checks = state_violations(spark, {name: current.unionByName(rows)}, {name: spec}, check_references=False)
    raise_if_violated(checks, f"load into {name}")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).count()


def reset_tables(spark: SparkSession, folder: str, database: str | None = None) -> dict[str, str]:
    """Create the six target tables empty, with their declared schemas, in ``folder``, which must hold none.

    With ``database`` each table is also dropped from and recreated in that
    catalog database (created if needed, located in ``folder``) as an external
    Parquet table at its folder, so SQL users can name it.
    """
    paths = {}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(folder, '_catalog')}'")
    for name, spec in TARGETS.items():
        path = table_path(folder, name)
        spark.createDataFrame([], spec.schema).write.parquet(path)
        paths[name] = path
        if database:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=spec.schema)
    return paths


def write_run(states: dict[str, DataFrame], folder: str) -> None:
    """Write every next state of a run to ``folder``; callers validate first."""
    for name, df in states.items():
        df.select(*TARGETS[name].columns).write.parquet(table_path(folder, name))


def write_mirrors(spark: SparkSession, mirrors: dict[str, DataFrame], folder: str) -> list[tuple]:
    """Write the next state of every mirrored table to ``folder``.

    Returns ``(table, inserted, updated, deleted, rows_after)`` for each, counted as its
    rows pass on their way to the files, so that no mirror is computed twice.
    """
    def write(name: str) -> tuple:
        passed = Observation()
        write_run({name: next_state(mirrors[name].observe(passed, *change_counts()))}, folder)
        return name, *[passed.get[c] for c in ("inserted", "updated", "deleted", "rows_after")]

    return for_each_table(spark, mirrors, write)


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that the calling run wrote for its own use; never call it for a path that came from elsewhere."""
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def write_next_ids(next_ids: DataFrame, folder: str) -> None:
    """Record the next free id of the given counter-fed tables beside the tables, in place of an earlier one."""
    (next_ids.withColumn("of", F.col("table_name")).coalesce(1).write.partitionBy("of")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(os.path.join(folder, "next_ids")))


def read_next_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name`` and ``next_id`` as last recorded in ``folder``."""
    return spark.read.parquet(os.path.join(folder, "next_ids")).select("table_name", "next_id")


def write_changes_jdbc(changes: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10000) -> None:
    """Stage a change set in a new database table.

    The database then applies users, controllers and assignments in that order
    in one transaction, deletes after the upserts; Spark writes the staging rows
    in parallel batches.
    """
    (changes.write.option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def run_log_path(root: str) -> str:
    """The run log sits beside the run folders as table ``sync_run`` of ``root``."""
    return table_path(root, RUN_LOG)


def read_run_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The run log, one row a run; None before the first run.  An unreadable log raises."""
    path = run_log_path(root)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).select(*[c.split()[0] for c in RUN_LOG_DDL.split(", ")])


def record_run(spark: SparkSession, root: str, run_id: int, started_at: datetime, finished_at: datetime | None,
               ok: bool | None, error: str | None, output: str | None, snapshot_id: int | None = None) -> None:
    """Write a run's row: without finish at its start, in place of that at its end.

    The row of a successful run commits its output folder.
    """
    row = [(run_id, started_at, finished_at, ok, error, output, snapshot_id)]
    (spark.createDataFrame(row, RUN_LOG_DDL).withColumn("run", F.col("run_id")).coalesce(1)
     .write.partitionBy("run").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(run_log_path(root)))


def last_run_is_open(spark: SparkSession, root: str) -> bool:
    """Whether the latest run in the log has not finished: it is active, or it stopped halfway."""
    log = read_run_log(spark, root)
    return log is not None and log.agg(F.max_by(F.col("finished_at").isNull(), "run_id")).first()[0]


def current_state(spark: SparkSession, root: str, initial: str) -> tuple[str, int, int | None]:
    """``(folder, next_run_id, last_snapshot_id)`` from the run log; ``initial`` before any run."""
    log = read_run_log(spark, root)
    if log is None:
        return initial, 1, None
    row = log.agg(
        F.max("run_id").alias("last_id"),
        F.max_by("output", F.when(F.col("ok"), F.col("run_id"))).alias("output"),
        F.max(F.when(F.col("ok"), F.col("snapshot_id"))).alias("snapshot_id"),
    ).first()
    folder = row["output"] or initial
    return folder, (row["last_id"] or 0) + 1, row["snapshot_id"]
