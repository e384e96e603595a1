"""Health summary of the sync service from its run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sync_status(run_log: DataFrame) -> DataFrame:
    """One row: last attempt, successful runs, last error and whether a run is active.

    ``last_error`` is the error of the latest finished run (ties to the larger
    run id) when it failed, so a success clears it; a run is active when the
    latest started run has no finish time.  The status is always 'ok'.
    """
    runs = run_log.dropDuplicates()
    order = F.struct("started_at", "run_id")
    finished = F.when(F.col("ok").isNotNull(), order)
    return runs.agg(
        F.max("started_at").alias("last_started_at"),
        F.count_distinct(F.when(F.col("ok"), F.col("run_id"))).cast("bigint").alias("successes"),
        F.max_by(F.struct(F.col("ok"), F.col("error")), finished).alias("_last_finished"),
        F.max_by(F.col("finished_at").isNull(), order).alias("running"),
    ).select(
        F.lit("ok").alias("status"), "last_started_at", "successes",
        F.when(~F.col("_last_finished.ok"), F.col("_last_finished.error")).alias("last_error"),
        "running",
    )


def expired_folders(folders: DataFrame, run_log: DataFrame, keep_runs: int = 5) -> DataFrame:
    """Run folders from before the last ``keep_runs`` successful runs; nothing is deleted.

    A kept run's folder is never listed, whatever the storage's clock says, nor is one
    that no run made.  With fewer successful runs there are none.
    """
    kept = (run_log.where("ok").select("run_id", "started_at").distinct()
            .orderBy(F.desc("started_at"), F.desc("run_id")).limit(keep_runs))
    bounds = kept.agg(F.count(F.lit(1)).alias("runs"), F.min("started_at").alias("first"))
    cut_off = bounds.select(F.when(F.col("runs") == keep_runs, F.col("first"))).scalar()
    return (folders.where(F.col("run_id").isNotNull() & (F.col("created_at") < cut_off))
            .join(kept.select("run_id"), "run_id", "left_anti").select("folder", "run_id", "created_at", "bytes"))


def outages(run_log: DataFrame) -> DataFrame:
    """Unbroken series of runs without success: start, recovery, counts and error texts.

    A last run without a finish time may still be active and is left out.  Runs of an
    outage share the success that follows them.  It is sought within the day first and
    then among the first successes of later days, so no task sorts the whole log.
    """
    order = F.struct("started_at", "run_id")
    runs = run_log.distinct()
    last = runs.agg(F.max(order)).scalar()
    runs = runs.where(F.col("finished_at").isNotNull() | (order != last)).withColumn("day", F.to_date("started_at"))
    success = F.when(F.col("ok"), F.struct("started_at", "run_id", "finished_at"))
    rest_of_day = Window.partitionBy("day").orderBy("started_at", "run_id").rowsBetween(0, Window.unboundedFollowing)
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.min(success).alias("first")).select("day", F.min("first").over(later_days).alias("later"))
    bad = (runs.withColumn("same_day", F.min(success).over(rest_of_day)).join(days, "day")
           .where(~F.coalesce("ok", F.lit(False))).withColumn("recovery", F.coalesce("same_day", "later")))
    return bad.groupBy("recovery").agg(
        F.min_by("run_id", order).alias("first_run_id"), F.min("started_at").alias("started_at"),
        F.count_if(F.col("ok").isNotNull()).alias("failed_runs"), F.count_if(F.col("ok").isNull()).alias("crashed_runs"),
        F.sort_array(F.collect_set("error")).alias("errors"),
    ).select("first_run_id", "started_at", F.col("recovery.finished_at").alias("recovered_at"), "failed_runs",
             "crashed_runs", "errors")
