"""Keyed merges: insert-if-absent, upsert, delete-missing and the mirror of a snapshot.

Parquet tables have no MERGE or DELETE, so each operator returns the next state
of the target.  A mirror is one full outer join of the cleaned snapshot with the
target on the key; the next state and the insert / update / delete change set
are both projections of that single join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SRC, TGT = "_s", "_t"

from mirrorline.session import materialize


def align(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``.

    Source columns are prefixed ``s_``, target columns ``t_``; ``_s`` / ``_t``
    mark presence and ``key`` holds the matched key.  Both sides must be unique
    on ``key``, otherwise the join multiplies rows.
    """
    s = rows.select(*[F.col(c).alias("s_" + c) for c in rows.columns], F.lit(True).alias(SRC))
    t = target.select(*[F.col(c).alias("t_" + c) for c in target.columns], F.lit(True).alias(TGT))
    joined = s.join(t, F.col("s_" + key) == F.col("t_" + key), "full_outer")
    return (joined.withColumn(key, F.coalesce(F.col("s_" + key), F.col("t_" + key)))
            .withColumn(SRC, F.coalesce(F.col(SRC), F.lit(False)))
            .withColumn(TGT, F.coalesce(F.col(TGT), F.lit(False))))


def action() -> Column:
    """'insert', 'update' or 'delete' for a row of :func:`align`."""
    return (F.when(F.col(SRC) & F.col(TGT), F.lit("update"))
            .when(F.col(SRC), F.lit("insert"))
            .otherwise(F.lit("delete")))


def changed(columns: Iterable[str]) -> Column:
    """True when any overwritten column differs from the target, NULL equal to NULL."""
    diffs = [~F.col("s_" + c).eqNullSafe(F.col("t_" + c)) for c in columns]
    out = F.lit(False)
    for d in diffs:
        out = out | d
    return out


def merged_columns(columns: Sequence[str], key: str, keep: Iterable[str] = (), stamp: str | None = None,
                   now: Column | None = None, touch: str = "always", compare: Iterable[str] = (),
                   keep_unmatched_target: bool = False) -> list[Column]:
    """Column expressions of the next state for rows of :func:`align`.

    New keys take the source row as it is.  Matched keys take the source value
    for every column (NULL included) except those in ``keep``, which keep the
    target value, and ``stamp``, which becomes ``now`` (``touch="always"``) or
    only when a ``compare`` column changed (``touch="changed"``).  With
    ``keep_unmatched_target`` target-only rows are carried over unchanged.
    """
    keep = set(keep)
    matched = F.col(SRC) & F.col(TGT)
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key).alias(c))
            continue
        src_val = F.col("s_" + c)
        if c == stamp:
            if touch == "changed":
                new_val = F.when(changed(compare), now).otherwise(F.col("t_" + c))
            else:
                new_val = now
            val = F.when(matched, new_val).otherwise(src_val)
        elif c in keep:
            val = F.when(matched, F.col("t_" + c)).otherwise(src_val)
        else:
            val = src_val
        if keep_unmatched_target:
            val = F.when(F.col(SRC), val).otherwise(F.col("t_" + c))
        out.append(val.alias(c))
    return out


def mirror(rows: DataFrame, target: DataFrame, key: str, keep: Iterable[str] = (), stamp: str | None = None,
           now: Column | None = None, touch: str = "always", compare: Iterable[str] = ()) -> DataFrame:
    """Upsert ``rows`` into ``target`` and delete target keys missing from ``rows``.

    Returns the joined frame with the next-state columns and an ``action``
    column; filter ``action != 'delete'`` for the next state.
    """
    joined = align(rows, target, key)
    cols = merged_columns(rows.columns, key, keep, stamp, now, touch, compare)
    return joined.select(*cols, action().alias("action"))


def upsert(rows: DataFrame, target: DataFrame, key: str, keep: Iterable[str] = (), stamp: str | None = None,
           now: Column | None = None) -> DataFrame:
    """Upsert without deleting: target rows missing from ``rows`` stay unchanged."""
    joined = align(rows, target, key)
    cols = merged_columns(rows.columns, key, keep, stamp, now, keep_unmatched_target=True)
    return joined.select(*cols, action().alias("action"))


def next_state(mirrored: DataFrame) -> DataFrame:
    return mirrored.where(F.col("action") != F.lit("delete")).drop("action")


def change_counts() -> list[Column]:
    """Aggregates over mirrored rows: how many are inserted, updated and deleted, and how many the next state has."""
    counted = [F.count_if(F.col("action") == a).alias(done)
               for a, done in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))]
    return [*counted, F.count_if(F.col("action") != "delete").alias("rows_after")]


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: rows whose key exists in the target are skipped."""
    new = rows.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def delete_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is still in ``rows``."""
    return target.join(rows.select(key), key, "left_semi")


def next_id(df: DataFrame, col: str) -> DataFrame:
    """``COALESCE(MAX(col), 0) + 1`` as a one-row frame; 1 for an empty table."""
    return df.agg((F.coalesce(F.max(col), F.lit(0)) + F.lit(1)).cast("bigint").alias("next_id"))


def assign_ids(rows: DataFrame, col: str, start: DataFrame, order: Sequence[Column],
               partitions: int | None = None) -> DataFrame:
    """Give ``rows`` consecutive ids ``start, start + 1, ...`` in ``order``.

    ``start`` is a one-row frame with column ``next_id``.  The rows are range
    partitioned on ``order``; each row's id is its partition's offset (a running
    sum over one count per partition, a table as small as the partition count)
    plus its position inside the partition.  No step gathers all rows in one
    task.  ``order`` must be a total order for the ids to be reproducible.
    """
    n = partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    # Range partitioning samples its bounds anew each time it runs, so the places are
    # fixed once, before they are both counted and used.
    spread = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    counts = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    # One row per partition: small enough to broadcast whatever the data size.
    numbered = spread.join(F.broadcast(offsets), "_part")
    first = start.select("next_id").scalar()
    return numbered.withColumn(col, (first + F.col("_off") + F.col("_pos")).cast("bigint")) \
        .drop("_part", "_pos", "_off")
