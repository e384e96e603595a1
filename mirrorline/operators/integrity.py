"""Reference integrity: find, drop or null out dangling references; cascade deletes.

Key sets are one-column DataFrames used in semi / anti joins and are never
collected.  Adaptive execution turns a join into a broadcast only when the
measured size of the key side is under the broadcast threshold, and splits
skewed partitions on the child side (for instance the controllers of one very
large owner).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_set(df: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key``, as a one-column frame."""
    name = as_name or key
    return df.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def keep_referenced(df: DataFrame, fk: str, parents: DataFrame, pk: str) -> DataFrame:
    """Rows whose ``fk`` has a parent; NULL references are dropped too."""
    return df.join(parents.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_semi")


def drop_referenced(df: DataFrame, fk: str, keys: DataFrame, pk: str) -> DataFrame:
    """Rows whose ``fk`` is not among ``keys`` (rows with a NULL ``fk`` stay)."""
    return df.join(keys.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_anti")


def flag_referenced(df: DataFrame, fk: str, parents: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's ``fk`` has a parent (false for NULL)."""
    marks = key_set(parents, pk, "_pk").withColumn("_hit", F.lit(True))
    joined = df.join(marks, F.col(fk) == F.col("_pk"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")


def nullify_orphans(df: DataFrame, fk: str, parents: DataFrame, pk: str) -> DataFrame:
    """Keep every row; a reference without a parent becomes NULL."""
    flagged = flag_referenced(df, fk, parents, pk, "_has_parent")
    return flagged.withColumn(fk, F.when(F.col("_has_parent"), F.col(fk))).drop("_has_parent")


def find_orphans(df: DataFrame, id_col: str, fk: str, parents: DataFrame, pk: str,
                 required: bool, reference: str | None = None) -> DataFrame:
    """Rows ``(id, reference, value)`` for each dangling reference.

    A required reference also dangles when it is NULL (value NULL); a nullable
    one never does.  Parents are sought once per distinct reference, so a parent
    with a large share of the rows costs no more than any other.
    """
    missing = key_set(df, fk, "_missing").join(parents.select(F.col(pk).alias("_pk")), F.col("_missing") == F.col("_pk"),
                                               "left_anti")
    dangling = df.join(missing, F.col(fk) == F.col("_missing"), "left_semi")
    if required:
        dangling = dangling.unionByName(df.where(F.col(fk).isNull()))
    return dangling.select(F.col(id_col), F.lit(reference or fk).alias("reference"),
                           F.col(fk).cast("bigint").alias("value"))


def cascade_delete(child: DataFrame, fk: str, deleted: DataFrame, pk: str) -> DataFrame:
    """Child rows that survive the deletion of the ``deleted`` parent keys."""
    return drop_referenced(child, fk, deleted, pk)


def cascaded(child: DataFrame, fk: str, deleted: DataFrame, pk: str) -> DataFrame:
    """Child rows that go with the deleted parent keys."""
    return child.join(deleted.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_semi")


def set_null_on_delete(child: DataFrame, fk: str, deleted: DataFrame, pk: str,
                       stamp: str | None = None, now: Column | None = None,
                       changed_as: str | None = None) -> DataFrame:
    """Null references to deleted parents; a changed row is re-stamped with ``now``."""
    marks = deleted.select(F.col(pk).alias("_gone_pk")).withColumn("_gone", F.lit(True))
    joined = child.join(marks, F.col(fk) == F.col("_gone_pk"), "left")
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    out = joined.withColumn("_gone", gone)
    if stamp is not None:
        out = out.withColumn(stamp, F.when(F.col("_gone"), now).otherwise(F.col(stamp)))
    out = out.withColumn(fk, F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(fk)))
    if changed_as:
        out = out.withColumnRenamed("_gone", changed_as)
        return out.drop("_gone_pk")
    return out.drop("_gone", "_gone_pk")
