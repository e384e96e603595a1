"""Constraint checks that return the violations as rows.

Parquet tables accept NULL in a NOT NULL column and have no keys, so the
constraints of a :class:`~mirrorline.spec.TableSpec` are checked by queries:
each returns the offending rows, and :func:`violation_counts` sums them per
constraint so a run can be refused before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.spec import TableSpec


class ValidationError(RuntimeError):
    """A next state breaks a constraint; carries the per-constraint counts."""

    def __init__(self, message: str, counts: dict | None = None):
        super().__init__(message)
        self.counts = counts or {}


def stored_length(col: str):
    """Characters a VARCHAR column stores: trailing U+0020 spaces beyond the limit are cut."""
    return F.length(F.rtrim(F.col(col)))


def not_null_rows(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, key_value, column)`` per NULL in a required column; one scan."""
    hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key).cast("bigint").alias("key_value"),
                      F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("column"))
            .select(F.lit(table).alias("table_name"), "key_value", "column"))


def length_rows(df: DataFrame, table: str, key: str, limits: Mapping[str, int]) -> DataFrame:
    """``(table_name, key_value, column, length)`` per value over its limit; one scan."""
    present = [c for c in limits if c in df.columns]
    hits = F.array(*[
        F.when(stored_length(c) > F.lit(limits[c]),
               F.struct(F.lit(c).alias("column"), stored_length(c).cast("int").alias("length")))
        for c in present])
    exploded = df.select(F.col(key).cast("bigint").alias("key_value"),
                         F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_v"))
    return exploded.select(F.lit(table).alias("table_name"), "key_value",
                           F.col("_v.column").alias("column"), F.col("_v.length").alias("length"))


def key_text(df: DataFrame, columns: Sequence[str]):
    """A key as text: ids in decimal, a composite key joined with '|'; NULL if any part is NULL."""
    parts = [F.col(c).cast("string") for c in columns]
    if len(parts) == 1:
        return parts[0]
    anynull = F.lit(False)
    for c in columns:
        anynull = anynull | F.col(c).isNull()
    return F.when(~anynull, F.concat_ws("|", *parts))


def repeated_keys(tables: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """``(table_name, key_name, value, rows)`` per key value held by two or more rows.

    ``tables`` lists ``(frame, table_name, key_columns)``.  Each key is grouped by its own
    columns in their own types, so that a separator inside a value can never make two
    composite keys look equal.  NULLs never clash; comparison is exact.
    """
    parts = []
    for df, table, cols in tables:
        counted = _complete(df.select(*cols), cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.where(F.col("rows") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            key_text(df, cols).alias("value"), "rows"))
    return _union_all(parts)


def count_repeats(keys: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """``(constraint_name, violations)`` per key: the rows beyond the first of each repeated value.

    ``keys`` lists ``(frame, constraint_name, key_columns)``.  Each key is summed up on its own
    before the union, which lets its groups spread over all tasks instead of a share of them.
    """
    return _union_all([
        repeated_keys([(df, cname, cols)]).agg(F.sum(F.col("rows") - 1).alias("violations"))
        .select(F.lit(cname).alias("constraint_name"), "violations") for df, cname, cols in keys])


def count_dangling(refs: Sequence[tuple[DataFrame, str, str, DataFrame, str, str]]) -> DataFrame:
    """``(constraint_name, violations)`` per reference: the child rows whose non-NULL value has no parent.

    ``refs`` lists ``(child, constraint_name, fk, parent, parent_name, pk)``.
    The keys of a parent and all references to it are counted by value in one
    aggregation.  It combines rows before the shuffle, so a parent with a large share
    of the child rows costs no more than any other.
    """
    parents: dict[str, list] = {}
    for ref in refs:
        parents.setdefault(ref[4], []).append(ref)
    parts = []
    for children in parents.values():
        _, _, _, parent, _, pk = children[0]
        values = [parent.select(F.col(pk).cast("bigint").alias("value"), F.lit(-1).alias("_ref"))]
        values += [child.select(F.col(fk).cast("bigint").alias("value"), F.lit(i).alias("_ref"))
                   for i, (child, _, fk, *_) in enumerate(children)]
        counted = _complete(_union_all(values), ["value"]).groupBy("value").agg(
            F.min("_ref").alias("_first"), *[F.count_if(F.col("_ref") == i).alias(f"_{i}") for i in range(len(children))])
        missing = counted.where(F.col("_first") >= 0).agg(*[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(children))])
        parts.append(missing.select(F.inline(F.array(*[
            F.struct(F.lit(cname).alias("constraint_name"), F.col(f"_{i}").alias("violations"))
            for i, (_, cname, *_) in enumerate(children)]))))
    return _union_all(parts)


def count_by_constraint(spark: SparkSession, violations: DataFrame, names: Sequence[str],
                        count_col: str = "violations") -> DataFrame:
    """Counts per constraint name, with a 0 row for every clean constraint."""
    all_names = spark.createDataFrame([(n,) for n in names], "constraint_name string")
    counted = violations.groupBy("constraint_name").agg(F.count(F.lit(1)).alias(count_col))
    return (all_names.join(counted, "constraint_name", "left")
            .select("constraint_name", F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col)))


def state_violations(spark: SparkSession, states: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                     check_references: bool = True, guaranteed: Sequence[str] = ()) -> DataFrame:
    """``(constraint_name, violations)`` over next states of the target tables.

    Checks NOT NULL, length limits, primary / unique keys and enforced foreign
    keys.  Unique keys count rows beyond the first for each repeated value.
    ``guaranteed`` lists foreign keys (``"table.column"``) that the caller's
    plan makes hold by construction; they are reported as 0 without a join.
    """
    per_row = []
    key_inputs = []
    refs = []
    names = []
    for name, df in states.items():
        spec = specs[name]
        nn = [c for c in spec.not_null if c in df.columns]
        checks = [F.count_if(F.col(c).isNull()).alias(f"{name}.{c} not null") for c in nn]
        checks += [F.count_if(stored_length(c) > F.lit(n)).alias(f"{name}.{c} length")
                   for c, n in spec.lengths.items() if c in df.columns]
        if checks:
            per_row.append(df.agg(*checks))
            names += [f"{name}.{c} not null" for c in nn]
            names += [f"{name}.{c} length" for c in spec.lengths if c in df.columns]
        for cols in spec.keys():
            names.append(f"{name}.{','.join(cols)} unique")
            key_inputs.append((df, names[-1], cols))
        if check_references:
            for ref in spec.references:
                if ref.enforced and ref.parent in states:
                    cname = f"{name}.{ref.column} references {ref.parent}"
                    names.append(cname)
                    if f"{name}.{ref.column}" not in guaranteed:
                        refs.append((df, cname, ref.column, states[ref.parent], ref.parent, ref.parent_key))
    frames = []
    for agg in per_row:
        cols = agg.columns
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("constraint_name"), F.col(f"`{c}`").cast("bigint").alias("violations"))
            for c in cols])).alias("_v")).select("_v.*"))
    frames.append(count_repeats(key_inputs))
    if refs:
        frames.append(count_dangling(refs))
    found = _union_all(frames).groupBy("constraint_name").agg(F.sum("violations").alias("violations"))
    all_names = spark.createDataFrame([(n,) for n in names], "constraint_name string")
    return (all_names.join(found, "constraint_name", "left")
            .select("constraint_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


def raise_if_violated(counts: DataFrame, what: str) -> None:
    """Raise :class:`ValidationError` when any constraint has violations.

    Only the non-zero counts (one small row per broken constraint) reach the
    driver.
    """
    bad = {r["constraint_name"]: r["violations"] for r in counts.where(F.col("violations") > 0).collect()}
    if bad:
        summary = ", ".join(f"{k}: {v}" for k, v in sorted(bad.items()))
        raise ValidationError(f"{what} breaks constraints ({summary})", bad)


def _complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows without a NULL in ``columns``."""
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
