"""Keep one row per key by ordered priorities.

Top-1-per-key is written as a hash aggregate of ``max(struct(priorities...,
payload...))`` rather than a ranking window.  Structs compare field by field, so
the maximum is the row with the best priorities, and the aggregate is computed
partially on the map side: a key that holds a third of all rows is reduced to
one row per task before the shuffle, instead of being gathered and sorted in a
single task as a window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], priorities: Sequence[Column],
                columns: Sequence[str] | None = None, largest: bool = True,
                count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``priorities`` tuple is greatest (or least).

    ``priorities`` must end in a column that is unique within a key, so that the
    winner does not depend on row order.  NULL priorities sort lowest.  The
    result has ``keys``, then ``columns`` of the winning row, then the optional
    count of rows per key.
    """
    keys = list(keys)
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    ranked = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(priorities)],
                      *[F.col(c).alias(c) for c in columns])
    pick = (F.max if largest else F.min)(ranked).alias("_top")
    aggs = [pick] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col("_top").getField(c).alias(c) for c in columns],
                          *([count_as] if count_as else []))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows count once (extract pages that overlapped)."""
    return df.dropDuplicates()
