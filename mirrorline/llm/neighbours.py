"""Each row within sight of the next one, in an order over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """``rows`` by descending ``doc_id``, dealt into ranges that each end with the row that follows.

    Columns ``part`` and ``copied`` are added; a partition holds whole parts, one after
    another.  After the smallest id comes the largest again.  Null ids follow the smallest; if
    there are no others, nothing follows the last row.

    The bounds are quantiles of all ids, taken once and then fixed, so that a task that
    runs again deals alike.  The driver holds two ids a range.
    """
    ids = rows.select(F.col("doc_id").cast("bigint").alias("doc_id"))
    quantiles = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    bounds = F.array(*[F.lit(int(b)) for b in sorted(set(quantiles))]).cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    tops = sorted((r[0], r[1]) for r in ids.where("doc_id is not null").groupBy(part.alias("part")).agg(F.max("doc_id")).collect())
    # The largest id of a part follows the next part above it; that of the highest part follows the lowest.
    follows = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    part = F.when(F.col("doc_id").isNull(), tops[0][0] if tops else 0).otherwise(part)
    copies = rows.sparkSession.createDataFrame(list(follows.items()), "top bigint, target int")
    places = F.when(F.col("target").isNull(), F.array(F.struct(part.alias("part"), F.lit(False).alias("copied")))).otherwise(
        F.array(F.struct(part.alias("part"), F.lit(False).alias("copied")), F.struct(F.col("target").alias("part"), F.lit(True).alias("copied"))))
    return (rows.join(F.broadcast(copies), F.col("doc_id") == F.col("top"), "left")
            .select(*rows.columns, F.inline(places))
            .repartition(max(1, ranges // 4), "part").sortWithinPartitions("part", "copied", F.desc_nulls_last("doc_id")))
