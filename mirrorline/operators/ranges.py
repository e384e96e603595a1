"""Ranges of a key that hold nearly equal numbers of rows, for parallel reads without a straggler.

Evenly spaced bounds fail where ids are unevenly spread.  Here the bounds come from quantiles
of the key, so one scan finds them and another counts the rows between them; nothing is
shuffled, and only one row a range reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2**63 - 1


@dataclass(frozen=True)
class KeyRange:
    """Rows with ``lower <= key < upper``; the first range has no lower end and takes NULL keys too."""

    lower: int | None
    upper: int | None
    rows: int


def key_ranges(table: DataFrame, key: str, parts: int = 16) -> list[KeyRange]:
    """``table`` cut into ``parts`` ranges of an integer ``key``, or one per distinct key if there are fewer.

    No range is empty, and none holds more than its share by over a tenth, plus the rows of the
    most frequent key, which can't be cut.  An empty table has one range.
    """
    keys = table.select(F.col(key).cast("bigint").alias("k"))
    seen = keys.agg(F.count("*").alias("rows"), F.count("k").alias("keyed"), F.min("k").alias("least")).first()
    if not seen.keyed:
        return [KeyRange(None, None, seen.rows)]
    found = _counted(keys, _quantile_starts(keys, seen.rows, seen.keyed, seen.least, parts))
    if len(found) < parts:
        # Quantiles meet on a frequent key.  Any other keys can begin the ranges still
        # missing; taken by their hash, they are spread over the whole table.
        starts = {start for start, _ in found[1:]}
        begun = starts | ({seen.least} if seen.keyed == seen.rows else set())
        others = keys.where(F.col("k").isNotNull() & ~F.col("k").isin(*begun)) if begun else keys.where(F.col("k").isNotNull())
        more = others.distinct().orderBy(F.xxhash64("k"), "k").limit(parts - len(found)).collect()
        if more:
            found = _counted(keys, starts | {r.k for r in more})
    lowers = [None, *[start for start, _ in found[1:]]]
    return [KeyRange(low, up, rows) for low, up, (_, rows) in zip(lowers, [*lowers[1:], None], found)]


def _quantile_starts(keys: DataFrame, rows: int, keyed: int, least: int, parts: int) -> set[int]:
    """Where ranges begin so that each has its share; NULL keys count as the smallest."""
    ranks = [i * rows / parts - (rows - keyed) for i in range(1, parts)]
    shares = [r / keyed for r in ranks if r > 0]
    if not shares:
        return set()
    # Quantiles are worked out in floating point: distances from the smallest key stay exact where large ids don't.
    distance = F.coalesce(F.try_subtract(F.col("k"), F.lit(least)).cast("double"), F.col("k").cast("double") - F.lit(float(least)))
    ends = keys.agg(F.percentile_approx(distance, shares, 100 * parts)).first()[0]
    return {start for start in (least + int(end) + 1 for end in ends) if start <= LARGEST}


def _counted(keys: DataFrame, starts: Iterable[int]) -> list[tuple[int | None, int]]:
    """Smallest key and number of rows of each range that has any, in order."""
    bounds = [F.lit(s).cast("bigint") for s in sorted(starts)]
    part = F.size(F.filter(F.array(*bounds), lambda s: s <= F.col("k"))) if bounds else F.lit(0)
    counts = keys.groupBy(part.alias("part")).agg(F.min("k").alias("least"), F.count("*").alias("rows"))
    return [(r.least, r.rows) for r in sorted(counts.collect(), key=lambda r: r.part)]


def range_predicates(ranges: Sequence[KeyRange], column: str) -> list[str]:
    """One SQL condition a range; each row of the source meets exactly one."""
    found = []
    for r in ranges:
        ends = [f"{column} >= {r.lower}"] * (r.lower is not None) + [f"{column} < {r.upper}"] * (r.upper is not None)
        condition = " AND ".join(ends) or "1 = 1"
        found.append(f"{condition} OR {column} IS NULL" if r.lower is None and r.upper is not None else condition)
    return found
