"""Replacing stretches of text by their offsets, in characters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Elements whose running values are folded at a time.
BLOCK = 256


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, it and all before it combined, such as running sums.

    A fold that appends to an array copies it for every element, so blocks are folded by
    themselves, then what each of them comes to, and the latter goes into the next block.
    """
    last = lambda a: F.get(a, F.size(a) - 1)
    fold = lambda a: F.aggregate(F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0))), F.slice(a, 1, 1),
                                 lambda done, x: F.concat(done, F.array(combine(last(done), x))))
    starts = lambda a: F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(BLOCK))

    def carried(both: Column) -> Column:
        return F.flatten(F.transform(both["blocks"], lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda x: combine(F.get(both["ends"], i - 1), x)))))

    blocks = lambda a: F.transform(starts(a), lambda s: fold(F.slice(a, s, F.lit(BLOCK))))
    with_ends = lambda b: F.struct(b.alias("blocks"), fold(F.transform(b, last)).alias("ends"))
    return let(values, lambda a: F.when(F.size(a) <= BLOCK, fold(a)).otherwise(let(let(blocks(a), with_ends), carried)))


def disjoint(spans: Column) -> Column:
    """Structs with ``start``, ``end`` and ``kind`` in order of their place, overlapping ones joined under the first one's kind."""
    own = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def joined(both: Column) -> Column:
        # A span that begins at or after the end of all before it is the first of its group; the group ends before the next such span.
        own, ends = both["own"], both["ends"]
        first = F.filter(F.transform(own, lambda s, i: F.when((i == 0) | (s["start"] >= F.get(ends, i - 1)), i)), lambda i: i.isNotNull())
        return let(first, lambda f: F.transform(f, lambda i, k: F.struct(
            F.get(own, i)["start"].alias("start"), F.get(ends, F.coalesce(F.get(f, k + 1), F.size(own)) - 1).alias("end"), F.get(own, i)["kind"].alias("kind"))))

    ends = lambda o: F.struct(o.alias("own"), running(F.transform(o, lambda s: s["end"]), F.greatest).alias("ends"))
    return F.when(F.size(spans) < 2, own).otherwise(let(let(own, ends), joined))


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with each span, of an array in order and without overlaps, replaced by ``by(span)``."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.zip_with(begins, ends, lambda b, e: F.substring(text, b + 1, e - b))
    return F.array_join(F.zip_with(kept, F.transform(spans, by), lambda k, r: F.concat(k, F.coalesce(r, F.lit("")))), "")
