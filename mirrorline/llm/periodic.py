"""Stretches of text that repeat with a period, such as a model caught in a loop.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are
equal) that is at least 24 words and three periods long and that neither neighbouring
word extends.  Each word of a run stands in it at least three times, so a word that
occurs less often within a segment belongs to no run there and splits it.  Splitting goes
on until nothing changes; most text is gone by then.  What is left is compared with itself
at every lag up to a third of its length.

Only a few places of a lag are looked at: a run of period ``p`` has at least ``2 * p``
equal pairs in a row, so one of every so many places lies within it.

Words are separated by ASCII white space and differ by case.  A null, empty or short text
has no runs, and its collapsed text is its words joined by single spaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.words import NOT_SPACE, find_words, slices

LEAST_WORDS, LEAST_PERIODS = 24, 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def frequent_segments(codes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, each within one text, whose words all occur in them often enough for a run."""
    at, segment = np.arange(len(codes)), owner.astype(np.int64)
    width = int(codes.max(initial=0)) + 1
    while len(at):
        _, which, times = np.unique(segment * width + codes[at], return_inverse=True, return_counts=True)
        often = times[which] >= LEAST_PERIODS
        kept, before = at[often], segment[often]
        begins = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
        begins = np.union1d(begins, np.flatnonzero(np.diff(before, prepend=-1)))
        lengths = np.diff(begins, append=len(kept))
        long = lengths >= LEAST_WORDS
        at, segment = kept[np.repeat(long, lengths)], np.repeat(np.arange(long.sum()), lengths[long])
        if often.all() and long.all():
            return list(zip(kept[begins].tolist(), (kept[begins] + lengths).tolist()))
    return []


def _reach(codes: np.ndarray, place: int, lag: int, step: int) -> int:
    """How many pairs from ``place`` on, in the direction of ``step``, are equal."""
    most = len(codes) - lag - place if step > 0 else place + 1
    done, block = 0, 64
    while done < most:
        n = min(block, most - done)
        a = place + done if step > 0 else place - done - n + 1
        differ = np.flatnonzero((codes[a:a + n] != codes[a + lag:a + lag + n])[::step])
        if len(differ):
            return done + int(differ[0])
        done, block = done + n, block * 4
    return done


def lag_scan(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    n = len(codes)
    found: dict[tuple[int, int], int] = {}
    # The longest run known at each word; its multiples need no look.
    begin, end, period = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, np.int64)
    for lag in range(1, n // LEAST_PERIODS + 1):
        need = max(LEAST_WORDS, LEAST_PERIODS * lag) - lag
        if need > n - lag:
            break
        hits = need * np.flatnonzero(codes[:n - lag:need] == codes[lag::need])
        if not len(hits):
            continue
        hits = hits[(hits + lag >= end[hits]) | (lag % period[hits] != 0)]
        done = 0
        for place in hits.tolist():
            if place < done:
                continue
            a, done = place + 1 - _reach(codes, place, lag, -1), place + _reach(codes, place, lag, 1)
            # A period that divides this one has the same extent and came first.
            if done - a >= need and (a, done + lag) not in found:
                b = done + lag
                found[a, b] = lag
                longer = np.arange(a, b)[end[a:b] - begin[a:b] < b - a]
                begin[longer], end[longer], period[longer] = a, b, lag
    return sorted((a, b - a, p) for (a, b), p in found.items())


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words only; the words are all of ``data`` but white space."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[NOT_SPACE[data]])])
    return found.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def scan(texts: pa.Array) -> list[tuple[int, list[tuple[int, int, int]], str]]:
    """Word count, runs and collapsed text of each text."""
    out = []
    for data, offsets in slices(texts):
        words = find_words(data, offsets, NOT_SPACE)
        codes = word_codes(data, words.starts, words.ends)
        runs: dict[int, list] = {}
        kept = np.ones(len(codes), bool)
        for a, b in frequent_segments(codes, words.owner()):
            text = int(np.searchsorted(words.first, a, "right")) - 1
            for start, length, period in lag_scan(codes[a:b]):
                runs.setdefault(text, []).append((a + start - int(words.first[text]), length, period))
                kept[a + start + period:a + start + length] = False
        # Words joined by single spaces: a copied byte ends each word.
        starts, ends, first = words.starts[kept], words.ends[kept], np.concatenate([[0], np.cumsum(kept)])[words.first]
        sizes = ends - starts + 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        joined = np.full(int(bounds[-1]), 32, np.uint8)
        spaces = np.zeros(len(joined), bool)
        spaces[bounds[1:] - 1] = True
        inside = np.zeros(len(data) + 1, np.int8)
        # A text may begin right where the last word of the text before it ends.
        inside[starts] += 1
        inside[ends] -= 1
        joined[~spaces] = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        joined = joined.tobytes()
        for i, n in enumerate(words.counts().tolist()):
            a, b = bounds[first[i]], bounds[first[i + 1]]
            out.append((n, runs.get(i, []), joined[a:max(a, b - 1)].decode()))
    return out


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` (start and length in words, and period) and ``collapsed``.

    The collapsed text keeps the first period of each run only: a word goes if any run
    contains it after that run's first period.
    """

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def runs(texts: pa.Array) -> pa.Array:
        names = [f.name for f in RUN]
        rows = [{"n_words": n, "runs": [dict(zip(names, r)) for r in found], "collapsed": kept} for n, found, kept in scan(texts)]
        return pa.array(rows, RESULT)

    return runs(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the shorter period.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("own")).select("doc_id", "own.*")
    ranked = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n"))))
    line = lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])
    best = F.col("best")
    return (found.withColumn("best", ranked).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-best["s"]).alias("start"), best["n"].alias("length"), (-best["p"]).alias("period"),
        F.expr("1000 * best.n div -best.p").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
