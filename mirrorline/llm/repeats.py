"""Passages that repeat across documents, found by hashing lines and their sentences.

Lines are cut further after full stops, so that one changed word doesn't hide the rest
of a long line.  Units are normalised to their lower-cased words and hashed to 128
bits; equal digests of all documents are grouped, and the occurrence with the smallest
document id and position stays.  Later occurrences that follow one another make up a
passage, which is removed if it has enough words: short stock lines stay.

A copied passage often begins and ends within sentences.  Words that repeat there count
as well, but only whole units are removed, so no sentence loses its first words.  A short
unit is looked at again if it repeats together with half of the missing words on one side;
then every stretch of enough words around it is sought in the other texts.

Offsets count characters of the original text.  Null and empty texts have no units.
Rows with the same id are the same document and don't repeat each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.llm.spans import replace_spans
from mirrorline.llm.words import find_words, mixed, slices, span_hashes, word_hashes
from mirrorline.session import new_run_folder

MIN_WORDS = 30
UNIT = "array<struct<high bigint, low bigint, unit int, words int, start int, end int, at int, before bigint, after bigint>>"
STRETCH = "array<struct<high bigint, low bigint, unit int, at int>>"


def text_units(texts: pa.Array, min_words: int = MIN_WORDS) -> pa.Array:
    """Digest, number, word count and place of each unit of each text, and digests that take in words on either side.

    The latter are zero where the text has too few words.
    """
    columns, counts = [[] for _ in range(9)], [0]
    for data, offsets in slices(texts):
        words = find_words(data, offsets)
        n = len(words.starts)
        ends_line = data == 10
        ends_line[:-1] |= (data[:-1] == 46) & (data[1:] == 32)
        stops = np.flatnonzero(ends_line)
        place = np.searchsorted(stops, words.starts)
        owner = words.owner()
        begin = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        end = np.append(begin[1:], n)[:len(begin)]
        hashes = word_hashes(words)
        own = owner[begin]
        first = np.searchsorted(own, np.arange(len(offsets)))
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = characters[offsets[own]]
        # A unit goes on to its full stop or line end, or to the end of the text.
        stop = np.append(stops + (data[stops] == 46), len(data))[place[begin]]
        stop = np.minimum(stop, offsets[own + 1])
        more = np.maximum(0, min_words - (end - begin) + 1) // 2
        left, right = np.maximum(begin - more, words.first[own]), np.minimum(end + more, words.first[own + 1])
        for column, values in zip(columns, (
                span_hashes(hashes, begin, end).view(np.int64), span_hashes(mixed(hashes), begin, end).view(np.int64),
                np.arange(len(begin)) - first[own], end - begin,
                characters[words.starts[begin]] - base, characters[stop] - base, begin - words.first[own],
                np.where(left == begin - more, span_hashes(hashes, left, end).view(np.int64), 0),
                np.where(right == end + more, span_hashes(hashes, begin, right).view(np.int64), 0))):
            column.append(values)
        counts += np.diff(first).tolist()
    return _lists(columns, counts, UNIT)


def _lists(columns: list[list[np.ndarray]], counts: list[int], kind: str) -> pa.Array:
    """An array of structs for each text, of the fields that the Spark type ``kind`` names."""
    fields = [f.split() for f in kind[len("array<struct<"):-2].split(", ")]
    flat = [pa.array(np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64 if k == "bigint" else np.int32)) for c, (_, k) in zip(columns, fields)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(flat, [name for name, _ in fields]))


def units_of(text: Column, min_words: int = MIN_WORDS) -> Column:
    @F.arrow_udf(UNIT)
    def units(texts: pa.Array) -> pa.Array:
        return text_units(texts, min_words)

    return units(text)


def stretches_around(text: Column, units: Column, min_words: int) -> Column:
    """Digest and first word of every stretch of ``min_words`` words that holds one of the units (unit, at, words) whole."""

    @F.arrow_udf(STRETCH)
    def stretches(texts: pa.Array, units: pa.Array) -> pa.Array:
        columns, counts, wanted = [[] for _ in range(4)], [0], iter(units)
        for data, offsets in slices(texts):
            words = find_words(data, offsets)
            hashes = word_hashes(words)
            begin = np.arange(max(0, len(hashes) - min_words + 1))
            high, low = (span_hashes(h, begin, begin + min_words).view(np.int64) for h in (hashes, mixed(hashes)))
            for first, n in zip(words.first.tolist(), words.counts().tolist()):
                counts.append(0)
                for u in next(wanted).as_py():
                    at = np.arange(max(0, u["at"] + u["words"] - min_words), min(u["at"], n - min_words) + 1)
                    for column, values in zip(columns, (high[first + at], low[first + at], np.full(len(at), u["unit"]), at)):
                        column.append(values)
                    counts[-1] += len(at)
        return _lists(columns, counts, STRETCH)

    return stretches(text, units)


def _shared(rows: DataFrame, keys: list[str], place: Column, folder: str) -> DataFrame:
    """The rows whose keys stand at several places, with the first of these as ``kept``."""
    first = (rows.groupBy(*keys).agg(F.min(place).alias("kept"), F.max(place).alias("last"))
             .where(~F.col("kept").eqNullSafe(F.col("last"))).select(*keys, "kept"))
    # Written first: a join with the grouping itself would keep its partitions, of which Spark can't split the large ones.
    first.write.parquet(folder)
    return rows.join(rows.sparkSession.read.parquet(folder), keys)


def _in_long_stretches(docs: DataFrame, repeated: DataFrame, short: DataFrame, min_words: int, folder: str) -> DataFrame:
    """``doc_id`` and ``unit`` of the units within ``min_words`` words or more that stand at an earlier place too.

    All units of ``short`` are judged; others only as far as these need them.
    """
    side = F.explode(F.array("before", "after")).alias("side")
    short.select(side).where("side <> 0").distinct().write.parquet(f"{folder}/wanted")
    sides = repeated.where(F.col("words") < min_words).select("doc_id", "unit", "at", "words", side)
    # Written before they are grouped: a join that takes over this one's partitions can't split a common side over tasks.
    sides.join(docs.sparkSession.read.parquet(f"{folder}/wanted"), "side", "left_semi").write.parquet(f"{folder}/candidates")
    near = _shared(docs.sparkSession.read.parquet(f"{folder}/candidates"), ["side"], F.struct("doc_id", "unit"), f"{folder}/sides")
    near.groupBy("doc_id").agg(F.collect_set(F.struct("unit", "at", "words")).alias("units")).write.parquet(f"{folder}/near")
    texts = docs.join(docs.sparkSession.read.parquet(f"{folder}/near"), "doc_id")
    texts.select("doc_id", F.inline(stretches_around(F.col("text"), F.col("units"), min_words))).write.parquet(f"{folder}/stretches")
    place = F.struct("doc_id", "at")
    found = _shared(docs.sparkSession.read.parquet(f"{folder}/stretches"), ["high", "low"], place, f"{folder}/first")
    return found.where(~place.eqNullSafe(F.col("kept"))).select("doc_id", "unit").distinct()


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """A row per passage to remove: ``doc_id``, ``start``, ``end``, ``words``, and the document that keeps it."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    folder = new_run_folder(docs.sparkSession, "repeats")
    place = F.struct("doc_id", "unit")
    _shared(docs.select("doc_id", F.inline(units_of(F.col("text"), min_words))), ["high", "low"], place, f"{folder}/kept").drop("high", "low").write.parquet(f"{folder}/repeated")
    repeated = docs.sparkSession.read.parquet(f"{folder}/repeated")
    later = repeated.where(~place.eqNullSafe(F.col("kept"))).select("doc_id", "unit", "words", "start", "end", "before", "after", F.col("kept.doc_id").alias("kept_in"))
    later = later.dropDuplicates(["doc_id", "unit", "words", "start", "end", "kept_in"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    total = F.sum("words").over(Window.partitionBy("doc_id", "run"))
    later.withColumn("run", run).withColumn("total", total).write.parquet(f"{folder}/later")
    later = docs.sparkSession.read.parquet(f"{folder}/later")
    _in_long_stretches(docs, repeated, later.where(F.col("total") < min_words), min_words, folder).withColumn("long", F.lit(True)).write.parquet(f"{folder}/long")
    return (later.join(docs.sparkSession.read.parquet(f"{folder}/long"), ["doc_id", "unit"], "left").groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("kept_in").alias("kept_in"), F.max("long").alias("long"))
            .where((F.col("words") >= min_words) | F.col("long")).drop("run", "long"))


def removed_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that lose passages: ``doc_id``, ``kept_text`` and ``removed`` with the original offsets."""
    removed = (repeated_passages(docs, min_words).groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("start", "end", "words", "kept_in"))).alias("removed")))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.join(removed, "doc_id").select("doc_id", replace_spans(F.col("text"), F.col("removed"), lambda s: F.lit("")).alias("kept_text"), "removed")
