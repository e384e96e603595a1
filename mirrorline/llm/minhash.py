"""Near-duplicates by shared word shingles: SuperMinHash signatures, bands, and a check of the full sets.

Each shingle deals one value to each place of the signature, in an order of its own, and
the values grow from one to the next; a place keeps its least value.  So the places are
less alike by chance than with independent hashes, and dealing stops as soon as no later
value can be the least anywhere.  Places are read in bands, and documents that agree in a
whole band are candidates.  At a similarity of 0.8 a pair has no such band once in 20
million times; the rest is exact.

Documents with equal sets are one class, so copies make no pairs.  In a band's group each
class is compared with one leader, not with each other.  Only where a class differs from
its leader, and the links found so far don't join the two, is it compared with all of
that leader's candidates, block by block, and only links that join something leave the
task.  So a large group of near copies costs its size, and each outlier in it a pass over
the group.

Words are separated by ASCII white space and A-Z lower-cased.  A text with fewer words than
a shingle has its whole sequence as one; a null text, or one without words, has an empty set
and is alone.  Rows that repeat a ``doc_id`` are separate documents under one id.  A null
``doc_id`` takes part but names no component.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.simhash import components
from mirrorline.llm.words import NOT_SPACE, SLICE, find_words, mixed, slices, word_hashes
from mirrorline.session import new_run_folder

#: Places of a signature, and places of a band.
PLACES, BAND = 128, 4
#: A block of a group: documents and bytes of their sets, about.
BLOCK_DOCS, BLOCK_BYTES = 250, 16 << 20
FILTER_BITS = 1 << 26

_STEPS = np.arange(PLACES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The least value in each place for each of ``n`` sets of hashes; every set has an element."""
    least = np.full((n, PLACES), np.iinfo(np.uint64).max)
    order = None
    for turn in range(PLACES):
        random = mixed(elements + _STEPS[turn])
        pick = turn + (((random >> np.uint64(32)) * np.uint64(PLACES - turn)) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(elements))
        place = pick if order is None else order[rows, pick]
        np.minimum.at(least.reshape(-1), owner * PLACES + place, np.uint64(turn << 32) | (random & np.uint64(0xFFFFFFFF)))
        going = (least.max(1) >= np.uint64((turn + 1) << 32))[owner]
        if not going.any():
            break
        if order is None:
            order = np.broadcast_to(np.arange(PLACES, dtype=np.uint8), (int(going.sum()), PLACES)).copy()
            order[np.arange(len(order)), pick[going]] = 0
        else:
            order[rows, pick] = order[:, turn]
            order = order[going]
        elements, owner = elements[going], owner[going]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    bands = least.reshape(len(least), -1, BAND)
    keys = (mixed(bands) * _FACTORS[:BAND]).sum(2, dtype=np.uint64)
    return mixed(keys + _FACTORS[:bands.shape[1]]).view(np.int64)


def shingle_sets(texts: pa.Array, shingle: int):
    """Sorted distinct shingle hashes of each text, a slice of texts at a time."""
    for data, offsets in slices(texts, SLICE // 4):
        words = find_words(data, offsets, NOT_SPACE)
        hashes, sets = word_hashes(words), []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            long = min(shingle, b - a)
            sums = np.full(b - a - long + 1 if long else 0, long, np.uint64)
            for k in range(long):
                sums += hashes[a + k:b - long + k + 1] * _FACTORS[k % PLACES]
            sets.append(np.unique(mixed(sums)))
        yield sets


def sketch(text: Column, shingle: int) -> Column:
    """``n_shingles``, ``bands`` and ``set_key``, equal for equal sets of shingles."""
    kind = pa.struct([("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())), ("set_key", pa.binary())])

    @F.arrow_udf("struct<n_shingles:bigint,bands:array<bigint>,set_key:binary>")
    def sketches(texts: pa.Array) -> pa.Array:
        parts = []
        for sets in shingle_sets(texts, shingle):
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            keys = np.zeros((0, PLACES // BAND), np.int64)
            if len(filled):
                keys = band_keys(signatures(np.concatenate(sets), np.repeat(np.arange(len(filled)), sizes[filled]), len(filled)))
            bounds = np.concatenate([[0], np.cumsum((sizes > 0) * (PLACES // BAND))]).astype(np.int32)
            digests = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
            parts.append(pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel())), digests], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return sketches(text)


def shingle_hashes(text: Column, shingle: int) -> Column:
    """The text's sorted distinct shingle hashes, eight bytes each."""

    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for sets in shingle_sets(texts, shingle) for s in sets], pa.binary())

    return hashes(text)


def may_be_among(values: DataFrame):
    """A test that all ``values`` (one column) pass and most others don't, from a table of FILTER_BITS bits on every worker.

    It spares a shuffle the rows that a join would drop anyway.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    at = values.select(place(F.col(values.columns[0])).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = values.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def among(places: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[places >> 6] >> (places & 63)) & 1 == 1)

    return lambda c: among(place(c))


def alike(percent: int):
    """Whether two sets have at least ``percent`` of their union in common."""

    @F.arrow_udf("boolean")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            able = 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
            common = len(x) + len(y) - len(np.unique(np.concatenate([x, y]))) if able else 0
            out.append(able and 100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return compared


def joining_links(ids: list[int], sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the asked sets and all, without those whose ends other links join already."""
    sizes = np.array([len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    column = np.cumsum(often) - 1
    owner, kept = np.repeat(np.arange(len(sets)), sizes), often[element]
    owner, element = owner[kept], column[element[kept]]
    rows = np.flatnonzero(asked)
    common = np.zeros((len(rows), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width = 4096
    for first in range(0, int(often.sum()), width):
        a, b = np.searchsorted(element, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], element[a:b] - first] = 1
        common += has[rows] @ has.T
    near = 100 * common.astype(np.int64) >= percent * (sizes[rows][:, None] + sizes - common.astype(np.int64))
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    found = []
    for i, y in zip(*(a.tolist() for a in np.nonzero(near))):
        x, y = find(int(rows[i])), find(y)
        if x != y:
            root[x] = y
            found.append((ids[int(rows[i])], ids[y]))
    return found


def _compare_cells(percent: int):
    def compared(batches):
        cell, held = None, []

        def links():
            ids, asked, sets = zip(*held)
            found = joining_links(list(ids), list(sets), np.array(asked), percent) if any(asked) and len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("leader", "i", "j", "node", "asked")))
            for (*key, node, asked), shingles in zip(keys, batch["shingles"]):
                if key != cell and held:
                    yield links()
                    held = []
                cell = key
                held.append((node, asked, np.frombuffer(shingles.as_py(), np.uint64)))
        if held:
            yield links()

    return compared


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if at least ``percent`` of their shingles, of both together, are
    common to both.  A component is named after its smallest ``doc_id``; that document is kept.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "minhash")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    all_docs = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", sketch(F.col("text"), shingle).alias("own"))
                      .select("doc_id", "own.*", "text", F.monotonically_increasing_id().alias("node")), "sketches")
    filled = all_docs.where("n_shingles > 0")
    classes = stored(filled.groupBy("set_key").agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id")), "classes")
    entries = filled.join(classes.select("node"), "node", "left_semi").select("node", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    pairs = stored(entries.join(leaders, "band").where("node <> leader").select("leader", "node").distinct(), "pairs")

    # Pairs and sets grow with the corpus, so neither side of their joins is ever broadcast.
    involved = stored(pairs.select("node").union(pairs.select("leader")).distinct(), "involved")
    candidates = filled.select("node", "text").where(may_be_among(involved)(F.col("node"))).join(involved.hint("merge"), "node", "left_semi")
    sets = stored(candidates.select("node", shingle_hashes(F.col("text"), shingle).alias("shingles")), "sets")
    leading = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("led_by"))
    judged = stored(pairs.join(sets.hint("merge"), "node").join(leading.hint("merge"), "leader")
                    .select("leader", "node", alike(percent)("shingles", "led_by").alias("linked"), F.octet_length("shingles").alias("bytes")), "judged")
    links = judged.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    joined = stored(components(links), "joined")

    # Classes that no link joins to their leader, and whom else they may be near.
    named = lambda c: joined.select(F.col("id").alias(c), F.col("component_id").alias(f"{c}_in"))
    members = stored(judged.join(named("node"), "node", "left").join(named("leader"), "leader", "left")
                     .select("leader", "node", "bytes", (F.coalesce("node_in", "node") != F.coalesce("leader_in", "leader")).alias("asked")), "members")
    groups = (members.groupBy("leader").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.max("asked").alias("any")).where("any and n > 1")
              .select("leader", F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pair = lambda i, j: F.struct(F.least(i, j).alias("i"), F.greatest(i, j).alias("j"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: pair(F.col("block"), other))
    dealt = (members.join(groups, "leader").withColumn("block", block).select("leader", "node", "asked", F.inline(cells))
             .join(sets.hint("merge"), "node").repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j"))
    more = stored(dealt.mapInArrow(_compare_cells(percent), "a bigint, b bigint"), "more")
    found = stored(components(joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(more)), "found")

    named = classes.join(found, F.col("node") == F.col("id"), "left").select("set_key", "least_id", F.coalesce("component_id", "node").alias("component"))
    named = stored(named, "named")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(least, "component").select(F.col("set_key").alias("class"), F.col("component_id").alias("named"))
    component = F.when(F.col("n_shingles") > 0, F.col("named")).otherwise(F.col("doc_id"))
    return (all_docs.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("class"))
            .join(by_set, "class", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
