"""SimHash near-duplicates by the generalised pigeonhole principle.

A fingerprint's 64 bits are dealt into a few parts, bits that go together into the
same part.  If the parts' thresholds add up to the allowed distance less the number
of parts plus one, two fingerprints within that distance agree to within the
threshold in at least one part.  Which thresholds, and how many parts, follows from
a dynamic programme over the estimated number of candidates: a threshold of minus one
skips a part, zero needs equal bits, and more probes the neighbours of its bits.

Only distinct fingerprints are probed, each with its smallest document id, so copies
make no pairs.  Candidates are verified by their full distance, and linked classes
are joined into components.

Words are separated by ASCII white space and A-Z lower-cased; shingles of fewer words
than asked for are the whole text; without words the fingerprint is zero.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from mirrorline.llm.words import NOT_SPACE, find_words, slices
from mirrorline.session import materialize

BITS = 64
PARTS = (2, 3, 4)
#: Bits of each byte value, the highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def majority_bits(digests: bytes) -> int:
    """The bits set in over half of the 8-byte digests, as a signed integer."""
    n = len(digests) // 8
    places = np.frombuffer(digests, np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts[:, :, None] * BYTE_BITS).sum(1).ravel() * 2 > n
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def text_fingerprints(texts: pa.Array, shingle: int) -> list[int]:
    out = []
    for data, offsets in slices(texts):
        words = find_words(data, offsets, NOT_SPACE)
        # Words joined by single spaces: each word moves left by what was dropped before it.
        length = words.ends - words.starts + 1
        begin = np.cumsum(length) - length
        joined = np.full(int(length.sum()), 32, np.uint8)
        kept = NOT_SPACE[words.data]
        target = np.ones(len(joined), bool)
        target[begin + length - 1] = False
        joined[target] = words.data[kept]
        joined, ends = joined.tobytes(), begin + length - 1
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if a == b:
                out.append(0)
                continue
            last = min(a + shingle, b) - 1
            spans = zip(begin[a:b - (last - a)].tolist(), ends[last:b].tolist())
            out.append(majority_bits(b"".join([xxh64_digest(joined[i:j], 42) for i, j in spans])))
    return out


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts, shingle), pa.int64())

    return fingerprints(text)


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each two bits are both set."""

    def both_set(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)
            total, n = total + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()), pa.array([*total.ravel().astype(int).tolist(), n], pa.int64())], ["pair", "n"])

    rows = fingerprints.mapInArrow(both_set, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for pair, n in rows:
        counts[pair] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, each grown by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (sum(related[b, c] for c in left if c != b), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (sum(related[b, c] for c in group), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def chance_within(agree: list[float], most: int) -> float:
    """Chance that at most ``most`` of the bits differ, given each bit's chance to agree."""
    row = [1.0] + [0.0] * most
    for p in agree:
        row = [row[d] * p + (row[d - 1] * (1 - p) if d else 0.0) for d in range(most + 1)]
    return sum(row)


def allocate(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one a part, by probes and expected candidates; with their cost."""
    share = np.diag(both) / max(n, 1)
    agree = share ** 2 + (1 - share) ** 2
    best = {0: (0.0, [])}
    for group in groups:
        costs = {-1: 0.0}
        for t in range(distance + 1):
            probes = sum(len(list(combinations(group, k))) for k in range(t + 1))
            costs[t] = n * (1.0 + probes) + n * n * chance_within([agree[b] for b in group], t)
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in costs.items():
                option = (cost + more, [*chosen, t])
                after[used + t] = min(after.get(used + t, option), option)
        best = after
    return best[distance - len(groups) + 1]


def linked(classes: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of class ids whose fingerprints differ in at most ``distance`` bits."""
    n, both = bit_statistics(classes.select("fingerprint"))
    plans = [(allocate(n, both, groups, distance), groups) for groups in (group_bits(n, both, m) for m in PARTS)]
    (_, thresholds), groups = min(plans, key=lambda p: p[0][0])
    masks, probes = [], []
    for part, (group, most) in enumerate(zip(groups, thresholds)):
        # Bit 0 of the statistics is the fingerprint's highest.
        signed = lambda bits: int(np.array(sum(1 << (63 - b) for b in bits), np.uint64).astype(np.int64))
        if most >= 0:
            masks.append((part, signed(group)))
        probes += [(part, signed(group), signed(flips)) for k in range(most + 1) for flips in combinations(group, k)]
    pack = lambda names, rows: F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(k) for k, v in zip(names, r)]) for r in rows])
    entries = classes.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.inline(pack(("part", "mask"), masks)))
    asked = classes.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.inline(pack(("part", "mask", "flips"), probes)))
    entries = entries.select("b", "fb", "part", F.col("fb").bitwiseAND(F.col("mask")).alias("key"))
    asked = asked.select("a", "fa", "part", F.col("fa").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flips")).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance)
    return asked.join(entries, (asked.part == entries.part) & (asked.key == entries.key) & near).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it is linked to over any number of links.

    In each round every node's larger neighbours, then its smaller ones, are tied to the
    smallest id seen, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u")
        edges = materialize(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(down.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("u").agg(F.min("v").alias("component_id")).select(F.col("u").alias("id"), "component_id")
        before = state


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Rows with the same id are the same document, whose texts should agree.  A class of
    documents without any id has no component id.
    """
    prints = materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), simhash(F.col("text"), shingle).alias("fingerprint")))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(linked(classes.where("id is not null"), distance))
    named = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
