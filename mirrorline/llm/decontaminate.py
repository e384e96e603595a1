"""Benchmark decontamination with spaced seeds.

A seed is a mask over consecutive words: marked positions must agree, the others
may differ.  Hashes of the marked words of every benchmark passage are looked up
at every position of every text.  A hit fixes how text and passage align; the
aligned words are then compared one by one, and the longest stretch with few enough
substitutions counts if it has enough words.  Stretches of one passage that overlap
in the text are one.

A benchmark of bounded size is sent to the tasks, so texts are never shuffled.  Beyond
that its hashes are joined with those of the texts, and only texts and passages that
share one are compared.

Null and empty texts overlap nothing.  Passages with fewer words than a stretch
needs are compared whole; those shorter than the shortest seed must agree in every word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.words import HashSet, Words, code_points, find_words, hashes_of, mixed, slices, word_hashes
from mirrorline.operators.skew import skew_join

#: Marked positions.  Together they find any 13 to 25 words of which up to a fifth is substituted.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 6))
#: The seeds, and for passages too short for them a mask of all their words.
MASKS = SEEDS + tuple(tuple(range(n)) for n in range(1, SEEDS[0][-1] + 1))
MIN_WORDS = 13
MIN_AGREEING = 0.8
#: Bytes of benchmark text that are sent to the tasks at most.
SENT_BYTES = 16 << 20
OVERLAPS = "array<struct<item_id bigint, agreeing int, words int, start int, end int>>"


def seed_hashes(words: np.ndarray, seed: tuple) -> np.ndarray:
    """Hash of the marked words at each position where the seed fits."""
    n = max(0, len(words) - seed[-1])
    out = np.full(n, seed[-1], np.uint64)
    for k in seed:
        out = (out ^ words[k:k + n]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return mixed(out)


def marks(mask: tuple, passage: np.ndarray) -> bool:
    """Whether a passage is looked up by this mask."""
    return mask in SEEDS or len(passage) == len(mask)


class Benchmark:
    """Passages by the hashes of their seeds."""

    def __init__(self, passages: tuple):
        self.words = [(i, hashes_of(t or "")) for i, t in passages]
        self.seeds = []
        for seed in MASKS:
            rows = [(h, p, j) for p, (_, w) in enumerate(self.words) if marks(seed, w) for j, h in enumerate(seed_hashes(w, seed).tolist())]
            if not rows:
                continue
            hashes = np.array([r[0] for r in rows], np.uint64)
            order = np.argsort(hashes, kind="stable")
            where = np.array([r[1:] for r in rows], np.int64).reshape(-1, 2)[order]
            known = HashSet(hashes)
            self.seeds.append((seed, known, where, np.searchsorted(hashes[order], known.sorted), np.searchsorted(hashes[order], known.sorted, "right")))

    def alignments(self, words: np.ndarray, owner: np.ndarray) -> set[tuple[int, int, int]]:
        """Text, passage, and the word of the slice at which the passage would begin."""
        found = set()
        for seed, known, where, begin, end in self.seeds:
            at, rank = known.find(seed_hashes(words, seed))
            for i, r in zip(at.tolist(), rank.tolist()):
                if owner[i] == owner[i + seed[-1]]:
                    found.update((int(owner[i]), int(p), i - int(j)) for p, j in where[begin[r]:end[r]])
        return found


def longest_stretch(agree: np.ndarray, min_words: int, least: float = MIN_AGREEING) -> tuple[int, int]:
    """Begin and end of the longest stretch in which at least the share ``least`` of the words agrees.

    Words at its ends that differ are left out as long as ``min_words`` stay.
    """
    total = np.concatenate([[0.0], np.cumsum(agree - least)])
    # A stretch has the share if the running sum is no lower at its end than at its begin; the slack is for rounding.
    begins = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-6)
    end = int(np.argmax(np.arange(len(total)) - begins))
    begin = int(begins[end])
    while end - begin > min_words and not agree[end - 1]:
        end -= 1
    while end - begin > min_words and not agree[begin]:
        begin += 1
    return begin, end


@lru_cache(maxsize=2)
def _benchmark(passages: tuple) -> Benchmark:
    return Benchmark(passages)


def overlaps(words: Words, benchmark: Benchmark, min_words: int) -> dict[int, list[tuple]]:
    """Per text of the slice: passage id, agreeing words, compared words, start and end in characters."""
    hashes, found = word_hashes(words), {}
    for text, p, begin in benchmark.alignments(hashes, words.owner()):
        item, passage = benchmark.words[p]
        a, b = max(begin, int(words.first[text])), min(begin + len(passage), int(words.first[text + 1]))
        agree = hashes[a:b] == passage[a - begin:b - begin]
        least = min(min_words, len(passage))
        i, j = longest_stretch(agree, least)
        if j - i >= least:
            found.setdefault(text, []).append((item, a + i, a + j, int(agree[i:j].sum()), j - i))
    return {text: _in_characters(words, text, _merged(stretches)) for text, stretches in found.items()}


def _merged(stretches: list[tuple]) -> list[tuple]:
    """Stretches of one passage that overlap as one: it covers them all and has the counts of the closest."""
    out: list[tuple] = []
    for item, begin, end, agreeing, compared in sorted(stretches, key=lambda x: (x[0] is None, x)):
        if out and out[-1][0] == item and begin < out[-1][2]:
            _, first, last, *best = out.pop()
            begin, end = first, max(last, end)
            agreeing, compared = max(tuple(best), (agreeing, compared), key=lambda x: (x[0], -x[1]))
        out.append((item, begin, end, agreeing, compared))
    return out


def _in_characters(words: Words, text: int, stretches: list[tuple]) -> list[tuple]:
    begin = int(words.texts[text])
    data = words.data[begin:words.texts[text + 1]]
    place = lambda byte: code_points(data, int(byte) - begin)
    return [(item, agreeing, compared, place(words.starts[i]), place(words.ends[j - 1])) for item, i, j, agreeing, compared in stretches]


def _as_arrow(rows: list[list[tuple]]) -> pa.Array:
    each = pa.struct([("item_id", pa.int64()), *((k, pa.int32()) for k in ("agreeing", "words", "start", "end"))])
    return pa.array([[dict(zip(("item_id", "agreeing", "words", "start", "end"), x)) for x in row] for row in rows], pa.list_(each))


def benchmark_overlaps(text: Column, passages: tuple, min_words: int = MIN_WORDS) -> Column:
    """Array of the passages (id, text) that the text overlaps; empty for clean texts."""

    @F.arrow_udf(OVERLAPS)
    def overlapping(texts: pa.Array) -> pa.Array:
        rows, known = [], _benchmark(passages)
        for data, offsets in slices(texts):
            found = overlaps(find_words(data, offsets), known, min_words)
            rows += [found.get(t, []) for t in range(len(offsets) - 1)]
        return _as_arrow(rows)

    return overlapping(text)


def masked_hashes(text: Column, masks: list[int], passages: bool) -> Column:
    """Distinct hashes of a text under each of the numbered masks; of passages only those they are looked up by."""

    @F.arrow_udf("array<struct<mask int, hash bigint>>")
    def hashed(texts: pa.Array) -> pa.Array:
        numbers, hashes, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [0]
        for data, offsets in slices(texts):
            words = find_words(data, offsets)
            every = word_hashes(words)
            for t in range(len(offsets) - 1):
                own = every[words.first[t]:words.first[t + 1]]
                found = [(m, np.unique(seed_hashes(own, MASKS[m]))) for m in masks if not passages or marks(MASKS[m], own)]
                numbers += [np.full(len(h), m, np.int32) for m, h in found]
                hashes += [h.view(np.int64) for _, h in found]
                ends.append(ends[-1] + sum(len(h) for _, h in found))
        pairs = pa.StructArray.from_arrays([np.concatenate(numbers), np.concatenate(hashes)], ["mask", "hash"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return hashed(text)


def joined_overlaps(docs: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """As ``with_overlaps``, for a benchmark of any size: hashes are joined as tables, then each pair is compared."""

    @F.arrow_udf(OVERLAPS)
    def compared(texts: pa.Array, items: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for k, (item, other) in enumerate(zip(items.to_pylist(), others.to_pylist())):
            (data, offsets), = slices(texts.slice(k, 1))
            rows.append(overlaps(find_words(data, offsets), Benchmark(((item, other),)), min_words).get(0, []))
        return _as_arrow(rows)

    # Equal texts overlap the same passages, so a text goes by its digest, whatever its document's id.
    rows = docs.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"))
    passages = passages.where(F.col("text").isNotNull()).select("item_id", F.col("text").alias("passage"), F.sha2("text", 256).alias("of"))
    sought = passages.select("of", F.inline(masked_hashes(F.col("passage"), list(range(len(MASKS))), True))).distinct()
    masks = sorted(r.mask for r in sought.select("mask").distinct().collect())
    texts = rows.where(F.col("digest").isNotNull()).select("digest", F.col("row.text").alias("text"))
    pairs = texts.select("digest", F.inline(masked_hashes(F.col("text"), masks, False))).join(sought, ["mask", "hash"]).select("digest", "of").distinct()
    once = texts.join(pairs.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    found = pairs.join(once, "digest").join(passages, "of").select("digest", F.explode(compared("text", "item_id", "passage")).alias("overlap"))
    found = found.groupBy(F.col("digest").alias("found")).agg(F.sort_array(F.collect_list("overlap")).alias("overlaps"))
    return skew_join(rows, found, "digest", "found", "left").select("row", F.coalesce("overlaps", F.array().cast(OVERLAPS)).alias("overlaps"))


def with_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """``row``, the document's columns, and ``overlaps``, what it shares with the benchmark."""
    passages = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    if (passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > sent_bytes:
        return joined_overlaps(docs, passages, min_words)
    known = tuple((r.item_id, r.text) for r in passages.orderBy("item_id", "text").collect())
    return docs.select(F.struct("*").alias("row"), benchmark_overlaps(F.col("text"), known, min_words).alias("overlaps"))
