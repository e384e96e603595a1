"""Periodic runs, shared shingles and conversation prefixes on small made-up rows, against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mirrorline.llm import minhash, periodic, prefixes

ODD = [None, "", " ", "\n\n", "a", "é", "日本 語", "x" * 70_000, "word " * 20_000, "A\tb\x0bc  d", "same text here", "same text here"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Periodic runs

def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - lag:
            j = i
            while j < len(words) - lag and words[j] == words[j + lag]:
                j += 1
            if j + lag - i >= max(24, 3 * lag):
                found.setdefault((i, j + lag), lag)
            i = j + (i == j)
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


def looping(seed: int) -> list[str]:
    r = random.Random(seed)
    words = [str(r.randrange(r.choice([1, 2, 3, 50]))) for _ in range(r.choice([0, 1, 23, 24, 80, 200]))]
    for _ in range(r.randrange(4) if words else 0):
        at, period = r.randrange(len(words)), r.choice([1, 2, 7, 8, 9, 20])
        for i in range(at + period, min(len(words), at + r.randrange(1, 100))):
            words[i] = words[i - period]
    return words


def fibonacci_words(n: int) -> list[str]:
    a, b = ["a"], ["b"]
    while len(b) < n:
        a, b = b, b + a
    return b


def test_runs_are_those_of_a_plain_scan():
    texts = [*map(looping, range(600)), fibonacci_words(1000)]
    for joined in (" ".join, lambda w: "".join(f"\n{x} " for x in w)):
        for words, (n, runs, collapsed) in zip(texts, periodic.scan(pa.array([joined(w) for w in texts]))):
            kept = [True] * len(words)
            want = plain_runs(words)
            for start, length, period in want:
                kept[start + period:start + length] = [False] * (length - period)
            assert (n, runs) == (len(words), want)
            assert collapsed == " ".join(w for w, k in zip(words, kept) if k)


def test_run_report_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD, "a b c " * 9 + "x " + "d " * 27])], "doc_id bigint, text string, runs int")
    rows = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert [i for i, r in rows.items() if r.n_runs] == [8, len(ODD)]
    assert tuple(rows[8])[1:6] == (1, 0, 20_000, 1, 20_000_000)
    assert tuple(rows[len(ODD)])[1:6] == (2, 28, 27, 1, 27_000)
    assert rows[0].start is None and rows[0].collapsed_sha256 == rows[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic.run_report(docs.limit(0)).count() == 0


# Shared shingles

def plain_groups(texts: dict[int, str | None], shingle: int, percent: int) -> set[tuple]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((group[a], group[b]))
            group = {k: x if v == y else v for k, v in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_groups_are_those_of_all_pairs(spark):
    r = random.Random(2)
    base, texts = [f"w{r.randrange(500)}" for _ in range(120)], list(ODD)
    for _ in range(150):
        words = list(base)
        for _ in range(r.randrange(14)):
            words[r.randrange(len(words))] = f"w{r.randrange(500)}"
        texts.append(" ".join(words))
    texts += [" ".join(r.choice("aBc") for _ in range(r.randrange(9))) for _ in range(100)]
    ids = r.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id bigint, text string, shingles string")
    assert {tuple(row) for row in minhash.near_duplicates(docs, 4, 80).collect()} == plain_groups(dict(zip(ids, texts)), 4, 80)
    assert minhash.near_duplicates(docs.limit(0), 4, 80).count() == 0


def test_repeated_and_missing_ids_stay(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None), (7, "other words of its own here")], "doc_id bigint, text string")
    rows = sorted((tuple(r) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False), (7, 2, 7, True)], key=str)


def test_signatures_estimate_the_similarity():
    r = np.random.RandomState(1)
    for n in (10, 200, 3000):
        elements = r.randint(0, 1 << 62, n).astype(np.uint64)
        cut = n // 10
        both = np.concatenate([elements[cut:], elements[:n - cut]])
        a, b = minhash.signatures(both, np.repeat([0, 1], n - cut), 2)
        assert abs((a == b).mean() - (n - 2 * cut) / n) < 0.15


def test_block_comparison_leaves_out_links_that_join_nothing():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 2, 4, 50, 52, 500)]
    found = minhash.joining_links(list(range(6)), sets, np.ones(6, bool), 80)
    assert len(found) == 3 and {tuple(sorted(f)) for f in found} <= {(0, 1), (0, 2), (1, 2), (3, 4)}


# Conversation prefixes

def plain_trie(conversations: list[tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations:
        turns = [(a or "", b or "") for a, b in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    least = lambda node: min((c for c, _ in members[node] if c is not None), default=None)
    ends = lambda node: ",".join(str(c) for c in sorted(c for c, n in members[node] if n == len(node) and c is not None))
    return {(least(n), len(n), least(n[:-1]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
            for n in members}


# Made-up turns.
TURNS = [("user", "a"), ("user", "bé"), ("assistant", "a"), (None, None), ("user", "x" * 50)]


@pytest.mark.parametrize("n, kinds, copies", [(1, 2, 0), (60, 2, 0), (200, 5, 0), (100, 3, 300), (50, 0, 0)])
def test_trie_is_that_of_all_prefixes(spark, n, kinds, copies):
    r = random.Random(n)
    rows = [(3 * i - 20, [r.choice(TURNS[:kinds]) for _ in range(r.choice([0, 1, 2, 3, 6]) if kinds else 0)]) for i in range(n)]
    rows += [(5000 + i, TURNS[:1] * 3) for i in range(copies)] + [(None, None), (-20, TURNS[:1])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id bigint, turns array<struct<role:string,text:string>>, path string")
    found = [tuple(row) for row in prefixes.prefix_trie(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows)


def test_turns_are_put_in_order_and_an_empty_table_has_no_trie(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 0, "user", "z")], "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.in_order(turns).collect()} == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("user", "z")]}
    assert prefixes.prefix_trie(prefixes.in_order(turns.limit(0))).count() == 0
