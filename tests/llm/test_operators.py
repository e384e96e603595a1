"""Corpus operators on small made-up texts, against brute-force versions."""

import base64
import gzip
import hashlib
import os
import random
import re
import time
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mirrorline.llm import chunks, decontaminate, jobs, licenses, pii, quality, repeats, simhash, spans, tokens, toxicity, warc
from mirrorline.session import new_run_folder

ODD = [None, "", " ", "\n\n", "a", "é", "日本 語", "x" * 70_000, "word " * 20_000, "A\tb\x0bc  d", "\x01\x02", "same text here", "same text here"]


def words(n: int, seed: int) -> list[str]:
    """Made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id bigint, text string, fingerprint string, row int")


# Token ids

def test_ids_are_those_of_the_reference_library_and_decode_to_the_text(spark, odd):
    import tiktoken
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = tokens.load_model(folder)
    coded = odd.select("doc_id", tokens.encode(F.col("text"), model).alias("e")).select("doc_id", "e.*", tokens.decode(F.col("e.ids"), model).alias("d"))
    for row in coded.collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert bytes(row.d.bytes).decode() == row.d.text == text
        assert (row.ends or [0])[-1] == len(text)
    codec = tokens.codec(model)
    mixed = "".join(chr(random.Random(1).randrange(0x20, 0x3000)) for _ in range(500)) + "<|endoftext|> don't  stop \n 12"
    assert tokens._ids(codec.encode(mixed)).tolist() == known.encode_ordinary(mixed)


def test_a_cut_character_becomes_a_replacement(spark):
    model = tokens.load_model(os.environ["TOKENIZER_DIR"])
    ids = tokens._ids(tokens.codec(model).encode("𝄞")).tolist()
    row = spark.createDataFrame([(ids[:-1],)], "ids array<int>").select(tokens.decode(F.col("ids"), model).alias("d")).first()
    assert len(ids) > 1 and row.d.text == "�"


# Archives

def test_archives_are_normalised_and_read_back(spark):
    pages = [(1, "u", "same"), (2, "u\r\nx", "same"), (3, None, None), (4, "u", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n" * 3), (6, "u", "é" * 90_000), (7, "u", "same")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    root = new_run_folder(spark, "warc")
    payload = F.coalesce("html", F.lit(""))
    revisits = lambda least: {(r.page_id, r.refers_to) for r in warc.with_revisits(table, least).collect() if r.refers_to is not None}
    assert revisits(0) == {(1, 7), (2, 7), (3, 4)}
    assert revisits(1) == {(1, 7), (2, 7)}
    records = warc.with_revisits(table, 0).select(warc.record_text(
        F.col("page_id"), F.col("url"), payload, warc.base32_sha1(payload), F.octet_length(payload), F.col("refers_to"), "2025-01-01T00:00:00Z"))
    warc.write_monolithic(records.coalesce(2), f"{root}/raw")
    warc.normalise(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{root}/raw").select("path"), root)
    index = spark.read.parquet(f"{root}/index")
    got = {int(r.record_id): r for r in warc.read_records(index, root).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id].intact and got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(got[page_id].payload) == (b"" if page_id in (1, 2, 3) else data)
    for entry in index.collect():
        store, place = warc._store(f"{root}/archives/{entry.archive}")
        with store.open_input_file(place) as f:
            f.seek(entry.offset)
            assert gzip.decompress(f.read(entry.length)).startswith(b"WARC/1.1\r\n")


def test_every_page_is_archived_whatever_its_id(spark, scratch):
    pages = [(1, "u", "same"), (1, "u", "other"), (9, "u", "same"), (None, "u", "same"), (None, None, None)]
    for rows in (pages, pages[3:], []):
        spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1).write.mode("overwrite").parquet(f"{scratch}/pages.parquet")
        found = [(r.page_id, r.payload_bytes, r.refers_to) for r in jobs.page_archives(spark, scratch).collect()]
        want = [(i, len(html or ""), 9 if (i, html) == (1, "same") else None) for i, _, html in rows]
        assert sorted(found, key=str) == sorted(want, key=str)


# Licenses

def test_templates_take_optional_and_replaceable_wording():
    a = licenses.Automaton("one <<optional: two three>> four <<any: 2>> five")
    accepts = lambda t: a.accepts(licenses.hashes_of(t))
    assert [accepts(t) for t in ("one four five", "one two three four five", "one four x y five six", "one two four five", "one four x y z five", "")] == [3, 5, 5, 0, 0, 0]


def test_license_scan_counts_places(spark, odd):
    texts = [*ODD, "Under the MIT License, under the mit-license! Released under the MIT License.", "mit license under the", "Apache License, Version 2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").select("doc_id", licenses.license_notices(F.col("text")).alias("l")).select("doc_id", "l.*").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(lower))
        at = [i for _, p in licenses.PHRASES for i in range(len(found)) if found[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(at), min(at, default=None), max(at, default=None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[len(ODD)].labels == "mit" and rows[len(ODD)].n_base == 3


@pytest.mark.parametrize("label, notice", [
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
              " the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("all-rights-reserved", "Copyright (c) 1982, 1986, 1990 The Regents of the University of California. All rights reserved."),
    ("all-rights-reserved", "Copyright (c) 1980, 1983, 1986, 1988, 1990, 1991, 1993, 1994, 1995 The Regents of the University of California. All rights reserved."),
    ("cc-by-nc-4", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software"
              " Foundation; either version 2 of the License, or (at your option) any later version."),
    ("lgpl-2.1", "modify it; redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free"
                 " Software Foundation; either version 2.1 of the License"),
    ("agpl-3", "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software"
               " Foundation, either version 3 of the License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"),
    ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
])
def test_published_notices_get_their_label(label, notice):
    [row] = licenses.scan(licenses.pa.array([notice]))
    assert row[5:] == (label, 1.0)


def filled(template: str, holder: str) -> str:
    """A license text with the holder's name in its replaceable places and without its optional words."""
    return re.sub(r"<<any: \d+>>", holder, re.sub(r"<<optional:[^>]*>>", "", template))


@pytest.mark.parametrize("label, template", licenses.LICENSES)
def test_a_license_text_counts_only_as_a_whole(label, template):
    holder = "the made-up authors and contributors"
    text, words = filled(template, holder), filled(template, "@").split()
    spoilt = [" ".join([*words[:i], "changed", *words[i + 1:]]).replace("@", holder) for i, word in enumerate(words) if word != "@"]
    commented = "\n".join(" * " + line.upper() for line in text.splitlines())
    labels = [row[5] for row in licenses.scan(licenses.pa.array(["Some words. " + text + " More.", commented, text[:-12], *spoilt]))]
    assert labels[:2] == [label, label] and not any(labels[2:])


# Classifiers

def labelled(n: int, seed: int, mark: list[str]) -> list[tuple[str, int]]:
    """Made-up texts, every third with a marked word somewhere."""
    r, rows = random.Random(seed), []
    stock = words(400, 1)
    for i in range(n):
        text = [r.choice(stock) for _ in range(r.randint(20, 200))]
        if i % 3 == 0:
            text[r.randrange(len(text))] = r.choice(mark)
        rows.append((" ".join(text), int(i % 3 == 0)))
    r.shuffle(rows)
    return rows


def test_toxicity_separates_held_out_texts(spark, odd):
    import pyarrow as pa
    model = toxicity.fit(labelled(600, 2, ["vile", "nasty", "awful"]))
    held = labelled(300, 3, ["vile", "nasty", "awful"])
    scores = toxicity.scores_of(model, pa.array([t for t, _ in held]))
    assert sum((s >= 0.7) == bool(y) for s, (_, y) in zip(scores, held)) >= 290
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(F.col("text"), model)).collect())
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(F.col("text"), toxicity.fit([]))).collect())


def test_toxicity_scores_as_the_network_was_trained():
    import numpy as np
    import pyarrow as pa
    from mirrorline.llm.words import hashes_of
    model = toxicity.fit(labelled(300, 2, ["vile"]))
    model.embeddings[1:] -= 1
    known = words(400, 1)
    texts = ["", "unseen", known[0], " ".join(known[:3]), " ".join(known[:40]), " ".join(known[:5] + ["unseen"] * 4 + known[:2]), "unseen " + known[1]]
    margins, _ = toxicity.margins(model, pa.array(texts))
    for text, margin in zip(texts, margins):
        hashes = hashes_of(text)
        at, rank = model.known.find(hashes)
        row = np.zeros(len(hashes), int)
        row[at] = rank + 1
        first = np.array([0, len(row)])
        pooled = toxicity._highest(toxicity._windows(row, first, model.embeddings[row], model.filters), first) if len(row) else np.zeros((1, len(model.bias)))
        plain = np.maximum(pooled + model.bias, 0) @ model.output[:-1] + model.output[-1]
        assert abs(plain[0] - margin) < 1e-4


def test_quality_separates_held_out_texts(spark, odd):
    texts = [(t.upper().replace(" ", "!! ") if y else t, 1 - y) for t, y in labelled(600, 4, ["x"])]
    model = quality.fit(texts[:400])
    score = spark.createDataFrame(texts[400:], "text string, y int").select("y", quality.quality_score(F.col("text"), model).alias("s"))
    assert score.where((F.col("s") >= 0.7) == (F.col("y") == 1)).count() >= 195
    for m in (model, quality.fit([]), quality.fit([("one", 1)])):
        assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(F.col("text"), m)).collect())


# Decontamination

def test_seeds_find_any_13_words_with_two_substitutions():
    for changed in combinations(range(13), 2):
        assert any(not {p + k for k in s} & set(changed) for s in decontaminate.SEEDS for p in range(13 - s[-1]))


def test_seeds_find_any_15_or_20_words_with_a_fifth_substituted():
    for n in (15, 20):
        marks = [{p + k for k in s} for s in decontaminate.SEEDS for p in range(n - s[-1])]
        assert all(any(m.isdisjoint(changed) for m in marks) for changed in combinations(range(n), n // 5))


def test_leaks_are_found_with_substitutions_and_clean_texts_are_not(spark, odd):
    item, text = words(30, 5), words(60, 6)
    changed = [w if i % 10 else "zzz" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:20] + item + text[20:])), (3, " ".join(["é"] + changed).upper()),
                                  (4, " ".join(text + item[:8])), (5, " ".join(item[:13]))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {r.row.doc_id: r.overlaps for r in decontaminate.with_overlaps(docs, benchmark).collect()}
    assert [bool(found[i]) for i in range(1, 6)] == [False, True, True, False, True]
    assert found[2][0].words == 30 and " ".join(text[:20] + item + text[20:])[found[2][0].start:found[2][0].end] == " ".join(item)
    assert decontaminate.with_overlaps(odd, benchmark.limit(0)).where(F.size("overlaps") > 0).count() == 0


def test_passages_with_substituted_words_are_found_whole(spark):
    item, longer = words(13, 20), words(20, 21)
    texts = [["zzz" if i in changed else w for i, w in enumerate(item)] for changed in combinations(range(13), 2)]
    texts += [["zzz" if i in (6, 10, 15) else w for i, w in enumerate(longer)], ["zzz" if i in (1, 6, 10, 15, 18) else w for i, w in enumerate(longer)][:13]]
    around = words(20, 22)
    docs = spark.createDataFrame([(i, " ".join(around + t + around)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(longer))], "item_id bigint, text string")
    found = {r.row.doc_id: [(o.item_id, o.agreeing, o.words) for o in r.overlaps] for r in decontaminate.with_overlaps(docs, benchmark).collect()}
    assert [found[i] for i in range(80)] == [[(1, 11, 13)]] * 78 + [[(2, 17, 20)], []]


def test_a_joined_benchmark_finds_what_a_sent_one_does(spark):
    around, item, longer = words(30, 22), words(13, 20), words(40, 21)
    texts = [around, around + item + around, around + [w if i % 7 else "zzz" for i, w in enumerate(longer)] + around, ["one", "more", "thing"],
             ["one", "more"], longer + around + longer, ["same"] * 900, item[:5], []]
    rows = [(i % 3 or None, " ".join(t), i) for i, t in enumerate(texts + texts[:3])] + [(1, None, -1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(longer)), (3, "More, thing"), (None, " ".join(["same"] * 50)), (5, None), (6, " ".join(item)), (7, "")],
                                      "item_id bigint, text string")
    found = [sorted(((r.row.digest, [tuple(o) for o in sorted(r.overlaps, key=str)]) for r in decontaminate.with_overlaps(docs, benchmark, sent_bytes=most).collect()))
             for most in (1 << 20, 0)]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    by_row = {k: [(o[0], o[2]) for o in v] for k, v in found[0]}
    assert by_row[1] == [(1, 13), (6, 13)] and by_row[2] == [(2, 39)] and by_row[3] == [(3, 2)] and by_row[6] == [(None, 50)]
    assert by_row[5] == [(2, 40), (2, 40)] and not any(by_row[k] for k in (0, 4, 7, 8, -1))
    assert {tuple(o[3:]) for k, v in found[0] if k == 6 for o in v} == {(0, 900 * 5 - 1)}


# Repeats

def test_long_repeats_go_and_the_first_stays(spark, odd):
    line, other = " ".join(words(40, 7)), " ".join(words(40, 8))
    docs = spark.createDataFrame([(3, f"{other}\n{line}."), (1, f"é {other}é\n{line}"), (2, "short line\n" + line.upper()), (4, "short line"), (5, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in repeats.removed_repeats(docs).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].kept_text == "short line\n" and rows[3].kept_text == f"{other}\n"
    assert [tuple(x)[:2] for x in rows[3].removed] == [(len(other) + 1, len(other) + len(line) + 2)]
    assert {r.doc_id for r in repeats.repeated_passages(odd).collect()} == set()
    assert repeats.removed_repeats(odd.limit(0)).count() == 0


def test_a_passage_cut_within_sentences_counts_with_its_cut_ends(spark):
    a, b, c, d = (" ".join(words(12, seed)) for seed in (30, 31, 32, 33))
    docs = spark.createDataFrame([(1, f"{a}. {b}. {c}."), (2, f"New {a}. {b}. {c} more."), (3, f"{d}. {b}. {d} again."), (4, f"x {c}. {b}. {a} y.")], "doc_id bigint, text string")
    rows = {r.doc_id: r.kept_text for r in repeats.removed_repeats(docs).collect()}
    assert rows == {2: f"New {a}.  {c} more."}


# Personal data

def test_fixed_formats_agree_with_plain_regular_expressions(spark):
    # Made-up contact data.
    texts = [None, "", "a@b.c%d@e.f x", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.255", "4111 1111 1111 1111 and 4111111111111112", "é\x01 +49 (0)30 1234-5678 a@b.co", "x@y@z.com a@b.c. @b.c",
             'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', "1" * 30_000, "a1" * 5_000, "plain words only"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.row.doc_id: r for r in pii.with_spans(docs, pii.train_pii(spark)).collect()}
    for i, t in enumerate(texts[:8]):
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, t or "") if kind != "ip" or all(int(p) < 256 for p in m[0].split("."))]
            assert [(s.start, s.end) for s in found[i].fixed if s.kind == kind] == want
    kinds = {i: [s.kind for s in r.fixed] for i, r in found.items()}
    assert kinds[4] == ["card"] and kinds[5] == ["email", "phone"] and [s.kind for s in found[7].more] == ["secret"]
    assert not found[10].fixed and not found[10].more


def test_a_secret_around_a_card_number_is_redacted_whole(spark):
    # A made-up key that holds the digits of a well-known test card.
    text = 'token = "9f86d0818a4111111111111111c7d659a2feaa0c" end'
    found = pii.with_spans(spark.createDataFrame([(text,)], "text string"), pii.train_pii(spark))
    row = found.select("fixed", "more", pii.redacted(F.col("row.text"), F.concat("fixed", "more")).alias("clean")).first()
    assert [s.kind for s in row.fixed] == ["card"] and [s.kind for s in row.more] == ["secret"]
    assert row.clean == 'token = "[SECRET]" end'


def test_a_secret_needs_no_digit_anywhere(spark):
    # A made-up password.
    docs = spark.createDataFrame([('password = "correct-horse-battery-staple"',)], "text string")
    assert [tuple(s) for s in pii.with_spans(docs, pii.train_pii(spark)).first().more] == [("secret", 12, 40)]


def test_many_addresses_cost_their_number(spark):
    # Made-up addresses.  A cost that grew with the square of their number would take 16 times as long.
    model, took = pii.train_pii(spark), []
    for n in (100, 8_000, 32_000):
        text = " ".join(f"a{i}@b.co" for i in range(n))
        begin = time.perf_counter()
        row = pii.with_spans(spark.createDataFrame([(text,)], "text string"), model).select("fixed", pii.redacted(F.col("row.text"), F.col("fixed")).alias("clean")).first()
        took.append(time.perf_counter() - begin)
        assert [(s.start, s.end) for s in row.fixed] == [m.span() for m in re.finditer(r"\S+", text)]
        assert row.clean == " ".join(["[EMAIL]"] * n)
    assert took[2] < 8 * took[1]


def test_redaction_joins_overlapping_spans(spark):
    span = lambda k, a, b: (k, a, b)
    df = spark.createDataFrame([("é0123456789", [span("b", 3, 6), span("a", 1, 4), span("c", 8, 9)]), ("none", [])], "text string, s array<struct<kind:string,start:int,end:int>>")
    assert [r[0] for r in df.select(pii.redacted(F.col("text"), F.col("s"))).collect()] == ["é[A]56[C]89", "none"]
    assert df.select(spans.disjoint(F.col("s"))).first()[0][0].end == 6


# Near-duplicates

def plain_simhash(text: str) -> int:
    found = regex.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd):
    stock = words(300, 9)
    texts = [*ODD, *(" ".join(stock[:250 + i]) for i in range(40)), *(" ".join(words(5, i)) for i in range(200))]
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    prints = {1000 - i: plain_simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            x, y = group[a], group[b]
            group = {k: min(x, y) if v in (x, y) else v for k, v in group.items()}
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(odd.limit(0), 3, 2).count() == 0


def test_long_chains_join_one_component(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (102, 100)], "a bigint, b bigint")
    assert {tuple(r) for r in simhash.components(links).collect()} == {(i, 0) for i in range(1, 60)} | {(101, 100), (102, 100)}


def test_thresholds_add_up():
    import numpy as np
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for parts in simhash.PARTS:
        groups = simhash.group_bits(1000, both, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        assert sum(simhash.allocate(1000, both, groups, 2)[1]) == 2 - parts + 1


# Chunk fingerprints

def test_chunks_survive_a_shift_and_a_half_replaced_text(spark, odd):
    a, b = " ".join(words(300, 10)), " ".join(words(300, 11))
    own = chunks.fingerprint(a)
    assert chunks.containment(own, chunks.fingerprint("new start " + a)) > 0.9
    assert 0.4 < chunks.containment(own, chunks.fingerprint(chunks.half_replaced(a, b))) < 0.65
    assert chunks.containment(own, chunks.fingerprint(b)) < 0.1
    assert chunks.containment("", "") == 1 and chunks.containment(own, "") == 0


def test_every_document_meets_the_next(spark, odd):
    ids = random.Random(4).sample(range(-500, 10_000), 300)
    docs = spark.createDataFrame([(i, f"text {i} é" * (i % 7)) for i in ids], "doc_id bigint, text string")
    text = {i: f"text {i} é" * (i % 7) for i in ids}
    order = sorted(ids, reverse=True)
    rows = chunks.fingerprints_and_edits(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    following = dict(zip(order, order[1:] + order[:1]))
    for r in rows:
        edited = chunks.half_replaced(text[r.doc_id], text[following[r.doc_id]])
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.n_chars == len(text[r.doc_id]) and r.near_next == chunks.containment(r.fingerprint, chunks.fingerprint(text[following[r.doc_id]]))
    assert chunks.fingerprints_and_edits(odd).count() == len(ODD)
    for few in ([5, 4, None], [None], [None, None, None], [7]):
        table = spark.createDataFrame([(i, "some text") for i in few], "doc_id bigint, text string")
        assert sorted((r.doc_id for r in chunks.fingerprints_and_edits(table).collect()), key=str) == sorted(few, key=str)
    assert chunks.fingerprints_and_edits(odd.limit(0)).count() == 0
