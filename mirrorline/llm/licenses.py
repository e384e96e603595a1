"""License scans by matching marked-up templates.

A template is a license notice with two kinds of markup:

* ``<<optional: words>>`` may be missing;
* ``<<any: n>>`` stands for up to ``n`` words of any kind (names, years).

Everything else is mandatory wording and must agree word for word; case and
punctuation don't count.  A license's text with one mandatory word changed, added or left
out is thus refused, as it may state other terms.  Each template becomes an automaton over words, which is
run from every place of the text where the template can begin.

Fixed phrases are found as well, at all their places.  Null and empty texts have
no words, no places and a score of zero.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mirrorline.llm.words import HashSet, find_words, hashes_of, slices, word_hashes

#: Label and phrase.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: The usual disclaimer of the BSD licenses; the holder's name may stand in place of "copyright holder".
BSD_DISCLAIMER = """
    This software is provided by <<any: 12>> "as is" and any express or implied warranties, including, but not limited to, the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <<any: 12>> be
    liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
    procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on
    any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any
    way out of the use of this software, even if advised of the possibility of such damage."""

BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: <<optional: 1>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. <<optional: 2>> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

ISC_DISCLAIMER = """
    The software is provided "as is" and <<any: 12>> disclaims all warranties with regard to this software including all implied
    warranties of merchantability and fitness. In no event shall <<any: 12>> be liable for any special, direct, indirect, or
    consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
    contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
    software."""

#: Label and whole license text.
LICENSES = (
    ("mit", """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
    <<optional: (including the next paragraph)>> shall be included in all copies or substantial portions of the Software.
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall <<any: 12>> be liable
    for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
    connection with the software or the use or other dealings in the software."""),
    ("bsd-2", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3", BSD_CONDITIONS + """ <<optional: 3>> Neither the name of <<any: 12>> nor the names of <<optional: its>>
    <<optional: other>> contributors may be used to endorse or promote products derived from this software without specific
    prior written permission.""" + BSD_DISCLAIMER),
    ("isc", """
    Permission to use, copy, modify, and <<optional: or>> distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""" + ISC_DISCLAIMER),
    ("0bsd", """
    Permission to use, copy, modify, and <<optional: or>> distribute this software for any purpose with or without fee is hereby
    granted.""" + ISC_DISCLAIMER),
)

#: Label, name and version of the licenses that a program's files state by a common notice.
GNU = (
    ("gpl-2", "gnu general public license", "2"),
    ("gpl-3", "gnu general public license", "3"),
    ("lgpl-2.1", "gnu lesser general public license", "2.1"),
    ("lgpl-3", "gnu lesser general public license", "3"),
    ("agpl-3", "gnu affero general public license", "3"),
)

GNU_NOTICES = tuple((label, f"{start} the {name} <<optional: as published by the free software foundation>> <<optional: either>>"
                            f" version {version} <<optional: of the license>> <<optional: or at your option any later version>>")
                    for label, name, version in GNU
                    for start in ("licensed under <<optional: the terms of>>", "redistribute it and or modify it under the terms of"))

#: Label and template.  A license's own text counts only as a whole; the notices state a license by name.
TEMPLATES = (
    *LICENSES,
    *GNU_NOTICES,
    ("mpl-2", "subject to the terms of the mozilla public license v 2.0"),
    ("apache-2", "licensed under the apache license version 2 0 <<optional: the license>>"),
    ("mit", "released under the <<optional: terms of the>> mit license"),
    ("cc-by-nc-4", "licensed under <<optional: a>> cc by nc 4 0 <<optional: international>> <<optional: license>>"),
    ("cc-by-nc-4", "licensed under <<optional: a>> <<optional: the>> creative commons attribution noncommercial 4 0 international"
                   " <<optional: license>>"),
    # Old notices list every year and several holders.
    ("all-rights-reserved", "copyright <<any: 60>> all rights reserved"),
)

ANY = None
_MARKUP = re.compile(r"<<optional:(.*?)>>|<<any: *(\d+)>>|([^<]+)", re.DOTALL)


class Automaton:
    """States are numbered along the template; ``steps`` read a word, ``jumps`` read none."""

    def __init__(self, template: str):
        self.steps: list[int | None] = []
        self.jumps: dict[int, int] = {}
        for optional, most, wording in _MARKUP.findall(template):
            begin = len(self.steps)
            if most:
                self.steps += [ANY] * int(most)
                self.jumps |= {s: len(self.steps) for s in range(begin, len(self.steps))}
            else:
                self.steps += [int(h) for h in hashes_of(optional or wording)]
                if optional:
                    self.jumps[begin] = len(self.steps)
        self.final = len(self.steps)

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that they can jump to."""
        todo, found = list(states), set(states)
        while todo:
            to = self.jumps.get(todo.pop())
            if to is not None and to not in found:
                found.add(to)
                todo.append(to)
        return found

    def first_words(self) -> list[int]:
        return [self.steps[s] for s in self.reach({0}) if s < self.final and self.steps[s] is not ANY]

    def accepts(self, words: np.ndarray) -> int:
        """How many of the leading words it takes at most; 0 if it refuses them."""
        states, longest = self.reach({0}), 0
        for n, word in enumerate(words, 1):
            states = self.reach({s + 1 for s in states if s < self.final and self.steps[s] in (ANY, int(word))})
            if self.final in states:
                longest = n
            if not states:
                break
        return longest


@lru_cache(maxsize=4)
def _compiled(phrases: tuple, templates: tuple):
    automata = [(label, Automaton(t)) for label, t in templates]
    begins: dict[int, list] = {}
    for label, a in automata:
        for word in a.first_words():
            begins.setdefault(word, []).append((label, a))
    return [(label, hashes_of(p)) for label, p in phrases], begins, HashSet(np.array(list(begins), np.uint64))


def _places(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after another."""
    at = np.flatnonzero(hashes[:len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.zeros(0, int)
    for k, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + k] == word]
    return at


def scan(texts: pa.Array, phrases: tuple = PHRASES, templates: tuple = TEMPLATES) -> list[tuple]:
    """Per text: words, places, first and last word of a place, labels of phrases, all labels, score."""
    fixed, begins, candidates = _compiled(phrases, templates)
    rows = []
    for data, offsets in slices(texts):
        words = find_words(data, offsets)
        hashes, first = word_hashes(words), words.first
        places: dict[int, list] = {}
        labels: dict[int, set] = {}
        for label, phrase in fixed:
            at = _places(hashes, phrase)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + len(phrase) <= first[text + 1]
            for i, t in zip(at[inside].tolist(), text[inside].tolist()):
                places.setdefault(t, []).append((i - int(first[t]), label))
        at = candidates.find(hashes)[0]
        for i, t in zip(at.tolist(), (np.searchsorted(first, at, "right") - 1).tolist()):
            for label, automaton in begins[int(hashes[i])]:
                if automaton.accepts(hashes[i:first[t + 1]]):
                    labels.setdefault(t, set()).add(label)
        for t, n in enumerate(words.counts().tolist()):
            own, base = places.get(t, []), {label for _, label in places.get(t, [])}
            matched = labels.get(t, set())
            rows.append((n, len(own), min(own)[0] if own else None, max(own)[0] if own else None, ",".join(sorted(base)),
                         ",".join(sorted(base | matched)), 1.0 if matched else 0.5 if base else 0.0))
    return rows


def license_notices(text: Column, phrases: tuple = PHRASES, templates: tuple = TEMPLATES) -> Column:
    """Licenses that the text states; the score is 1 for a whole template, 0.5 for a phrase alone."""
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    @F.arrow_udf("struct<n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,"
                 " labels string, score double>")
    def notices(texts: pa.Array) -> pa.Array:
        columns = list(zip(*scan(texts, phrases, templates))) or [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return notices(text)
