"""Toxicity scores by a convolutional network over hashed words.

Words are hashed, and hashes that the training texts hold often enough have an
embedding; all others share one of zeros.  Filters of several widths run over the
embedded words, the maximum over the whole text is taken for each, and a logistic
unit weighs them.  The network is trained in numpy.

Languages differ in how strongly their toxic words register, so each has its own
threshold.  A text's language is read off its function words.  Scores are shifted so
that the threshold of every language lies at the same score.

Null and empty texts get the score of a text of unknown words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.samples import ACCEPT, best_threshold, labelled_texts, logistic
from mirrorline.llm.words import HashSet, find_words, hashes_of, slices, word_hashes

#: Texts of each label that are drawn at most, and their length at most.
SAMPLE_ROWS, SAMPLE_BYTES = 2000, 20_000
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 6
MIN_TEXTS = 2
#: Positive texts that a language needs for a threshold of its own.
MIN_POSITIVE = 8
FUNCTION_WORDS = {
    "de": "der die das und ist nicht mit von ein",
    "en": "the of and to in is that was for",
    "es": "el los que en una por del las es",
    "fr": "le les des et est un une du pour",
}


@dataclass
class ToxicityModel:
    known: HashSet
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    languages: np.ndarray
    thresholds: np.ndarray


def _windows(rows: np.ndarray, first: np.ndarray, x: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """Value of each filter at each word; past the text's end a filter sees zeros."""
    after = np.repeat(first[1:], np.diff(first)) - np.arange(len(rows))
    out = []
    for kernel in filters:
        value = x @ kernel[0]
        for k in range(1, len(kernel)):
            more = np.zeros_like(value)
            more[:-k] = (x @ kernel[k])[k:]
            more[after <= k] = 0
            value += more
        out.append(value)
    return np.concatenate(out, axis=1)


def _highest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Maximum over each text's words, zero for texts without words."""
    out = np.zeros((len(first) - 1, values.shape[1]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.maximum.reduceat(values, first[full], axis=0)
    return out


def margins(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Output of the network before the threshold, and the number of the language."""
    # A filter's value is a sum over its words, so each word's share is looked up, not computed.
    shares = [[model.embeddings @ step for step in kernel] for kernel in model.filters]
    outputs, languages = [], []
    for data, offsets in slices(texts):
        words = find_words(data, offsets)
        hashes, first = word_hashes(words), words.first
        at, rank = model.known.find(hashes)
        # Where no word is known every filter gives zero, so only the surroundings of known words are worked out.
        owner = np.searchsorted(first, at, "right") - 1
        pooled = []
        for kernel in shares:
            best = np.full((len(first) - 1, FILTERS), -np.inf, np.float32)
            seen = np.zeros(len(hashes) + 1, np.int64)
            row = np.zeros(len(hashes) + len(kernel), np.int32)
            row[at] = rank + 1
            for back in range(len(kernel)):
                begin = at - back
                fits = (begin >= 0) & (begin >= first[owner])
                b, o = begin[fits], owner[fits]
                seen[b + 1] = 1
                value = np.zeros((len(b), FILTERS), np.float32)
                for k, share in enumerate(kernel):
                    value += np.where((b + k < first[o + 1])[:, None], share[row[b + k]], 0)
                starts = np.flatnonzero(np.diff(o, prepend=-1))
                if len(starts):
                    best[o[starts]] = np.maximum(best[o[starts]], np.maximum.reduceat(value, starts, axis=0))
            # Zero is among the values of texts with other places, and stands for texts without words.
            places = np.cumsum(seen)[first]
            others = (np.diff(places) < np.diff(first)) | (np.diff(first) == 0)
            best[others] = np.maximum(best[others], 0)
            pooled.append(best)
        outputs.append(np.maximum(np.concatenate(pooled, axis=1) + model.bias, 0) @ model.output[:-1] + model.output[-1])
        kinds = len(FUNCTION_WORDS) + 1
        votes = np.bincount(owner * kinds + model.languages[rank + 1], minlength=(len(first) - 1) * kinds).reshape(-1, kinds).astype(float)
        votes[:, 0] = 0.5
        languages.append(votes.argmax(1))
    return np.concatenate([*outputs, np.zeros(0)]), np.concatenate([*languages, np.zeros(0, int)]).astype(int)


def fit(texts: list[tuple[str, int]], rounds: int = 12, rate: float = 0.02) -> ToxicityModel:
    """Train on three quarters of the texts, set the thresholds on the rest."""
    train, rest = [t for i, t in enumerate(texts) if i % 4], texts[::4]
    random = np.random.RandomState(5)
    hashed = [hashes_of(t) for t, _ in train]
    y = np.array([y for _, y in train], np.float32)
    marks = {int(h): i for i, w in enumerate(FUNCTION_WORDS.values(), 1) for h in hashes_of(w)}
    distinct = [np.unique(h) for h in hashed] + [np.zeros(0, np.uint64)]
    values, counts = np.unique(np.concatenate(distinct), return_counts=True)
    positive = np.concatenate([d for d, label in zip(distinct, y) if label] + [np.zeros(0, np.uint64)])
    toxic = np.zeros(len(values))
    np.add.at(toxic, np.searchsorted(values, positive), 1)
    often = counts >= MIN_TEXTS
    known = HashSet(np.concatenate([values[often], np.array(list(marks), np.uint64)]))
    vectors = np.zeros((len(known.sorted) + 1, DIMENSIONS), np.float32)
    vectors[1:, 1:] = random.normal(0, 0.05, (len(known.sorted), DIMENSIONS - 1))
    # The first dimension begins as the word's log odds to stand in a toxic text, drawn towards none.
    odds = np.log((toxic + 1) / (y.sum() + 2)) - np.log((counts - toxic + 1) / (len(y) - y.sum() + 2))
    vectors[1 + np.searchsorted(known.sorted, values[often]), 0] = np.maximum(odds[often], -1)
    languages = np.zeros(len(known.sorted) + 1, int)
    for h, i in marks.items():
        languages[1 + np.searchsorted(known.sorted, np.uint64(h))] = i
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[0, 0, 0] = 1
    size = FILTERS * len(WIDTHS)
    bias, output = np.zeros(size, np.float32), np.full(size + 1, 0.1, np.float32)
    output[-1] = -1
    model = ToxicityModel(known, vectors, filters, bias, output, languages, np.zeros(len(FUNCTION_WORDS) + 1))

    rows = []
    for h in hashed:
        row = np.zeros(len(h), np.int32)
        at, rank = known.find(h)
        row[at] = rank + 1
        rows.append(row)
    weight = np.where(y == 1, len(y) / (2 * max(y.sum(), 1)), len(y) / (2 * max(len(y) - y.sum(), 1)))
    dense = [*filters, bias, output]
    squares = [np.full_like(d, 1e-4) for d in dense] + [np.full(len(vectors), 1e-4, np.float32)]
    for _ in range(rounds if len(set(y.tolist())) == 2 else 0):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            _step(model, [rows[i] for i in batch], y[batch], weight[batch], dense, squares, rate)
    if rest:
        margin, language = margins(model, pa.array([t for t, _ in rest], pa.string()))
        labels = np.array([y for _, y in rest])
        model.thresholds[:] = best_threshold(margin, labels)
        for i in range(1, len(FUNCTION_WORDS) + 1):
            own = language == i
            if MIN_POSITIVE <= labels[own].sum() < own.sum():
                model.thresholds[i] = best_threshold(margin[own], labels[own])
    return model


def _step(model: ToxicityModel, rows: list, y: np.ndarray, weight: np.ndarray, dense: list, squares: list, rate: float) -> None:
    """One descent step on a few texts; only the words at the maxima have a share in it."""
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(int)
    row = np.concatenate(rows)
    x = model.embeddings[row]
    values = _windows(row, first, x, model.filters)
    pooled = _highest(values, first) + model.bias
    hidden = np.maximum(pooled, 0)
    error = ((logistic(hidden @ model.output[:-1] + model.output[-1]) - y) * weight / len(y)).astype(np.float32)
    slopes = [np.zeros_like(d) for d in dense]
    slopes[-1][:-1], slopes[-1][-1] = hidden.T @ error, error.sum()
    back = error[:, None] * model.output[:-1] * (pooled > 0)
    slopes[-2][:] = back.sum(0)
    touched: dict[int, np.ndarray] = {}
    for t in np.flatnonzero(np.diff(first)):
        best = values[first[t]:first[t + 1]].argmax(0) + first[t]
        for f in np.flatnonzero(back[t]):
            kernel, own = divmod(int(f), FILTERS)
            for k in range(min(WIDTHS[kernel], first[t + 1] - best[f])):
                word = best[f] + k
                slopes[kernel][k, :, own] += back[t, f] * x[word]
                if row[word]:
                    touched[row[word]] = touched.get(row[word], 0) + back[t, f] * model.filters[kernel][k, :, own]
    for d, s, q in zip(dense, slopes, squares):
        q += s * s
        d -= rate * s / np.sqrt(q)
    if touched:
        at, slope = np.fromiter(touched, int), np.array(list(touched.values()), np.float32)
        squares[-1][at] += (slope ** 2).mean(1)
        model.embeddings[at] -= rate * slope / np.sqrt(squares[-1][at])[:, None]


def scores_of(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    margin, language = margins(model, texts)
    return logistic(margin - model.thresholds[language] + np.log(ACCEPT / (1 - ACCEPT)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit(labelled_texts(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_BYTES))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely the text is toxic; ``ACCEPT`` is the threshold in every language."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(scores_of(model, texts))

    return scores(text)
