"""Bounded samples of labelled texts, and the calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A score from here on counts as label 1.
ACCEPT = 0.7


def remainder(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_bytes: int) -> list[tuple[str, int]]:
    """At most ``rows`` texts of each label, drawn by a hash of their ids, in a fixed order.

    Texts of more than ``max_bytes`` bytes and null texts or labels are left out, which bounds what the
    driver holds to twice ``rows`` times ``max_bytes``.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y"))
    drawn = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, max_bytes))
    return [(r[0], r[1]) for r in texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("id")).orderBy(F.xxhash64("id"), "id").select("text", "y").collect()]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def best_threshold(margin: np.ndarray, y: np.ndarray) -> float:
    """Midway in the gap between two margins that makes the fewest mistakes; the widest such gap."""
    order = np.argsort(margin, kind="stable")
    m, y = margin[order], y[order]
    edges = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([[0], np.cumsum(1 - y[::-1])])[::-1]
    gaps = np.diff(edges)
    at = max(range(len(gaps)), key=lambda i: (gaps[i] > 0, -wrong[i], gaps[i]))
    return float((edges[at] + edges[at + 1]) / 2)
