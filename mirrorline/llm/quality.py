"""Quality scores by compression.

Two zstandard dictionaries are trained, one on good and one on bad texts.  A text is
compressed with either: the one whose kind it resembles makes it smaller.  The
difference over the sum of both sizes, and how far the text shrinks at all, which
shows mere repetition, are calibrated to a probability by logistic regression.

Long texts are compressed in pieces of equal length, so that the dictionaries keep
their weight and no text is cut short.  Null and empty texts get the score of a text
that resembles neither kind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.samples import ACCEPT, fit_logistic, labelled_texts, logistic

#: Texts of each label that are drawn at most, and their length at most.
SAMPLE_ROWS, SAMPLE_BYTES = 3000, 50_000
PIECE = 4096
DICTIONARY_BYTES = 64 << 10
LEVEL = 1


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """Difference over sum of the sizes with either dictionary, size without one over the text's, and a bend in the latter."""
    data = (text or "").encode()
    if not data:
        return 0.0, 0.5, 0.0
    sizes = [sum(len(c.compress(data[i:i + PIECE])) - 6 for i in range(0, len(data), PIECE)) for c in map(_compressor, (good, bad, b""))]
    shrunk = min(1.0, sizes[2] / len(data))
    return (sizes[1] - sizes[0]) / (sizes[0] + sizes[1] + 20), shrunk, max(0.0, 0.3 - shrunk)


def dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or for too few texts to train on their own beginning."""
    pieces = [t.encode()[i:i + PIECE] for t in texts for i in range(0, len(t.encode()), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES] or b"\0" * 8


def fit(texts: list[tuple[str, int]]) -> QualityModel:
    """Dictionaries from two thirds of the texts, calibration on the rest."""
    train, rest = [t for i, t in enumerate(texts) if i % 3], texts[::3]
    good, bad = (dictionary([t for t, y in train if y == label]) for label in (1, 0))
    y = np.array([y for _, y in rest], float)
    if len(set(y.tolist())) < 2:
        return QualityModel(good, bad, (0.0, 0.0, 0.0, 2.0 if not len(y) or y[0] else -2.0))
    return QualityModel(good, bad, tuple(fit_logistic(np.array([features(t, good, bad) for t, _ in rest]) * 10, y, 1e-2)))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit(labelled_texts(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_BYTES))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that the text is good."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py(), model.good, model.bad) for t in texts]).reshape(-1, 3) * 10
        return pa.array(logistic(np.column_stack([x, np.ones(len(x))]) @ np.array(model.weights)))

    return scores(text)


def accepted(score: Column) -> Column:
    return score >= ACCEPT
