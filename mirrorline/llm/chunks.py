"""Document fingerprints from content-defined chunks.

A gear hash runs over the text's bytes: it forgets what lies more than 32 bytes
back, so the same passage has the same cutting points wherever it stands.
Chunking is normalised: before the usual chunk length a cut needs more zero bits
than after it, which keeps lengths close together.  The fingerprint is the set of
chunk digests, each with the chunk's length; of two documents, the shared length
over the smaller document's length says how far one contains the other.

A null or empty text has the fingerprint ``''``.  Two empty texts are alike (1);
an empty and another text are not (0).
"""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.neighbours import in_ranges

#: Bytes: no cut before the least, a cut at the most, and easier cuts from the usual length on.
LEAST, USUAL, MOST = 8, 24, 96
#: Low bits that must be zero for a cut, before and after the usual length.
STRICT, EASY = 6, 3
#: A fixed random number for each byte.
GEAR = np.random.RandomState(7).randint(0, 1 << 32, 256, dtype=np.uint32)

RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' numbers, each shifted by its distance."""
    out, step = GEAR[data], 1
    while step < 32:
        shifted = out[:-step] << np.uint32(step)
        out = out.copy()
        out[step:] += shifted
        step *= 2
    return out


def cuts(data: np.ndarray) -> list[int]:
    """Ends of the chunks."""
    # The highest bits depend on the most bytes.
    top = gear_hashes(data)
    easy = np.flatnonzero(top >> np.uint32(32 - EASY) == 0)
    strict = easy[top[easy] >> np.uint32(32 - STRICT) == 0]
    easy, strict, ends, begin, n = easy.tolist(), strict.tolist(), [], 0, len(data)
    i = j = 0
    while begin < n:
        end = min(begin + MOST, n)
        while j < len(strict) and strict[j] < begin + LEAST:
            j += 1
        if j < len(strict) and strict[j] < begin + USUAL:
            end = min(end, strict[j] + 1)
        else:
            while i < len(easy) and easy[i] < begin + USUAL:
                i += 1
            if i < len(easy):
                end = min(end, easy[i] + 1)
        ends.append(end)
        begin = end
    return ends


def fingerprint(text: str) -> str:
    """Sorted distinct chunks, ten hexadecimal digits each: digest and length."""
    data, begin, found = text.encode(), 0, set()
    for end in cuts(np.frombuffer(data, np.uint8)):
        found.add(f"{crc32(data[begin:end]):08x}{end - begin:02x}")
        begin = end
    return "".join(sorted(found))


def containment(a: str, b: str) -> float:
    """Shared length over the smaller total length, 0 to 1."""
    if not a or not b:
        return float(a == b)
    x, y = ({f[i:i + 10] for i in range(0, len(f), 10)} for f in (a, b))
    length = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    return length(x & y) / min(length(x), length(y))


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(batches):
    """Per document of a range: its fingerprint, its edited text's, and how near it is to that and to the next document."""
    first, held, rows, size = None, None, [], 0
    columns = [f.name for f in RESULT]
    for batch in batches:
        for doc_id, text, part, copied in zip(*(batch.column(c) for c in ("doc_id", "text", "part", "copied"))):
            text = text.as_py() or ""
            current = (doc_id.as_py(), part.as_py(), copied.as_py(), text, fingerprint(text))
            if held and not held[2] and held[1] == current[1]:
                rows.append(_row(held, current))
                size += len(rows[-1][3])
            first, held = first or current, current
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], RESULT)
                rows, size = [], 0
    if held and not held[2]:
        # Only where no document has an id: the last one meets the first.
        rows.append(_row(held, first))
    yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], RESULT)


def _row(own: tuple, following: tuple) -> tuple:
    edited = half_replaced(own[3], following[3])
    print_of_edited = fingerprint(edited)
    return (own[0], len(own[3]), hashlib.sha256(edited.encode()).hexdigest(), own[4], print_of_edited,
            containment(own[4], print_of_edited), containment(own[4], following[4]))


def fingerprints_and_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, tried on an edit of known extent and on an unrelated text.

    The edit puts the beginning of the next document, by descending id, in place of the
    text's last half.  ``near_edited`` and ``near_next`` are the likeness of the document's
    fingerprint to the edited text's and to the next document's.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = in_ranges(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), ranges)
    return dealt.mapInArrow(_compared, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
                                       " edited_fingerprint string, near_edited double, near_next double")
