"""String cleaning expressions.

The source system strips whitespace the way JavaScript's ``trim()`` does, which
removes far more than the ASCII space that Spark's ``trim`` removes.  Every
strip here uses :data:`WHITESPACE` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped at both ends of a value: U+0009 to U+000D, U+0020, U+00A0,
#: U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(col) -> Column:
    """Strip :data:`WHITESPACE` at both ends; inner characters stay."""
    return F.btrim(_col(col), F.lit(WHITESPACE))


def is_blank(col) -> Column:
    """True for ``''`` and whitespace-only values, NULL for NULL."""
    return strip_whitespace(col) == F.lit("")


def null_if_empty(col) -> Column:
    """``''`` becomes NULL; whitespace-only and other values are kept as they are."""
    return F.nullif(_col(col), F.lit(""))


def default_if_empty(col, default: str) -> Column:
    """NULL or ``''`` becomes ``default``; whitespace-only values are kept."""
    return F.coalesce(null_if_empty(col), F.lit(default))


def default_if_blank(col, default: str) -> Column:
    """NULL, ``''`` or whitespace-only becomes ``default``; others stay untrimmed."""
    c = _col(col)
    return F.when(c.isNotNull() & ~is_blank(c), c).otherwise(F.lit(default))


def first_non_empty(*cols) -> Column:
    """The first value that is neither NULL nor ``''``; the last one is returned as it is."""
    *head, last = [_col(c) for c in cols]
    return F.coalesce(*[null_if_empty(c) for c in head], last)


def normalize_key(col) -> Column:
    """Matching key of an email: lower-cased, then stripped of :data:`WHITESPACE`.

    Only used to match rows; the stored value stays raw.  Letters are lowered by
    Unicode's own rules, so keys don't depend on the locale of the machine.
    """
    return strip_whitespace(F.lower(F.collate(_col(col), "UNICODE")).cast("string"))


def split_tags(col, sep: str = ",") -> Column:
    """Split at ``sep``, strip each piece, drop empty pieces; order and repeats kept.

    NULL and ``''`` give an empty list.
    """
    pieces = F.split(F.coalesce(_col(col), F.lit("")), _regex_literal(sep))
    stripped = F.transform(pieces, strip_whitespace)
    return F.filter(stripped, lambda t: t != F.lit(""))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
