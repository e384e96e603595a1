"""Personal data: fixed formats, and candidates that boosted trees judge.

Emails, IP addresses, payment cards and phone numbers have fixed formats, and all that
fit are spans.  Beyond these, generators propose every long token and every group of
digits; gradient-boosted trees score each by its format and by the words before it, and
a calibrated threshold selects.  Selected candidates that lie wholly inside a
fixed-format span are left to it; those that reach beyond it are spans of their own.

The trees are grown once from examples that are made here by rule, then written out as
one SQL expression, so scoring stays inside the scan's own stage.  Everything is
DataFrame expressions.

A null or empty text has no spans.  Offsets count characters; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.samples import best_threshold
from mirrorline.llm.spans import disjoint, let, replace_spans, running

#: Stands around matches while a text is cut at them; in the text itself it is replaced first.
MARK, OTHER = "\x01", "\x02"

#: Kind and pattern.  Repetitions that nothing can shorten are possessive, and a match that
#: could not begin earlier in a run doesn't begin within it: both keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
    "number": r"[0-9](?<![0-9.+][0-9])(?:[ ().-]{0,2}[0-9]){6,}+",
}
#: What every match holds: mostly far quicker to look for, and most texts lack it.  Secrets have no such part.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]", "secret": CANDIDATES["secret"], "number": "[0-9]"}
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
#: Characters before a candidate that its features see.
CONTEXT = 24


def matches(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost matches that don't overlap, with their place and what stands before them.

    Texts without anything that ``needs`` matches have none.
    """
    marked = F.regexp_replace(F.translate(text, MARK, OTHER), pattern, f"{MARK}$0{MARK}")
    none = F.array().cast(SPAN)

    def inside(both: Column) -> Column:
        # Every second piece is a match.
        pieces, ends = both["pieces"], both["ends"]
        span = lambda p, i: F.struct(F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), p.alias("value"), F.right(F.get(pieces, i - 1), F.lit(CONTEXT)).alias("before"))
        return F.filter(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, span(p, i))), lambda s: s.isNotNull())

    ends = lambda pieces: F.struct(pieces.alias("pieces"), running(F.transform(pieces, F.char_length), lambda x, y: x + y).alias("ends"))
    found = let(let(F.split(marked, MARK, -1), ends), inside)
    return F.when(text.rlike(needs) & text.rlike(pattern), found).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """From the right, every second digit is doubled and its digits added up; the sum ends in zero."""
    turned = F.split(F.reverse(number), "")
    doubled = F.split(F.translate(F.reverse(number), "0123456789", "0246813579"), "")
    value = lambda one, two, i: F.when(i % 2 == 1, two).otherwise(one).try_cast("int")
    each = F.transform(F.arrays_zip(turned.alias("one"), doubled.alias("two")), lambda d, i: value(d["one"], d["two"], i))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": lambda v: F.when(F.char_length(digits(v)).between(13, 19), passes_luhn(digits(v))).otherwise(False),
    "phone": lambda v: F.char_length(digits(v)).between(9, 15),
}

FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "length": lambda v, b: F.char_length(v),
    "digits": lambda v, b: F.char_length(digits(v)),
    "digit_share": lambda v, b: F.char_length(digits(v)) / F.char_length(v),
    "capitals": lambda v, b: F.char_length(F.regexp_replace(v, "[^A-Z]", "")) / F.char_length(v),
    "separators": lambda v, b: F.char_length(F.regexp_replace(v, "[A-Za-z0-9]", "")),
    "distinct": lambda v, b: F.size(F.array_distinct(F.split(v, ""))),
    "assigned": lambda v, b: b.rlike("[=:]\\s*[\"']?$").cast("int"),
    "names_secret": lambda v, b: b.rlike("(?i)(?:token|secret|passw|api|key|auth)").cast("int"),
    "names_contact": lambda v, b: b.rlike("(?i)(?:phone|tel|mobile|call|fax)").cast("int"),
    "names_person": lambda v, b: b.rlike("(?i)(?:ssn|social|passport|account|iban)").cast("int"),
}


@dataclass(frozen=True)
class PiiModel:
    """A sum of trees over the features, as SQL, and the margin from which a candidate is selected."""

    margin: str
    threshold: float


def examples(spark: SparkSession, rows: int = 3000) -> DataFrame:
    """Made-up candidates: ``value``, the text ``before`` it, and whether it is ``private``."""
    number = F.translate(F.sha2(F.concat(F.lit("n"), F.col("id")), 256), "abcdef", "304958")
    code = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(code)), "[=\r\n]", "")
    word = F.translate(code, "0123456789", "aeotnrshld")
    part = lambda at, n: F.substring(number, at, n)
    length = (16 + F.col("id") % 25).cast("int")
    filler = F.concat(F.substring(word, 1, 5), F.lit(" "), F.substring(word, 9, 4), F.lit(" "))
    kinds = [
        (F.substring(code, F.lit(1), length), 'token = "', 1), (F.substring(mixed, F.lit(1), length), 'SECRET_KEY = "', 1),
        (F.substring(code, F.lit(1), length), "api_key: ", 1), (F.substring(mixed, F.lit(1), length), "password=", 1),
        (F.concat(part(1, 3), F.lit("-"), part(5, 2), F.lit("-"), part(9, 4)), "ssn ", 1),
        (F.concat(part(1, 3), F.lit(") "), part(5, 3), F.lit("-"), part(9, 4)), "phone (", 1),
        (part(1, 10), "call ", 1), (part(1, 10), "account: ", 1),
        (F.substring(code, 1, 40), "commit ", 0), (F.substring(word, F.lit(1), length), "", 0), (F.upper(F.substring(word, F.lit(1), length)), "", 0),
        (F.substring(word, F.lit(1), length), "key ", 0), (part(1, 7), "", 0), (part(1, 11), "", 0), (part(1, 16), "", 0),
        (F.concat(F.lit("20"), part(1, 2), F.lit("-0"), part(3, 1), F.lit("-1"), part(4, 1), F.lit(" 1"), part(5, 1)), "on ", 0),
        (F.repeat(F.lit("-"), 20), "", 0), (F.concat(part(1, 3), F.lit("."), part(5, 3), F.lit("."), part(9, 3)), "version ", 0),
    ]
    made = F.array(*[F.struct(v.alias("value"), F.concat(filler, F.lit(b)).alias("before"), F.lit(y).alias("private")) for v, b, y in kinds])
    return spark.range(0, rows, 1, 1).select("id", F.inline(F.array(made[(F.col("id") % len(kinds)).cast("int")])))


def _tree_sql(node, names: list[str]) -> str:
    """A tree's nodes as nested conditions."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction())) + "D"
    split = node.split()
    return f"IF({names[split.featureIndex()]} <= {float(split.threshold())!r}D, {_tree_sql(node.leftChild(), names)}, {_tree_sql(node.rightChild(), names)})"


@lru_cache(maxsize=1)
def train_pii(spark: SparkSession) -> PiiModel:
    """Grow the trees on two thirds of the examples and set the threshold on the rest; once a session, as the examples are fixed."""
    names = list(FEATURES)
    rows = examples(spark).select("id", "private", *[f(F.col("value"), F.col("before")).cast("double").alias(k) for k, f in FEATURES.items()])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    trees = GBTClassifier(labelCol="private", maxIter=8, maxDepth=4, stepSize=0.3, seed=3, maxBins=32).fit(rows.where("id % 3 > 0").select("features", "private"))
    margin = " + ".join(f"{w!r}D * {_tree_sql(t._call_java('rootNode'), names)}" for t, w in zip(trees.trees, trees.treeWeights))
    held = np.array([(r[0], r[1]) for r in rows.where("id % 3 = 0").select(F.expr(margin), "private").collect()])
    return PiiModel(margin, best_threshold(held[:, 0], held[:, 1]))


def selected(candidates: Column, model: PiiModel) -> Column:
    """The candidates whose margin reaches the threshold."""
    features = F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value"),
                                                          *[f(c["value"], c["before"]).cast("double").alias(k) for k, f in FEATURES.items()]))
    score = model.margin
    for name in FEATURES:
        score = score.replace(f"IF({name} ", f"IF(c.{name} ")
    return F.call_function("filter", features, F.expr(f"c -> {score} >= {model.threshold!r}D"))


def private_spans(text: Column, model: PiiModel) -> tuple[dict[str, Column], dict[str, Column]]:
    """By kind: the spans of fixed formats, and the selected candidates."""
    text = F.coalesce(text, F.lit(""))
    valid = lambda kind: lambda s: VALID[kind](s["value"])
    fixed = {kind: F.filter(matches(text, pattern, NEEDS[kind]), valid(kind)) for kind, pattern in PATTERNS.items()}
    return fixed, {kind: selected(matches(text, pattern, NEEDS[kind]), model) for kind, pattern in CANDIDATES.items()}


def once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``rows`` with more columns, each worked out once however often later expressions use it."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))


def with_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``row``, the document's columns, and two arrays of spans (kind, start, end): ``fixed`` and ``more``."""
    fixed, more = private_spans(F.col("row.text"), model)
    plain = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = once(docs.select(F.struct("*").alias("row")), {
        "fixed": F.concat(*[plain(k, s) for k, s in fixed.items()]), "more": F.concat(*[plain(k, s) for k, s in more.items()])})
    beyond = F.filter("more", lambda m: ~F.exists("fixed", lambda f: (f["start"] <= m["start"]) & (m["end"] <= f["end"])))
    return found.select("row", "fixed", beyond.alias("more"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are one."""
    return F.when(F.size(spans) == 0, text).otherwise(
        replace_spans(text, disjoint(spans), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
