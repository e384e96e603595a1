"""Properties: text rules agree with a plain Python model; results ignore partitioning."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorline import jobs
from mirrorline.functions import normalize_key, split_tags
from mirrorline.functions.text import WHITESPACE

ALPHABET = st.sampled_from(list("aAbB,.@ z") + list(WHITESPACE[:8]) + ["\u3000", "\u00a0", "\ufeff", "\u200b"])


def py_strip(s: str) -> str:
    return s.strip(WHITESPACE)


def py_tags(s):
    return [t for t in (py_strip(p) for p in (s or "").split(",")) if t != ""]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_text_rules_match_python_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(normalize_key("s").alias("k"), split_tags("s").alias("t")).collect()
    assert [r.k for r in got] == [py_strip(v.lower()) for v in values]
    assert [r.t for r in got] == [py_tags(v) for v in values]
    # zero-width space is not whitespace here and must survive the strip
    assert all(("\u200b" in r.k) == ("\u200b" in v) for r, v in zip(got, values))


def test_sync_ignores_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append([jobs.sync_users(spark, folder).collect(), jobs.sync_assignments(spark, folder).collect(),
                         jobs.sync_controllers(spark, folder).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*outs):
        assert sorted(map(repr, a)) == sorted(map(repr, b))
