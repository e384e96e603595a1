"""Key ranges of nearly equal size."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mirrorline.operators.ranges import key_ranges, range_predicates


def _check(spark, keys, parts):
    """All that a list of ranges promises, against plain counts."""
    table = spark.createDataFrame([(k,) for k in keys], "k bigint")
    found = key_ranges(table, "k", parts)
    assert found[0].lower is None and found[-1].upper is None
    assert [r.upper for r in found[:-1]] == [r.lower for r in found[1:]]
    for r in found:
        inside = lambda k: (r.lower is None or (k is not None and k >= r.lower)) and (r.upper is None or k is None or k < r.upper)
        assert r.rows == sum(map(inside, keys))
    if keys:
        most = max(keys.count(k) for k in set(keys))
        assert len(found) == min(parts, len(set(keys)))
        assert all(0 < r.rows <= 1.1 * len(keys) / parts + most for r in found)
    return table, found


def test_uneven_ids_and_a_frequent_key(spark):
    drawn = random.Random(5)
    uneven = [int(1.02 ** drawn.randrange(1500)) for _ in range(900)]
    table, found = _check(spark, uneven + [77] * 500 + [None] * 300, 12)
    conditions = range_predicates(found, "k")
    assert [table.where(c).count() for c in conditions] == [r.rows for r in found]


def test_few_keys_large_keys_and_none(spark):
    _check(spark, [], 4)
    _check(spark, [None, None], 4)
    _check(spark, [None, 5], 4)
    _check(spark, [3] * 50 + [4, 9], 16)
    _check(spark, [2**62 + i for i in range(100)], 10)
    _check(spark, [-(2**63), 2**63 - 1, 0, 0], 3)
    assert range_predicates(key_ranges(spark.range(0), "id"), "id") == ["1 = 1"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.none() | st.integers(-9, 9), max_size=60), st.integers(1, 9))
def test_any_keys(spark, keys, parts):
    _check(spark, keys, parts)
