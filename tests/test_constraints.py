"""Key and reference checks: exact counts, with little memory for each row."""

import contextlib
import io

from mirrorline.operators.validate import count_dangling, count_repeats, repeated_keys


def test_repeated_keys_are_counted_exactly_and_grouped_in_their_own_types(spark):
    rows = [(1, "a|b", "c"), (1, "a", "b|c"), (1, "a", "b|c"), (2, None, "c"), (None, None, "c"), (None, "A", "b|c")]
    df = spark.createDataFrame(rows, "id bigint, p string, q string")
    found = repeated_keys([(df, "t", ("id",)), (df, "t", ("p", "q"))])
    assert {tuple(r) for r in found.collect()} == {("t", "id", "1", 3), ("t", "p,q", "a|b|c", 2)}
    counts = count_repeats([(df, "ids", ("id",)), (df, "pairs", ("p", "q")), (df.where("id = 2"), "none", ("id",))])
    assert {r[0]: r[1] or 0 for r in counts.collect()} == {"ids": 2, "pairs": 1, "none": 0}
    # Ids as text, in arrays and beside the names of their table take five times the memory.
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    grouped = [line.partition("keys=[")[2].partition("]")[0] for line in plan.getvalue().splitlines() if "keys=[" in line]
    assert {",".join(part.split("#")[0].strip() for part in keys.split(",")) for keys in grouped} == {"id", "p,q"}


def test_dangling_references_are_counted_for_each_reference(spark):
    parents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    first = spark.createDataFrame([(1,)] * 50 + [(3,)] * 4 + [(None,)], "f int")
    second = spark.createDataFrame([(2,), (3,), (4,)], "s bigint")
    refs = [(first, "first", "f", parents, "p", "k"), (second, "second", "s", parents, "p", "k"),
            (first, "other", "f", second, "q", "s")]
    assert {tuple(r) for r in count_dangling(refs).collect()} == {("first", 4), ("second", 2), ("other", 50)}
