"""What a deletion takes along: a walk over the declared references.

A reference says what becomes of a child row whose parent is deleted: it goes too
(``cascade``), and takes its own children along, or it loses the reference (``set_null``).
Tables are visited parents first, so each is read once, however long the chain.  A
reference that the database doesn't enforce counts only with ``unenforced=True``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.operators.integrity import cascaded, drop_referenced, set_null_on_delete
from mirrorline.spec import Reference, TableSpec


def _parents_first(specs: Mapping[str, TableSpec], unenforced: bool) -> list[tuple[str, list[Reference]]]:
    """Tables with the references that count, each after its parents; a circle of references raises."""
    counted = {name: [r for r in spec.references if r.enforced or unenforced] for name, spec in specs.items()}
    order = TopologicalSorter({name: {r.parent for r in refs} for name, refs in counted.items()}).static_order()
    return [(name, counted[name]) for name in order if name in counted]


def delete_rows(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], deleted: Mapping[str, DataFrame],
                now: Column, unenforced: bool = False) -> dict[str, DataFrame]:
    """The tables after the rows with the ``deleted`` keys, and all they take along, are gone.

    ``deleted`` has a frame with the key column for each table that loses rows of its own.  A
    row that loses a reference is stamped with ``now`` where its table has an update stamp.
    """
    gone: dict[str, DataFrame] = {}
    after = {}
    for name, references in _parents_first(specs, unenforced):
        (key,), rows = specs[name].key, tables[name]
        hit = [r for r in references if r.parent in gone]
        keys = [deleted[name].select(key)] if name in deleted else []
        keys += [cascaded(rows, r.column, gone[r.parent], r.parent_key).select(key) for r in hit if r.on_delete == "cascade"]
        if keys:
            gone[name] = reduce(DataFrame.unionByName, keys).distinct()
            rows = drop_referenced(rows, key, gone[name], key)
        for r in hit:
            if r.on_delete == "set_null":
                rows = set_null_on_delete(rows, r.column, gone[r.parent], r.parent_key, stamp=specs[name].stamp, now=now)
        after[name] = rows.select(*tables[name].columns)
    return after


def deletion_effects(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], root: str,
                     unenforced: bool = False) -> DataFrame:
    """``(root, table_name, column, rows)``: for each row of ``root``, how many rows its deletion would reach.

    ``root`` is the row's key, judged as if it alone were deleted.  A row reached over two
    references counts for both.  Children are counted by reference before they meet their
    parents, so a parent with a large share of the rows costs no more than any other.
    """
    order = _parents_first(specs, unenforced)
    has_children = {r.parent for _, references in order for r in references}
    reached = {root: tables[root].select(F.col(specs[root].key[0]).alias("root"), F.col(specs[root].key[0]).alias("key"))}
    effects = []
    for name, references in order:
        found = []
        for r in (r for r in references if r.parent in reached):
            parents = reached[r.parent].select("root", F.col("key").alias("parent"))
            counted = tables[name].where(F.col(r.column).isNotNull()).groupBy(F.col(r.column).alias("parent")).agg(F.count("*").alias("rows"))
            effects.append(counted.join(parents, "parent").groupBy("root").agg(F.sum("rows").alias("rows"))
                           .select("root", F.lit(name).alias("table_name"), F.lit(r.column).alias("column"), "rows"))
            if r.on_delete == "cascade" and name in has_children:
                rows = tables[name].select(F.col(specs[name].key[0]).alias("key"), F.col(r.column).alias("parent"))
                found.append(rows.join(parents, "parent").select("root", "key"))
        if found:
            reached[name] = reduce(DataFrame.unionByName, found).distinct()
    return reduce(DataFrame.unionByName, effects)
