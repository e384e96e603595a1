"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Conversations are sorted by their turns, so those that share their first turns stand next
to each other.  The length of the common prefix of each two neighbours goes into a sparse
table of minima, and a binary search in it gives, for any prefix of any conversation, the
first and the last conversation that shares it: the members of that node.  Every prefix is
looked up by itself.

The order is dealt into ranges, each of which fits into a task however many conversations
begin, or are, alike.  Every count of a node is a sum over its members, given the common
prefixes with the neighbours, so a node that several ranges share is the sum of its parts.
The driver holds two sequences of turn digests a range.

A null role or text is empty.  Two turns are equal if role and text are.  A conversation
without turns, or with null for them, belongs to the root alone.  A null ``conv_id`` counts
among the members but is never the smallest, nor listed.  Rows that repeat a ``conv_id``
are separate members.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.session import materialize, new_run_folder

#: Turns that a range holds, about.
RANGE_TURNS = 500_000
#: Hexadecimal digits of a turn's digest.
DIGITS = 32
NO_ID = np.iinfo(np.int64).max

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *SUMS)), ("ends_sha256", pa.string()),
                  ("key", pa.string()), ("parent_key", pa.string()), ("part", pa.int32()), ("ends", pa.string())])
NODE_DDL = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'int' if f.type == pa.int32() else 'bigint'}" for f in NODE)


def in_order(turns: DataFrame) -> DataFrame:
    """One row a conversation from one row a turn: ``conv_id`` and its ``turns``, null numbers first."""
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    listed = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    return (turns.groupBy("conv_id").agg(listed.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


class Minima:
    """Least value of any stretch of an array, from the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        size = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            at = np.flatnonzero(size == k)
            out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k) + 1])
        return out

    def reach(self, place: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
        """Binary search for the farthest place, up or down, before which no value is under ``bound``.

        Value ``i`` lies between places ``i - 1`` and ``i``; value 0 is not looked at.
        """
        place, n = place.copy(), len(self.rows[0])
        for k in range(len(self.rows) - 1, -1, -1):
            first = place + 1 if step > 0 else place - (1 << k) + 1
            able = np.flatnonzero((first >= 1) & (first + (1 << k) <= n))
            able = able[self.rows[k][first[able]] >= bound[able]]
            place[able] += step * (1 << k)
        return place


def common_prefixes(turns: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Turns that each sequence but the first shares with the one before it."""
    most = np.minimum(count[:-1], count[1:])
    pair = np.repeat(np.arange(len(most)), most)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    differ = np.flatnonzero((turns[begin[:-1][pair] + within] != turns[begin[1:][pair] + within]).any(1))
    pairs, first = np.unique(pair[differ], return_index=True)
    most[pairs] = within[differ[first]]
    return most


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays([c.cast(pa.large_string()) if name == "path" else c for c in table[name].chunks])


def range_nodes(table: pa.Table, before: str | None, after: str | None) -> pa.RecordBatch:
    """Nodes, or parts of nodes, of a sorted range with the last sequence before and the first one after it."""
    part = table["part"][0].as_py()
    paths = pa.concat_arrays([pa.array([before or ""], pa.large_string()), _column(table, "path"), pa.array([after or ""], pa.large_string())])
    _, offsets, data = paths.buffers()
    begin = np.frombuffer(offsets, np.int64) // DIGITS
    count = np.diff(begin)
    turns = np.frombuffer(data or b"", np.uint64).reshape(-1, DIGITS // 8)
    shared = common_prefixes(turns, begin[:-1], count)
    if before is None:
        shared[0] = -1
    if after is None:
        shared[-1] = -1
    first_turn, count = begin[1:-2] - begin[1], count[1:-1]
    n = len(count)
    conv = _column(table, "conv_id")
    ids = np.where(conv.is_null().to_numpy(False), NO_ID, conv.fill_null(0).to_numpy(False))
    size = np.concatenate([[0], np.cumsum(_column(table, "sizes").flatten().to_numpy(False))])
    # Bytes of a conversation's turns after the first d.
    rest = lambda row, d: size[first_turn[row] + count[row]] - size[first_turn[row] + d]

    # Candidates: the prefixes that a conversation is the first to have, and the longest one that it shares.
    low = np.maximum(shared[:-1], 0)
    low[0] = 0
    many = count - low + 1
    row = np.repeat(np.arange(n), many)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + low[row]
    table_of_shared = Minima(shared[:-1])
    left, right = table_of_shared.reach(row, depth, -1), table_of_shared.reach(row, depth, 1)

    node = np.flatnonzero(left == row)
    number = np.full(len(row), -1)
    number[node] = np.arange(len(node))
    place = {(a, d): k for k, (a, d) in enumerate(zip(left[node].tolist(), depth[node].tolist()))}
    shared_ones = np.flatnonzero(left != row)
    number[shared_ones] = [place[a, d] for a, d in zip(left[shared_ones].tolist(), depth[shared_ones].tolist())]
    left, right, depth = left[node], right[node], depth[node]
    parent = np.where(depth > 0, number[np.maximum(node - 1, 0)], -1)
    goes_left, goes_right = (left == 0) & (shared[0] >= depth), (right == n - 1) & (shared[-1] >= depth)

    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    every = np.arange(n)
    leaves = running(shared[1:] < count)
    whole, fresh = running(rest(every, 0)), running(rest(every, np.maximum(shared[:-1], 0)))
    members = right - left + 1
    above = np.maximum(depth - 1, 0)
    own = rest(left, np.maximum(above, np.maximum(shared[left], 0)))
    saved = whole[right + 1] - whole[left] - members * (rest(left, 0) - rest(left, above)) - (fresh[right + 1] - fresh[left + 1] + own)
    children = np.bincount(parent[(parent >= 0) & ~goes_left], minlength=len(node))
    least = Minima(ids).least(left, right)

    # Equal sequences stand together, by id.
    group = np.flatnonzero(np.concatenate([[True], (shared[1:-1] < count[1:]) | (count[1:] != count[:-1])]))
    stop = np.append(group[1:], n)[np.searchsorted(group, left, "right") - 1]
    listed = [",".join(str(i) for i in ids[a:b].tolist() if i != NO_ID) if whole_path else ""
              for a, b, whole_path in zip(left.tolist(), stop.tolist(), (count[left] == depth).tolist())]

    open_node = goes_left | goes_right
    keys: list[str | None] = [None] * len(node)
    running_digest: dict[int, tuple[int, "hashlib._Hash"]] = {}
    for k in np.flatnonzero(open_node).tolist():
        at, d = int(left[k]), int(depth[k])
        done, digest = running_digest.get(at, (0, hashlib.sha256()))
        a = int(begin[1 + at])
        digest.update(turns[a + done:a + d].tobytes())
        running_digest[at] = d, digest
        keys[k] = f"{d}:{digest.hexdigest()}"
    known = lambda values: pa.array(values, pa.int64(), mask=values == NO_ID)
    parents = np.where((parent >= 0) & ~open_node[parent], least[parent], NO_ID)
    return pa.RecordBatch.from_arrays([
        known(least), pa.array(depth), known(parents), pa.array(members), pa.array(children), pa.array(leaves[right + 1] - leaves[left]), pa.array(saved),
        pa.array([None if o else hashlib.sha256(e.encode()).hexdigest() for o, e in zip(open_node.tolist(), listed)], pa.string()),
        pa.array(keys, pa.string()), pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], pa.string()),
        pa.array(np.full(len(node), part, np.int32)), pa.array([e if o else None for o, e in zip(open_node.tolist(), listed)], pa.string())], schema=NODE)


def _listing_digests(batches):
    """SHA-256 of the joined listings of each key, whose rows follow each other in order."""
    schema = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])
    key, digest = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if k != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(ends.encode())
            else:
                digest.update(f",{ends}".encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations (``conv_id`` and ``turns``, structs of role and text).

    ``conv_id`` is the smallest member, ``depth`` the prefix's length, ``n_leaves`` the
    childless nodes below or at the node, and ``saved_tokens`` the UTF-8 bytes that its
    subtree need not process again when a shared prefix is processed once.  ``ends_sha256``
    digests the ids of the conversations that end here, ascending, joined by commas.
    """
    spark = conversations.sparkSession
    root = new_run_folder(spark, "prefixes")
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    digest = lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))
    turns = F.coalesce("turns", F.slice("turns", 1, 0), F.array().cast(conversations.schema["turns"].dataType))
    (conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), turns.alias("turns"))
     .select("conv_id", F.array_join(F.transform("turns", digest), "").alias("path"),
             F.transform("turns", lambda t: F.octet_length(text(t)).cast("bigint")).alias("sizes"))
     .write.parquet(f"{root}/paths"))
    paths = spark.read.parquet(f"{root}/paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // RANGE_TURNS)
    order = ["path", F.asc_nulls_last("conv_id")]
    ordered = materialize(paths.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    edges = sorted(tuple(r) for r in ordered.groupBy("part").agg(F.min("path"), F.max("path")).collect())
    around = {part: (edges[i - 1][2] if i else None, edges[i + 1][1] if i + 1 < len(edges) else None) for i, (part, _, _) in enumerate(edges)}

    def nodes(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            whole = pa.Table.from_batches(held)
            yield range_nodes(whole, *around[whole["part"][0].as_py()])

    ordered.mapInArrow(nodes, NODE_DDL).write.parquet(f"{root}/nodes")
    found = spark.read.parquet(f"{root}/nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]

    # Nodes that several ranges share: few, whatever the number of their members.
    parts = found.where("key is not null")
    listings = (parts.where("ends <> ''").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
                .mapInArrow(_listing_digests, "key string, ends_sha256 string"))
    summed = parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
                                      *[F.sum(c).alias(c) for c in SUMS])
    summed.join(listings, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).write.parquet(f"{root}/shared")
    shared = spark.read.parquet(f"{root}/shared")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = found.where("key is null and parent_key is not null").drop("key", "part", "ends", "parent_conv_id").unionByName(shared.where("parent_key is not null").drop("key"))
    return (found.where("key is null and parent_key is null").select(columns)
            .unionByName(below.join(above, "parent_key").select(columns))
            .unionByName(shared.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns)))
