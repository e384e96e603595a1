"""Deliver the changes of a sync as a whole or not at all, and apply them in order.

Tasks write their rows to files of their own under the target's folder.  Once all have
succeeded, Spark's driver publishes the delivery with one small file that lists theirs;
readers know of no others.  If a task fails for good nothing is published, and the files of
the tasks that had succeeded are removed.  Each row has its place in the order in which the
target must apply it: inserts and updates of users, controllers and assignments, then
deletes in the opposite order.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from mirrorline.operators.deletions import delete_rows
from mirrorline.operators.validate import ValidationError, raise_if_violated, state_violations
from mirrorline.session import for_each_table
from mirrorline.sources.sinks import remove_written, write_run
from mirrorline.sources.tables import table_path
from mirrorline.spec import TARGETS

ORDER = ("tgt_user", "tgt_controller", "tgt_assignment")
CHANGES_DDL = "table_name string, key_value bigint, action string, row_values string"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; Hadoop writes local paths with a single slash."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else uri)


@dataclass
class Staged(WriterCommitMessage):
    file: str
    rows: int


class DeliveryWriter(DataSourceArrowWriter):
    def __init__(self, root: str, delivery: str):
        self.root, self.delivery = root, delivery

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Staged:
        # A task that runs again writes another file; only the file of the attempt that counts is published.
        name, rows = f"{self.delivery}/{uuid.uuid4().hex}.parquet", 0
        store, root = _store(self.root)
        writer = None
        store.create_dir(f"{root}/{self.delivery}", recursive=True)
        for batch in iterator:
            writer = writer or pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=store)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer:
            writer.close()
        return Staged(name if writer else "", rows)

    def commit(self, messages: list[Staged | None]) -> None:
        staged = [m for m in messages if m and m.file]
        store, root = _store(self.root)
        store.create_dir(f"{root}/published", recursive=True)
        with store.open_output_stream(f"{root}/{self.delivery}.json") as out:
            out.write(json.dumps({"files": [m.file for m in staged], "rows": sum(m.rows for m in staged)}).encode())
        store.move(f"{root}/{self.delivery}.json", f"{root}/published/{self.delivery}.json")

    def abort(self, messages: list[Staged | None]) -> None:
        store, root = _store(self.root)
        for m in messages:
            if m and m.file:
                store.delete_file(f"{root}/{m.file}")


class ChangeDelivery(DataSource):
    """``df.write.format("change_delivery").mode("append").options(path=..., delivery=...)``."""

    @classmethod
    def name(cls) -> str:
        return "change_delivery"

    def writer(self, schema, overwrite: bool) -> DeliveryWriter:
        return DeliveryWriter(self.options["path"], self.options["delivery"])


def deliver(changes: DataFrame, root: str) -> str:
    """Publish a change set under ``root``; the delivery's id.  On failure nothing is published."""
    spark, delivery = changes.sparkSession, uuid.uuid4().hex
    spark.dataSource.register(ChangeDelivery)
    place = F.nullif(F.array_position(F.array(*[F.lit(t) for t in ORDER]), F.col("table_name")), F.lit(0))
    position = F.when(F.col("action") == "delete", 2 * len(ORDER) + 1 - place).otherwise(place).cast("int")
    changes.withColumn("position", position).write.format("change_delivery").mode("append").options(path=root, delivery=delivery).save()
    return delivery


def delivered(spark: SparkSession, root: str, delivery: str) -> DataFrame:
    """The rows of a published delivery with their ``position``; an unpublished one raises FileNotFoundError."""
    store, path = _store(root)
    with store.open_input_stream(f"{path}/published/{delivery}.json") as source:
        files = json.loads(source.read())["files"]
    if not files:
        return spark.createDataFrame([], f"{CHANGES_DDL}, position int")
    return spark.read.parquet(*[os.path.join(root, f) for f in files])


def apply_delivery(spark: SparkSession, changes: DataFrame, states: Mapping[str, DataFrame], out: str, now: Column) -> None:
    """Apply a delivery to the six target tables and write the result to ``out``, or write nothing.

    Rows to insert or update are checked before anything is deleted.  Deletes then take their
    children along.  Keys and references are judged on the result, since an address may pass
    from a deleted user to a new one.  Both are computed once, into a folder beside ``out`` that
    is removed at the end, so that a check reads only the columns it needs.
    """
    broken = {r[0]: r[1] for r in changes.where(F.col("position").isNull() | F.col("key_value").isNull())
              .groupBy(F.coalesce("table_name", F.lit("no table"))).count().collect()}
    if broken:
        raise ValidationError(f"changes without a known table or key: {broken}", broken)
    staged = f"{out}-{uuid.uuid4().hex}"
    try:
        write_run(_changed(spark, changes, states, staged, now), out)
    finally:
        remove_written(spark, [staged])


def _changed(spark: SparkSession, changes: DataFrame, states: Mapping[str, DataFrame], staged: str, now: Column) -> dict[str, DataFrame]:
    """The checked tables after the changes, as stored under ``staged``."""
    def stored(tables: Mapping[str, DataFrame], step: str) -> dict[str, DataFrame]:
        folder = os.path.join(staged, step)
        for_each_table(spark, tables, lambda name: write_run({name: tables[name]}, folder))
        return {name: spark.read.parquet(table_path(folder, name)) for name in tables}

    states, upserts = dict(states), {}
    for name in ORDER:
        rows = changes.where((F.col("table_name") == name) & (F.col("action") != "delete"))
        spec = TARGETS[name]
        upserts[name] = rows.select(F.from_json("row_values", spec.schema, {"mode": "FAILFAST"}).alias("row")).select("row.*")
    upserts = stored(upserts, "upserts")
    raise_if_violated(state_violations(spark, upserts, TARGETS, check_references=False), "rows to insert or update")
    for name, rows in upserts.items():
        (key,), columns = TARGETS[name].key, TARGETS[name].columns
        kept = states[name].join(rows.select(key), key, "left_anti")
        states[name] = kept.select(*columns).unionByName(rows)
    keys = {name: changes.where((F.col("table_name") == name) & (F.col("action") == "delete"))
            .select(F.col("key_value").alias(TARGETS[name].key[0])) for name in ORDER}
    after = stored(delete_rows(states, TARGETS, keys, now), "after")
    raise_if_violated(state_violations(spark, after, TARGETS), "state after the changes")
    return after
