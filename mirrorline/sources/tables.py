"""Read tables of a folder with their declared schemas.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Each
read checks the file schema against the declared one: a missing column, or a
type that cannot be widened to the declared type, fails the read instead of
silently producing NULLs.  Only the columns a plan uses are read (the select is
pushed into the Parquet scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorline import spec
from mirrorline.session import use_utc

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}

DECLARED: dict[str, T.StructType] = {
    **spec.SOURCES,
    "manual_company": spec.MANUAL_COMPANY,
    "sync_run": spec.SYNC_RUN,
    **{name: s.schema for name, s in spec.TARGETS.items()},
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its own store; a store that can't be read raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


class SchemaError(ValueError):
    """A table lacks a declared column or holds one of an unreadable type."""


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, _INTEGRAL) and isinstance(declared, _INTEGRAL):
        return _RANK[type(found)] <= _RANK[type(declared)]
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, ts) and isinstance(declared, ts):
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable(found.elementType, declared.elementType)
    return False


def conform(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns, widening types; fail on a missing or unreadable column."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
            continue
        if not _readable(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
            continue
        c = F.col(field.name)
        cols.append(c if found[field.name] == field.dataType else c.cast(field.dataType).alias(field.name))
    if problems:
        raise SchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_declared(spark: SparkSession, folder: str, name: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Read ``name`` from ``folder`` and conform it to its declared schema."""
    use_utc(spark)
    declared = schema or DECLARED.get(name)
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, declared, name) if declared is not None else df


class Tables:
    """The tables of one folder, read lazily once per name.

    A job can take its sources from one folder (the extracts) and its targets
    from another (the current state); ``overrides`` replaces single tables, for
    instance with the landed copy of a run.
    """

    def __init__(self, spark: SparkSession, folder: str, target_folder: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.target_folder = target_folder or folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            folder = self.target_folder if name in spec.TARGETS else self.folder
            self._frames[name] = read_declared(self.spark, folder, name)
        return self._frames[name]


def snapshot_scan(spark: SparkSession, source: str | dict, columns: list[str] | None = None,
                  where=None, name: str | None = None) -> DataFrame:
    """Read a whole source table: a Parquet path, or a JDBC source given as a dict.

    A JDBC source is ``{"url", "table", "properties"}`` plus optional
    ``predicates``, one condition for each parallel query, as
    :func:`mirrorline.operators.ranges.range_predicates` makes them from an earlier extract; or
    ``partition_column``, ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` for evenly spaced ranges of a numeric key.  With neither, one
    connection reads everything.  The column list
    and predicate are pushed to the source.
    """
    use_utc(spark)
    if isinstance(source, dict):
        props = dict(source.get("properties", {}))
        if source.get("predicates"):
            df = spark.read.jdbc(source["url"], source["table"], predicates=source["predicates"], properties=props)
        elif source.get("partition_column"):
            df = spark.read.jdbc(source["url"], source["table"], column=source["partition_column"],
                                 lowerBound=source["lower_bound"], upperBound=source["upper_bound"],
                                 numPartitions=source.get("num_partitions", 8), properties=props)
        else:
            df = spark.read.jdbc(source["url"], source["table"], properties=props)
    else:
        df = spark.read.parquet(source)
    if name in DECLARED:
        df = conform(df, DECLARED[name], name)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df
