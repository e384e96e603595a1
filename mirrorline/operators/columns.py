"""Column mapping and defaults for omitted columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.spec import TableSpec


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and fan out columns: ``{target: source column name or expression}``.

    One source column may feed several targets.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()])


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime | None = None) -> DataFrame:
    """Add the columns an insert omits, with the table's defaults, in table order.

    Only absent columns are filled: a column that is present keeps its value,
    NULL included, as an explicit NULL in an insert does.  ``now`` fills
    time defaults; generated ids (``uuid``) get a random UUID.
    """
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = spec.defaults.get(field.name)
        if default == "now":
            value = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        elif default == "uuid":
            value = F.uuid()
        elif default is None:
            value = F.lit(None)
        else:
            value = F.expr(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
