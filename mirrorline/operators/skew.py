"""Joins that stay balanced when one key holds a large share of the rows.

A large table joined to a dimension with one row per key sends all rows of a
key to one task.  :func:`skew_join` first finds the hot keys: a count per key,
combined map-side, keeping keys with at least ``hot_rows`` rows.  There can be
at most ``rows / hot_rows`` of them (10^12 rows at the default threshold give
at most 10^6), so the list is small by construction and is broadcast.  Rows of
a hot key get a salt from a hash of another column, so they spread over
``salts`` tasks, and the dimension row of each hot key is copied once per
salt.  Rows without a key match nothing and are spread likewise.  Other keys keep salt 0 and join as usual.  The salt is a pure function
of the row, so a retried task sends every row where it went the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HOT_ROWS_CONF = "mirrorline.skew.hotKeyRows"
SALTS_CONF = "mirrorline.skew.salts"
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALTS = 64


def _conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys holding at least ``hot_rows`` rows, as a one-column frame ``_hot_key``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(
        F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= F.lit(hot_rows)).select("_hot_key")


def skew_join(big: DataFrame, dim: DataFrame, big_key: str, dim_key: str, how: str = "inner",
              spread_by: Column | None = None, salts: int | None = None,
              hot_rows: int | None = None) -> DataFrame:
    """``big`` joined to ``dim`` on ``big_key == dim_key``, hot keys spread over ``salts`` tasks.

    ``dim`` must hold at most one row per key.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``; the result has the columns a plain join
    would have (``dim``'s columns are not added for semi and anti joins).
    ``spread_by`` picks the salt of a hot row (default: a hash of all of
    ``big``'s columns).  Setting ``mirrorline.skew.hotKeyRows`` to 0 turns
    salting off and leaves skew to adaptive execution.
    """
    salts = salts or _conf(big, SALTS_CONF, DEFAULT_SALTS)
    hot_rows = hot_rows if hot_rows is not None else _conf(big, HOT_ROWS_CONF, DEFAULT_HOT_ROWS)
    if hot_rows <= 0 or salts <= 1:
        # Salting switched off: a plain join, left to adaptive skew splitting.
        if big_key == dim_key:
            return big.join(dim, big_key, how)
        return big.join(dim, F.col(big_key) == F.col(dim_key), how)
    # The list is small by construction (at most rows / hot_rows keys), so it is
    # broadcast without first counting it.
    hot = F.broadcast(hot_keys(big, big_key, hot_rows).withColumn("_is_hot", F.lit(True)))
    spread = spread_by if spread_by is not None else F.xxhash64(*[F.col(c) for c in big.columns])
    b = (big.join(hot, F.col(big_key) == F.col("_hot_key"), "left")
         .withColumn("_salt", F.when(F.col("_is_hot") | F.col(big_key).isNull(), F.pmod(spread, F.lit(salts))).otherwise(F.lit(0)))
         .drop("_hot_key", "_is_hot"))
    d = (dim.join(hot, F.col(dim_key) == F.col("_hot_key"), "left")
         .withColumn("_dsalt", F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                         .otherwise(F.array(F.lit(0)))))
         .drop("_hot_key", "_is_hot"))
    cond = (F.col(big_key) == F.col(dim_key)) & (F.col("_salt") == F.col("_dsalt"))
    if big_key == dim_key:
        d = d.withColumnRenamed(dim_key, "_dim_key")
        cond = (F.col(big_key) == F.col("_dim_key")) & (F.col("_salt") == F.col("_dsalt"))
        out = b.join(d, cond, how)
        drop = ["_salt"] + ([] if how in ("left_semi", "left_anti") else ["_dsalt", "_dim_key"])
        return out.drop(*drop)
    out = b.join(d, cond, how)
    return out.drop(*(["_salt"] + ([] if how in ("left_semi", "left_anti") else ["_dsalt"])))
