"""Flag, code, role, time and id expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# User type codes and the production flag used by the role rules.
SUPER_TYPE = 22
MANAGER_TYPE = 24
PRODUCTION = 1
# Permission ranks of the target: read-only and normal.  A rank of 100 (owner)
# exists in the target but is only ever granted by hand.
RANK_READONLY = 0
RANK_NORMAL = 50


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_flag(df: DataFrame, name: str, lenient: bool = False) -> Column:
    """Read a source flag as a non-NULL boolean, dispatching on the column type.

    Strict reading: true only for the integer 1 or boolean true.  Lenient reading
    also accepts the exact strings ``'1'`` and ``'true'`` (case-sensitive,
    untrimmed).  Everything else, NULL included, is false; no cast to boolean is
    made, so ``2``, ``'TRUE'`` or ``'yes'`` stay false.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        out = c
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        out = c == F.lit(1)
    elif isinstance(dtype, T.StringType):
        out = c.isin("1", "true") if lenient else F.lit(False)
    else:
        out = F.lit(False)
    return F.coalesce(out, F.lit(False))


def null_if_zero(col) -> Column:
    """0 means "none" in source id columns."""
    return F.nullif(_col(col), F.lit(0))


def permission_rank(col) -> Column:
    """Access level to permission rank: 0 gives 0; anything else, NULL included, gives 50."""
    c = _col(col)
    return F.when(c.eqNullSafe(F.lit(0)), F.lit(RANK_READONLY)).otherwise(F.lit(RANK_NORMAL)).cast("smallint")


def derive_roles(type_id, production, company_id) -> tuple[Column, Column]:
    """``(Roles, ManagedCompanyIds)`` by the first matching rule.

    type 22 -> ['super'], [];  production 1 -> ['manager', 'owner'], [CompanyId];
    type 24 -> ['manager'], [CompanyId];  otherwise ['operator'], [].
    """
    t, p, cid = _col(type_id), _col(production), _col(company_id)
    is_super = t.eqNullSafe(F.lit(SUPER_TYPE))
    is_prod = p.eqNullSafe(F.lit(PRODUCTION))
    is_manager = t.eqNullSafe(F.lit(MANAGER_TYPE))
    empty_ids = F.array().cast("array<bigint>")
    roles = (F.when(is_super, F.array(F.lit("super")))
             .when(is_prod, F.array(F.lit("manager"), F.lit("owner")))
             .when(is_manager, F.array(F.lit("manager")))
             .otherwise(F.array(F.lit("operator"))))
    ids = (F.when(is_super, empty_ids)
           .when(is_prod | is_manager, F.array(cid.cast("bigint")))
           .otherwise(empty_ids))
    return roles, ids


def utc(col) -> Column:
    """A source wall-clock time (TIMESTAMP_NTZ) as a UTC instant.

    The cast reads the wall clock in the session time zone, which the jobs pin
    to UTC (see :func:`mirrorline.session.use_utc`).
    """
    return _col(col).cast("timestamp")


def fill_timestamp(*cols, now: datetime) -> Column:
    """First non-NULL time, else the run time."""
    return F.coalesce(*[utc(c) for c in cols], F.lit(now).cast("timestamp"))


def fill_uuid(seed: int | None = None) -> Column:
    """A random version-4 UUID, as the target generates for rows inserted without an id.

    The expression is non-deterministic across plans; materialise the result
    before reading it more than once.
    """
    return F.uuid(seed) if seed is not None else F.uuid()
