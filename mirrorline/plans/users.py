"""Users: matching keys, deduplication by email and the two load rules.

A migration loads every user with an email (no deduplication) under strict
flag rules; a sync keeps one user per email key and reads flags leniently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.functions import (
    default_if_blank, default_if_empty, derive_roles, fill_timestamp, first_non_empty, normalize_key,
    null_if_empty, to_flag, utc,
)
from mirrorline.functions.values import MANAGER_TYPE
from mirrorline.operators import merge
from mirrorline.operators.dedup import top_per_key
from mirrorline.spec import USER

NO_MOBILE = "0000000000"

#: Columns a sync overwrites on a matched user, NULL included.
SYNC_OVERWRITES = ("CompanyId", "Email", "Mobile", "Name", "PasswordHash", "Roles", "ManagedCompanyIds",
                   "Activated", "LastLoginTime")
#: Columns a sync never touches on a matched user.
SYNC_KEEPS = tuple(c for c in USER.columns if c not in SYNC_OVERWRITES + ("UserId", "UpdatedAt"))


def email_keys(src_user: DataFrame) -> DataFrame:
    """``(UserId, email_key)`` for every user with an email."""
    return (src_user.where(F.col("Email").isNotNull())
            .select("UserId", normalize_key("Email").alias("email_key")))


def display_name() -> F.Column:
    """User name, else short name, else the email (even when NULL or empty)."""
    return first_non_empty("UserName", "Name", "Email")


def sync_candidates(src_user: DataFrame) -> DataFrame:
    """Users a sync considers: email present and not blank once stripped."""
    keyed = src_user.withColumn("email_key", normalize_key("Email"))
    return keyed.where(F.col("Email").isNotNull() & (F.col("email_key") != F.lit("")))


def survivor_priorities(df: DataFrame) -> list:
    """Which user of an email address survives: an activated one, then a manager, then the newest."""
    return [to_flag(df, "Activated", lenient=True), F.col("UserTypeId").eqNullSafe(F.lit(MANAGER_TYPE)), F.col("UserId")]


def dedup_by_email(src_user: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One winner per email key, with the number of candidates of the key.

    Priorities: activated first (NULL ties with false), then manager type, then
    the largest ``UserId``.  Blank keys are dropped before the shuffle, so the
    many blank emails never meet in one task.
    """
    candidates = sync_candidates(src_user)
    columns = columns if columns is not None else src_user.columns
    return top_per_key(candidates, ["email_key"], survivor_priorities(candidates), columns, count_as="candidates")


def duplicate_accounts(src_user: DataFrame) -> DataFrame:
    """``(UserId, winner_user_id)`` of each user that loses its email to another."""
    winners = dedup_by_email(src_user, ["UserId"]).select("email_key", F.col("UserId").alias("winner_user_id"))
    rivals = sync_candidates(src_user).select("UserId", "email_key").join(winners, "email_key")
    return rivals.where(F.col("UserId") != F.col("winner_user_id")).select("UserId", "winner_user_id")


def winner_ids(winners: DataFrame) -> DataFrame:
    return winners.select("UserId")


def _roles(df: DataFrame) -> list:
    roles, ids = derive_roles("UserTypeId", "Production", "CompanyId")
    return [roles.alias("Roles"), ids.alias("ManagedCompanyIds")]


def migrate_rows(src_user: DataFrame) -> DataFrame:
    """Rows a strict migration writes: every user with a non-NULL email."""
    df = src_user.where(F.col("Email").isNotNull())
    return df.select(*migrate_columns(df))


def migrate_columns(df: DataFrame) -> list:
    """The target's columns from those of the source, under the migration's rules."""
    return [
        F.col("UserId"), F.col("CompanyId"), F.col("Email"),
        to_flag(df, "Activated").alias("EmailVerified"),
        default_if_empty("Mobile", NO_MOBILE).alias("Mobile"),
        to_flag(df, "IsPhoneVerified").alias("MobileVerified"),
        display_name().alias("Name"),
        F.coalesce(F.col("PasswordHash"), F.lit("")).alias("PasswordHash"),
        null_if_empty("Logo").alias("Avatar"),
        *_roles(df),
        to_flag(df, "Activated").alias("Activated"),
        to_flag(df, "RequiresTwoFactorAuth").alias("MfaEnabled"),
        F.array().cast("array<string>").alias("LinkedProviders"),
        utc("LastLoginTime").alias("LastLoginTime"),
        utc("DateCreated").alias("CreatedAt"),
        utc("LastUpdateDate").alias("UpdatedAt"),
    ]


def sync_rows(winners: DataFrame, now: datetime) -> DataFrame:
    """Winners as new target rows under the sync rules."""
    return winners.select(
        F.col("UserId"), F.col("CompanyId"), F.col("Email"),
        F.lit(False).alias("EmailVerified"),
        default_if_blank("Mobile", NO_MOBILE).alias("Mobile"),
        F.lit(False).alias("MobileVerified"),
        display_name().alias("Name"),
        F.col("PasswordHash"),
        F.lit(None).cast("string").alias("Avatar"),
        *_roles(winners),
        to_flag(winners, "Activated", lenient=True).alias("Activated"),
        F.lit(False).alias("MfaEnabled"),
        F.array().cast("array<string>").alias("LinkedProviders"),
        utc("LastLoginTime").alias("LastLoginTime"),
        fill_timestamp("DateCreated", now=now).alias("CreatedAt"),
        fill_timestamp("LastUpdateDate", "DateCreated", now=now).alias("UpdatedAt"),
    )


def mirror_users(winners: DataFrame, tgt_user: DataFrame, now: datetime, touch: str = "always") -> DataFrame:
    """Next user state with an ``action`` per key (insert / update / delete).

    ``touch="changed"`` re-stamps a matched row only when an overwritten value
    differs, so a repeated sync leaves the table identical.
    """
    rows = sync_rows(winners, now)
    return merge.mirror(rows, tgt_user.select(*USER.columns), "UserId", keep=SYNC_KEEPS, stamp="UpdatedAt",
                        now=F.lit(now).cast("timestamp"), touch=touch, compare=SYNC_OVERWRITES)


def upsert_users(winners: DataFrame, tgt_user: DataFrame, now: datetime) -> DataFrame:
    """Upsert the winners; users that are no winner stay unchanged."""
    rows = sync_rows(winners, now)
    return merge.upsert(rows, tgt_user.select(*USER.columns), "UserId", keep=SYNC_KEEPS, stamp="UpdatedAt",
                        now=F.lit(now).cast("timestamp"))
