"""Column expressions used by the jobs; all are built-in Spark functions."""

from mirrorline.functions.text import (
    WHITESPACE, default_if_blank, default_if_empty, first_non_empty, is_blank, normalize_key,
    null_if_empty, split_tags, strip_whitespace,
)
from mirrorline.functions.values import (
    derive_roles, fill_timestamp, fill_uuid, null_if_zero, permission_rank, to_flag, utc,
)

__all__ = [
    "WHITESPACE", "default_if_blank", "default_if_empty", "first_non_empty", "is_blank", "normalize_key",
    "null_if_empty", "split_tags", "strip_whitespace", "derive_roles", "fill_timestamp", "fill_uuid",
    "null_if_zero", "permission_rank", "to_flag", "utc",
]
