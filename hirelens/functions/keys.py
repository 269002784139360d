"""Stable hash keys for dimension members, postings and fact rows.

A key is the lower-case hex MD5 of the values as text joined by ``-``.  NULL is
replaced by a fixed placeholder first (``concat_ws`` would otherwise skip it and
shift the remaining values); the legacy form replaces it by the empty string.
Timestamps are written as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in the session time
zone, which the jobs pin to UTC.  The separator is not escaped, so ('a-b', 'c')
and ('a', 'b-c') share a key; that is the convention and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Placeholder that stands for NULL inside hashed key text (the widely used
# surrogate-key convention, kept so keys stay compatible with existing tables).
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _as_text(col: Column | str, dtype=None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def surrogate_key(*cols: Column | str, types: dict | None = None,
                  null_token: str = NULL_TOKEN) -> Column:
    """MD5 hex of the columns as text, joined by '-', NULL as ``null_token``.

    ``types`` maps a column name to its Spark type when it is a timestamp, so
    it is rendered in the fixed text form rather than the session default.
    """
    types = types or {}
    parts = []
    for c in cols:
        dtype = types.get(c) if isinstance(c, str) else None
        parts.append(F.coalesce(_as_text(c, dtype), F.lit(null_token)))
    return F.md5(F.concat_ws("-", *parts))


def legacy_surrogate_key(*cols: Column | str, types: dict | None = None) -> Column:
    """The legacy key form, where NULL hashes as the empty string."""
    return surrogate_key(*cols, types=types, null_token="")
