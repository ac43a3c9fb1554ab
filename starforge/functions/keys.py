"""Hashed surrogate keys.

A key is the lower-case hex MD5 of the key parts rendered as text and joined
with ``-``. A NULL part is replaced by a fixed marker first, so that NULLs still
produce a stable key and ``concat_ws`` cannot silently skip them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part; keys stay comparable with warehouses
# built by the common SQL surrogate-key macro.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 over the parts as text, joined by '-', with NULL parts replaced by a marker."""
    texts = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def date_surrogate_key(day: str | Column) -> Column:
    """Key of a calendar day: the hash of its midnight timestamp text ('YYYY-MM-DD 00:00:00')."""
    text = F.date_format(_as_column(day), "yyyy-MM-dd 00:00:00")
    return surrogate_key(text)
