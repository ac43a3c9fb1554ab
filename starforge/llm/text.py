"""Words and small text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks are the space and the ASCII controls from tab to carriage return; a word is a run of anything else.
BLANKS = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    """The text, with NULL read as the empty string."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty or NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
