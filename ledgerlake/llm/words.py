"""Splitting text into words inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts between runs of separators; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs, line feeds, vertical tabs, form feeds and returns; 0 for null."""
    return F.size(split_words(text, BLANKS)).cast("long")
