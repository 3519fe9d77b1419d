"""Deduplication of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_events(df: DataFrame, drop: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """One row per event for raw event tables whose repeated deliveries are identical copies.

    Whole-row ``distinct`` (after dropping the arrival column) is equivalent to
    deduplicating on the event key there, and it stays a hash aggregation with
    map-side partial aggregation: ``dropDuplicates(key)`` keeps the other
    columns through ``first()``, and binary columns cannot sit in a hash
    aggregation buffer, so it falls back to a sort-based aggregation.
    """
    return df.drop(*[c for c in drop if c in df.columns]).distinct()
