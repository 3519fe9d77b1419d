"""Trailing rows: each row with the ones before it, also for keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ordinal import numbered


def with_recent(df: DataFrame, keys: list[str], order: list[str], values: list[str], n: int, bucket: Column, out: str,
                part_rows: int = 10_000) -> DataFrame:
    """Adds ``out``: an array of the ``values`` of the last ``n`` rows of the key, this one included, oldest first.

    The rows of a key are numbered in ``order``, which must tell them apart, and
    cut into parts of ``part_rows``. Each part gets copies of the ``n - 1`` rows
    before it, so a key with many rows is spread over its parts. ``bucket`` must
    not fall as ``order`` rises.
    """
    if not 1 <= n <= part_rows + 1:
        raise ValueError("n must lie between 1 and part_rows + 1")
    rows = numbered(df, keys, order, bucket, "_place")
    rows = rows.withColumn("_home", F.floor((F.col("_place") - 1) / part_rows))
    needed_next = F.col("_place") > (F.col("_home") + 1) * part_rows - (n - 1)
    parts = F.when(needed_next, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home"))
    trailing = Window.partitionBy(*keys, "_part").orderBy("_place").rowsBetween(1 - n, Window.currentRow)
    rows = rows.withColumn("_part", F.explode(parts)).withColumn(out, F.collect_list(F.struct(*values)).over(trailing))
    return rows.where("_part = _home").drop("_place", "_home", "_part")
