"""Joins by order: the n-th row of a key on one side with the n-th row of that key on the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.running import running_sum


def numbered(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str) -> DataFrame:
    """Adds ``out``: 1 for the first row of each key in ``order``, 2 for the second and so on.

    Rows are counted in parts named by ``bucket``, which must not fall as
    ``order`` rises, so that a key with many rows is spread over its buckets.
    ``order`` must tell the rows of a key apart.
    """
    return running_sum(df.withColumn("_one", F.lit(1)), keys, [F.col(c) for c in order], "_one", out, bucket).drop("_one")


def ordinal_join(left: DataFrame, right: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str = "position",
                 how: str = "left") -> DataFrame:
    """Pairs the n-th row of each key in ``left`` with the n-th in ``right``; ``out`` is n.

    Both sides hold ``keys`` and ``order``, whose columns are ``left``'s in the
    result; other columns need different names. Keys with a null match nothing.
    """
    a, b = (numbered(side, keys, order, bucket, out) for side in (left, right))
    return a.join(b.drop(*order), [*keys, out], how)
