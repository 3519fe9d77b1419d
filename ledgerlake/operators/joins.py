"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only while the optimizer's size estimate stays below this.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and projections)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` is estimated under ``max_bytes``.

    Beyond the bound the frame is returned unhinted, so Spark plans a shuffle
    join and adaptive execution may still switch to a broadcast once the real
    shuffle size is known.
    """
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df
