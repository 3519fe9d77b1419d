"""As-of joins: each event takes what was last set before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(events: DataFrame, settings: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column,
              strict: bool = True) -> DataFrame:
    """``events`` with the ``values`` of the last row of ``settings`` before each, in ``order``; null if there is none.

    Both sides hold ``keys`` and ``order``. With ``strict`` a setting counts for
    later events only, else for those at the same place too. Of several settings
    at one place the one with the largest ``values`` counts. Keys that are null
    are equal to each other.

    Both sides are stacked and sorted, so that no event meets more than one
    setting and no setting is copied. A key is sorted in parts: ``bucket``, an
    expression over ``order`` that never falls as ``order`` rises, names them,
    and the last setting of each part is handed on to the next ones. A key that
    holds a large share of the rows is therefore spread over its buckets.
    """
    place = [F.col(c) for c in order]
    setting = F.struct(*values)
    # Where both stand at one place, what comes first in the sort decides who sees whom.
    rows = (events.drop(*values).withColumns({"_turn": F.lit(1), "_set": F.lit(None)})
            .unionByName(settings.select(*keys, *order, F.lit(2 if strict else 0).alias("_turn"), setting.alias("_set")),
                         allowMissingColumns=True)
            .withColumn("_bucket", bucket))
    part = [*keys, "_bucket"]
    so_far = Window.partitionBy(*part).orderBy(*place, "_turn", "_set").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_own", F.last("_set", ignorenulls=True).over(so_far))
    ends = settings.withColumn("_bucket", bucket).groupBy(*part).agg(F.max_by(setting, F.struct(*place, setting)).alias("_end"))
    # One row for every bucket with events or settings, so that the last setting reaches buckets without any.
    known = (rows.select(*part).distinct().withColumn("_end", F.lit(None)).unionByName(ends).groupBy(*part)
             .agg(F.first("_end", ignorenulls=True).alias("_end")))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.select(*[F.col(c).alias(f"_k{c}") for c in part], F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    same = F.lit(True)
    for c in part:
        same &= F.col(c).eqNullSafe(F.col(f"_k{c}"))
    found = F.coalesce("_own", "_carried")
    return rows.where("_turn = 1").join(carried, same, "left").select(
        *[c for c in events.columns if c not in values], *[found[v].alias(v) for v in values])
