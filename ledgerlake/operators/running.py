"""Running sums that stay distributed when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: list, value, out, bucket: Column,
                exact: bool = False) -> DataFrame:
    """Add cumulative sums of ``value`` per ``keys`` in ``order`` (ROWS frame) as ``out``.

    ``value`` and ``out`` are a column name or lists of names (several sums in
    one pass). Two-level prefix sums: rows are summed within (keys, bucket) by
    a window, bucket totals get their own small prefix sum per key, and the
    two are added. A hot key is therefore spread over its buckets instead of
    one task. ``bucket`` must be non-decreasing in ``order`` (for example
    ``block_number div 10000``). With ``exact`` the decimal sums return NULL
    instead of failing past 38 digits, and every later row of that key stays
    NULL.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    s = F.try_sum if exact else F.sum
    base = df.withColumn("_bucket", bucket)
    inner = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = base
    for i, v in enumerate(values):
        d = d.withColumn(f"_local{i}", s(v).over(inner))
        d = d.withColumn(f"_local_bad{i}", F.max(F.col(v).isNull().cast("int")).over(inner))
    totals = base.groupBy(*keys, "_bucket").agg(
        *[s(v).alias(f"_bt{i}") for i, v in enumerate(values)],
        *[F.max(F.col(v).isNull().cast("int")).alias(f"_bb{i}") for i, v in enumerate(values)])
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    for i in range(len(values)):
        totals = (totals.withColumn(f"_offset{i}", s(f"_bt{i}").over(before))
                  .withColumn(f"_offset_bad{i}",
                              F.max(F.when(F.col(f"_bt{i}").isNull() | (F.col(f"_bb{i}") == 1), 1)
                                    .otherwise(0)).over(before)))
    totals = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
                           *[f"_offset{i}" for i in range(len(values))],
                           *[f"_offset_bad{i}" for i in range(len(values))])
    cond = F.col("_bucket") == F.col("_k_bucket")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    d = d.join(totals, cond, "left")
    drop = ["_bucket", "_k_bucket", *[f"_k_{k}" for k in keys]]
    for i, o in enumerate(outs):
        offset = F.coalesce(F.col(f"_offset{i}"), F.lit(0))
        total = F.try_add(offset, F.col(f"_local{i}")) if exact else offset + F.col(f"_local{i}")
        bad = (F.coalesce(F.col(f"_offset_bad{i}"), F.lit(0)) == 1) | (F.col(f"_local_bad{i}") == 1)
        d = d.withColumn(o, F.when(~bad, total))
        drop += [f"_local{i}", f"_local_bad{i}", f"_offset{i}", f"_offset_bad{i}"]
    return d.drop(*drop)


def distributed_rank(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str = "rank",
                     descending: bool = False) -> DataFrame:
    """Add ``out`` = SQL ``rank()`` per ``keys`` over ``order`` (ties share the best rank).

    A window ranking a whole key runs in one task, which fails when one key
    (a chain, a popular contract code) holds a large share of rows. Here the
    rows are first counted per distinct ``order`` value, those counts get a
    two-level running sum over ``bucket``, and rank = rows ranked at or
    before minus the rows tied with this value, plus one. ``bucket`` must not
    decrease as ``order`` ascends; for a descending rank it is negated here.
    """
    levels = df.groupBy(*keys, *order).agg(F.count("*").alias("_c"))
    ordering = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    levels = running_sum(levels, keys, ordering, "_c", "_through", -bucket if descending else bucket)
    levels = levels.select(*[F.col(c).alias(f"_r_{c}") for c in keys + order],
                           (F.col("_through") - F.col("_c") + 1).alias(out))
    cond = None
    for c in keys + order:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return df.join(levels, cond).drop(*[f"_r_{c}" for c in keys + order])


def distributed_next(df: DataFrame, keys: list[str], order: str, value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out`` = ``value`` of the next row per ``keys`` in ``order`` (``lead``), NULL for the last row.

    The lead is taken inside (keys, bucket); the last row of a bucket takes
    the first value of the key's next non-empty bucket, found from a per-bucket
    aggregate. ``bucket`` must not decrease as ``order`` ascends, and rows of
    one key must have distinct ``order`` values.
    """
    d = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    d = d.withColumn("_lead", F.lead(value).over(inner))
    firsts = d.groupBy(*keys, "_bucket").agg(F.min_by(value, order).alias("_first"))
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")))
    firsts = firsts.select(*[F.col(k).alias(f"_n_{k}") for k in keys], F.col("_bucket").alias("_n_bucket"),
                           "_next_first")
    cond = F.col("_bucket") == F.col("_n_bucket")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_n_{k}"))
    last_in_bucket = F.row_number().over(inner.orderBy(F.col(order).desc())) == 1
    d = d.withColumn("_is_last", last_in_bucket).join(firsts, cond, "left")
    d = d.withColumn(out, F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_lead")))
    return d.drop("_bucket", "_lead", "_is_last", "_next_first", "_n_bucket", *[f"_n_{k}" for k in keys])
