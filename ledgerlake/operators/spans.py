"""Daily totals of amounts that hold over spans of days, without a row for every span and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(spans: DataFrame, keys: list[str], first: str, after: str, amounts: dict[str, Column], end_day: dt.date) -> DataFrame:
    """Per ``keys`` and day, the sums of ``amounts`` over all spans in force; days without a span are left out.

    A span runs from the date ``first`` until the day before the date ``after``
    (null: without end), and totals are reported through ``end_day``. Each span
    adds its amounts on its first day and takes them back on the day after its
    last. Those changes are summed by day before anything is sorted, so a key
    has at most one row a day, however many spans it has. Give amounts as
    integers or decimals: sums of floating-point numbers would not return to 0.
    """
    valid = F.col(after).isNull() | (F.col(after) > F.col(first))
    rows = spans.where((F.col(first) <= F.lit(end_day)) & valid).select(
        *keys, F.col(first).alias("_from"), F.col(after).alias("_until"), F.lit(1).alias("_open"),
        *[amount.alias(name) for name, amount in amounts.items()])
    names = ["_open", *amounts]
    changes = F.explode(F.array(F.struct(F.col("_from").alias("day"), F.lit(1).alias("sign")),
                                F.struct(F.col("_until").alias("day"), F.lit(-1).alias("sign"))))
    daily = (rows.select(*keys, *names, changes.alias("c")).where((F.col("c.day") <= F.lit(end_day)))
             .groupBy(*keys, F.col("c.day").alias("day"))
             .agg(*[F.sum(F.when(F.col("c.sign") > 0, F.col(n)).otherwise(-F.col(n))).alias(n) for n in names]))
    by_day = Window.partitionBy(*keys).orderBy("day")
    total = [F.sum(n).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(n) for n in names]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end_day))
    return (daily.select(*keys, "day", *total, until.alias("_until")).where("_open > 0")
            .select(*keys, F.explode(F.sequence("day", "_until", F.expr("INTERVAL 1 DAY"))).alias("day"), *amounts))
