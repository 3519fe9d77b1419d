"""Joins on how a payload ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small


def suffix_join(df: DataFrame, payload: str, markers: DataFrame, marker: str, value: str) -> DataFrame:
    """``df`` with the ``value`` of the longest of ``markers`` that the binary column ``payload`` ends with, else null.

    An ending of known length can be compared for equality, so there is one
    equality join for each length that markers have, and no payload meets
    markers that it does not end with. Only those lengths reach the driver.
    Of values given for one marker, the smallest counts; empty and null markers match nothing.
    """
    known = markers.groupBy(marker).agg(F.min(value).alias(value)).withColumn("_length", F.length(marker)).where("_length > 0")
    lengths = sorted((r[0] for r in known.select("_length").distinct().collect()), reverse=True)
    found = []
    for n in lengths:
        same_length = known.where(F.col("_length") == n).select(F.col(marker).alias(f"_marker{n}"), F.col(value).alias(f"_value{n}"))
        df = df.join(broadcast_if_small(same_length), F.substring(payload, -n, n) == F.col(f"_marker{n}"), "left").drop(f"_marker{n}")
        found.append(f"_value{n}")
    best = F.coalesce(*found) if found else F.lit(None).cast(markers.schema[value].dataType)
    return df.withColumn(value, best).drop(*found)
