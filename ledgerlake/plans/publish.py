"""Publishes several tables as one release: all of them or none.

Below the target folder every release has a folder of its own. A table is
written there in attempts; an attempt counts once Spark has committed it, so a
stopped run goes on with the tables that are still missing. When all tables are
there and pass their checks, a small catalog entry that names their folders is
committed. Readers follow the newest entry and see the earlier release until then.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import committed_dirs

PARTITIONS = ["blockchain", "block_month"]


class FailedCheck(ValueError):
    """A table of the release has null or repeated keys."""


@dataclass(frozen=True)
class Publication:
    """A table to publish: its rows (with block_date) and the key that names each once."""
    rows: DataFrame
    key: list[str]


def key_problems(rows: DataFrame, key: list[str], required: tuple[str, ...] = ("blockchain", "tx_hash")) -> tuple[int, int]:
    """(rows with a null in a required column, keys that occur more than once)."""
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in required])
    found = rows.groupBy(*key).agg(F.count("*").alias("n"), F.sum(missing).alias("nulls")).agg(
        F.coalesce(F.sum("nulls"), F.lit(0)), F.count_if(F.col("n") > 1)).first()
    return found[0], found[1]


def _checked_folder(spark: SparkSession, name: str, table: Publication, folder: str) -> str:
    """A committed attempt whose keys are sound: one that a stopped run left, or else a new one.

    Partitions are chain and month. Rebalancing sizes the files: it splits large
    partitions and joins small ones.
    """
    for attempt in committed_dirs(spark, folder, "attempt=*"):
        if not any(key_problems(spark.read.parquet(attempt), table.key)):
            return attempt
    attempt = f"{folder}/attempt={uuid.uuid4().hex}"
    (table.rows.withColumn("block_month", F.trunc("block_date", "month")).hint("rebalance", *PARTITIONS)
     .write.partitionBy(*PARTITIONS).parquet(attempt))
    nulls, repeats = key_problems(spark.read.parquet(attempt), table.key)
    if nulls or repeats:
        raise FailedCheck(f"{name}: {nulls} rows without a chain or transaction, {repeats} repeated keys; nothing is published")
    return attempt


def published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the newest complete release below ``path``, by name; none before the first."""
    entries = committed_dirs(spark, path, "catalog/release=*")
    if not entries:
        return {}
    return {r.table_name: spark.read.parquet(r.folder) for r in spark.read.parquet(entries[-1]).collect()}  # one row a table


def publish(spark: SparkSession, path: str, release: str, tables: dict[str, Publication]) -> dict[str, DataFrame]:
    """Builds, checks and publishes ``tables`` as ``release``; returns the published tables.

    Releases are ordered by name. Publishing one again changes nothing.
    """
    if committed_dirs(spark, path, f"catalog/release={release}"):
        return published(spark, path)
    folders = {name: _checked_folder(spark, name, table, f"{path}/release={release}/{name}") for name, table in tables.items()}
    entry = spark.createDataFrame(list(folders.items()), "table_name string, folder string")
    entry.coalesce(1).write.parquet(f"{path}/catalog/release={release}")
    return published(spark, path)


def daily_report(tables: dict[str, DataFrame], usd: dict[str, str]) -> DataFrame:
    """Per table, chain and day: rows, transactions, rows with a USD value and the total of those values."""
    report = None
    for name, rows in tables.items():
        # Counting per transaction first keeps a busy day off a single task.
        by_tx = rows.groupBy("blockchain", "block_date", "tx_hash").agg(
            F.count("*").alias("n"), F.count(usd[name]).alias("priced"), F.sum(usd[name]).alias("usd"))
        part = by_tx.groupBy(F.lit(name).alias("table_name"), "blockchain", "block_date").agg(
            F.sum("n").alias("row_count"), F.count("tx_hash").alias("transactions"), F.sum("priced").alias("priced_rows"),
            F.sum("usd").alias("usd_total"))
        report = part if report is None else report.unionByName(part)
    return report
