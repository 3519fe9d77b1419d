"""Keyed tables kept current by appending batches to partitioned Parquet.

Every batch goes to its own partition ``batch=<n>``, and nothing stored is
rewritten or deleted. The current table is one aggregate over the partitions:
per key the row of the highest batch and, if that batch was run again, of its
last run. A rerun therefore replaces its earlier rows, and late or repeated
batches do no harm. After a restart a job goes on behind the last batch that
Spark has finished. Small files are joined by ``compact_files`` like those of any
other partitioned table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import committed_dirs


class NullKeyError(ValueError):
    """A batch carried a NULL in a key column."""


class BatchTable:
    """The table at ``path`` with one current row per ``keys``.

    Columns in ``keep_first`` keep their smallest value of all batches. In
    ``nullable_keys`` a null is a value like any other; elsewhere it is refused.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 keep_first: tuple[str, ...] = (), nullable_keys: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.keep_first = keep_first
        self.nullable_keys = nullable_keys

    def last_batch(self) -> int | None:
        """Number of the highest finished batch, after which a restart goes on."""
        return max((int(p.rsplit("batch=", 1)[1]) for p in committed_dirs(self.spark, self.path, "batch=*")), default=None)

    def null_key(self) -> Column:
        """True for rows with a null in a key column that must not have one."""
        return reduce(Column.__or__, [F.col(k).isNull() for k in self.keys if k not in self.nullable_keys], F.lit(False))

    def merge(self, batch: DataFrame, number: int, order: str | None = None, keys_checked: bool = False) -> None:
        """Store ``batch`` as batch ``number``: its rows replace those of lower batches, other keys are added.

        A null key rejects the whole batch; callers that have looked for nulls
        already set ``keys_checked``. Of rows with equal keys one counts, the
        one with the smallest ``order`` if given.
        """
        if not keys_checked and not batch.filter(self.null_key()).isEmpty():
            raise NullKeyError(f"batch {number} has NULL values in key columns {self.keys}")
        if order:
            others = [c for c in batch.columns if c not in self.keys and c not in self.keep_first]
            rows = batch.groupBy(*self.keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"),
                                                 *[F.min(c).alias(c) for c in self.keep_first])
            batch = rows.select(*self.keys, "_row.*", *self.keep_first).select(*batch.columns)
        else:
            batch = batch.dropDuplicates(self.keys)
        batch.withColumn("_written", F.current_timestamp()).write.mode("append").parquet(f"{self.path}/batch={number}")

    def read(self) -> DataFrame:
        """The current table, from all finished batches."""
        stored = committed_dirs(self.spark, self.path, "batch=*")
        if not stored:
            raise FileNotFoundError(f"no finished batch under {self.path}")
        rows = self.spark.read.option("basePath", self.path).parquet(*stored)
        columns = [c for c in rows.columns if c not in ("batch", "_written")]
        others = [c for c in columns if c not in self.keys and c not in self.keep_first]
        newest = F.max_by(F.struct(*others), F.struct("batch", "_written")).alias("_row")
        return (rows.groupBy(*self.keys).agg(newest, *[F.min(c).alias(c) for c in self.keep_first])
                .select(*self.keys, "_row.*", *self.keep_first).select(*columns))
