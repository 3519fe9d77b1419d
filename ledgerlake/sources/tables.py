"""Readers for the raw ledger tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
files). Reads always use the declared schema, so column pruning and filter
pushdown reach the Parquet scan and a drifted file fails loudly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _comparable(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail when any file at ``path`` lacks a declared column or types it differently.

    Spark reads every file's footer, some files at a time, and no data. Extra
    stored columns are allowed; they are pruned by the declared read schema.
    """
    declared = _comparable(schema)

    def problems(file: str) -> list[str]:
        stored = _comparable(spark.read.parquet(file).schema)
        return [f"{name}: declared {dtype}, stored {stored.get(name, 'missing')} in {file}"
                for name, dtype in declared.items() if stored.get(name) != dtype]

    with ThreadPoolExecutor(16) as pool:
        found = [p for of_file in pool.map(problems, spark.read.parquet(path).inputFiles()) for p in of_file]
    if found:
        raise SchemaMismatch(f"{path} does not match its declared schema: " + "; ".join(found[:20]))


def read_table(spark: SparkSession, root: str, name: str, *, validate: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the raw tables under one root folder.

    ``Tables(spark, root).txs`` returns the ``txs`` DataFrame; each table is
    read once per accessor so self-joins share one scan node.
    """

    def __init__(self, spark: SparkSession, root: str, *, validate: bool = False):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, validate=self.validate)
        return self._cache[name]


def committed_dirs(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Folders under ``root`` matching ``pattern`` whose write Spark has finished, marked by ``_SUCCESS``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])
