"""From raw documents to training sequences: language, near-duplicates, source mix, packing.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. The result of a stage is written below the folder in
``spark.checkpoint.dir`` and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.language import drop_unknown_languages, fit_languages
from ledgerlake.llm.mixing import mixed_documents
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter or far from every language."""
    return drop_unknown_languages(docs, fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their shares of all words."""
    return mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents in training sequences; copies of one never share a sequence."""
    return pack_documents(docs)


STAGES = [("language", known_languages), ("near_duplicates", one_of_each_group), ("source_mix", source_mix),
          ("packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
