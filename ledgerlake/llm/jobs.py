"""Jobs over the text and embedding tables below a folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.divergence import source_divergence as divergence
from ledgerlake.llm.language import fit_languages, identify_language
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.lm_scoring import cross_entropy_difference
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.llm.top_products import top_products
from ledgerlake.llm.url_filter import filter_urls
from ledgerlake.llm.vector_codes import compress_vectors
from ledgerlake.llm.vector_dedup import near_duplicate_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vector_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth vector with all others."""
    vectors = _table(spark, root, "embeddings")
    return top_products(vectors, F.col("vec_id") % 50 == 0)


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out of the learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by character models."""
    return filter_urls(_table(spark, root, "pages"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences mentioned or contained in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place of every document."""
    return pack_documents(_table(spark, root, "documents"))


def document_target_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles those labelled as good."""
    good = _table(spark, root, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(_table(spark, root, "documents"), good)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = remove_repeats(_table(spark, root, "documents"))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return found.select("doc_id", "n_bytes", cut.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of every source lies from the others of its language, and its own terms."""
    return divergence(_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors."""
    return compress_vectors(_table(spark, root, "embeddings")).withColumn("code", F.lower(F.hex("code")))
