"""Mixes sources to target shares of all words by entropy balancing.

The rates that reach every source's target while staying closest (in relative
entropy over words) to taking each document once are exponentials of a
source's dual variable. Newton steps on the convex dual find those variables
from word totals that are summed over all documents. Rates are then rounded to
whole copies: every document gets the whole part, and documents in hash order
get one more until the source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import numbered, stored
from ledgerlake.llm.words import word_count
from ledgerlake.operators.joins import broadcast_if_small

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)  # of the sources in order, repeating
STEPS = 60  # Newton steps; the last ones change nothing
BUCKETS = 4096  # hash ranges per source, of which only one needs an order


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from one row a source (source, source_size).

    Sources by code point, null last, share all words by weight. A target stops
    at ``max_copies`` times its source's size and the excess goes to the others
    by weight until none is above. That is one level of words per weight unit:
    sources whose cap lies below it are full, all others get level times weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    rows = sizes.withColumn("w", weight).withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").isNull(), "source")
    full = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    rest = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))) / (
        F.sum("w").over(everywhere) - F.coalesce(F.sum("w").over(full), F.lit(0.0)))
    level = F.max(F.when(F.col("rest") * F.col("w") <= F.col("cap"), F.col("rest"))).over(everywhere)
    return rows.withColumn("rest", rest).withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("w")).alias("target"))


def tilt(size: Column, target: Column) -> Column:
    """The rate exp(x) for which size * exp(x) is the target, by Newton steps on the convex dual from x = 0."""
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0),
                       lambda x, _: x - F.greatest(F.lit(-1.0), 1 - target / (size * F.exp(x))))
    return F.when((size > 0) & (target > 0), F.exp(dual)).otherwise(F.lit(0.0))


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_h", F.xxhash64("_id", "_size", "_number")).withColumn("_bucket", F.pmod("_h", F.lit(BUCKETS)))


def _alike(sizes: DataFrame) -> DataFrame:
    """Ids and sizes that several documents share, a missing id included."""
    return stored(sizes.groupBy(F.col("_id").alias("_same_id"), F.col("_size").alias("_same_size")).count().where("count > 1").drop("count"),
                  "documents_alike")


def _told_apart(rows: DataFrame, alike: DataFrame) -> DataFrame:
    """Keeps the number of rows that share id and size with others, so that each of them is chosen by itself.

    All others are chosen by id and size alone, whatever their place in the files.
    """
    return (rows.join(broadcast_if_small(alike), F.col("_id").eqNullSafe(F.col("_same_id")) & (F.col("_size") == F.col("_same_size")), "left")
            .withColumn("_number", F.when(F.col("_same_size").isNotNull(), F.col("_number"))).drop("_same_id", "_same_size"))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Adds a source's columns to its rows; null is a source too."""
    other = by_source.withColumnRenamed("source", "_source_b")
    return rows.join(other, F.col("_source").eqNullSafe(F.col("_source_b"))).drop("_source_b")


def _extra(max_copies: int) -> Column:
    """Whether a document gets one copy more than the whole part of its source's rate."""
    reached = (F.col("_bucket") < F.col("end")) | (F.col("_bucket") == F.col("end")) & (F.col("_h") <= F.col("cut"))
    return (F.col("whole") < max_copies) & (reached | F.array_contains("fill", F.col("_h")))


def fit_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row a source from rows (_id, _source, _size, _number): its size, target and rate, and which documents get a copy more.

    Those are all documents in the first hash ranges (``end``), those up to a
    hash in the next (``cut``), and up to three picked to fill what is left of
    the target (``fill``).
    """
    totals = sizes.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    rate = F.least(F.lit(float(max_copies)), tilt(F.col("source_size"), F.col("target")))
    plan = stored(source_targets(totals, weights, max_copies).withColumn("rate", rate)
                  .withColumn("whole", F.floor(F.col("rate") + 1e-9))
                  .withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")), "source_rates")
    hashed = _hashed(sizes)
    ranges = hashed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("_source").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ends = (_with_source(ranges.withColumn("before", before), plan)
            .where("before + words > more").groupBy(F.col("_source").alias("source"))
            .agg(F.min(F.struct("_bucket", (F.col("more") - F.col("before")).alias("room"))).alias("e")))
    ends = stored(ends.select("source", F.col("e._bucket").alias("end"), F.col("e.room").alias("room")), "source_ends")
    upto = F.sum("_size").over(Window.partitionBy("_source").orderBy("_h"))
    cuts = (_with_source(hashed, ends).where(F.col("_bucket") == F.col("end")).withColumn("upto", upto)
            .groupBy(F.col("_source").alias("source"), "end").agg(F.max(F.when(F.col("upto") <= F.col("room"), F.col("_h"))).alias("cut")))
    plan = _join_plans(plan, cuts).withColumn("end", F.coalesce("end", F.lit(BUCKETS))).withColumn(
        "cut", F.coalesce("cut", F.lit(-2 ** 63))).withColumn("fill", F.array().cast("array<bigint>"))
    for _ in range(3):
        plan = stored(plan, "source_plan")
        placed = _with_source(hashed, plan).withColumn("extra", _extra(max_copies))
        taken = placed.groupBy(F.col("_source").alias("source")).agg(
            F.sum(F.when(F.col("extra"), F.col("_size")).otherwise(0)).alias("got"))
        gaps = stored(_join_plans(plan.select("source", "more"), taken).select(
            "source", (F.col("more") - F.col("got")).alias("gap")), "source_gaps")
        off = F.abs(F.col("_size") - F.col("gap"))
        best = (_with_source(placed, gaps).where(~F.col("extra") & (F.col("_size") > 0) & (off < F.col("gap")))
                .groupBy(F.col("_source").alias("source")).agg(F.min(F.struct(off.alias("off"), "_h")).alias("best")))
        plan = _join_plans(plan, best).withColumn(
            "fill", F.when(F.col("best").isNull(), F.col("fill")).otherwise(F.array_append("fill", F.col("best._h")))).drop("best")
    return stored(plan, "source_plan")


def _join_plans(plan: DataFrame, more: DataFrame) -> DataFrame:
    other = more.withColumnRenamed("source", "_source_b")
    return plan.join(other, plan["source"].eqNullSafe(other["_source_b"]), "left").drop("_source_b")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes every document: (doc_id, source, size, source_size, target, copies, taken).

    ``size`` counts the document's words, ``target`` is the number of words
    wanted from its source and ``taken`` is copies times size. Null texts have
    size 0. Null is a source like any other. Repeated rows count, and are taken,
    each. The choice depends on ids and sizes alone, so reruns agree; rows that
    share both are told apart by their place in the input.
    """
    sizes = stored(document_sizes(docs, id_col, text_col, source_col).withColumn("_number", F.monotonically_increasing_id()), "document_sizes")
    sizes = stored(_told_apart(sizes, _alike(sizes)), "document_sizes")
    return _copies(sizes, fit_mix(sizes, weights, max_copies), max_copies).select(
        F.col("_id").alias("doc_id"), F.col("_source").alias("source"), F.col("_size").alias("size"), "source_size",
        "target", "copies", (F.col("copies") * F.col("_size")).alias("taken"))


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("_id"), F.col(source_col).cast("string").alias("_source"),
                       word_count(F.col(text_col)).alias("_size"))


def _copies(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    return _with_source(_hashed(rows), plan).withColumn(
        "copies", F.col("whole") + _extra(max_copies).cast("long"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it. Texts are stored once and never shuffled.

    Documents are chosen as in :func:`mix_sources`. Those without words belong
    to no share and are left out; other columns are kept as they are.
    """
    numbers = numbered(docs, "numbered_documents")
    rows = numbers.select("row", F.col("number").alias("_number"), F.col("row")[id_col].cast("long").alias("_id"),
                          F.col("row")[source_col].cast("string").alias("_source"), word_count(F.col("row")[text_col]).alias("_size"))
    sizes = stored(rows.drop("row"), "document_sizes")
    alike = _alike(sizes)
    plan = fit_mix(stored(_told_apart(sizes, alike), "document_sizes"), weights, max_copies)
    return _copies(_told_apart(rows, alike), plan, max_copies).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
