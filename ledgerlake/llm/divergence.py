"""How far the word use of each source lies from that of the others in its language.

Every group (a language and a source) is a row of term counts. The term-major
index lists, for each term, the groups that use it. A group's row is multiplied
with that index term by term: each of its terms scatters its contributions into
one dense accumulator with a place for every other source, so that no row per
term and pair of sources ever exists. The accumulator starts as if no term
occurred anywhere; terms that only one side uses are corrected by how often each
count occurs. All arithmetic is on integers, so results don't depend on order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

MIN_DOCS = 3  # documents of the language that a term must occur in
TOP_TERMS = 200
# Lower-cases A-Z, keeps other letters and all bytes beyond ASCII, and turns the rest into blanks.
LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


@dataclass
class Groups:
    """Languages and sources by number; group numbers rise with language, then source."""

    langs: np.ndarray  # number of each group's language
    kept: np.ndarray  # words that each group has of kept terms
    terms: np.ndarray  # kept terms of each group's language


def share(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / words) without overflow up to 10^14 words."""
    whole, rest = np.divmod((count + 1) * 31_250, np.maximum(words, 1))
    return 1 + whole * 32_000 + rest * 32_000 // np.maximum(words, 1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[tuple[str, str], tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """(lang, grp, term, n) for every document and each of its terms."""
    def rows() -> pa.RecordBatch:
        lang, grp = np.repeat(np.array(owners, np.int32).reshape(-1, 2), sizes, axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(grp), pa.array(terms, pa.binary()), pa.array(counts, pa.int64())],
                                          ["lang", "grp", "term", "n"])

    owners, sizes, terms, counts = [], [], [], []
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = Counter(text.as_py().translate(LETTERS).split())
            owners.append(numbers[lang, source])
            sizes.append(len(found))
            terms += found.keys()
            counts += found.values()
            if len(terms) >= 1 << 16:
                yield rows()
                owners, sizes, terms, counts = [], [], [], []
    if owners:
        yield rows()


def _accumulate(batches: Iterator[pa.RecordBatch], groups: Groups) -> Iterator[pa.RecordBatch]:
    """What the terms of one part of the index add to the distance of each two groups."""
    users, found = [], []
    for batch in batches:
        users.append(np.diff(batch.column(0).offsets.to_numpy()))
        found.append(np.stack([batch.column(0).flatten().field(c).to_numpy().astype(np.int64) for c in ("grp", "n")]))
    if not users:
        return
    users, (grp, n) = np.concatenate(users), np.concatenate(found, axis=1)
    first = np.cumsum(users) - users  # where the list of a term starts
    term = np.repeat(np.arange(len(users)), users)
    words = groups.kept + groups.terms
    p, none = share(n, words[grp]), share(np.zeros(len(words), np.int64), words)
    by_group = np.argsort(grp, kind="stable")
    for rows in np.split(by_group, np.flatnonzero(np.diff(grp[by_group])) + 1):
        if not len(rows):
            continue
        g = grp[rows[0]]
        begin, end = np.searchsorted(groups.langs, [groups.langs[g], groups.langs[g] + 1])
        peers = none[begin:end]
        values, times = np.unique(p[rows], return_counts=True)
        total, as_peer = np.zeros((2, end - begin), np.int64)
        for value, k in zip(values, times):
            total += k * (distance(value, peers) - distance(none[g], peers))
            as_peer += k * (distance(peers, value) - distance(peers, none[g]))
        # Terms that both sides use: every other user of the group's terms, a bounded number of them at once.
        sizes = users[term[rows]]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 20)) + 1):
            k = sizes[part]
            at = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k - first[term[rows[part]]], k)
            own, other, zero = np.repeat(p[rows[part]], k), p[at], none[grp[at]]
            np.add.at(total, grp[at] - begin, distance(own, other) - distance(own, zero)
                      - distance(none[g], other) + distance(none[g], zero))
        everyone = np.arange(begin, end)
        itself = np.full(end - begin, g)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[itself, everyone]), pa.array(np.r_[everyone, itself]), pa.array(np.r_[total, as_peer])],
            ["grp", "peer", "value"])


def _unused(batches: Iterator[pa.RecordBatch], groups: Groups) -> Iterator[pa.RecordBatch]:
    """The distance of each two groups if no term occurred in either."""
    none = share(np.zeros(len(groups.kept), np.int64), groups.kept + groups.terms)
    for batch in batches:
        for g in batch.column(0).to_numpy():
            peers = np.flatnonzero(groups.langs == groups.langs[g])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(peers), g)), pa.array(peers), pa.array(groups.terms[g] * distance(none[g], none[peers]))],
                ["grp", "peer", "value"])


def _share(count: Column, words: Column) -> Column:
    """As :func:`share`."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(10 ** 9).cast("decimal(10,0)"), words.cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compares the word use of sources within their language: (lang, source, part, item, value, rank).

    Terms are runs of letters, A-Z lower-cased; all characters beyond ASCII
    count as letters. Only terms in at least ``min_docs`` documents of a language
    are kept. Part ``pair`` ranks the other sources of the language by their
    chi-square distance, part ``term`` the terms that a source uses more than its
    language does, up to ``top_terms``. Null text, language and source count as
    empty strings; every source with a document is compared, even without terms.
    Repeated rows count each time; other columns are ignored. The result holds a
    row for every two sources of a language, so the list of sources, which tasks
    share, is small against it.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), blank(text_col).cast("binary").alias("text"))
    names = sorted((r.lang.encode(), r.source.encode()) for r in rows.select("lang", "source").distinct().collect())
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in names}))}
    numbers = {(lang.decode(), source.decode()): (langs[lang], i) for i, (lang, source) in enumerate(names)}
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(numbers)
    counts = rows.mapInArrow(lambda batches: _count_terms(batches, shared.value), "lang int, grp int, term binary, n long")
    index = stored(counts.groupBy("lang", "term", "grp").agg(F.sum("n").alias("n"), F.count("*").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                                F.collect_list(F.struct("grp", "n")).alias("users"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "term_index")
    uses = index.select("lang", "term", F.col("n").alias("lang_n"), F.explode("users").alias("u")).select("*", "u.*").drop("u")
    kept = dict(map(tuple, uses.groupBy("grp").agg(F.sum("n")).collect()))
    terms = dict(map(tuple, index.groupBy("lang").count().collect()))
    lang_of = np.array([langs[lang] for lang, _ in names], np.int64)
    groups = Groups(lang_of, np.array([kept.get(g, 0) for g in range(len(names))], np.int64),
                    np.array([terms.get(i, 0) for i in lang_of], np.int64))

    pairs = (index.select("users").mapInArrow(lambda b: _accumulate(b, groups), "grp long, peer long, value long")
             .union(spark.range(len(names)).mapInArrow(lambda b: _unused(b, groups), "grp long, peer long, value long"))
             .where("grp != peer").groupBy("grp", "peer").agg(F.sum("value").alias("value")))
    in_lang = np.zeros(len(langs), np.int64)
    np.add.at(in_lang, lang_of, groups.kept)
    named = broadcast_if_small(spark.createDataFrame(
        [(g, lang.decode(), source.decode(), int(groups.kept[g] + groups.terms[g]), int(in_lang[langs[lang]] + groups.terms[g]))
         for g, (lang, source) in enumerate(names)], "grp long, lang string, source string, words long, lang_words long"))
    peers = named.select(F.col("grp").alias("peer"), F.col("source").alias("item"))
    p, q = _share(F.col("n"), F.col("words")), _share(F.col("lang_n"), F.col("lang_words"))
    raised = (uses.drop("lang").join(named, "grp").withColumns({"p": p, "q": q}).where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                      F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs.join(named, "grp").join(peers, "peer").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")).union(ranked(raised).where(F.col("rank") <= top_terms))
