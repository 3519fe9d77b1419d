"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter pairs and triples.
Document frequencies come from all labelled documents; the centroids are
clustered from a bounded sample of each language. The nearest centroid by
cosine names the language, and a text that lies much farther from it than known
texts of that language do is marked as rejected. Short texts hold few of the
grams that make up a centroid, so more distance is allowed to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 4096
CENTROIDS = 4  # per language
SAMPLE = 400  # labelled documents per language that centroids are clustered from
FLOOR_SHARE = 0.35  # of the cosine that 99 of 100 sampled documents of the language reach
BLOCK = 1 << 20  # letters handled at once


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter pairs and triples, each run of other characters being one blank;
    None if the text is null or has no letter."""
    if not text or text.upper() == text.lower() and not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 97) & (codes <= 122) | (codes > 0xBF), codes, 32).astype(np.int64)
    codes = np.r_[32, codes, 32]
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    counts = np.zeros(FEATURES)
    for s in range(0, len(codes), BLOCK):
        c = codes[s:s + BLOCK + 2]
        pair = c[:-1] * 0x9E3779B1 + c[1:] * 0x85EBCA77
        triple = pair[:-1] * 31 + c[2:] * 0xC2B2AE3D
        for grams in (pair[:BLOCK], triple[:BLOCK]):
            counts += np.bincount((grams >> 7) % FEATURES, minlength=FEATURES)
    return counts


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column(0):
            if (counts := gram_counts(text.as_py())) is not None:
                seen[:-1] += counts > 0
                seen[-1] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1, dtype=np.int32)), pa.array(seen)], ["f", "n"])


def _cluster(rows: pd.DataFrame, idf: np.ndarray) -> pd.DataFrame:
    """Spherical k-means over one language's sample; starts from texts spread over it."""
    lang = rows["lang"].iloc[0]
    counts = [c for t in rows.sort_values("h")["text"] if (c := gram_counts(t)) is not None]
    if not counts:
        return pd.DataFrame({"lang": [], "centroid": [], "low": [], "grams": []})
    x = _unit(np.stack(counts), idf)
    centres = x[:1]
    while len(centres) < min(CENTROIDS, len(x)):
        centres = np.concatenate([centres, x[[(x @ centres.T).max(axis=1).argmin()]]])
    for _ in range(15):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    low = float(np.quantile((x @ centres.T).max(axis=1), 0.01))
    grams = float(np.median((x > 0).sum(axis=1)))
    return pd.DataFrame({"lang": lang, "centroid": [c.tolist() for c in centres], "low": low, "grams": grams})


@dataclass
class LanguageModel:
    idf: np.ndarray
    langs: list[str]  # of each centroid
    centroids: np.ndarray
    floors: np.ndarray  # cosine below which a text is rejected
    grams: np.ndarray  # different grams in the median text; the floor falls with the root of fewer


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learns from all rows with a text and a language; ``sample`` bounds the documents clustered per language."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    seen = np.zeros(FEATURES + 1)
    for f, n in rows.select("text").mapInArrow(_frequencies, "f int, n long").groupBy("f").sum("n").collect():
        seen[f] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    # A hash threshold keeps about three times the sample, so that no window sees a whole language.
    # Copies of a text count once, as they do in the sample.
    hashed = F.xxhash64("text")
    sizes = rows.select("lang", hashed.alias("h")).distinct().groupBy("lang").count()
    share = hashed.cast("double") / 2.0 ** 64 + 0.5
    few = (rows.join(F.broadcast(sizes), "lang")  # one row a language, as many as the model itself holds
           .where(share * F.col("count") <= 3 * sample + 20)
           .groupBy("lang", hashed.alias("h")).agg(F.first("text").alias("text")))
    ranked = few.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("r") <= sample)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        return _cluster(rows, idf)

    found = sorted(ranked.select("lang", "text", "h").groupBy("lang").applyInPandas(
        cluster, "lang string, centroid array<double>, low double, grams double").collect())
    return LanguageModel(idf, [r.lang for r in found], np.array([r.centroid for r in found]).reshape(-1, FEATURES),
                         np.array([r.low * FLOOR_SHARE for r in found]), np.array([r.grams for r in found]))


def _judge(texts: list[str | None], m: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and whether it is rejected, for each text."""
    langs, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    if not m.langs:
        return langs, scores, np.array([gram_counts(t) is None for t in texts], bool)
    for start in range(0, len(texts), 256):
        counts = [gram_counts(t) for t in texts[start:start + 256]]
        at = [i for i, c in enumerate(counts) if c is not None]
        if not at:
            continue
        x = _unit(np.stack([counts[i] for i in at]), m.idf)
        cosines = x @ m.centroids.T
        for i, best, score, grams in zip(at, cosines.argmax(axis=1), cosines.max(axis=1), (x > 0).sum(axis=1)):
            langs[start + i], scores[start + i] = m.langs[best], min(1.0, max(0.0, score))
            rejected[start + i] = score < m.floors[best] * min(1.0, grams / m.grams[best]) ** 0.5
    return langs, scores, rejected


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every document, from its text alone.

    ``score`` is the cosine with the nearest centroid. Texts that are null or
    have no letter get ``und``, score 0 and are rejected. If the model knows no
    language, all others get ``und`` and score 0 too, but are not rejected. Ties go to the language that sorts first.
    Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not rejected; texts are judged in place, so none is shuffled.

    Null texts and those without a letter go. Without any known language all
    others stay. Repeated rows are judged alike; other columns are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(text: pd.Series) -> pd.Series:
        return pd.Series(~_judge(text.where(text.notna(), None).tolist(), shared.value)[2])

    return docs.where(known(F.col(text_col)))
