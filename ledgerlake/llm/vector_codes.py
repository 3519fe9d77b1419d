"""Compresses vectors to one byte for each of a few parts by nearest codebook entries.

A vector is cut into parts, each part position has a codebook, and a part is
replaced by the number of its nearest entry. Entries are moved to the middle of
their parts in a fixed number of rounds. To find the nearest entry, space is
divided into coarse cells. For each cell met, the entries that can be nearest
somewhere in it are remembered: those whose least distance from the cell is not
above the greatest distance of another entry. Only these are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

PARTS = 4
ENTRIES = 256
ROUNDS = 4
UNIT = 1024  # steps that a distance of 1 is divided into
CELLS = 1 << 16  # remembered for each part position at most; older ones are found again when needed


class Codebook:
    """The entries of one part position and the cells met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}
        size = entries.shape[1]
        gaps = self._from(entries.astype(float))
        np.fill_diagonal(gaps, np.inf)
        near = gaps.min(axis=1, initial=np.inf)
        near = near[(near > 0) & np.isfinite(near)]
        # A cell's corners lie about a quarter of the way to the next entry from its middle.
        self.side = max(1, int((np.median(near) if len(near) else 1) / 2 / math.sqrt(max(size, 1))))

    def _from(self, points: np.ndarray) -> np.ndarray:
        """Distance of every point from every entry, about."""
        e = self.entries.astype(float)
        square = (points ** 2).sum(axis=1)[:, None] - 2 * points @ e.T + (e ** 2).sum(axis=1)
        return np.sqrt(np.maximum(square, 0))

    def _candidates(self, parts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The lists of entries for the cells of ``parts``, and which list belongs to each part."""
        cells, first, which = np.unique(parts // self.side, axis=0, return_index=True, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(new) > CELLS:
            self.cells.clear()
            new = range(len(keys))
        if len(new):
            middle = (cells[new] + 0.5) * self.side
            away = self._from(middle)
            corner = self.side / 2 * math.sqrt(parts.shape[1])
            # Rounding in the distances from the middle grows with the largest numbers in them.
            slack = 1e-6 * math.sqrt(parts.shape[1]) * (1 + np.abs(middle).max(axis=1, keepdims=True) + np.abs(self.entries).max())
            open_ = away - corner <= away.min(axis=1, keepdims=True) + corner + slack
            for i, row in zip(new, open_):
                self.cells[keys[i]] = np.flatnonzero(row)
        return [self.cells[key] for key in keys], which.ravel()

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; ties go to the lower number."""
        lists, which = self._candidates(parts)
        sizes = np.array([len(x) for x in lists])[which]
        starts = np.cumsum(sizes) - sizes
        entry = np.concatenate([lists[i] for i in which])
        owner = np.repeat(np.arange(len(parts)), sizes)
        square = np.concatenate([((parts[o] - self.entries[e]) ** 2).sum(axis=1) for o, e in zip(
            np.array_split(owner, len(owner) // 65536 + 1), np.array_split(entry, len(owner) // 65536 + 1))])
        least = np.minimum.reduceat(square, starts)
        hits = np.flatnonzero(square == least[owner])
        return entry[hits[np.searchsorted(hits, starts)]], least


def _parts(column: pa.Array) -> np.ndarray:
    """(rows, parts, components) from whole vectors."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), PARTS, -1)


def _sums(batches: Iterator[pa.RecordBatch], entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry is nearest to, and the sum of these parts."""
    books = [Codebook(e) for e in entries]
    counts, sums = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            x = _parts(batch.column(0).slice(start, 1024))
            for i, book in enumerate(books):
                entry, _ = book.nearest(x[:, i])
                counts[i] += np.bincount(entry, minlength=len(counts[i]))
                np.add.at(sums[i], entry, x[:, i])
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
         pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])


def _encode(batches: Iterator[pa.RecordBatch], entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    books = [Codebook(e) for e in entries]
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            rows = batch.slice(start, 1024)
            x = _parts(rows.column(2))
            found = [book.nearest(x[:, i]) for i, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))],
                ["vec_id", "label", "code", "error"])


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """(parts, entries, components) from whole vectors (vec_id, v): the first ones by id, moved in ``rounds``."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(ENTRIES).select("v").collect()
    entries = np.array([r.v for r in first], np.int64)
    entries = entries.reshape(len(first), PARTS, -1 if entries.size else 0).transpose(1, 0, 2)
    for _ in range(rounds if entries.size else 0):
        now = entries
        total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(entries.shape[2])]
        moved = (vectors.select("v").mapInArrow(lambda b: _sums(b, now), "part int, entry int, n long, sums array<long>")
                 .groupBy("part", "entry").agg(F.sum("n"), F.array(*total)).collect())
        entries = now.copy()
        for part, entry, n, sums in moved:
            entries[part, entry] = [int(s) // n for s in sums]
    return entries


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The code of every vector: (vec_id, label, code, error, label_error, codebooks_sha256).

    Components are rounded down to whole steps of 1/1024 and vectors cut into
    four equal parts; ``code`` holds one byte a part, the number of its nearest
    entry, and ``error`` the squared distances of all parts in steps.
    ``label_error`` sums the errors of a label; null is a label too.
    ``codebooks_sha256`` names the codebooks, which all rows share.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as padded with zeros, as does a length that four
    doesn't divide. Components beyond what exact distances allow (more than
    200,000 for parts of 16) are held at that bound. Repeated rows are coded
    each time, rows without an id too; other columns are ignored.
    """
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & good).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("x"))
    size = -(-(rows.agg(F.max(F.size("x"))).first()[0] or 0) // PARTS)
    bound = float(min(2 ** 30, math.isqrt(2 ** 60 // max(size, 1))))
    steps = F.transform("x", lambda x: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), x.cast("double") * UNIT))).cast("int"))
    padded = F.concat(steps, F.array_repeat(F.lit(0), F.lit(size * PARTS) - F.size("x")))
    whole = stored(rows.select("vec_id", "label", padded.alias("v")), "whole_vectors")
    entries = fit_codebooks(whole)
    name = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    label = vectors.schema[label_col].dataType.simpleString()
    if entries.size:
        coded = whole.select("vec_id", "label", "v").mapInArrow(
            lambda b: _encode(b, entries), f"vec_id long, label {label}, code binary, error long")
    else:  # no vector has a component, so all are equal
        coded = whole.select("vec_id", "label", F.lit(bytes(PARTS)).alias("code"), F.lit(0).cast("long").alias("error"))
    coded = stored(coded, "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))
