"""Near-duplicate vectors by counting collisions in many sorted one-dimensional projections.

Each table holds random directions. A vector enters only the sorted lists of
the directions it points along most, so lists are short and near-duplicates
share them. In a list, every vector looks at the window of projection values
around its own that a partner can lie in. A pair that collides in enough
tables is verified by its exact cosine. How many tables are drawn and how many
collisions are asked for follow from a simulation of pairs right at the
threshold, the hardest ones, and a wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import block_labels, connected_components
from ledgerlake.llm.grouping import whole_groups
from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

MIN_COSINE = 0.9
RECALL = 0.998  # of pairs right at the threshold
SEED = 20240304
LIST_SIZE = 64  # entries a list should have when vectors are spread evenly
BLOCK_ROWS = 2048  # longer lists are compared in pairs of blocks of this size
FIRST_TABLES = 64  # tried before more are drawn


def directions(dims: int, tables: int, picks: int) -> np.ndarray:
    """``tables * picks`` random orthonormal bases of ``dims`` directions."""
    rng = np.random.default_rng(SEED)
    return np.stack([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(tables * picks)])


def list_keys(unit: np.ndarray, bases: np.ndarray, picks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and table: the list it enters and its projection there.

    A list is named by the signed direction with the largest projection in each
    of ``picks`` bases; the projection in the first of them orders the list.
    """
    keys, places = [], []
    for t in range(0, len(bases), picks):
        key = np.zeros(len(unit), np.int64)
        for i in range(picks):
            p = unit @ bases[t + i]
            top = np.abs(p).argmax(axis=1)
            value = np.take_along_axis(p, top[:, None], 1)[:, 0]
            key = key * (2 * unit.shape[1]) + 2 * top + (value < 0)
            if i == 0:
                places.append(np.abs(value))
        keys.append(key % 0x7FFFFFFF)
    return np.stack(keys, axis=1), np.stack(places, axis=1)


def calibrate(dims: int, picks: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(tables, collisions): the fewest tables with which pairs at the threshold meet at least twice
    (once, if ``FIRST_TABLES`` are too few for that) at the wanted recall, found by simulation."""
    rng = np.random.default_rng(SEED)
    a, b = rng.standard_normal((2, 4000, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = min_cosine * a + math.sqrt(1 - min_cosine ** 2) * b
    drawn = FIRST_TABLES
    while True:
        bases = directions(dims, drawn, picks)
        met = np.cumsum(list_keys(a, bases, picks)[0] == list_keys(b, bases, picks)[0], axis=1)
        for wanted in (2, 1):
            enough = np.flatnonzero((met >= wanted).mean(axis=0) >= recall)
            if len(enough):
                return int(enough[0]) + 1, wanted
        drawn *= 2


def _entries(batches: Iterator[pa.RecordBatch], dims: int, bases: np.ndarray,
             picks: int) -> Iterator[pa.RecordBatch]:
    """One row per vector and table, with all keys of the vector for counting its collisions."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            rows = batch.slice(start, 1024)
            x = np.zeros((rows.num_rows, dims))
            for i, v in enumerate(rows.column(2)):
                x[i, :len(v)] = v.values.to_numpy(zero_copy_only=False)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys, places = list_keys(x, bases, picks)
            n, tables = keys.shape
            wide = lambda a: pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(a.shape[1] * a.itemsize), len(a),
                [None, pa.py_buffer(np.ascontiguousarray(a).tobytes())])
            at = pa.array(np.repeat(np.arange(n), tables))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(tables, dtype=np.int32), n)), pa.array(keys.ravel()),
                 pa.array(places.ravel()), rows.column(0).take(at), rows.column(1).take(at),
                 wide(keys.astype(np.int32)).cast(pa.binary()).take(at), wide(x).cast(pa.binary()).take(at)],
                ["t", "key", "place", "id", "copies", "keys", "unit"])


def _verify(batches: Iterator[pa.RecordBatch], collisions: int, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Slides over sorted lists; per vector, the partners first met here and its label among them."""
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9  # no closer pair lies further apart in any projection
    for table in whole_groups(batches, ["t", "key", "left", "right"]):
        column = lambda c: table[c].combine_chunks().to_numpy(zero_copy_only=False)
        n = table.num_rows
        ids, copies, place, part, t = (column(c) for c in ("id", "copies", "place", "part", "t"))
        within = (column("left") == column("right"))
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int32).reshape(n, -1)
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(n, -1)
        new = np.ones(n, bool)
        new[1:] = np.any([column(c)[1:] != column(c)[:-1] for c in ("t", "key", "left", "right")], axis=0)
        group = np.cumsum(new)
        partners, found, step, rows = np.zeros(n, np.int64), [], 1, np.arange(n - 1)
        while len(rows):
            rows = rows[rows + step < n]
            rows = rows[(group[rows] == group[rows + step]) & (place[rows + step] - place[rows] <= reach)]
            i = rows[within[rows] | (part[rows] != part[rows + step])]
            for i in np.array_split(i, len(i) // 65536 + 1):
                same = keys[i] == keys[i + step]
                met = (same.sum(axis=1) >= collisions) & (same.argmax(axis=1) == t[i])  # each pair once
                i = i[met]
                i = i[np.einsum("ij,ij->i", unit[i], unit[i + step]) >= min_cosine]
                partners += np.bincount(i, copies[i + step], n).astype(np.int64)
                partners += np.bincount(i + step, copies[i], n).astype(np.int64)
                found.append(np.stack([i, i + step]))
            step += 1
        if found:
            labels = block_labels(n, *np.concatenate(found, axis=1))
            hit = np.flatnonzero(partners)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(ids[labels[hit]]), pa.array(partners[hit])], ["a", "b", "partners"])


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Links vectors by cosine: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors found at ``min_cosine`` or above,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the vector with that id. Equal vectors are compared once and counted as
    often as they occur. Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing; shorter vectors count as padded
    with zeros. Rows without an id are left out; other columns are ignored.
    """
    values = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    usable = (F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("v", lambda x: x != 0))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), values.alias("v")).withColumn(
        "v", F.when(usable, F.col("v")))
    marked = rows.select("vec_id", "v", F.sha2(F.to_json(F.struct("v")), 256).alias("same"))
    classes = stored(marked.where("v is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "vector_classes")
    dims, n = classes.agg(F.max(F.size("v")), F.count("*")).first()
    dims = dims or 1
    picks = max(1, min(3, round(math.log(max(n, 1) / LIST_SIZE + 1, 2 * dims)))) if dims > 1 else 1
    tables, collisions = calibrate(dims, picks, min_cosine, recall)
    entries = classes.select("id", "copies", "v").mapInArrow(
        partial(_entries, dims=dims, bases=directions(dims, tables, picks), picks=picks),
        "t int, key long, place double, id long, copies long, keys binary, unit binary")
    long_lists = stored(entries.groupBy("t", "key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
                        .select("t", "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")), "long_lists")
    dealt = entries.join(broadcast_if_small(long_lists), ["t", "key"], "left").withColumn(
        "part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("id"), "parts")).cast("int"))
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = dealt.withColumn("other", other).withColumn("left", F.least("part", "other")).withColumn(
        "right", F.greatest("part", "other")).drop("parts", "other")
    found = stored(blocks.repartition("t", "key", "left", "right")
                   .sortWithinPartitions("t", "key", "left", "right", "place", "id")
                   .mapInArrow(partial(_verify, collisions=collisions, min_cosine=min_cosine),
                               "a long, b long, partners long"), "vector_links")
    reached = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("partners").alias("partners"))
    by_class = (classes.select("same", "id", "copies").join(counts, "id", "left")
                .join(reached, F.col("id") == F.col("node"), "left")
                .select("same", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    alone = F.when(F.col("v").isNull(), F.concat(F.lit("none "), F.col("vec_id"))).otherwise(F.col("same"))
    return marked.select("vec_id", alone.alias("same")).join(by_class, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
