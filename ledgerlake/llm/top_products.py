"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are sorted by descending length and cut into chunks. A query starts
with the k-th best score it reaches among the longest vectors; chunks whose
longest vector cannot reach that score are never sent to it. Inside a chunk,
vectors are rotated so that the first coordinates carry most of the energy
(SVD); the partial product over those plus the Cauchy-Schwarz bound of the
rest rules out most candidates before their full product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

CHUNK_ROWS = 8192  # candidates in a chunk, and queries compared with it at once
STRIP_ROWS = 512  # candidates between two updates of the queries' k-th best scores
HEAD_ROWS = 2048  # longest vectors, from which queries take their first k-th best scores
SAMPLE_ROWS = 4096  # vectors the rotation is fitted on; any rotation gives the same results
HEAD_ENERGY = 0.7
LONG = np.iinfo(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array | list, dims: int) -> np.ndarray:
    out = np.zeros((len(column), dims))
    for i, v in enumerate(column):
        v = v if isinstance(v, list) else v.values.to_numpy(zero_copy_only=False)
        out[i, :len(v)] = v
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products; those beyond 64 bits become the nearest long."""
    most = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    if most < 2.0 ** 52:
        return (queries @ rows.T).astype(np.int64)
    whole = np.array([[int(x) for x in r] for r in queries], object) @ np.array(
        [[int(x) for x in r] for r in rows], object).T
    return np.clip(whole, LONG.min, LONG.max).astype(np.int64)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best (score, then smaller id), in that order."""
    order = np.lexsort((ids, ~scores, query))
    q = query[order]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


class _Search:
    """The k best rows so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, basis: np.ndarray, head: int, k: int):
        self.ids, self.vectors, self.floor, self.k, self.head = ids, vectors, floor.astype(float), k, head
        self.turned, self.basis, self.length = vectors @ basis, basis, np.linalg.norm(vectors, axis=1)
        self.rest = np.linalg.norm(self.turned[:, head:], axis=1)
        self.found = np.zeros((3, 0), np.int64)  # query, id, score

    def see(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compares rows sorted by descending length, a strip at a time."""
        turned, length = rows @ self.basis, np.linalg.norm(rows, axis=1)
        rest = np.linalg.norm(turned[:, self.head:], axis=1)
        for s in range(0, len(rows), STRIP_ROWS):
            at = slice(s, s + STRIP_ROWS)
            slack = 1e-9 * self.length * length[s] + 1e-6
            live = np.flatnonzero(self.length * length[s] + slack >= self.floor)
            if not len(live):
                continue
            bound = self.turned[live, :self.head] @ turned[at, :self.head].T + np.outer(self.rest[live], rest[at])
            maybe = bound + slack[live, None] >= self.floor[live, None]
            q, r = live[maybe.any(axis=1)], np.flatnonzero(maybe.any(axis=0)) + s
            if not len(q) or not len(r):
                continue
            scores = _products(self.vectors[q], rows[r])
            i, j = np.nonzero((scores >= self.floor[q, None]) & (ids[r][None, :] != self.ids[q][:, None]))
            self.found = np.concatenate([self.found, np.stack([q[i], ids[r][j], scores[i, j]])], axis=1)
            self.found = self.found[:, _best(*self.found, self.k)]
            count = np.bincount(self.found[0], minlength=len(self.ids))
            worst = np.full(len(self.ids), np.inf)
            np.minimum.at(worst, self.found[0], self.found[2].astype(float))
            self.floor = np.where(count >= self.k, np.maximum(self.floor, np.nextafter(worst, -np.inf)), self.floor)


def top_products(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    Components become floor(scale * x), so scores are exact integers (held to
    the range of a long). Returns (query_id, rank, vec_id, score), rank 1 first,
    ties to the smaller vec_id; a query with fewer partners gets all of them and
    never itself. Rows whose id is null, or whose vector is null or holds null or
    non-finite components, take no part; shorter vectors count as padded with
    zeros; repeated rows are repeated candidates but one query.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & is_query.isNotNull() & fine).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"), whole.alias("v")).withColumn(
        "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    n, dims = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not n or not dims:
        return spark.createDataFrame([], result)

    sample = _matrix([r.v for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").collect()], dims)
    values, basis = np.linalg.eigh(sample.T @ sample / max(1.0, np.abs(sample).max() ** 2))
    basis, energy = basis[:, ::-1], np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    head = min(dims, int(np.searchsorted(energy, HEAD_ENERGY)) + 1)

    longest = rows.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).select("id", "v").collect()
    top_ids, top_rows = np.array([r.id for r in longest]), _matrix([r.v for r in longest], dims)

    def first_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            search = _Search(ids, _matrix(batch.column(1), dims), np.full(len(ids), -np.inf), basis, head, k)
            if len(ids):
                search.see(top_ids, top_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(search.floor)], ["id", "v", "length", "floor"])

    chunks = -(-n // CHUNK_ROWS)
    candidates = stored(rows.repartitionByRange(chunks, F.desc("length"), "id")
                        .select("id", "v", "length", F.spark_partition_id().alias("chunk")), "norm_chunks")
    queries = stored(rows.where("is_query").dropDuplicates(["id"]).select("id", "v", "length")
                     .mapInArrow(first_floor, "id long, v array<double>, length double, floor double"), "queries")
    blocks = -(-queries.count() // CHUNK_ROWS) or 1
    reach = candidates.groupBy("chunk").agg(F.max("length").alias("reach")).collect()  # one row a chunk
    known = F.array(*[F.struct(F.lit(r.chunk).alias("chunk"), F.lit(r.reach).alias("reach")) for r in reach])
    sent = queries.withColumn("c", F.explode(known)).where(
        F.col("c.reach") * F.col("length") * (1 + 1e-9) + 1e-6 >= F.col("floor")).select(
        F.col("c.chunk").alias("chunk"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "v", "floor")
    spread = candidates.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(block: pa.Table, chunk: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not block.num_rows or not chunk.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        chunk = chunk.sort_by([("length", "descending"), ("id", "ascending")])
        ids = block["id"].to_numpy()
        search = _Search(ids, _matrix(block["v"], dims), block["floor"].to_numpy(), basis, head, k)
        search.see(chunk["id"].to_numpy(), _matrix(chunk["v"], dims))
        q, found, scores = search.found
        return pa.table([ids[q], found, scores], names)

    partly = (sent.groupBy("chunk", "block").cogroup(spread.groupBy("chunk", "block"))
              .applyInArrow(compare, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partly.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
