"""Vector operators against all pairs, on small rows with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.top_products import top_products
from ledgerlake.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


def rows_of(seed: int, n: int, group: int) -> list:
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 16))
    x[:group] = x[0] + 0.05 * rng.standard_normal((group, 16))
    x[group:group + 10] = x[group]
    x *= rng.uniform(0.1, 3, (n, 1))
    return [(i * 5, v.astype(np.float32).tolist(), "a") for i, v in enumerate(x)] + [
        (100_000 + i, v, "b") for i, v in enumerate(ODD)]


def usable(v, zero=False):
    return v is not None and all(c is not None and np.isfinite(c) for c in v) and (zero or any(v))


@pytest.mark.parametrize("group", [30, 2500])
def test_near_duplicates_match_all_pairs(spark, group):
    rows = rows_of(1, group + 400, group)
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    ids = np.array([i for i, v, _ in rows if usable(v)])
    x = np.array([v for _, v, _ in rows if usable(v)], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    got = np.array([found[i].n_links for i in ids])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.99 * linked.sum()
    assert all(found[i].component_id == found[0].component_id for i in ids[:group])
    for r in found.values():
        assert r.kept == (r.vec_id == r.component_id)
        assert r.vec_id < 100_000 or (r.n_links, r.component_id) == (0, r.vec_id)


@pytest.mark.parametrize("factor", [1.0, 1e7])
def test_top_products_match_all_pairs(spark, factor):
    rows = [(i, v and [c and c * factor for c in v], s) for i, v, s in rows_of(2, 700, 40)]
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    good = {i: [int(np.floor(np.float64(np.float32(c)) * 256)) for c in v] for i, v, _ in rows if usable(v, True)}
    expected = []
    for q in sorted(i for i in good if i % 50 == 0):
        held = lambda v: min(max(sum(a * b for a, b in zip(good[q], v)), -2 ** 63), 2 ** 63 - 1)
        scores = sorted((-held(v), i) for i, v in good.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("rows", [[], [(0, None, "a")], [(0, [1.0], "a")], [(0, [1.0, 2.0], "a"), (50, [1.0], "a"), (7, [], "a")]])
def test_tiny_tables(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicate_vectors(df).count() == len(rows)
    assert top_products(df, F.col("vec_id") % 50 == 0).count() == (4 if len(rows) == 3 else 0)
