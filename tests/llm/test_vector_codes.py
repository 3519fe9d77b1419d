"""Vector codes against plain Python integers, on small vectors with odd rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n int"


def plain(rows: list[tuple]) -> set[tuple]:
    usable = [(i, v, label) for i, v, label, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    size = -(-max((len(v) for _, v, _ in usable), default=0) // 4)
    cut = lambda v: [math.floor(1024 * float(np.float32(c))) for c in v] + [0] * (4 * size - len(v))
    parts = [(i, [cut(v)[size * p:size * (p + 1)] for p in range(4)], label) for i, v, label in usable]
    first = sorted(parts, key=lambda r: (r[0] is None, r[0], r[1]))[:256]
    books = [[v[p] for _, v, _ in first] for p in range(4)]

    def nearest(v, book):
        square, at = min((sum((a - b) ** 2 for a, b in zip(v, e)), n) for n, e in enumerate(book))
        return at, square

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in parts:
                members[nearest(v[p], book)[0]].append(v[p])
            books[p] = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else e for n, e in enumerate(book)]
    name = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    coded = [(i, label, [nearest(v[p], books[p]) for p in range(4)]) for i, v, label in parts]
    errors = Counter()
    for _, label, found in coded:
        errors[label] += sum(s for _, s in found)
    return Counter((i, label, bytes(n for n, _ in found).hex(), sum(s for _, s in found), errors[label], name) for i, label, found in coded)


@pytest.mark.parametrize("n, dims", [(420, 16), (300, 6), (5, 8), (0, 4)])
def test_matches_plain_integers(spark, n, dims):
    rng = np.random.default_rng(n)
    x = rng.standard_normal((n, dims)).astype(np.float32) * 0.2
    x[n // 2:] = x[:n - n // 2] + 0.01 * rng.standard_normal((n - n // 2, dims))
    rows = [(i * 3 % 1000, v.tolist(), None if i % 5 == 0 else i % 3, "a", 1) for i, v in enumerate(x)]
    rows += [rows[0]] * 3 if n else []
    rows += [(2000, None, 1, "", 0), (2001, [None] * dims, 1, "", 0), (2002, [math.nan] * dims, None, "", 0), (1, [math.inf] * dims, 1, "", 0)]
    rows += [(2003, [0.5, -0.5], 1, "", 0), (2004, [], 9, "", 0)] if n > 5 else []
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter((r.vec_id, r.label, bytes(r.code).hex(), r.error, r.label_error, r.codebooks_sha256) for r in found) == plain(rows)


def test_cells_keep_every_nearest_entry():
    rng = np.random.default_rng(2)
    entries = rng.integers(-300, 300, (256, 3))
    entries[7] = entries[200]
    book = Codebook(entries)
    parts = np.concatenate([rng.integers(-400, 400, (4000, 3)), entries, [[2 ** 28] * 3, [-2 ** 28] * 3]])
    squares = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    entry, square = book.nearest(parts)
    assert (entry == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()
    assert sum(map(len, book.cells.values())) < 64 * len(book.cells)
