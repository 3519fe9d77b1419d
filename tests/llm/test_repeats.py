"""Removal of repeated byte strings against a plain search, on small invented texts with odd cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import repeats
from ledgerlake.llm.repeats import common_prefixes, remove_repeats, suffix_order

SCHEMA = "doc_id long, text string, bytes int, removed int"


def plain(texts: list[str | None], size: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i + 1:i + 1 + size] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return out


def corpus(size: int) -> list[str | None]:
    rng = np.random.default_rng(7)
    prose = lambda n: "".join(rng.choice(list("abcd éß\n\0"), n))
    passage = prose(size + 60)
    texts = [prose(int(n)) for n in rng.integers(0, 5 * size, 60)]
    texts += [t[:200] + passage + t[200:] for t in texts[:25]]
    texts += [passage[:size // 2] + prose(40) + passage[size // 2:], texts[3], texts[3], texts[4] + "x", texts[5][:-1]]
    near = list(prose(4 * size))
    for _ in range(12):
        near[int(rng.integers(len(near)))] = "z"
        texts.append("".join(near))
    return texts + [None, "", "short", "a" * (size + 1), "ab" * size, "xyz" * (20 * size), prose(3 * size) * 2, "b" * size]


@pytest.mark.parametrize("size, max_places", [(40, 4096), (40, 5), (400, 4096), (400, 8), (5, 50)])
def test_matches_plain_search(spark, size, max_places):
    texts = corpus(size)
    df = spark.createDataFrame([(i if i % 9 else None, t, i, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = remove_repeats(df, size=size, max_places=max_places).collect()
    as_rows = lambda i, t, spans, kept: (i, len((t or "").encode()), tuple(spans), bytes(kept))
    got = Counter((r.doc_id, r.n_bytes, tuple((s.begin, s.end) for s in r.removed), bytes(r.kept)) for r in found)
    assert got == Counter(as_rows(i if i % 9 else None, t, *p) for i, (t, p) in enumerate(zip(texts, plain(texts, size))))


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_prefixes_match_comparison():
    rng = np.random.default_rng(3)
    for n, limit in ((50, 3), (400, 9), (1000, 30)):
        s = rng.integers(0, 3, n).astype(np.int16)
        s[n // 2:n // 2 + n // 4] = s[:n // 4]
        order = suffix_order(s, limit)
        turns = [tuple(np.roll(s, -i)[:limit]) for i in order]
        assert turns == sorted(turns)
        assert common_prefixes(s, order, limit).tolist() == [False] + [a == b for a, b in zip(turns, turns[1:])]


def test_a_large_batch_of_small_groups_is_searched_in_pieces(monkeypatch):
    """One search holds a bounded number of bytes, or one group, however many rows arrive together."""
    rng = np.random.default_rng(5)
    anchors = np.r_[np.repeat(np.arange(300), 3), np.full(40, 300), np.repeat(np.arange(301, 400), 3)]
    shared = {a: rng.bytes(60) for a in range(400)}
    parts = [shared[a] + rng.bytes(40) for a in anchors.tolist()]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(anchors), pa.array([b"%d" % i for i in range(len(parts))]), pa.array(np.zeros(len(parts), np.int32)), pa.array(parts)],
        ["anchor", "text_id", "start", "bytes"])
    searched, search = [], repeats.repeated_windows
    monkeypatch.setattr(repeats, "GROUP_BYTES", 2000)
    monkeypatch.setattr(repeats, "repeated_windows", lambda p, size: searched.append(sum(map(len, p))) or search(p, size))
    found = pa.Table.from_batches(repeats._search_groups(iter([batch.slice(0, 500), batch.slice(500)]), 50))
    assert sorted(searched)[-2:] == [1800, 4000] and sum(searched) == 100 * len(parts)
    assert sorted(map(int, found["text_id"].to_pylist())) == list(range(len(parts)))
    assert set(found["begin"].to_pylist()) == {0} and min(found["end"].to_pylist()) == 60
