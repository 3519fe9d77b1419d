"""Source divergence against plain Python integers, on small invented documents with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm.divergence import share, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int, rank int, term string"
LIMIT = 25


def plain(rows: list[tuple], top: int) -> set[tuple]:
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    out = set()
    for lang, docs in seen.items():
        kept = [t for t, n in docs.items() if n >= 3]
        of = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(of.values(), Counter())
        total = lambda c: sum(c[t] for t in kept) + len(kept)
        p = lambda c, t: 1 + 10 ** 9 * (c[t] + 1) // total(c)
        f = lambda a, b, t: (p(a, t) - p(b, t)) ** 2 // p(b, t)
        for s, c in of.items():
            pairs = [(-sum(f(c, d, t) for t in kept), o.encode(), o) for o, d in of.items() if o != s]
            terms = [(-f(c, whole, t), t.encode(), t) for t in kept if c[t] and p(c, t) > p(whole, t)]
            out |= {(lang, s, "pair", i, -v, r) for r, (v, _, i) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", i, -v, r) for r, (v, _, i) in enumerate(sorted(terms)[:top], 1)}
    return out


def test_matches_plain_integers(spark):
    rng = np.random.default_rng(5)
    words = [a + b for a in ("Al", "be", "çé", "dO", "中", "eel") for b in ("x", "yz", " ", "ZZ", "o", "um", "ar")]
    rows = [(i, " ".join(rng.choice(words[i % 5:], int(rng.integers(0, 60)))) + "-9;", ["en", "fr", None][i % 3],
             [f"s{i % 7}", None, "é", "z z"][i % 4], 1, None, "x") for i in range(160)]
    rows += [rows[3], (None, None, None, None, None, None, None), (900, None, "lonely", "a", 0, 0, ""), (901, "", "lonely", "b", 0, 0, ""),
             (902, "12 34", "", "none", 0, 0, ""), (903, "alx " * 70_000, "en", "s1", 0, 0, "")]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=LIMIT).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows, LIMIT)


@pytest.mark.parametrize("words", [1, 7, 10 ** 9 + 7, 10 ** 14])
def test_shares_of_very_large_counts(words):
    counts = [0, words // 3, words - 1]
    assert share(np.array(counts), np.array([words] * 3)).tolist() == [1 + 10 ** 9 * (c + 1) // words for c in counts]


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
