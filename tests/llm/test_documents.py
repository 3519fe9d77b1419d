"""Operators on documents against plain Python versions, on small rows with odd cases."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import lm_scoring
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.language import fit_languages, identify_language
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.lm_scoring import cross_entropy_difference
from ledgerlake.llm.mixing import mix_sources, mixed_documents
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.simhash import fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, lang string, source string, size int, code long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def text_of(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text_of(i, 5 + i % 90), "en", f"s{i % 4}", 1, 1) for i in range(200)]
    rows += [(200 + i, text_of(3, 80) + f" end{i}", "en", "s0", None, None) for i in range(30)]
    rows += [(300 + i, text_of(4, 50), None, None, 1, 1) for i in range(20)]
    rows += [(400, None, None, None, None, None), (401, "", "en", "s1", 0, 0), (402, " \t\n", "en", None, 0, 0),
             (403, "one", "en", "s1", 0, 0), (404, "Zwei W\u00f6rter\u00a0hier", "de", "s1", 0, 0),
             (405, "long " * 70000, "en", "s2", 0, 0), (0, text_of(0, 5), "en", "s0", 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_all_pairs(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    ids = sorted(texts)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components(ids, links)
    for r in found:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == expected[r.doc_id]


def test_links_between_large_index_nodes(spark):
    """A dense group that spans several index nodes, beside codes that differ in any three bits."""
    dense = [(0xABCD << 48 | i * 8) for i in range(3000)]
    far = [0x1234567890ABCDEF ^ m for m in (0, 1 << 63 | 1 << 40 | 1, 1 << 5 | 1 << 20 | 1 << 35 | 1 << 50)]
    codes = [c - (1 << 64) if c >> 63 else c for c in dense + far]
    found = connected_components(near_links(spark.createDataFrame([(c,) for c in codes], "code long"))).collect()
    label = {r.node: r.component for r in found}
    assert len({label[c] for c in codes[:3000]}) == 1
    assert label[codes[3000]] == label[codes[3001]] and codes[3002] not in label


def test_fingerprint_of_long_text_is_whole():
    text = " ".join(str(i * i) for i in range(70000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_licenses(spark):
    texts = ["Released under the MIT License. mit license", "x GNU General Public\nLicense; cc-by, CC BY", None, "",
             "mit l\u00edcense m\u0130t license", "apache apache license license apache license",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of that software",
             "cc by cc by nc", "gnu general license public", "mit " * 3000 + "license"]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))).collect()}
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text in enumerate(texts):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(at, label) for p, label in phrases.items() for at in range(len(words))
                  if words[at:at + len(p.split())] == p.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert r.first_word == min((p[0] for p in places), default=None)
        assert r.last_word == max((p[0] for p in places), default=None)
        assert r.base_labels == ",".join(sorted({p[1] for p in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[6].labels == "mit" and rows[6].base_labels == "" and 0.9 < rows[6].score < 1
    assert rows[7].labels == "cc-by,cc-by-nc"


def test_packing_keeps_every_word_and_no_conflict(docs):
    pieces = pack_documents(docs, capacity=100).collect()
    sizes, source = Counter(), {}
    for r in docs.collect():
        sizes[r.doc_id] += len((r.text or "").split(" ") if r.doc_id == 404 else (r.text or "").split())
        source[r.doc_id] = r.source
    packed, bins = Counter(), {}
    for p in pieces:
        packed[p.doc_id] += p.n_words
        if p.bin_id is not None:
            bins.setdefault(p.bin_id, []).append(p)
    assert +packed == +sizes and {p.doc_id for p in pieces} == set(sizes)
    for inside in bins.values():
        inside.sort(key=lambda p: p.bin_start)
        assert all(a.bin_start + a.n_words == b.bin_start for a, b in zip(inside, inside[1:]))
        assert inside[0].bin_start == 0 and inside[-1].bin_start + inside[-1].n_words <= 100
        named = [source[p.doc_id] for p in inside if source[p.doc_id] is not None]
        assert len(named) == len(set(named))
    same_text = [p.bin_id for p in pieces if 300 <= p.doc_id < 320]
    assert len(same_text) == len(set(same_text))


def plain_targets(sizes: dict, total: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        left = sum(weight[s] for s in order if s not in full) or 1
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / left for s in order}
        over = {s for s in order if target[s] > 3 * sizes[s] + 1e-6}
        if not over:
            return target
        full |= over


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * i % 60)), f"s{min(i % 11, 6)}" if i % 13 else None) for i in range(3000)]
    rows += [(5000, "w " * 40, "tiny"), (5001, None, "tiny"), (5002, "w " * 9000, "s1"), (5003, "", "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("rate", F.lit("x"))
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    expected = plain_targets(dict(sizes), sum(sizes.values()))
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s, want in expected.items():
        assert taken[s] == pytest.approx(want, rel=0.02, abs=20), s
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert copies == +Counter({r.doc_id: r.copies for r in found})
    assert mixed_documents(docs).columns == docs.columns


def test_language_of_unseen_texts(spark):
    said = {"en": "the cat and dog went to that old house with their friends", "xx": "zu qar mok blit vosk jarn ipp ruk",
            "ru": "\u043c\u0430\u043c\u0430 \u043c\u044b\u043b\u0430 \u0440\u0430\u043c\u0443 \u0438 \u043e\u043a\u043d\u043e \u0434\u043e\u043c\u0430"}
    rows = [(i, " ".join(t.split()[(i + j) % len(t.split())] for j in range(5 + i % 4)), lang)
            for lang, t in said.items() for i in range(30)]
    model = fit_languages(spark.createDataFrame(rows + [(0, None, "en"), (0, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, "dog the house went with friends", "en"), (2, "jarn RUK! blit qar", "xx"), (3, said["ru"] * 3, "ru"),
             (4, None, "und"), (5, "12 + 34 !", "und"), (6, "", "und"), (7, "".join(map(chr, range(0x4e00, 0x4e20))), None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(asked, "doc_id long, text string, score string"), model).collect()}
    for i, _, lang in asked:
        assert 0 <= found[i].score <= 1
        assert lang is None or found[i].lang_pred == lang
        assert found[i].rejected == (i > 3)
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in identify_language(spark.createDataFrame([(1, "dog")], "doc_id long, text string"), nothing).collect()] == ["und"]


def test_a_text_copied_many_times_leaves_its_language_known(spark):
    copied = spark.range(100_000).select(F.lit("zu qar mok blit vosk").alias("text"), F.lit("xx").alias("lang"))
    others = [(f"zu qar {w} jarn ipp", "xx") for w in WORDS[:12]] + [(f"the cat and {w} went home", "en") for w in WORDS]
    model = fit_languages(copied.union(spark.createDataFrame(others, "text string, lang string")))
    assert set(model.langs) == {"en", "xx"}


def test_scores_prefer_the_target(spark):
    rows = [(i, text_of(i % 9, 60) if i % 2 else " ".join(reversed(text_of(i % 9, 60).upper().split())) + " other words", 1)
            for i in range(200)] + [(900, None, 1), (901, " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    good = docs.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id")
    found = {r.doc_id: r for r in cross_entropy_difference(docs, good).collect()}
    assert found[900].score is None and found[901].n_tokens == 0
    unseen = [found[i].score for i in range(100, 200)]
    assert max(unseen[1::2]) < min(unseen[::2])
    assert {r.score for r in cross_entropy_difference(docs, good.limit(0)).collect()} == {0.0, None}


def test_scores_count_every_word_and_pair_for_itself(spark, monkeypatch):
    """A vocabulary of 90,000 words gives the losses that plain counting gives."""
    monkeypatch.setattr(lm_scoring, "RANGE", 10_000)  # so that even these few texts span several key ranges
    texts = {i: " ".join(f"w{(i * 45 + j * (1 + i % 3)) % 90_000}" for j in range(60)) for i in range(2000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in cross_entropy_difference(docs, docs.where("doc_id % 4 = 0").select("doc_id")).collect()}
    assert found.keys() == texts.keys()
    models = []
    for part in ([t for i, t in texts.items() if i % 4 == 0], texts.values()):
        split = [["", *t.split()] for t in part]
        models.append((Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:])), 60 * len(split)))
    total, known = models[0][2], len(models[1][0]) - 1
    for i in range(0, 2000, 37):
        words, losses = ["", *texts[i].split()], []
        for single, pair, size in models:
            p = [(single[w] * total / size + 1) / (total + known) for w in words[1:]]
            q = [(pair[a, b] * total / size + s) / (single[a] * total / size + 1) for a, b, s in zip(words, words[1:], p)]
            losses.append(-sum(math.log(0.6 * y + 0.4 * x) for x, y in zip(p, q)) / 60)
        assert [found[i].target_loss, found[i].background_loss] == pytest.approx(losses, rel=1e-9)


@pytest.mark.parametrize("largest, size", [(0, 1), (255, 1), (256, 2), (70_000, 3), (2 ** 32, 5), (2 ** 63 - 1, 8)])
def test_counts_take_only_the_bytes_they_need(largest, size):
    numbers = np.r_[np.minimum(np.arange(100_000), largest), largest]
    packed = lm_scoring._pack(numbers)
    assert len(packed) == 1 + size * len(numbers)
    assert (lm_scoring._unpack(pa.scalar(packed), np.int64) == numbers).all()
    assert not len(lm_scoring._unpack(pa.scalar(lm_scoring._pack(numbers[:0])), np.int64))


@pytest.mark.parametrize("run", [near_duplicates, scan_licenses, pack_documents, mix_sources, mixed_documents,
                                 lambda d: cross_entropy_difference(d, d.select("doc_id"))])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []
