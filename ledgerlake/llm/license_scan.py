"""Finds licence texts and mentions by the rare words of licence templates and their relative positions.

Every template is a sequence of words. Document frequencies over all documents
tell which of its words are rarest; only those are looked up in a file. Each
place of one proposes where the template would start, the other rare words
must stand at their own distance from that start, and the template's key
phrase must stand there word for word.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 4  # of each template that are looked up; one of them may be missing in long templates


@dataclass(frozen=True)
class Template:
    """A licence text; ``key`` is the part that must match exactly, ``phrase`` marks exact mentions."""
    label: str
    text: str
    key: str
    phrase: bool = False


# Short names by which licences are mentioned, and the label of each.
MENTIONS = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening sentences of common licence texts, and the phrase that each must hold.
TEMPLATES = [Template(label, name, name, True) for name, label in MENTIONS.items()] + [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
             "permission to use copy modify"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
             "under the terms of the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy",
             "except in compliance with the license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             "mozilla public license"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution 4 0"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under a creative commons attribution share alike 4 0 international license",
             "creative commons attribution share alike"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]


def words_of(text: Column) -> Column:
    """Lower-cased words. Full lower-casing yields the same licence words and word boundaries as A-Z alone."""
    return split_words(F.lower(text), SEPARATORS)


def rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each licence word over all rows of ``words`` (one row a licence word)."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = words.select(F.explode(F.array_append(F.array_intersect("words", known), F.lit(""))).alias("w"))
    counts = {r.w: r["count"] for r in found.groupBy("w").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def _index(templates: list[Template], idf: dict[str, float]) -> Column:
    """The templates as a constant array: their words, and where the rare ones and the key phrase stand."""
    rows = []
    for t in templates:
        tokens, key = t.text.split(), t.key.split()
        rare = sorted(range(len(tokens)), key=lambda p: (-idf[tokens[p]], p))[:RARE_WORDS]
        rows.append({"label": t.label, "phrase": t.phrase, "tokens": tokens, "rare": rare, "key": key,
                     "needed": len(rare) - (len(tokens) > RARE_WORDS),
                     "key_at": next(i for i in range(len(tokens)) if tokens[i:i + len(key)] == key)})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<label string, phrase boolean, tokens array<string>, "
                                                "rare array<int>, key array<string>, needed int, key_at int>>")


def _starts(template: Column, words: Column, rare_at: Column) -> Column:
    """Where a template stands, from the places ``rare_at`` of rare licence words."""
    rare, tokens = template["rare"], template["tokens"]
    at_word = lambda p: F.transform(F.filter(rare_at, lambda i: (i >= p) & (F.get(words, i) == F.get(tokens, p))),
                                    lambda i: i - p)
    proposed = F.flatten(F.transform(F.slice(rare, F.lit(1), F.size(rare) - template["needed"] + 1), at_word))
    votes = lambda s: F.size(F.filter(rare, lambda p: F.get(words, s + p) == F.get(tokens, p)))
    key = template["key"]
    return F.filter(F.array_distinct(proposed), lambda s: (votes(s) >= template["needed"]) & (
        F.slice(words, s + template["key_at"] + 1, F.size(key)) == key))


def _likeness(template: Column, words: Column, starts: Column) -> Column:
    """Largest share of the template's words that stand in their places."""
    tokens = template["tokens"]
    same = lambda s: F.size(F.filter(F.sequence(F.lit(0), F.size(tokens) - 1),
                                     lambda p: F.get(words, s + p) == F.get(tokens, p)))
    return F.array_max(F.transform(starts, same)) / F.size(tokens)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] | None = None) -> DataFrame:
    """One row per document with the licences it mentions or contains.

    Returns doc_id, n_words, n_base (places of exact mentions), first_word and
    last_word (smallest and largest start of a mention, words counted from 0;
    null without one), base_labels and labels (distinct, sorted, comma-joined;
    ``labels`` adds those of longer templates) and score, the best share of a
    template found (0 to 1). A null text counts as empty. Repeated rows give
    repeated results; other columns are ignored.
    """
    templates = templates or TEMPLATES
    words = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    idf = rarity(words, sorted({w for t in templates for w in t.text.split()}))
    looked_up = sorted({w for t in templates for w in sorted(t.text.split(), key=lambda w: -idf[w])[:RARE_WORDS]})
    w, rare_at = F.col("words"), F.col("rare_at")
    rows = words.withColumn("rare_at", F.filter(F.sequence(F.lit(0), F.size(w)), lambda i: F.get(w, i).isin(looked_up)))
    matches = F.transform(_index(templates, idf), lambda t: F.struct(
        t.alias("t"), _starts(t, w, rare_at).alias("starts")))
    found = F.when(F.size(rare_at) > 0, F.filter(matches, lambda m: F.size(m["starts"]) > 0))
    rows = rows.withColumn("found", F.coalesce(found, F.slice(matches, 1, 0)))
    exact = F.filter("found", lambda m: m["t"]["phrase"])
    places = F.flatten(F.transform(exact, lambda m: m["starts"]))
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda m: m["t"]["label"]))), ",")
    best = F.array_max(F.transform("found", lambda m: _likeness(m["t"], w, m["starts"])))
    return rows.select(
        "doc_id", F.size(w).cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
