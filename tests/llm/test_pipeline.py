"""All stages in a row on small invented documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.mixing import mix_sources


def test_stages_take_effect(spark, tmp_path):
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ana", "elo", "iru", "oma", "ust")]
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(words, k=40 + i % 50)), "en", f"s{i % 4}", 0) for i in range(120)]
    rows += [(500 + i, rows[5][1], "en", "s1", 0) for i in range(20)] + [(600, None, "en", "s1", 0), (601, "12 34", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        if name == "language":
            assert kept.count() == 140
        if name == "near_duplicates":
            assert kept.where("doc_id >= 500").count() == 0 and kept.count() == 120
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == {r.doc_id for r in kept.collect()}
    bins = [(p.bin_id, p.doc_id) for p in packed]
    assert len(bins) == len(set(bins))


def stage(name: str):
    return dict(corpus_pipeline.STAGES)[name]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _dropped int, row string, number int"


def made(spark, texts, lang="en"):
    """Documents from (id, text), with columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", 1, 2, "r", 3) for i, t in texts], SCHEMA)


def test_all_texts_stay_without_language_labels(spark):
    docs = made(spark, [(i, f"plain text number {i}") for i in range(20)] + [(30, None), (31, ""), (32, "12 - 34")], lang=None)
    assert sorted(r.doc_id for r in stage("language")(spark, docs, "").collect()) == list(range(20))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    pick = random.Random(5)
    one, two, three = (" ".join(pick.choices("abcdefghijklmnop", k=60)) for _ in range(3))
    docs = made(spark, [(1, one), (2, one), (2, two), (1, one), (None, one), (None, three), (7, three), (None, None), (9, "")])
    kept = stage("near_duplicates")(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, one), (2, two), (7, three), (9, "")])


def test_repeated_rows_and_missing_ids_reach_their_target(spark):
    text = "one two three four five " * 10
    docs = made(spark, [(1, text)] * 1000 + [(None, text)] * 1000).withColumn("source", F.when(F.col("doc_id") == 1, "a").otherwise("b"))
    mixed = stage("source_mix")(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in mixed} == {"a": pytest.approx(2000 / 3, rel=0.02), "b": pytest.approx(4000 / 3, rel=0.02)}
    taken = mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()
    assert {r.source: r.n for r in taken} == {"a": pytest.approx(100_000 / 3, rel=0.02), "b": pytest.approx(200_000 / 3, rel=0.02)}


def test_stages_on_no_documents(spark):
    for name, run in corpus_pipeline.STAGES:
        assert run(spark, made(spark, []), "").count() == 0, name
