"""Trailing rows against a plain loop, and joins on payload endings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.recent import with_recent
from ledgerlake.operators.suffix import suffix_join


@pytest.mark.parametrize("n", [1, 3, 6])
def test_last_rows_equal_a_plain_loop(spark, n):
    rng = random.Random(n)
    rows = [(k, at, rng.choice([None, 1, 2])) for k, size in (("hot", 83), ("few", 2), (None, 7)) for at in rng.sample(range(500), size)]
    found = with_recent(spark.createDataFrame(rows, "k string, at long, v long"), ["k"], ["at"], ["v"], n, F.floor(F.col("at") / 40), "recent", part_rows=5)
    want = {}
    for k in ("hot", "few", None):
        mine = sorted(((at, v) for key, at, v in rows if key == k), key=lambda row: row[0])
        want |= {(k, at): [v for _, v in mine[max(0, i + 1 - n):i + 1]] for i, (at, _) in enumerate(mine)}
    got = [((r.k, r.at), [x.v for x in r.recent]) for r in found.collect()]
    assert len(got) == len(rows) and dict(got) == want


def test_more_rows_than_a_part_holds_are_refused(spark):
    with pytest.raises(ValueError):
        with_recent(spark.range(1), ["id"], ["id"], ["id"], 7, F.lit(0), "recent", part_rows=5)


def test_longest_ending_wins(spark):
    markers = spark.createDataFrame([(b"\2\3", "short"), (b"\1\2\3", "long"), (b"\1\2\3", "longer name"), (b"", "empty"), (None, "null"), (b"\7", "one")],
                                    "marker binary, name string")
    payloads = {b"\0\1\2\3": "long", b"\1\2\3": "long", b"\2\3": "short", b"\3": None, b"\2\3\0": None, b"": None, None: None, b"\2\3\7": "one"}
    df = spark.createDataFrame([(p,) for p in [*payloads, b"\2\3"]], "data binary")
    found = suffix_join(df, "data", markers, "marker", "name")
    rows = found.collect()
    assert len(rows) == len(payloads) + 1
    assert {(None if r.data is None else bytes(r.data)): r.name for r in rows} == payloads
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_markers_match_nothing(spark):
    df = spark.createDataFrame([(b"\1",)], "data binary")
    none = spark.createDataFrame([], "marker binary, name string")
    assert [r.name for r in suffix_join(df, "data", none, "marker", "name").collect()] == [None]
