"""As-of joins and daily totals of spans against plain loops, and plans built on them with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.spans import daily_totals
from ledgerlake.plans import lending
from ledgerlake.sources.schemas import PROTOCOL_EVENTS

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("strict", [True, False])
def test_last_setting_before_each_event(spark, strict):
    pick = random.Random(4)
    # Key "hot" holds most rows, and some of its buckets have no settings.
    key = lambda: pick.choice(["hot"] * 6 + ["a", "b", None])
    events = [(key(), pick.randrange(300), pick.randrange(3), i) for i in range(500)]
    settings = [(key(), pick.choice([5, 6, 7, 150, 151, 152, 153, 290]), pick.randrange(3), pick.choice([None, 1, 2, 3])) for _ in range(40)]
    found = asof_join(spark.createDataFrame(events, "k string, b int, i int, id int"),
                      spark.createDataFrame(settings, "k string, b int, i int, fee int"), ["k"], ["b", "i"], ["fee"], F.floor(F.col("b") / 20), strict)
    assert found.columns == ["k", "b", "i", "id", "fee"]
    for r in found.collect():
        before = [(b, i, fee is not None, fee) for k, b, i, fee in settings if k == r.k and ((b, i) < (r.b, r.i) or not strict and (b, i) == (r.b, r.i))]
        assert r.fee == (max(before, key=lambda s: (*s[:3], s[3] or 0))[3] if before else None)
    assert found.count() == len(events)


def test_daily_totals_equal_expanded_spans(spark):
    pick = random.Random(9)
    day = lambda n: (START + n * DAY).date()
    rows = [(pick.choice("ab"), day(a := pick.randrange(12)), None if pick.random() < 0.3 else day(a + pick.randrange(-1, 6)), pick.randrange(5))
            for _ in range(200)] + [("c", day(1), day(2), 7), ("c", day(5), day(6), 0)]
    found = daily_totals(spark.createDataFrame(rows, "k string, first date, after date, n int"), ["k"], "first", "after",
                         {"total": F.col("n"), "spans": F.lit(1)}, day(9))
    total, spans = Counter(), Counter()
    for k, first, after, n in rows:
        for d in map(day, range(10)):
            if first <= d and (after is None or d < after):
                total[k, d] += n
                spans[k, d] += 1
    assert {(r.k, r.day): (r.total, r.spans) for r in found.collect()} == {key: (total[key], n) for key, n in spans.items()}


def test_interest_accrues_between_rates(spark):
    pool, token, who = b"\1" * 20, b"\2" * 20, b"\3" * 20
    update = lambda day, index, percent: {
        "event_name": "ReserveUpdated", "blockchain": "ethereum", "contract_address": pool, "reserve": token, "evt_index": index,
        "evt_tx_hash": bytes([day]), "evt_block_number": day, "evt_block_time": START + day * DAY,
        "liquidity_rate": Decimal(percent * 365 * 10 ** 25), "variable_borrow_rate": None}
    events = [update(1, 1, 90), update(1, 2, 10), update(3, 1, 50), update(3, 1, 50)]
    events = spark.createDataFrame([tuple(e.get(f.name) for f in PROTOCOL_EVENTS) for e in events], PROTOCOL_EVENTS)
    ledger = lambda account, *moves: spark.createDataFrame(
        [("ethereum", pool, token, who, START + d * DAY, a) for d, a in moves],
        f"blockchain string, project_contract_address binary, token_address binary, {account} binary, block_time timestamp, amount double")
    found = lending.lending_balances_with_interest(ledger("borrower", (0, 7.0)), ledger("depositor", (0, 100.0), (2, -11.0), (9, 5.0)), events,
                                                   (START + 4 * DAY).date()).collect()
    # 10 % a day from day 1 until day 3, then 50 % a day of what has grown by then.
    held = {r.day.day - 4: (r.principal, round(r.balance, 9)) for r in found if r.side == "supply"}
    left = 100 - 11 / 1.1
    assert held == {0: (100, 100), 1: (100, pytest.approx(110)), 2: (89, pytest.approx(left * 1.2)), 3: (89, pytest.approx(left * 1.2 * 1.5)),
                    4: (89, pytest.approx(left * 1.2 * 2))}
    assert {r.balance for r in found if r.side == "borrow"} == {7.0}
