"""Detectors and exact arithmetic checked against brute-force Python on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.binary import word_to_amount
from ledgerlake.plans.dex import arbitrage_matches
from ledgerlake.plans.transfers import exact_net_token_totals
from ledgerlake.sources.schemas import TOKEN_TRANSFERS


def brute_force_matches(trades):
    """``A B+ D+`` with regular-expression semantics over (sold, bought) pairs.

    Leftmost start; B+ tries the longest run first and backs off; D+ takes
    the longest run for that B count; matching resumes after each match.
    """
    out, a, n = [], 0, len(trades)
    while a < n:
        found = None
        for b_end in range(n - 2, a, -1):
            if not all(trades[i][0] == trades[i - 1][1] for i in range(a + 1, b_end + 1)):
                continue
            d = b_end + 1
            if d >= n or trades[d][1] != trades[a][0]:
                continue
            while d + 1 < n and trades[d + 1][1] == trades[a][0]:
                d += 1
            found = d
            break
        if found is None:
            a += 1
        else:
            out.extend(range(a, found + 1))
            a = found + 1
    return out


def test_arbitrage_pattern_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], set()
    tokens = [bytes([i]) * 20 for i in range(3)]
    for tx in range(300):
        n = rng.randint(1, 8)
        trades = [tuple(rng.sample(tokens, 2)) for _ in range(n)]
        h = tx.to_bytes(32, "big")
        for i, (sold, bought) in enumerate(trades):
            rows.append(("ethereum", h, 10 * i + 1, sold, bought))
        for i in brute_force_matches(trades):
            expected.add((h, 10 * i + 1))
    schema = "blockchain string, tx_hash binary, evt_index long, token_sold_address binary, token_bought_address binary"
    got = {(bytes(r.tx_hash), r.evt_index) for r in arbitrage_matches(spark.createDataFrame(rows, schema)).collect()}
    assert got == expected
    assert expected, "the random transactions should contain loops"


def test_two_trade_round_trip_is_not_arbitrage(spark):
    a, b = bytes(20), b"\x01" * 20
    rows = [("base", b"\x09" * 32, 1, a, b), ("base", b"\x09" * 32, 2, b, a)]
    schema = "blockchain string, tx_hash binary, evt_index long, token_sold_address binary, token_bought_address binary"
    assert arbitrage_matches(spark.createDataFrame(rows, schema)).count() == 0


def test_word_to_amount_limits(spark):
    values = [0, 2 ** 31, 2 ** 64, 10 ** 38 - 1, 10 ** 38, 2 ** 256 - 1]
    rows = [(v.to_bytes(32, "big"),) for v in values] + [(b"\x01" * 31,)]
    df = spark.createDataFrame(rows, "w binary").select(word_to_amount(F.col("w")).alias("a"))
    got = [r.a for r in df.collect()]
    assert got == [Decimal(0), Decimal(2 ** 31), Decimal(2 ** 64), Decimal(10 ** 38 - 1), None, None, None]


def test_exact_net_totals_past_38_digits(spark):
    big = 10 ** 38 - 1
    token, alice, bob = b"\x0a" * 20, b"\x0b" * 20, b"\x0c" * 20
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

    def row(i, frm, to, value):
        return (token, "ethereum", i.to_bytes(32, "big"), i, t0, 1, frm, to, Decimal(value), t0)

    rows = [row(i, bytes(20), alice, big) for i in range(5)]          # mints past 38 digits in total
    rows += [row(5, alice, bob, big), row(5, alice, bob, big)]        # repeated delivery counts once
    rows += [row(6, bob, bob, 123)]                                   # self-transfer nets zero
    df = spark.createDataFrame(rows, TOKEN_TRANSFERS)
    got = {bytes(r.wallet_address): (r.received, r.sent, r.net, r.events)
           for r in exact_net_token_totals(df).collect()}
    assert got[alice] == (str(5 * big), str(big), str(4 * big), 6)
    assert got[bytes(20)] == ("0", str(5 * big), str(-5 * big), 5)
    assert got[bob] == (str(big + 123), "123", str(big), 3)
    assert sum(int(v[2]) for v in got.values()) == 0
