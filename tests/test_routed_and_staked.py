"""Allowances, routed trades, stakes, filled orders and joins by order, against plain loops or answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.functions.binary import word_to_text
from ledgerlake.operators.ordinal import ordinal_join
from ledgerlake.plans import aggregators, orders, staking
from ledgerlake.sources.schemas import PAIR_SWAPS, POOL_SWAPS, PROTOCOL_EVENTS, TRACES

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
rows = lambda spark, schema, made: spark.createDataFrame([tuple(m.get(f.name) for f in schema) for m in made], schema)


def test_words_as_text(spark):
    pick = random.Random(3)
    numbers = [0, 1, 9, 10 ** 12 - 1, 10 ** 12, 2 ** 64, 10 ** 38, 2 ** 256 - 1, 10 ** 77] + [pick.getrandbits(pick.randrange(1, 257)) for _ in range(200)]
    words = spark.createDataFrame([(i, n.to_bytes(32, "big")) for i, n in enumerate(numbers)], "i int, w binary")
    assert {r.i: r.t for r in words.select("i", word_to_text(F.col("w")).alias("t")).collect()} == dict(enumerate(map(str, numbers)))


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_allowances_match_a_plain_loop(spark, root):
    path = data_dir(root)
    approval = bytes.fromhex("8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925")
    last, held = {}, Counter()
    for r in spark.read.parquet(os.path.join(path, "logs.parquet")).collect():
        if r.topic0 == approval and r.topic1 and r.topic2 and r.topic3 is None and len(r.data) == 32:
            key = (r.blockchain, bytes(r.contract_address), bytes(r.topic1[12:]), bytes(r.topic2[12:]))
            last[key] = max(last.get(key, ()), (r.evt_block_number, r.evt_index, int.from_bytes(r.data, "big"), r.evt_block_time))
    for r in spark.read.parquet(os.path.join(path, "token_transfers.parquet")).drop("ingested_at").distinct().collect():
        held[r.blockchain, bytes(r.contract_address), bytes(r.to_address)] += int(r.value)
        held[r.blockchain, bytes(r.contract_address), bytes(r.from_address)] -= int(r.value)
    expected = {key: (str(n), str(b := max(0, held[key[:3]])), str(min(n, b)), at) for key, (*_, n, at) in last.items() if n}
    found = jobs.token_allowance_exposure(spark, path).collect()
    assert {(r.blockchain, bytes(r.contract_address), bytes(r.owner), bytes(r.spender)):
            (r.allowance, r.balance, r.exposure, r.approved_at) for r in found} == expected
    assert len(found) == len(expected)


def test_nth_rows_meet(spark):
    pick = random.Random(8)
    side = lambda: [(pick.choice(["hot"] * 5 + ["a", "b"]), t, pick.randrange(10 ** 6)) for t in range(200)]
    left, right = side(), side()
    found = ordinal_join(spark.createDataFrame(left, "k string, t int, x int"), spark.createDataFrame(right, "k string, t int, y int"),
                         ["k"], ["t"], F.floor(F.col("t") / 10)).collect()
    places = defaultdict(list)
    for k, _, y in right:
        places[k].append(y)
    count = Counter()
    expected = set()
    for k, t, x in left:
        expected.add((k, t, x, places[k][count[k]] if count[k] < len(places[k]) else None))
        count[k] += 1
    assert {(r.k, r.t, r.x, r.y) for r in found} == expected and len(found) == 200


def test_withdrawals_split_into_stake_and_rewards(spark):
    coin = 10 ** 18
    event = lambda name, who, block, coins: {
        "blockchain": "ethereum", "contract_address": b"\1", "event_name": name, "account": who, "evt_block_number": block, "evt_index": 0,
        "evt_tx_hash": str(block).encode(), "evt_block_time": START, "amount": Decimal(coins * coin)}
    events = [event("Deposit", b"b", 1, 32), event("Deposit", b"a", 2, 16), event("Deposit", b"b", 3, 1), event("Deposit", b"c", 1005, 32),
              event("Deposit", b"a", 1006, 16)]
    out = [event("Withdrawal", b"b", 10, 1), event("Withdrawal", b"b", 11, 20), event("Withdrawal", b"a", 12, 33), event("Withdrawal", b"x", 13, 32)]
    found = staking.staking_flows(rows(spark, PROTOCOL_EVENTS, events + out + out[:1])).collect()
    number = {bytes(r.validator): r.validator_index for r in found}
    assert number == {b"b": 0, b"a": 1, b"c": 2, b"x": None}
    assert [(r.flow_index, int(r.returned_raw) // coin, int(r.rewards_raw) // coin) for r in sorted(found, key=lambda r: r.block_number)
            if r.flow == "withdrawal"] == [(0, 0, 1), (1, 20, 0), (2, 32, 1), (3, 32, 0)]
    assert sum(r.staked_raw for r in found) == 97 * coin


def test_routes_of_an_aggregator_become_one_trade(spark):
    method = bytes.fromhex("5ae401dc")
    agg, router, user = b"G" * 20, b"R" * 20, b"U" * 20
    trace = lambda tx, path, to, data=method: {"blockchain": "base", "tx_hash": tx, "trace_address": path, "type": "call", "call_type": "call",
                                               "success": True, "to_address": to, "input": data}
    traces = [trace(b"1", "", agg), trace(b"1", "0", router), trace(b"1", "0,0", b"p1", b""), trace(b"1", "0,1", b"p2", b""),
              trace(b"1", "1", router), trace(b"1", "1,0", b"p3", b""), trace(b"2", "", router), trace(b"2", "0", b"p1", b"")]
    swap = lambda tx, index, pool, sold, sold_n, bought, bought_n: {
        "blockchain": "base", "tx_hash": tx, "evt_index": index, "project_contract_address": pool, "token_sold_address": sold, "token_bought_address": bought,
        "token_sold_amount_raw": Decimal(sold_n), "token_bought_amount_raw": Decimal(bought_n), "tx_from": user, "tx_to": agg if tx == b"1" else router}
    # Transaction 1 sells A for C by way of B and in one step; transaction 2 calls a router itself.
    swaps = [swap(b"1", 1, b"p1", b"A", 10, b"B", 5), swap(b"1", 2, b"p2", b"B", 5, b"C", 7), swap(b"1", 3, b"p3", b"A", 20, b"C", 13),
             swap(b"2", 1, b"p1", b"A", 1, b"B", 1)]
    base = spark.createDataFrame([tuple(s.values()) for s in swaps], """blockchain string, tx_hash binary, evt_index bigint,
        project_contract_address binary, token_sold_address binary, token_bought_address binary, token_sold_amount_raw decimal(38,0),
        token_bought_amount_raw decimal(38,0), tx_from binary, tx_to binary""").withColumns(
        {"block_month": F.lit(None).cast("date"), "block_date": F.lit(None).cast("date"), "block_time": F.lit(START), "block_number": F.lit(1)})
    events = [{"blockchain": "base", "evt_tx_hash": s["tx_hash"], "evt_index": s["evt_index"], "sender": router} for s in swaps]
    found = aggregators.aggregator_base_trades(base, rows(spark, PAIR_SWAPS, events[:2] * 2), rows(spark, POOL_SWAPS, events[2:]),
                                               rows(spark, TRACES, traces)).collect()
    assert [(bytes(r.tx_hash), r.trace_address, bytes(r.project_contract_address), bytes(r.token_sold_address), int(r.token_sold_amount_raw),
             bytes(r.token_bought_address), int(r.token_bought_amount_raw), r.swaps) for r in found] == [(b"1", "", agg, b"A", 30, b"C", 20, 3)]


def test_order_items_share_price_and_fees(spark):
    part = lambda kind, token, identifier, amount, to=None: (kind, token, Decimal(identifier), Decimal(amount), to)
    coin, nft, seller, buyer, site, artist = b"", b"N", b"S", b"B", b"F", b"A"
    sale = ([part("erc721", nft, 1, 1), part("erc721", nft, 2, 1)],
            [part("native", coin, 0, 90, seller), part("native", coin, 0, 5, site), part("native", coin, 0, 4, artist), part("native", coin, 0, 2, artist)])
    bid = ([part("erc20", b"W", 0, 50)], [part("erc1155", nft, 3, 7, buyer), part("erc20", b"W", 0, 2, artist), part("erc20", b"W", 0, 1, site)])
    swap = ([part("erc721", nft, 1, 1)], [part("erc721", nft, 2, 1, seller)])
    made = [("base", "site", "v1", b"M", START, 1, bytes([i]), i, seller if i != 1 else buyer, buyer if i != 1 else seller, *o)
            for i, o in enumerate([sale, bid, swap, ([], [])])]
    item = "struct<item_type: string, token: binary, identifier: decimal(38,0), amount: decimal(38,0), recipient: binary>"
    filled = spark.createDataFrame(made, f"""blockchain string, project string, version string, project_contract_address binary, block_time timestamp,
        block_number bigint, tx_hash binary, evt_index bigint, offerer binary, fulfiller binary, offer array<{item}>, consideration array<{item}>""")
    found = orders.nft_order_fills(filled, spark.createDataFrame([("site", site)], "project string, address binary")).orderBy("evt_index", "item_number")
    got = [(r.evt_index, int(r.nft_token_id), bytes(r.buyer), bytes(r.seller), r.trade_category, r.trade_type, int(r.price_raw),
            int(r.platform_fee_amount_raw), int(r.royalty_fee_amount_raw), bytes(r.royalty_fee_address)) for r in found.collect()]
    assert got == [(0, 1, buyer, seller, "buy", "bundle", 51, 3, 3, artist), (0, 2, buyer, seller, "buy", "bundle", 50, 2, 3, artist),
                   (1, 3, buyer, seller, "offer accepted", "single", 50, 1, 2, artist)]
