"""Trader labels and data checks on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.plans import dex, labels, quality
from ledgerlake.sources.tables import Tables

MONDAY = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
TRADES = ("blockchain string, tx_from string, block_time timestamp, token_bought_address string, token_bought_amount double, "
          "token_sold_address string, token_sold_amount double, amount_usd double")


def trades(who, bought, days, amount_usd=10.0):
    """Trades of 10 coins worth 1 each for ``bought`` coins worth 2 each, on days after a Monday."""
    return [("ethereum", who, MONDAY + dt.timedelta(days=d), "two", bought, "one", 10.0, amount_usd) for d in days]


def smart(spark, *rows):
    prices = spark.createDataFrame([("ethereum", "one", 1.0), ("ethereum", "two", 2.0)], "blockchain string, token_address string, price_usd double")
    created = spark.createDataFrame([("ethereum", "contract")], "blockchain string, contract_address string")
    found = labels.smart_dex_trader_labels(spark.createDataFrame([r for group in rows for r in group], TRADES), created, prices,
                                           MONDAY + dt.timedelta(days=30))
    return sorted(r.address for r in found.collect())


def test_smart_traders_are_the_most_profitable_human_ones(spark):
    uneven, even = (0, 7, 9), (0, 1, 2, 3, 4)
    assert smart(spark, trades("best", 20.0, uneven), trades("good", 6.0, uneven),
                 trades("every weekday", 90.0, even), trades("contract", 90.0, uneven), trades("loser", 4.0, uneven),
                 trades("hasty", 90.0, (0.45, 0.46, 0.47, 0.51)), trades("once", 90.0, (0,)), trades("long ago", 90.0, (-40, -33, -31)),
                 trades("unpriced", 90.0, uneven, None)) == ["best"]


def test_equal_profit_shares_the_rank(spark):
    assert smart(spark, trades("a", 20.0, (0, 7, 9)), trades("b", 20.0, (0, 7, 9)), trades("c", 6.0, (0, 7, 9))) == ["a", "b"]


@pytest.mark.parametrize(("sold", "bought", "intent"), [
    ("WNAT", "USDX", "off-ramp"), ("COIN", "DUSD", "off-ramp"), ("USDX", "COIN", "on-ramp"), ("USDX", "WBTX", "on-ramp"),
    ("USDX", "DUSD", "stable swap"), ("WNAT", "WBTX", "major swap"), ("COIN", "WNAT", "de-risk"), ("WNAT", "COIN", "speculate"),
    ("COIN", "OTHER", "speculate"), (None, "USDX", "unknown"), ("USDX", None, "unknown")])
def test_intent_follows_from_the_kinds_of_token(spark, sold, bought, intent):
    row = spark.range(1).select(*[F.lit(None).alias(c) for c in ("blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "token_pair", "amount_usd")],
                                F.lit(sold).cast("string").alias("token_sold_symbol"), F.lit(bought).cast("string").alias("token_bought_symbol"))
    assert [r.intent for r in labels.trade_intent_labels(row).collect()] == [intent]


def test_expected_rows_that_are_wrong_missing_or_doubled_are_reported(spark):
    schema = "k int, v int"
    output = spark.createDataFrame([(1, 10), (2, 21), (4, 40), (4, 40), (5, None), (6, 60), (6, 61), (9, 90)], schema)
    expected = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40), (5, None), (6, 60), (None, 1)], schema)
    found = quality.golden_rows_check(output, expected, ["k"], ["v"]).collect()
    assert {r.k: (r.matches, r.exact_matches) for r in found} == {2: (1, 0), 3: (0, 0), 4: (2, 2), None: (0, 0)}


def test_lost_and_doubled_trades_are_reported(spark):
    t = Tables(spark, data_dir("sf0.001"))
    base = dex.base_trades_with_source(t.pair_swaps, t.pool_swaps, t.pools, t.txs)
    early = (base.groupBy("blockchain", "source").agg(F.min_by(F.struct("tx_hash", "evt_index"), F.struct("block_time", "tx_hash", "evt_index")).alias("e"))
             .select("blockchain", "source", "e.*").orderBy("blockchain", "source").collect())
    lost, doubled = early[0], early[-1]
    is_row = lambda r: (F.col("blockchain") == r.blockchain) & (F.col("tx_hash") == F.lit(bytes(r.tx_hash))) & (F.col("evt_index") == r.evt_index)
    changed = base.filter(~is_row(lost)).unionByName(base.filter(is_row(doubled)))
    found = quality.base_trades_rowcount_reconcile(t.pair_swaps, t.pool_swaps, t.pools, t.txs, changed).collect()
    assert {(r.blockchain, r.source): r.output_count - r.source_count for r in found} == {
        (lost.blockchain, lost.source): -1, (doubled.blockchain, doubled.source): 1}
