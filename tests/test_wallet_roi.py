"""Purchases and sales of one item pair up in order; made-up trades."""

from __future__ import annotations

import datetime as dt

from ledgerlake.plans.nft import nft_wallet_roi

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_a_sale_ends_one_purchase(spark):
    # Wallet w sells an old piece, buys two editions, sells one, buys a third.
    made = [("w", "x", 9.0), ("x", "w", 1.0), ("x", "w", 2.0), ("w", "y", 5.0), ("x", "w", 4.0)]
    trades = spark.createDataFrame(
        [("base", "c", 1, DAY + dt.timedelta(hours=i), DAY.date(), f"t{i}", 1, seller, buyer, usd) for i, (seller, buyer, usd) in enumerate(made)],
        "blockchain string, nft_contract_address string, nft_token_id long, block_time timestamp, block_date date, tx_hash string, "
        "sub_tx_trade_id int, seller string, buyer string, price_usd double")
    found = nft_wallet_roi(trades).filter("wallet_address = 'w'").orderBy("buy_time").collect()
    assert [(r.buy_tx_hash, r.sell_tx_hash, r.unsold, r.exit_usd, r.roi) for r in found] == [
        ("t1", "t3", False, 5.0, 4.0), ("t2", None, True, 1.0, -0.5), ("t4", None, True, 1.0, -0.75)]
