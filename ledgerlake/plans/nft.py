"""NFT trades, transfers and mints, with wash-trade flags and collection metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, scaled
from ledgerlake.functions.binary import is_zero_address
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans.prices import native_price_at_minute, price_at_minute

TRADE_KEY = ["blockchain", "tx_hash", "sub_tx_trade_id"]
# Sales kept per collection by the top-sales report.
TOP_SALES = 50

ENRICHED_COLUMNS = [
    "blockchain", "project", "version", "block_date", "block_time", "block_number", "tx_hash",
    "sub_tx_trade_id", "project_contract_address", "trade_category", "trade_type", "buyer",
    "seller", "nft_contract_address", "nft_token_id", "token_standard", "nft_amount",
    "currency_contract", "currency_symbol", "price_raw", "price", "price_usd",
    "platform_fee_amount", "platform_fee_amount_usd", "platform_fee_percentage",
    "royalty_fee_amount", "royalty_fee_amount_usd", "royalty_fee_percentage",
    "aggregator_address", "tx_from", "tx_to",
]


def nft_trades_enriched(nft_trades: DataFrame, registry: DataFrame, token_prices: DataFrame,
                        native_prices: DataFrame) -> DataFrame:
    """Marketplace fills with currency amounts, USD values, fee shares and the real party.

    An aggregator is any ``tx_to`` seen routing a fill to a different
    marketplace contract; when it appears as buyer or seller it is replaced by
    the transaction sender.
    """
    t = nft_trades.dropDuplicates(TRADE_KEY)
    aggregators = (t.filter(F.col("tx_to") != F.col("project_contract_address"))
                   .select(F.col("tx_to").alias("_agg")).distinct())
    t = t.join(aggregators, F.col("tx_to") == F.col("_agg"), "left")
    t = t.withColumn("aggregator_address", F.col("_agg"))
    agg = F.col("aggregator_address")
    t = t.withColumns({
        "buyer": F.when(agg.isNotNull() & (F.col("buyer") == agg), F.col("tx_from")).otherwise(F.col("buyer")),
        "seller": F.when(agg.isNotNull() & (F.col("seller") == agg), F.col("tx_from")).otherwise(F.col("seller")),
    })
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"),
                                             F.col("contract_address").alias("_ra"),
                                             F.col("symbol").alias("_sym"), F.col("decimals").alias("_dec")))
    native = is_zero_address(F.col("currency_contract"))
    t = t.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("currency_contract") == F.col("_ra"))
               & ~native, "left")
    t = price_at_minute(t, token_prices, chain="blockchain", token="currency_contract",
                        time="block_time", out="_token_price")
    t = native_price_at_minute(t, native_prices, time="block_time", out="_native_price")
    dec = F.when(native, F.lit(18)).otherwise(F.coalesce(F.col("_dec"), F.lit(18)))
    unit_price = F.when(native, F.col("_native_price")).otherwise(F.col("_token_price"))

    def pct(raw: str):
        return F.when(F.col("price_raw") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * F.col(raw).cast("double") / F.col("price_raw").cast("double"))

    t = t.withColumns({
        "currency_symbol": F.when(native, F.lit("NAT")).otherwise(F.col("_sym")),
        "price": scaled(F.col("price_raw"), dec),
        "platform_fee_amount": scaled(F.col("platform_fee_amount_raw"), dec),
        "royalty_fee_amount": scaled(F.col("royalty_fee_amount_raw"), dec),
        "_unit": unit_price,
        "block_date": F.to_date("block_time"),
    })
    t = t.withColumns({
        "price_usd": F.col("price") * F.col("_unit"),
        "platform_fee_amount_usd": F.col("platform_fee_amount") * F.col("_unit"),
        "royalty_fee_amount_usd": F.col("royalty_fee_amount") * F.col("_unit"),
        "platform_fee_percentage": pct("platform_fee_amount_raw"),
        "royalty_fee_percentage": pct("royalty_fee_amount_raw"),
    })
    return t.select(*ENRICHED_COLUMNS)


def nft_wash_trades(trades: DataFrame, funders: DataFrame, flashloans: DataFrame) -> DataFrame:
    """Five wash-trade tests per trade and their OR; every flag is a boolean, never NULL."""
    item = ["blockchain", "nft_contract_address", "nft_token_id"]
    t = trades.select(*TRADE_KEY, *item, "buyer", "seller", "token_standard")
    reverse = (t.select(F.col("blockchain").alias("_rc"), F.col("nft_contract_address").alias("_rn"),
                        F.col("nft_token_id").alias("_rt"), F.col("seller").alias("_rb"),
                        F.col("buyer").alias("_rs"))
               .distinct().withColumn("_reverse", F.lit(True)))
    t = t.join(reverse, (F.col("blockchain") == F.col("_rc")) & (F.col("nft_contract_address") == F.col("_rn"))
               & (F.col("nft_token_id") == F.col("_rt")) & (F.col("buyer") == F.col("_rb"))
               & (F.col("seller") == F.col("_rs")), "left")
    erc721 = F.col("token_standard") == "erc721"
    t = t.withColumns({
        "_bought": F.count("*").over(Window.partitionBy(*item, "buyer")),
        "_sold": F.count("*").over(Window.partitionBy(*item, "seller")),
    })
    f = funders.filter(~is_zero_address(F.col("first_funded_by")))
    fb = f.select(F.col("blockchain").alias("_fbc"), F.col("address").alias("_fba"),
                  F.col("first_funded_by").alias("_buyer_funder"))
    fs = f.select(F.col("blockchain").alias("_fsc"), F.col("address").alias("_fsa"),
                  F.col("first_funded_by").alias("_seller_funder"))
    t = (t.join(fb, (F.col("blockchain") == F.col("_fbc")) & (F.col("buyer") == F.col("_fba")), "left")
         .join(fs, (F.col("blockchain") == F.col("_fsc")) & (F.col("seller") == F.col("_fsa")), "left"))
    loans = (flashloans.select(F.col("blockchain").alias("_lc"), F.col("tx_hash").alias("_lh")).distinct()
             .withColumn("_loan", F.lit(True)))
    t = t.join(loans, (F.col("blockchain") == F.col("_lc")) & (F.col("tx_hash") == F.col("_lh")), "left")
    bf, sf = F.col("_buyer_funder"), F.col("_seller_funder")
    flags = {
        "same_buyer_seller": F.coalesce(F.col("buyer") == F.col("seller"), F.lit(False)),
        "back_and_forth_trade": F.coalesce(F.col("_reverse"), F.lit(False)),
        "bought_3x": F.coalesce(erc721 & (F.col("_bought") >= 3), F.lit(False)),
        "sold_3x": F.coalesce(erc721 & (F.col("_sold") >= 3), F.lit(False)),
        "first_funded_by_same_wallet": F.coalesce(
            (bf.isNotNull() & sf.isNotNull() & (bf == sf)) | (bf == F.col("seller")) | (sf == F.col("buyer")),
            F.lit(False)),
        "flashloan": F.coalesce(F.col("_loan"), F.lit(False)),
    }
    t = t.withColumns(flags)
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    return t.select(*TRADE_KEY, "buyer", "seller", "nft_contract_address", "nft_token_id",
                    *flags.keys(), any_flag.alias("is_wash_trade"))


def nft_collection_daily_stats(trades: DataFrame, end_day: dt.date) -> DataFrame:
    """Daily single-item sale statistics per collection, idle days reported as zero."""
    s = trades.filter((F.col("nft_amount") == 1) & (F.col("trade_type") == "single"))
    daily = (s.groupBy("blockchain", "nft_contract_address", F.col("block_date").alias("day"))
             .agg(F.count("*").alias("trades"), F.sum("price").alias("volume"),
                  F.coalesce(F.sum("price_usd"), F.lit(0.0)).alias("volume_usd"),
                  F.expr("percentile_disc(0.05) WITHIN GROUP (ORDER BY price)").alias("price_p05"),
                  F.min("price").alias("price_min"), F.max("price").alias("price_max")))
    spine = (s.groupBy("blockchain", "nft_contract_address").agg(F.min("block_date").alias("_first"))
             .filter(F.col("_first") <= F.lit(end_day))
             .select("blockchain", "nft_contract_address",
                     F.explode(F.sequence(F.col("_first"), F.lit(end_day), F.expr("INTERVAL 1 DAY"))).alias("day")))
    out = spine.join(daily, ["blockchain", "nft_contract_address", "day"], "left")
    return out.select("blockchain", "nft_contract_address", "day",
                      F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"),
                      F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
                      F.coalesce(F.col("volume_usd"), F.lit(0.0)).alias("volume_usd"),
                      F.col("price_p05").cast("double"), "price_min", "price_max")


def nft_top_sales(trades: DataFrame, k: int = TOP_SALES) -> DataFrame:
    """The ``k`` highest USD sales of every collection.

    ``row_number() <= k`` lets Spark apply its per-partition group limit
    before the shuffle, so a collection with very many sales sends at most
    ``k`` rows per map task.
    """
    w = (Window.partitionBy("blockchain", "nft_contract_address")
         .orderBy(F.col("price_usd").desc(), F.col("block_time").asc(), F.col("tx_hash").asc(),
                  F.col("sub_tx_trade_id").asc()))
    return (trades.filter(F.col("price_usd").isNotNull())
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("blockchain", "nft_contract_address", F.col("rank").cast("long"), "tx_hash",
                    "sub_tx_trade_id", "nft_token_id", "block_time", "buyer", "seller", "price_usd"))


def nft_wallet_pnl(trades: DataFrame) -> DataFrame:
    """Spent, received and net USD per wallet and collection, self-trades ignored."""
    t = trades.filter(F.col("buyer") != F.col("seller"))
    sides = t.select("blockchain", "nft_contract_address", F.explode(F.array(
        F.struct(F.col("buyer").alias("wallet"), F.col("price_usd").alias("spent"),
                 F.lit(None).cast("double").alias("received")),
        F.struct(F.col("seller").alias("wallet"), F.lit(None).cast("double").alias("spent"),
                 F.col("price_usd").alias("received")))).alias("_s")).select(
        "blockchain", "nft_contract_address", "_s.*")
    g = sides.groupBy("blockchain", "wallet", "nft_contract_address").agg(
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("spent_usd"),
        F.coalesce(F.sum("received"), F.lit(0.0)).alias("received_usd"),
        F.count("*").alias("trades"))
    return g.select("blockchain", "wallet", "nft_contract_address", "spent_usd", "received_usd",
                    (F.col("received_usd") - F.col("spent_usd")).alias("net_usd"), "trades")


def nft_wallet_roi(trades: DataFrame) -> DataFrame:
    """Each purchase paired with the same wallet's sale of that item, first bought first sold.

    A sale ends one purchase at most, which matters for tokens of several
    editions; sales of items that the wallet did not buy in the data end none.
    Unsold items are marked at the collection floor: the lowest USD sale on the
    collection's last trading day in the data. ``roi`` is exit over cost
    minus one.
    """
    item = ["blockchain", "nft_contract_address", "nft_token_id"]
    t = trades.filter(F.col("buyer") != F.col("seller"))
    ev = t.select(*item, "block_time", "tx_hash", "sub_tx_trade_id", "price_usd", F.explode(F.array(
        F.struct(F.col("buyer").alias("wallet"), F.lit("buy").alias("side")),
        F.struct(F.col("seller").alias("wallet"), F.lit("sell").alias("side")))).alias("_e")).select(
        *item, "block_time", "tx_hash", "sub_tx_trade_id", "price_usd", "_e.*")
    bought = F.col("side") == "buy"
    order = ["block_time", "tx_hash", "sub_tx_trade_id"]
    so_far = Window.partitionBy(*item, "wallet").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_held", F.sum(F.when(bought, 1).otherwise(-1)).over(so_far))
    # A sale that brings the count to a new low below zero sells something bought before the data.
    lowest = F.least(F.lit(0), F.min("_held").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.withColumn("_low", lowest).filter(bought | (F.col("_held") >= F.col("_low")))
    number = F.when(bought, F.count_if(bought).over(so_far)).otherwise(F.count_if(~bought).over(so_far))
    row = F.struct(*order, "price_usd")
    buys = ev.withColumn("_n", number).groupBy(*item, "wallet", "_n").agg(
        F.max(F.when(bought, row)).alias("_buy"), F.max(F.when(~bought, row)).alias("_exit")).select(
        *item, "wallet", "_buy.*", "_exit")
    last_day = t.groupBy("blockchain", "nft_contract_address").agg(F.max("block_date").alias("_ld"))
    floor = (t.join(last_day, ["blockchain", "nft_contract_address"])
             .filter(F.col("block_date") == F.col("_ld"))
             .groupBy("blockchain", "nft_contract_address").agg(F.min("price_usd").alias("floor_usd")))
    buys = buys.join(floor, ["blockchain", "nft_contract_address"], "left")
    exit_value = F.coalesce(F.col("_exit.price_usd"), F.when(F.col("_exit").isNull(), F.col("floor_usd")))
    return buys.select(
        "blockchain", F.col("wallet").alias("wallet_address"), "nft_contract_address", "nft_token_id",
        F.col("tx_hash").alias("buy_tx_hash"), "sub_tx_trade_id", F.col("block_time").alias("buy_time"),
        F.col("price_usd").alias("buy_usd"), F.col("_exit.tx_hash").alias("sell_tx_hash"),
        F.col("_exit.block_time").alias("sell_time"), F.col("_exit.price_usd").alias("sell_usd"),
        F.col("_exit").isNull().alias("unsold"), "floor_usd", exit_value.alias("exit_usd"),
        F.when(F.col("price_usd") > 0, exit_value / F.col("price_usd") - 1).alias("roi"))


def nft_linked_addresses(trades: DataFrame) -> DataFrame:
    """Unordered wallet pairs that traded with each other, with their latest trade."""
    t = trades.filter(F.col("buyer") != F.col("seller")).select(
        "blockchain", F.least("buyer", "seller").alias("address_a"),
        F.greatest("buyer", "seller").alias("address_b"), "block_time", "tx_hash")
    return (t.groupBy("blockchain", "address_a", "address_b")
            .agg(F.count("*").alias("trades"),
                 F.max_by(F.struct("block_time", "tx_hash"), F.struct("block_time", "tx_hash")).alias("_l"))
            .select("blockchain", "address_a", "address_b", "trades",
                    F.col("_l.block_time").alias("last_block_time"), F.col("_l.tx_hash").alias("last_tx_hash")))


TRANSFER_EVENT_KEY = ["blockchain", "evt_tx_hash", "evt_index"]


def nft_transfers(events: DataFrame, txs: DataFrame) -> DataFrame:
    """Single and batch NFT transfer events as one row per token id moved."""
    e = distinct_events(events)
    ids = F.split(F.col("token_ids"), ",", -1)
    amounts = F.split(F.col("amounts"), ",", -1)
    e = e.select("*", F.posexplode(F.arrays_zip(ids.alias("i"), amounts.alias("a"))).alias("_p", "_z"))
    e = e.filter(F.col("_z.i").isNotNull() & F.col("_z.a").isNotNull())
    amount_text = F.trim(F.col("_z.a"))
    amount = F.expr("try_cast(trim(_z.a) AS decimal(38,0))")
    positive = (amount > 0) | (amount.isNull() & amount_text.rlike("^0*[1-9][0-9]*$"))
    e = e.filter(positive)
    tx = txs.select(F.col("blockchain").alias("_tc"), F.col("hash").alias("_th"), F.col("from_address").alias("tx_from"))
    e = e.join(tx, (F.col("blockchain") == F.col("_tc")) & (F.col("evt_tx_hash") == F.col("_th")), "left")
    return e.select(
        "blockchain", F.col("evt_block_time").alias("block_time"), F.col("evt_block_number").alias("block_number"),
        F.col("evt_tx_hash").alias("tx_hash"), "evt_index", (F.col("_p") + 1).cast("int").alias("position"),
        "contract_address",
        F.when(F.col("event_name") == "Transfer", "erc721").otherwise("erc1155").alias("token_standard"),
        F.expr("try_cast(trim(_z.i) AS decimal(38,0))").alias("token_id"), amount.alias("amount"),
        "from_address", "to_address", "operator", "tx_from")


def nft_mints(transfers: DataFrame, txs: DataFrame, native_prices: DataFrame) -> DataFrame:
    """Mints in successful transactions, with the payment spread evenly over the items."""
    tx = txs.filter(F.col("success")).select(F.col("blockchain").alias("_tc"), F.col("hash").alias("_th"),
                                             F.col("value").alias("_payment"))
    m = transfers.filter(is_zero_address(F.col("from_address")))
    m = m.join(tx, (F.col("blockchain") == F.col("_tc")) & (F.col("tx_hash") == F.col("_th")))
    m = m.withColumn("_items", F.sum(F.col("amount").cast("double")).over(Window.partitionBy("blockchain", "tx_hash")))
    m = m.withColumn("amount_raw", F.col("_payment").cast("double") * F.col("amount").cast("double") / F.col("_items"))
    m = native_price_at_minute(m, native_prices, time="block_time", out="_nat")
    return m.select("blockchain", "tx_hash", "evt_index", "position", "block_time",
                    F.col("contract_address").alias("nft_contract_address"), "token_id", "amount",
                    F.col("to_address").alias("minter"), "amount_raw",
                    (F.col("amount_raw") / 1e18 * F.col("_nat")).alias("amount_usd"))


def nft_top_minters(mints: DataFrame) -> DataFrame:
    """Mint count and USD spend per minter and collection."""
    return (mints.groupBy("blockchain", "nft_contract_address", "minter")
            .agg(F.try_sum(F.col("amount").cast(AMOUNT_TYPE)).alias("mints"),
                 F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("spent_usd"),
                 F.min("block_time").alias("first_mint_time"), F.max("block_time").alias("last_mint_time")))


MINTER_KEY = ["blockchain", "nft_contract_address", "minter"]


def refresh_top_minters(mints: DataFrame, table, since, batch_id: int) -> None:
    """Recompute full-history totals only for (collection, minter) pairs that minted since ``since``.

    The recently active pairs are a small key set; a semi-join restricts the
    full mint history to them before aggregating, and the totals are merged
    into ``table`` (a ``BatchTable`` keyed by chain, collection and minter),
    so untouched pairs keep their stored rows.
    """
    touched = mints.filter(F.col("block_time") >= F.lit(since)).select(*MINTER_KEY).distinct()
    table.merge(nft_top_minters(mints.join(touched, MINTER_KEY, "left_semi")), batch_id)


def nft_wash_volume_daily(trades: DataFrame, wash: DataFrame) -> DataFrame:
    """Per collection and day: trades, flagged wash trades and the share of USD volume they carry."""
    flags = wash.select(*TRADE_KEY, "is_wash_trade")
    t = trades.select(*TRADE_KEY, "nft_contract_address", "block_date", "price_usd").join(flags, TRADE_KEY, "left")
    washed = F.coalesce(F.col("is_wash_trade"), F.lit(False))
    g = (t.groupBy("blockchain", "nft_contract_address", "block_date")
         .agg(F.count("*").alias("trades"), F.count(F.when(washed, 1)).alias("wash_trades"),
              F.coalesce(F.sum("price_usd"), F.lit(0.0)).alias("volume_usd"),
              F.coalesce(F.sum(F.when(washed, F.col("price_usd"))), F.lit(0.0)).alias("wash_volume_usd")))
    return g.withColumn("wash_volume_share",
                        F.when(F.col("volume_usd") != 0, F.col("wash_volume_usd") / F.col("volume_usd")))
