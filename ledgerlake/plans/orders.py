"""Filled marketplace orders turned into trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE
from ledgerlake.operators.joins import broadcast_if_small

MONEY = ("native", "erc20")
ITEMS = ("erc721", "erc1155")


def _total(payments: Column) -> Column:
    """Sum of the payments' amounts; null past 38 digits."""
    return F.aggregate(payments, F.lit(0).cast(AMOUNT_TYPE), lambda sum_, p: F.try_add(sum_, p["amount"]).cast(AMOUNT_TYPE))


def _share(total: Column, place: Column, count: Column) -> Column:
    """What the item at ``place`` (from 0) gets of ``total``: equal whole parts, the remainder going to the first items."""
    n = count.cast("decimal(6,0)")
    rest = total % n
    return (F.try_divide(total - rest, n) + F.when(place < rest, 1).otherwise(0)).cast(AMOUNT_TYPE)


def nft_order_fills(orders: DataFrame, fee_wallets: DataFrame) -> DataFrame:
    """Each item traded by a filled order, with its share of the price, the platform's fee and the royalty.

    An order has arrays ``offer``, what its ``offerer`` gives, and
    ``consideration``, what others get for it: structs of ``item_type``
    (native, erc20, erc721 or erc1155), ``token``, ``identifier``, ``amount``
    and, in the latter, ``recipient``. If an item is offered first, the
    ``fulfiller`` buys it and pays everything asked in money: the first payment
    that doesn't go to the platform is the seller's, later ones are royalties.
    If money is offered first, the offerer buys, the price is that money, and
    all that is paid out of it is fees. ``fee_wallets`` names the platform's
    wallets by ``project``. Payments count in the currency of the first one.
    Orders that trade no item for money give no row.

    All of this happens inside an order's own row, so nothing is shuffled.
    """
    wallets = fee_wallets.groupBy("project").agg(F.collect_set("address").alias("_wallets"))
    money = lambda part: part["item_type"].isin(*MONEY)
    item = lambda part: part["item_type"].isin(*ITEMS)
    o = orders.join(broadcast_if_small(wallets), "project", "left").withColumns({
        "_sells": item(F.get("offer", F.lit(0))),
        "_asked": F.filter("consideration", money),
        "_offered": F.filter("offer", money)})
    o = o.withColumn("currency_contract", F.when(F.col("_sells"), F.get("_asked", F.lit(0))["token"]).otherwise(F.get("_offered", F.lit(0))["token"]))
    same = lambda part: part["token"] == F.col("currency_contract")
    plain = lambda items: F.transform(F.filter(items, item), lambda i: F.struct(i["item_type"], i["token"], i["identifier"], i["amount"]))
    to_platform = lambda part: F.coalesce(F.array_contains("_wallets", part["recipient"]), F.lit(False))
    o = o.withColumns({"_asked": F.filter("_asked", same), "_offered": F.filter("_offered", same)})
    o = o.withColumns({
        "_items": F.when(F.col("_sells"), plain("offer")).otherwise(plain("consideration")),
        "_platform": F.filter("_asked", to_platform),
        "_others": F.filter("_asked", lambda part: ~to_platform(part)),
        "_price": F.when(F.col("_sells"), _total(F.col("_asked"))).otherwise(_total(F.col("_offered")))})
    royalties = F.when(F.col("_sells"), F.filter("_others", lambda part, place: place > 0)).otherwise(F.col("_others"))
    count, place = F.size("_items"), F.col("_place")
    o = o.filter("currency_contract is not null").withColumns({"_royalties": royalties, "_count": count}).select(
        "*", F.posexplode("_items").alias("_place", "_item"))
    share = lambda total: _share(total, place, F.col("_count"))
    return o.select(
        "blockchain", "project", "version", "project_contract_address", "block_time", "block_number", "tx_hash", "evt_index",
        (place + 1).alias("item_number"), F.when(F.col("_sells"), F.col("fulfiller")).otherwise(F.col("offerer")).alias("buyer"),
        F.when(F.col("_sells"), F.col("offerer")).otherwise(F.col("fulfiller")).alias("seller"),
        F.col("_item.token").alias("nft_contract_address"), F.col("_item.identifier").alias("nft_token_id"),
        F.col("_item.item_type").alias("token_standard"), F.col("_item.amount").alias("nft_amount"),
        F.when(F.col("_count") > 1, "bundle").otherwise("single").alias("trade_type"),
        F.when(F.col("_sells"), "buy").otherwise("offer accepted").alias("trade_category"), "currency_contract",
        share(F.col("_price")).alias("price_raw"), share(_total(F.col("_platform"))).alias("platform_fee_amount_raw"),
        share(_total(F.col("_royalties"))).alias("royalty_fee_amount_raw"),
        F.get("_platform", F.lit(0))["recipient"].alias("platform_fee_address"),
        F.get("_royalties", F.lit(0))["recipient"].alias("royalty_fee_address"))
