"""Trades that aggregators place at other routers on behalf of their users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import exact_sum
from ledgerlake.functions.binary import from_hex, selector
from ledgerlake.functions.order import trace_path
from ledgerlake.operators.ordinal import ordinal_join
from ledgerlake.plans.dex import merged_hops
from ledgerlake.plans.transfers import ROUTER_SELECTOR


def aggregator_base_trades(base: DataFrame, pair_swaps: DataFrame, pool_swaps: DataFrame, traces: DataFrame) -> DataFrame:
    """One trade for each aggregator call and pair of tokens that the user gave and got, as base trades with ``trace_address``.

    An aggregator is a contract that takes a swap call and leaves the swap to
    another router, the one that the pool names as its sender. A swap event
    does not tell the call it was made in, so the n-th swap of a pool in a
    transaction belongs to the n-th call of that pool there. Where several calls
    above it fit, the outermost counts. Swaps that feed each other become one
    trade, and parallel routes between the same tokens are added up.
    """
    tx = ["blockchain", "tx_hash"]
    sent = ["blockchain", F.col("evt_tx_hash").alias("tx_hash"), "evt_index", "sender"]
    senders = pair_swaps.select(*sent).unionByName(pool_swaps.select(*sent)).distinct()
    called = traces.filter(F.col("success") & (F.col("call_type") == "call")).select(
        *tx, "to_address", "trace_address", trace_path(F.col("trace_address")).alias("path"), selector(F.col("input")).alias("method"))
    routers = called.filter(F.col("method") == from_hex(ROUTER_SELECTOR)).groupBy(*tx).agg(
        F.collect_list(F.struct(F.size("path").alias("depth"), "path", "trace_address", "to_address")).alias("routers"))
    swaps = base.join(senders, [*tx, "evt_index"]).withColumn("place", F.array(F.col("evt_index")))
    pools = called.select(*tx, F.col("to_address").alias("project_contract_address"), F.col("path").alias("place"),
                          F.col("path").alias("pool_path"))
    found = ordinal_join(swaps, pools, [*tx, "project_contract_address"], ["place"], F.lit(0), how="inner").join(routers, tx)
    above = F.filter("routers", lambda r: (r["depth"] < F.size("pool_path")) & (F.slice("pool_path", F.lit(1), r["depth"]) == r["path"])
                     & (r["to_address"] != F.col("sender")))
    found = found.withColumn("call", F.array_min(above)).filter("call is not null").withColumns(
        {"trace_address": F.col("call.trace_address"), "aggregator": F.col("call.to_address")})
    carried = ["aggregator", "block_month", "block_date", "block_time", "block_number", "tx_from", "tx_to"]
    merged = merged_hops(found, [*tx, "trace_address"], carried)
    return merged.groupBy(*tx, "trace_address", "token_bought_address", "token_sold_address", *carried).agg(
        exact_sum(F.col("token_bought_amount_raw")).alias("token_bought_amount_raw"),
        exact_sum(F.col("token_sold_amount_raw")).alias("token_sold_amount_raw"),
        F.min("first_evt_index").alias("evt_index"), F.sum("hops").alias("swaps")).select(
        "*", F.lit("aggregator").alias("project"), F.lit(None).cast("string").alias("version"), F.col("tx_from").alias("taker"),
        F.lit(None).cast("binary").alias("maker"), F.col("aggregator").alias("project_contract_address")).drop("aggregator")
