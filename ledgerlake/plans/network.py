"""Network activity: fees, gas prices, hourly chain metrics, first-seen facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, exact_product
from ledgerlake.functions.binary import hex_lower, selector
from ledgerlake.functions.order import trace_order, tx_order
from ledgerlake.plans.prices import native_price_at_minute

# Chains that add an L1 data fee to every transaction.
L1_FEE_CHAINS = ("base",)
WEI = 1e18
GWEI = 1e9


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per (blockchain, number); repeated block rows are copies."""
    return blocks.dropDuplicates(["blockchain", "number"])


def gas_fees(txs: DataFrame, blocks: DataFrame, native_prices: DataFrame) -> DataFrame:
    """Fee of every transaction in raw, native and USD units, with its components."""
    b = distinct_blocks(blocks).select(F.col("blockchain").alias("_bc"),
                                       F.col("number").alias("_bn"), "base_fee_per_gas")
    t = txs.join(b, (F.col("blockchain") == F.col("_bc")) & (F.col("block_number") == F.col("_bn")),
                 "left")
    on_l1_chain = F.col("blockchain").isin(*L1_FEE_CHAINS)
    l1 = F.coalesce(F.col("l1_fee"), F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    execution = exact_product(F.col("gas_price"), F.col("gas_used"))
    fee_raw = F.when(on_l1_chain, F.try_add(execution, l1)).otherwise(execution).cast(AMOUNT_TYPE)
    legacy = F.col("priority_fee_per_gas").isNull() | (F.col("priority_fee_per_gas") < 0)
    base_part = exact_product(F.col("base_fee_per_gas"), F.col("gas_used"))
    priority_part = exact_product(F.col("priority_fee_per_gas"), F.col("gas_used"))
    breakdown = (
        F.when(legacy & on_l1_chain, F.create_map(F.lit("base_fee"), execution, F.lit("l1_fee"), l1))
        .when(legacy, F.create_map(F.lit("base_fee"), execution))
        .when(on_l1_chain, F.create_map(F.lit("base_fee"), base_part, F.lit("priority_fee"),
                                        priority_part, F.lit("l1_fee"), l1))
        .otherwise(F.create_map(F.lit("base_fee"), base_part, F.lit("priority_fee"), priority_part)))
    t = t.withColumns({"tx_fee_raw": fee_raw, "tx_fee_breakdown_raw": breakdown})
    t = t.withColumn("tx_fee", F.col("tx_fee_raw").cast("double") / WEI)
    t = native_price_at_minute(t, native_prices, time="block_time", out="_nat_price")
    return t.select(
        "blockchain", "block_date", "block_time", "block_number", F.col("hash").alias("tx_hash"),
        F.col("from_address").alias("tx_from"), F.col("to_address").alias("tx_to"), "gas_price",
        "gas_used", "tx_fee_raw", "tx_fee", (F.col("tx_fee") * F.col("_nat_price")).alias("tx_fee_usd"),
        "tx_fee_breakdown_raw")


def gas_price_minute_stats(txs: DataFrame) -> DataFrame:
    """Per chain and minute: approximate p10/p50/p90 and exact mean, min, max in gwei."""
    g = txs.select("blockchain", F.date_trunc("minute", "block_time").alias("minute"),
                   (F.col("gas_price").cast("double") / GWEI).alias("g"))
    return (g.groupBy("blockchain", "minute")
            .agg(F.percentile_approx("g", [0.1, 0.5, 0.9], 10000).alias("_q"),
                 F.avg("g").alias("avg_gas"), F.min("g").alias("min_gas"), F.max("g").alias("max_gas"))
            .select("blockchain", "minute", F.col("_q")[0].alias("tenth_percentile_gas"),
                    F.col("_q")[1].alias("median_gas"), F.col("_q")[2].alias("ninetieth_percentile_gas"),
                    "avg_gas", "min_gas", "max_gas"))


def block_intervals(blocks: DataFrame) -> DataFrame:
    """Whole seconds since the previous block of the same chain, for every block.

    A window over a whole chain would run in one task, so the lag is taken
    within (chain, day) and the first block of each day is stitched to the
    last block of the chain's previous block day through a small per-day
    aggregate.
    """
    b = distinct_blocks(blocks).select("blockchain", "number", "time",
                                       F.to_date("time").alias("_day"))
    w = Window.partitionBy("blockchain", "_day").orderBy("time", "number")
    b = b.withColumn("_prev", F.lag("time").over(w))
    day_last = b.groupBy("blockchain", "_day").agg(F.max("time").alias("_last"))
    day_last = day_last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("blockchain").orderBy("_day"))
    ).select(F.col("blockchain").alias("_dc"), F.col("_day").alias("_dd"), "_carry")
    b = b.join(day_last, (F.col("blockchain") == F.col("_dc")) & (F.col("_day") == F.col("_dd")), "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return b.select("blockchain", "number", "time",
                    F.expr("timestampdiff(SECOND, coalesce(_prev, _carry), time)").alias("interval_s"),
                    prev.isNotNull().alias("has_prev"))


def first_seen_senders(txs: DataFrame) -> DataFrame:
    """Earliest transaction time of every sender per chain (all history)."""
    return txs.groupBy("blockchain", "from_address").agg(F.min("block_time").alias("first_seen"))


def created_contracts(traces: DataFrame) -> DataFrame:
    """Successful create traces: (blockchain, address, block_time, ...)."""
    return traces.filter((F.col("type") == "create") & F.col("success") & F.col("address").isNotNull())


def chain_hourly_metrics(blocks: DataFrame, txs: DataFrame, traces: DataFrame) -> DataFrame:
    """Hourly transactions, success rate, throughput, block interval, new senders and contracts."""
    iv = block_intervals(blocks).withColumn("block_hour", F.date_trunc("hour", "time"))
    hours = (iv.groupBy("blockchain", "block_hour")
             .agg(F.avg(F.when(F.col("has_prev"), F.col("interval_s").cast("double")))
                  .alias("avg_block_time_seconds")))
    tx = (txs.groupBy("blockchain", F.date_trunc("hour", "block_time").alias("block_hour"))
          .agg(F.count("*").alias("tx_count"),
               F.count(F.when(F.col("success"), 1)).alias("tx_success_count")))
    new_addr = (first_seen_senders(txs)
                .groupBy("blockchain", F.date_trunc("hour", "first_seen").alias("block_hour"))
                .agg(F.count("*").alias("new_addresses")))
    new_contracts = (created_contracts(traces)
                     .groupBy("blockchain", F.date_trunc("hour", "block_time").alias("block_hour"))
                     .agg(F.count_distinct("address").alias("new_contracts")))
    keys = ["blockchain", "block_hour"]
    out = hours.join(tx, keys, "left").join(new_addr, keys, "left").join(new_contracts, keys, "left")
    return out.select(
        "blockchain", "block_hour", "tx_count", "tx_success_count",
        (F.col("tx_success_count") / F.col("tx_count")).alias("tx_success_rate"),
        "avg_block_time_seconds", (F.col("tx_count") / 3600.0).alias("tx_per_second"),
        "new_addresses", "new_contracts")


def address_pair_hourly(txs: DataFrame, traces: DataFrame) -> DataFrame:
    """Hourly sender → receiver counts with first-seen and contract-receiver flags."""
    t = txs.filter(F.col("to_address").isNotNull())
    pairs = (t.groupBy("blockchain", F.date_trunc("hour", "block_time").alias("block_hour"),
                       "from_address", "to_address")
             .agg(F.count("*").alias("tx_count"),
                  F.count(F.when(F.col("success"), 1)).alias("tx_success_count")))
    seen = first_seen_senders(txs).withColumn("_seen_hour", F.date_trunc("hour", "first_seen"))
    sf = seen.select(F.col("blockchain").alias("_fc"), F.col("from_address").alias("_fa"),
                     F.col("_seen_hour").alias("_from_seen"))
    st = seen.select(F.col("blockchain").alias("_tc"), F.col("from_address").alias("_ta"),
                     F.col("_seen_hour").alias("_to_seen"))
    contracts = (created_contracts(traces).select(F.col("blockchain").alias("_cc"),
                                                  F.col("address").alias("_ca")).distinct()
                 .withColumn("_is_contract", F.lit(True)))
    out = (pairs
           .join(sf, (F.col("blockchain") == F.col("_fc")) & (F.col("from_address") == F.col("_fa")), "left")
           .join(st, (F.col("blockchain") == F.col("_tc")) & (F.col("to_address") == F.col("_ta")), "left")
           .join(contracts, (F.col("blockchain") == F.col("_cc")) & (F.col("to_address") == F.col("_ca")),
                 "left"))
    return out.select(
        "blockchain", "block_hour", "from_address", "to_address", "tx_count", "tx_success_count",
        F.coalesce(F.col("_from_seen") == F.col("block_hour"), F.lit(False)).alias("is_new_from"),
        (F.col("_to_seen").isNull() | (F.col("_to_seen") >= F.col("block_hour"))).alias("is_new_to"),
        F.coalesce(F.col("_is_contract"), F.lit(False)).alias("is_contract_to"))


def _function_name() -> Column:
    """``NAT_transfer`` for a plain value transfer, else the called function's selector in hex."""
    nat = (F.length("data") == 0) & (F.col("gas_used") == 21000) & (F.col("value") > 0)
    return F.when(nat, F.lit("NAT_transfer")).otherwise(F.concat(F.lit("0x"), hex_lower(selector(F.col("data")))))


def first_activity(txs: DataFrame) -> DataFrame:
    """Each sender's first transaction by (block_number, tx_index), failed ones included."""
    first = F.struct(F.col("to_address").alias("first_activity_to"),
                     F.col("block_time").alias("first_block_time"),
                     F.col("block_number").alias("first_block_number"),
                     F.col("hash").alias("first_tx_hash"), _function_name().alias("first_function"),
                     (F.col("value").cast("double") / WEI).alias("first_native_transferred"))
    return (txs.groupBy("blockchain", F.col("from_address").alias("address"))
            .agg(F.min_by(first, tx_order(F.col("block_number"), F.col("tx_index"))).alias("_f"))
            .select("blockchain", "address", "_f.*"))


def first_activity_path(txs: DataFrame, steps: int = 3) -> DataFrame:
    """The first ``steps`` transactions of each sender: whom it called, how and when.

    Senders with fewer transactions have no row. The rank filter cuts every
    sender to its first transactions before the shuffle, so a sender with very
    many costs no more than others.
    """
    order = Window.partitionBy("blockchain", "from_address").orderBy("block_number", "tx_index")
    first = txs.select("blockchain", "from_address", "block_number", "tx_index", "to_address", "block_time",
                       selector(F.col("data")).alias("function"), _function_name().alias("name")).withColumn(
        "step", F.dense_rank().over(order)).filter(F.col("step") <= steps)
    path = F.array_sort(F.collect_set(F.struct("step", "to_address", "function", "name", "block_time")))
    return (first.groupBy("blockchain", F.col("from_address").alias("address")).agg(path.alias("p"))
            .filter(F.size("p") == steps)
            .select("blockchain", "address", F.col("p.to_address").alias("first_to_addresses_path"),
                    F.col("p.function").alias("first_functions_path"),
                    F.col("p.name").alias("first_functions_name_path"),
                    F.col("p.block_time").alias("first_block_time_path")))


def first_funded_by(native_transfers: DataFrame) -> DataFrame:
    """Per address, the sender of its earliest native transfer in event order."""
    first = F.struct(F.col("from_address").alias("first_funded_by"),
                     F.col("tx_from").alias("first_funding_executed_by"), "block_time",
                     "block_number", "tx_hash", "tx_index")
    order = trace_order(F.col("block_number"), F.col("tx_index"), F.col("trace_address"))
    return (native_transfers.groupBy("blockchain", F.col("to_address").alias("address"))
            .agg(F.min_by(first, order).alias("_f"))
            .select("blockchain", "address", "_f.*"))
