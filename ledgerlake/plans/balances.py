"""Balances from signed transfer legs: daily running, carried forward, latest, type-2.

Every job first aggregates legs to one row per holding and day (or block),
so windows run over a holding's change points, never over raw transfers,
and the holder × day grid is only expanded for positive balances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import exact_abs, limbs_to_amount, scaled, signed_limbs
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.running import distributed_next, running_sum
from ledgerlake.operators.spans import daily_totals
from ledgerlake.session import stored

HOLDING = ["blockchain", "wallet_address", "token_standard", "contract_address"]
# Blocks per bucket of the two-level running sum over a holding's change points.
BLOCK_BUCKET = 100_000


def wallet_daily_running_balances(legs: DataFrame) -> DataFrame:
    """Net flow per holding and UTC day, running balance and recency rank.

    Both sums are exact: amounts are summed as base-10^12 limbs and rebuilt,
    so only a total that needs more than 38 digits becomes NULL (with
    ``overflow``), whatever the order of the signed legs.
    """
    v = F.col("amount_raw")
    h, m, lo = signed_limbs(exact_abs(v), v < 0)
    daily = (legs.groupBy(*HOLDING, F.to_date("block_time").alias("day"))
             .agg(F.sum(h).alias("_h"), F.sum(m).alias("_m"), F.sum(lo).alias("_l")))
    w = Window.partitionBy(*HOLDING).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumns({
        "net_amount_raw": limbs_to_amount(F.col("_h"), F.col("_m"), F.col("_l")),
        "_run": limbs_to_amount(*[F.sum(c).over(running).cast("decimal(38,0)") for c in ("_h", "_m", "_l")]),
        "recency_index": F.row_number().over(Window.partitionBy(*HOLDING).orderBy(F.col("day").desc())),
    })
    balance = F.col("_run")
    return daily.select(*HOLDING, "day", "net_amount_raw", balance.alias("balance_raw"),
                        F.col("recency_index").cast("long"),
                        (F.col("net_amount_raw").isNull() | balance.isNull()).alias("overflow"))


def daily_balances(running: DataFrame, registry: DataFrame, token_prices: DataFrame,
                   native_prices: DataFrame, end_day: dt.date, since: dt.date | None = None) -> DataFrame:
    """Every positive balance carried over each day through ``end_day``, priced at midnight.

    With ``since`` only days from then on are expanded, each with
    ``last_updated``, the day (maybe before ``since``) its balance dates from.
    """
    w = Window.partitionBy(*HOLDING).orderBy("day")
    r = running.withColumn("_next", F.lead("day").over(w))
    r = r.filter((F.col("balance_raw") > 0) & (F.col("day") <= F.lit(end_day)))
    last = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end_day)), F.lit(end_day))
    first = F.greatest("day", F.lit(since)) if since else F.col("day")
    days = r.filter(last >= first).select(
        *HOLDING, "balance_raw", F.col("day").alias("last_updated"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = days.withColumn("_midnight", F.col("day").cast("timestamp"))
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"),
                                             F.col("contract_address").alias("_ra"),
                                             F.col("symbol").alias("_sym"), F.col("decimals").alias("_dec")))
    native = days.filter(F.col("token_standard") == "native")
    native = native.join(native_prices.select(F.col("minute").alias("_pm"), F.col("price").alias("_price")),
                         F.col("_midnight") == F.col("_pm"), "left").withColumns({
        "symbol": F.lit("NAT"), "balance": F.col("balance_raw").cast("double") / 1e18})
    token = days.filter(F.col("token_standard") != "native")
    token = token.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("contract_address") == F.col("_ra")),
                       "left")
    p = token_prices.select(F.col("blockchain").alias("_pc"), F.col("contract_address").alias("_pa"),
                            F.col("minute").alias("_pm"), F.col("price").alias("_price"))
    token = token.join(p, (F.col("blockchain") == F.col("_pc")) & (F.col("contract_address") == F.col("_pa"))
                       & (F.col("_midnight") == F.col("_pm")), "left").withColumns({
        "symbol": F.col("_sym"), "balance": scaled(F.col("balance_raw"), F.col("_dec"))})
    cols = ["blockchain", "day", "wallet_address", "token_standard", "contract_address", "symbol",
            "balance_raw", "balance", (F.col("balance") * F.col("_price")).alias("balance_usd"),
            *(["last_updated"] if since else [])]
    return native.select(*cols).unionByName(token.select(*cols))


def latest_balances(running: DataFrame, registry: DataFrame, token_prices: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """Current token balances, leaving out tokens where any balance is impossibly negative."""
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"),
                                             F.col("contract_address").alias("_ra"), "symbol", "decimals"))
    t = running.filter(F.col("token_standard") == "erc20")
    t = t.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("contract_address") == F.col("_ra")), "left")
    t = t.withColumn("amount", scaled(F.col("balance_raw"), F.col("decimals")))
    bad = (t.filter(F.round(F.col("amount") / 1e18, 6) < -0.001)
           .select("blockchain", "contract_address").distinct())
    latest = t.filter(F.col("recency_index") == 1).join(bad, ["blockchain", "contract_address"], "left_anti")
    at = as_of - dt.timedelta(minutes=10)
    p = token_prices.filter(F.col("minute") == F.lit(at)).select(
        F.col("blockchain").alias("_pc"), F.col("contract_address").alias("_pa"), F.col("price").alias("_price"))
    latest = latest.join(p, (F.col("blockchain") == F.col("_pc")) & (F.col("contract_address") == F.col("_pa")),
                         "left")
    return latest.select("blockchain", "wallet_address", F.col("contract_address").alias("token_address"),
                         "symbol", F.col("balance_raw").alias("amount_raw"), "amount",
                         (F.col("amount") * F.col("_price")).alias("amount_usd"),
                         F.lit(as_of).alias("last_updated"))


def balance_history(legs: DataFrame) -> DataFrame:
    """Type-2 balance history: one row per block where a holding's balance changed.

    ``legs`` carries ``block_number``. Zero-net blocks are skipped; the running
    balance is a two-level prefix sum of exact base-10^12 limbs and the end of
    each validity interval a bucketed lead, so a hot holding is spread over
    block buckets and only a total past 38 digits becomes NULL. The changes
    are stored before the sums, whose branches all start from them, and the
    balances before the leads.
    """
    v = F.col("amount_raw")
    h, m, lo = signed_limbs(exact_abs(v), v < 0)
    blocks = (legs.groupBy(*HOLDING, "block_number")
              .agg(F.sum(h).alias("_h"), F.sum(m).alias("_m"), F.sum(lo).alias("_l"),
                   F.min("block_time").alias("valid_from")))
    net = limbs_to_amount(F.col("_h"), F.col("_m"), F.col("_l"))
    blocks = stored(blocks.filter(net.isNull() | (net != 0)), "balance_changes")
    blocks = running_sum(blocks, HOLDING, ["block_number"], ["_h", "_m", "_l"], ["_rh", "_rm", "_rl"],
                         F.floor(F.col("block_number") / BLOCK_BUCKET))
    blocks = blocks.withColumn("balance_raw", limbs_to_amount(
        *[F.col(c).cast("decimal(38,0)") for c in ("_rh", "_rm", "_rl")]))
    blocks = stored(blocks.select(*HOLDING, "block_number", "valid_from", "balance_raw"), "balances_by_block")
    blocks = distributed_next(blocks, HOLDING, "block_number", "valid_from", "_next_from",
                              F.floor(F.col("block_number") / BLOCK_BUCKET))
    return blocks.select(*HOLDING, "block_number", "valid_from",
                         (F.col("_next_from") - F.expr("INTERVAL 1 MILLISECOND")).alias("valid_to"),
                         F.col("balance_raw").cast("decimal(38,0)").alias("balance_raw"),
                         F.col("balance_raw").isNull().alias("overflow"))


def token_holders_daily(running: DataFrame, end_day: dt.date) -> DataFrame:
    """Daily count of wallets with a positive balance, per token, from each wallet's running balances.

    A holding counts from the day its balance is positive until it changes
    again, so only changes are summed, not the days of every wallet.
    """
    changed = running.withColumn("_next", F.lead("day").over(Window.partitionBy(*HOLDING).orderBy("day")))
    return daily_totals(changed.filter("balance_raw > 0 and wallet_address is not null"), ["blockchain", "token_standard", "contract_address"], "day", "_next",
                        {"holders": F.lit(1).cast("long")}, end_day)
