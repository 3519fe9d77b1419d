"""Lending-pool ledgers: borrow side, supply side, flash loans and market totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import negate, scaled
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.recent import with_recent
from ledgerlake.operators.running import running_sum
from ledgerlake.plans.prices import price_at_minute
from ledgerlake.plans.protocols import RATE_UNIT, events_named

EVENT_KEY = ["blockchain", "evt_tx_hash", "evt_index"]
# Decimals assumed for a reserve token missing from the registry.
DEFAULT_DECIMALS = 18
# Blocks per bucket of the two-level running position sum.
BLOCK_BUCKET = 100_000

BORROW_COLUMNS = [
    "blockchain", "project", "version", "transaction_type", "loan_type", "token_address", "symbol",
    "borrower", "on_behalf_of", "repayer", "liquidator", "amount", "amount_usd", "block_month",
    "block_time", "block_number", "project_contract_address", "tx_hash", "evt_index",
]
SUPPLY_COLUMNS = [
    "blockchain", "project", "version", "transaction_type", "token_address", "symbol", "depositor",
    "on_behalf_of", "withdrawn_to", "liquidator", "amount", "amount_usd", "block_month", "block_time",
    "block_number", "project_contract_address", "tx_hash", "evt_index",
]


def _none() -> Column:
    return F.lit(None).cast("binary")


def _priced(df: DataFrame, registry: DataFrame, token_prices: DataFrame, raw: str) -> DataFrame:
    """Scale ``raw`` by the token's decimals (default 18) and price it at the minute."""
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"),
                                             F.col("contract_address").alias("_ra"),
                                             "symbol", F.col("decimals").alias("_dec")))
    df = df.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("token_address") == F.col("_ra")), "left")
    df = df.withColumn("_decimals", F.coalesce(F.col("_dec"), F.lit(DEFAULT_DECIMALS)))
    df = df.withColumn("amount", scaled(F.col(raw), F.col("_decimals")))
    df = price_at_minute(df, token_prices, chain="blockchain", token="token_address",
                         time="block_time", out="_price")
    return df.withColumn("amount_usd", F.col("amount") * F.col("_price"))


def _events(lending_events: DataFrame) -> DataFrame:
    return distinct_events(lending_events).select(
        "*", F.col("evt_block_time").alias("block_time"), F.col("evt_block_number").alias("block_number"),
        F.col("evt_tx_hash").alias("tx_hash"), F.col("contract_address").alias("project_contract_address"),
        F.trunc("evt_block_time", "month").alias("block_month"))


def lending_borrow_ledger(lending_events: DataFrame, registry: DataFrame,
                          token_prices: DataFrame) -> DataFrame:
    """Borrows positive; repayments and liquidated debt negative; priced in USD."""
    e = _events(lending_events).filter(F.col("event_name").isin("Borrow", "Repay", "LiquidationCall"))
    name = F.col("event_name")
    e = e.withColumns({
        "transaction_type": F.when(name == "Borrow", "borrow").when(name == "Repay", "repay")
        .otherwise("borrow_liquidation"),
        "loan_type": F.when(name == "Borrow", F.when(F.col("interest_rate_mode") == 1, "stable")
                            .when(F.col("interest_rate_mode") == 2, "variable")),
        "token_address": F.col("reserve"),
        "borrower": F.col("user_address"),
        "on_behalf_of": F.when(name == "Borrow", F.col("on_behalf_of")).otherwise(_none()),
        "repayer": F.when(name == "Repay", F.col("on_behalf_of"))
        .when(name == "LiquidationCall", F.col("liquidator")).otherwise(_none()),
        "liquidator": F.when(name == "LiquidationCall", F.col("liquidator")).otherwise(_none()),
        "_raw": F.when(name == "Borrow", F.col("amount")).otherwise(negate(F.col("amount"))),
    })
    return _priced(e, registry, token_prices, "_raw").select(*BORROW_COLUMNS)


def lending_supply_ledger(lending_events: DataFrame, registry: DataFrame,
                          token_prices: DataFrame) -> DataFrame:
    """Deposits positive; withdrawals and liquidated collateral negative; priced in USD."""
    e = _events(lending_events).filter(F.col("event_name").isin("Supply", "Withdraw", "LiquidationCall"))
    name = F.col("event_name")
    e = e.withColumns({
        "transaction_type": F.when(name == "Supply", "deposit").when(name == "Withdraw", "withdraw")
        .otherwise("deposit_liquidation"),
        "token_address": F.when(name == "LiquidationCall", F.col("collateral_asset")).otherwise(F.col("reserve")),
        "depositor": F.col("user_address"),
        "on_behalf_of": F.when(name == "Supply", F.col("on_behalf_of")).otherwise(_none()),
        "withdrawn_to": F.when(name == "Withdraw", F.col("on_behalf_of"))
        .when(name == "LiquidationCall", F.col("liquidator")).otherwise(_none()),
        "liquidator": F.when(name == "LiquidationCall", F.col("liquidator")).otherwise(_none()),
        "_raw": F.when(name == "Supply", F.col("amount")).when(name == "Withdraw", negate(F.col("amount")))
        .otherwise(negate(F.col("liquidated_collateral_amount"))),
    })
    return _priced(e, registry, token_prices, "_raw").select(*SUPPLY_COLUMNS)


def flashloans(lending_events: DataFrame, registry: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Flash loans with a positive amount: amount, fee, receiver and USD value."""
    e = _events(lending_events).filter((F.col("event_name") == "FlashLoan") & (F.col("amount") > 0))
    e = e.withColumns({"token_address": F.col("reserve"), "recipient": F.col("user_address")})
    e = _priced(e, registry, token_prices, "amount")
    e = e.withColumn("fee", scaled(F.col("premium"), F.col("_decimals")))
    return e.select("blockchain", "project", "version", "recipient", "amount", "fee", "amount_usd",
                    "token_address", "symbol", "project_contract_address", "block_month", "block_time",
                    "block_number", "tx_hash", "evt_index")


def lending_market_daily(borrow: DataFrame, supply: DataFrame) -> DataFrame:
    """Daily USD flows per market and type, net token change of each ledger, event count."""
    cols = ["blockchain", "project", "version", "token_address", "transaction_type", "block_time", "amount",
            "amount_usd"]
    b = borrow.select(*cols, F.lit("borrow").alias("_side"))
    s = supply.select(*cols, F.lit("supply").alias("_side"))
    u = b.unionByName(s).withColumn("day", F.to_date("block_time"))

    def usd(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.abs("amount_usd"))), F.lit(0.0))

    def net(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_side") == side, F.col("amount"))), F.lit(0.0))

    return (u.groupBy("blockchain", "project", "version", "token_address", "day")
            .agg(usd("borrow").alias("borrowed_usd"), usd("repay").alias("repaid_usd"),
                 usd("borrow_liquidation").alias("borrow_liquidated_usd"),
                 usd("deposit").alias("supplied_usd"), usd("withdraw").alias("withdrawn_usd"),
                 usd("deposit_liquidation").alias("collateral_liquidated_usd"),
                 net("borrow").alias("net_borrow_amount"), net("supply").alias("net_supply_amount"),
                 F.count("*").alias("events")))


def lending_positions_asof(borrow: DataFrame, supply: DataFrame) -> DataFrame:
    """Running borrow and supply position per account and market at every ledger event."""
    cols = ["blockchain", "project", "token_address", "tx_hash", "evt_index", "transaction_type",
            "block_time", "block_number", "amount"]
    b = borrow.select(*cols, F.col("borrower").alias("account"), F.lit("borrow").alias("side"))
    s = supply.select(*cols, F.col("depositor").alias("account"), F.lit("supply").alias("side"))
    u = b.unionByName(s)
    keys = ["blockchain", "project", "token_address", "account", "side"]
    u = running_sum(u, keys, ["block_number", "evt_index"], "amount", "position",
                    F.floor(F.col("block_number") / BLOCK_BUCKET))
    return u.select("blockchain", "project", "token_address", "account", "side", "tx_hash", "evt_index",
                    "transaction_type", "block_time", "amount", "position")


YEAR = 31_536_000  # seconds that a yearly rate refers to
MARKET = ["blockchain", "project_contract_address", "token_address", "side"]
# Seconds of a market that are sorted together when amounts look for their interest index.
TIME_BUCKET = 86_400


def _rate_periods(events: DataFrame) -> DataFrame:
    """Per market, side and moment of a new rate: that rate, and the one (``rate``) that held before it, ``since`` when.

    The last rate set at a moment holds. Before the first rate, ``since`` is null.
    """
    at = ["blockchain", F.col("contract_address").alias("project_contract_address"), F.col("reserve").alias("token_address"),
          F.col("evt_block_time").alias("block_time")]
    rate = lambda c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / RATE_UNIT).alias("rate")
    last = events_named(events, "ReserveUpdated").groupBy(*at).agg(
        F.max_by(F.struct("liquidity_rate", "variable_borrow_rate"), F.struct("evt_block_number", "evt_index")).alias("u"))
    sides = [last.select(*MARKET[:3], F.lit(side).alias("side"), "block_time", rate(f"u.{column}"))
             for side, column in (("supply", "liquidity_rate"), ("borrow", "variable_borrow_rate"))]
    updates = sides[0].union(sides[1])
    return asof_join(updates.withColumnRenamed("rate", "new_rate"), updates.withColumn("since", F.col("block_time")), MARKET,
                     ["block_time"], ["since", "rate"], _time_bucket())


def interest_indexes(events: DataFrame) -> DataFrame:
    """What one unit, lent or borrowed before a market's first rate, has grown to at each change of the rate.

    Interest accrues without compounding between two changes; each change adds
    it to the index. The product of all growth so far is summed as logarithms,
    which also work in parts.
    """
    grown = _rate_periods(events).withColumn("growth", F.coalesce(F.log1p(_interest()), F.lit(0.0)))
    grown = running_sum(grown, MARKET, ["block_time"], "growth", "total", _time_bucket())
    return grown.select(*MARKET, "block_time", F.col("block_time").alias("since"), F.exp("total").alias("index"), F.col("new_rate").alias("rate"))


def lending_recent_yields(events: DataFrame, n: int = 25) -> DataFrame:
    """What a year would bring, or cost, in each market at the pace of its last ``n`` periods of one rate.

    A period ends when the rate changes. Each counts twice as much as the one
    before it, so the yield follows new rates quickly without jumping with
    every short one. ``periods`` is lower than ``n`` near a market's start.
    """
    periods = _rate_periods(events).where("since is not null").select(
        *MARKET, "block_time", F.log1p(_interest()).alias("growth"), ((F.unix_micros("block_time") - F.unix_micros("since")) / 1e6).alias("seconds"))
    recent = with_recent(periods, MARKET, ["block_time"], ["growth", "seconds"], n, _time_bucket(), "recent")
    # Halving what came before with each step leaves every period with twice the weight of the last.
    weighted = lambda part: F.aggregate("recent", F.lit(0.0), lambda total, period: total / 2 + period[part])
    return recent.select(*MARKET, "block_time", F.size("recent").alias("periods"),
                         F.expm1(weighted("growth") / weighted("seconds") * YEAR).alias("yearly_yield"))


def _time_bucket() -> Column:
    return F.floor(F.unix_seconds("block_time") / TIME_BUCKET)


def _interest() -> Column:
    """Interest of one unit from ``since`` to ``block_time`` at ``rate``."""
    return F.col("rate") * ((F.unix_micros("block_time") - F.unix_micros("since")) / 1e6) / YEAR


def _index_at(rows: DataFrame, indexes: DataFrame) -> DataFrame:
    """Adds ``grown``, the interest index at each row's ``block_time``; 1 before a market's first rate."""
    found = asof_join(rows, indexes, MARKET, ["block_time"], ["since", "index", "rate"], _time_bucket(), strict=False)
    return found.withColumn("grown", F.coalesce(F.col("index") * (1 + _interest()), F.lit(1.0))).drop("since", "index", "rate")


def lending_balances_with_interest(borrow: DataFrame, supply: DataFrame, events: DataFrame, end_day: dt.date) -> DataFrame:
    """What each account holds and owes at the end of every day, interest included.

    An amount is divided by the interest index of its moment. The sum of these
    shares, times the index at the end of a day, is the balance then, so an
    account needs no entry when interest accrues. ``principal`` is the plain sum
    of amounts. Days run from an account's first event through ``end_day``.
    """
    cols = ["blockchain", "project_contract_address", "token_address"]
    moves = lambda ledger, side, account: ledger.select(*cols, F.lit(side).alias("side"), F.col(account).alias("account"), "block_time",
                                                       F.coalesce("amount", F.lit(0.0)).alias("amount"))
    indexes = interest_indexes(events)
    shares = _index_at(moves(supply, "supply", "depositor").union(moves(borrow, "borrow", "borrower")), indexes)
    holding = [*MARKET, "account"]
    daily = shares.groupBy(*holding, F.to_date("block_time").alias("day")).agg(
        F.sum("amount").alias("amount"), F.sum(F.col("amount") / F.col("grown")).alias("share")).filter(F.col("day") <= F.lit(end_day))
    by_day = Window.partitionBy(*holding).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end_day))
    days = daily.select(*holding, F.sum("amount").over(so_far).alias("principal"), F.sum("share").over(so_far).alias("share"),
                        F.sequence("day", until, F.expr("INTERVAL 1 DAY")).alias("days")).withColumn("day", F.explode("days"))
    # The index at midnight is found once for each market and day.
    ends = _index_at(days.select(*MARKET, "day").distinct().withColumn("block_time", F.date_add("day", 1).cast("timestamp")), indexes)
    ends = ends.select(*[F.col(c).alias(f"_{c}") for c in (*MARKET, "day")], "grown")
    same = F.lit(True)
    for c in (*MARKET, "day"):
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return days.join(ends, same).select(*holding, "day", "principal", (F.col("share") * F.col("grown")).alias("balance"))
