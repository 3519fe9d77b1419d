"""Address labels from trading and transaction behaviour, in one label schema.

Every label job returns (blockchain, address, name, category, model_name,
label_type) and works from per-address aggregates, so hot addresses (routers,
bulk senders) are reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.running import distributed_rank
from ledgerlake.session import checkpoint_root


LABEL_COLUMNS = ["blockchain", "address", "name", "category", "model_name", "label_type"]


def _label(df: DataFrame, name: Column | str, category: str, model_name: str, label_type: str) -> DataFrame:
    n = F.lit(name) if isinstance(name, str) else name
    return df.select("blockchain", "address", n.alias("name"), F.lit(category).alias("category"),
                     F.lit(model_name).alias("model_name"), F.lit(label_type).alias("label_type"))


def _bands(value: Column, bands: list[tuple[float, str]], default: str, strict: bool = True) -> Column:
    """The name of the first band whose threshold ``value`` exceeds (or reaches)."""
    expr = None
    for threshold, name in bands:
        test = value > threshold if strict else value >= threshold
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr.otherwise(default)


def trader_totals(trades: DataFrame) -> DataFrame:
    """Per chain and taker, what the trader labels are derived from, in one pass over the trades."""
    return trades.groupBy("blockchain", F.col("taker").alias("address")).agg(
        F.datediff(F.max("block_date"), F.min("block_date")).alias("days"), F.count_distinct("tx_hash").alias("txs"),
        F.avg("amount_usd").alias("mean_usd"), F.sum("amount_usd").alias("volume"),
        F.size(F.collect_set("project")).alias("projects"))


# Age bands in days since a trader's first trade day: threshold, label.
AGE_BANDS = [
    (1825, "5 years old DEX trader"), (1460, "4 years old DEX trader"),
    (1095, "3 years old DEX trader"), (730, "2 years old DEX trader"),
    (365, "1 year old DEX trader"), (91, "3 months old DEX trader"),
    (30, "1 month old DEX trader"), (7, "1 week old DEX trader"),
]
AGE_DEFAULT = "less than 1 week old DEX trader"


def trader_age_labels(traders: DataFrame) -> DataFrame:
    return _label(traders, _bands(F.col("days"), AGE_BANDS, AGE_DEFAULT), "dex", "trader_age", "usage")


# Trades-per-day bands (reached, not exceeded): threshold, label.
FREQUENCY_BANDS = [(1.0, "Daily Trader"), (1 / 7, "Weekly Trader"), (1 / 30, "Monthly Trader"),
                   (1 / 365, "Yearly Trader")]
FREQUENCY_DEFAULT = "Sparse Trader"


def trader_frequency_labels(traders: DataFrame) -> DataFrame:
    t = traders.filter(F.col("days") > 0).withColumn("rate", F.col("txs") / F.col("days"))
    return _label(t, _bands(F.col("rate"), FREQUENCY_BANDS, FREQUENCY_DEFAULT, strict=False),
                  "dex", "trader_frequencies", "usage")


# Mean USD trade value bands: threshold, label.
AVERAGE_VALUE_BANDS = [
    (50000, ">$50k avg. DEX trade value"), (10000, "$10k-$50k avg. DEX trade value"),
    (5000, "$5k-$10k avg. DEX trade value"), (2000, "$2k-$5k avg. DEX trade value"),
    (1000, "$1k-$2k avg. DEX trade value"), (400, "$400-$1k avg. DEX trade value"),
]
AVERAGE_VALUE_DEFAULT = "<=$400 avg. DEX trade value"


def trader_average_value_labels(traders: DataFrame) -> DataFrame:
    return _label(traders, _bands(F.col("mean_usd"), AVERAGE_VALUE_BANDS, AVERAGE_VALUE_DEFAULT),
                  "dex", "average_trade_values", "usage")


def trader_dex_diversity_labels(traders: DataFrame) -> DataFrame:
    return _label(traders, F.concat(F.lit("Number of DEXs traded on: "), F.col("projects").cast("string")),
                  "dex", "trader_dex_diversity", "usage")


def _fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once. Sums of doubles depend on the order of rows, so a rank must not meet two versions of one."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def top_volume_trader_labels(traders: DataFrame) -> DataFrame:
    """Top 1, 2 and 3 percent of takers per chain by USD volume (ties share a rank).

    The rank is computed without a window over a whole chain (see
    ``distributed_rank``); the chain size is a plain aggregate.
    """
    t = _fixed(traders.select("blockchain", "address", "volume").filter(F.col("volume") > 0))
    # Volume buckets (powers of 2^(1/16)) spread the ranking of a chain's takers over many tasks.
    t = distributed_rank(t, ["blockchain"], ["volume"], F.floor(F.log2("volume") * 16), out="_rank",
                         descending=True)
    n = t.groupBy("blockchain").agg(F.count("*").alias("_n"))
    t = t.join(n, "blockchain")
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1))
    t = t.withColumn("pct", pct).filter(F.col("pct") <= 0.03)
    name = (F.when(F.col("pct") <= 0.01, "Top 1% DEX trader").when(F.col("pct") <= 0.02, "Top 2% DEX trader")
            .otherwise("Top 3% DEX trader"))
    return _label(t, name, "dex", "top_volume_traders", "usage")


def bot_contract_labels(txs: DataFrame) -> DataFrame:
    """Contracts called many times by few senders, at machine-like rates."""
    t = (txs.filter(F.col("to_address").isNotNull())
         .groupBy("blockchain", F.col("to_address").alias("address"))
         .agg(F.count("*").alias("n"), F.count_distinct("from_address").alias("s"),
              ((F.max("block_time").cast("double") - F.min("block_time").cast("double")) / 3600.0).alias("h")))
    zero_span = F.col("h") == 0
    per_sender_hour = zero_span | (F.col("n") / F.col("s") / F.col("h") >= 25)
    per_hour = zero_span | (F.col("n") / F.col("h") >= 0.5)
    keep = (F.col("n") >= 100) & (per_sender_hour
                                   | ((F.col("n") >= 2500) & (F.col("s") <= 30) & per_hour)
                                   | ((F.col("n") >= 2500) & (F.col("n") / F.col("s") >= 1000) & per_hour))
    return _label(t.filter(keep), "likely bot contracts", "likely bots", "likely_bot_contracts", "persona")


def bot_sender_labels(txs: DataFrame) -> DataFrame:
    """Senders whose weekly and hourly transaction rates look automated.

    Three aggregation levels (sender-hour, sender-week, sender), each reducing
    the previous one, so no step holds one sender's raw transactions.
    """
    hourly = (txs.groupBy("blockchain", "from_address", F.date_trunc("hour", "block_time").alias("hour"))
              .agg(F.count("*").alias("c")))
    weekly = (hourly.groupBy("blockchain", "from_address", F.date_trunc("week", "hour").alias("week"))
              .agg(F.sum("c").alias("wk_txs"), F.max("c").alias("max_hr"),
                   (F.count("*") / 168.0).alias("active")))
    span = (txs.groupBy("blockchain", "from_address")
            .agg(((F.max("block_time").cast("double") - F.min("block_time").cast("double")) / 3600.0).alias("span_h"),
                 F.count("*").alias("total")))
    per = (weekly.groupBy("blockchain", "from_address")
           .agg(F.max("wk_txs").alias("max_wk"), F.max("max_hr").alias("max_hr"), F.avg("wk_txs").alias("mean_wk"),
                F.count("*").alias("weeks"), F.avg("active").alias("mean_active"), F.max("active").alias("max_active"))
           .join(span, ["blockchain", "from_address"]))
    bots = bot_contract_labels(txs).select(F.col("blockchain").alias("_bc"), F.col("address").alias("_ba"),
                                           F.lit(1).alias("_to_bot"))
    # Counted per sender and receiver first, so that a busy contract is a few rows in the join.
    to_bot = (txs.filter(F.col("to_address").isNotNull()).groupBy("blockchain", "from_address", "to_address")
              .agg(F.count("*").alias("_n"))
              .join(bots, (F.col("blockchain") == F.col("_bc")) & (F.col("to_address") == F.col("_ba")), "left")
              .groupBy("blockchain", "from_address")
              .agg(F.sum(F.coalesce(F.col("_n") * F.col("_to_bot"), F.lit(0))).alias("_bot_txs")))
    per = per.join(to_bot, ["blockchain", "from_address"], "left")
    weeks_per_hour = F.when(F.col("span_h") == 0, F.lit(True)).otherwise(F.col("weeks") / F.col("span_h") >= 25)
    bot = (((F.col("max_wk") >= 2000) & (F.col("max_hr") >= 100))
           | ((F.col("max_wk") >= 4000) & (F.col("max_hr") >= 50))
           | (F.col("mean_wk") >= 1000)
           | (weeks_per_hour & (F.col("total") >= 100))
           | (F.col("mean_active") > 0.5) | (F.col("max_active") > 0.95)
           | (F.coalesce(F.col("_bot_txs"), F.lit(0)) > F.col("total") / 2))
    return _label(per.filter(bot).withColumnRenamed("from_address", "address"),
                  "likely bot addresses", "likely bots", "likely_bot_addresses", "persona")


def arbitrage_trader_labels(trades: DataFrame, pools: DataFrame) -> DataFrame:
    """Takers with two mirror trades in one transaction, excluding pools and routers."""
    t = trades.select("blockchain", "tx_hash", "evt_index", "taker", "token_bought_address",
                      "token_sold_address")
    a = t.alias("a")
    b = t.alias("b")
    pairs = a.join(b, (F.col("a.blockchain") == F.col("b.blockchain")) & (F.col("a.tx_hash") == F.col("b.tx_hash"))
                   & (F.col("a.taker") == F.col("b.taker"))
                   & (F.col("a.token_sold_address") == F.col("b.token_bought_address"))
                   & (F.col("a.token_bought_address") == F.col("b.token_sold_address"))
                   & (F.col("a.evt_index") != F.col("b.evt_index")), "left_semi")
    takers = pairs.select("blockchain", F.col("taker").alias("address")).distinct()
    pool_addrs = pools.select("blockchain", F.col("pool").alias("address")).distinct()
    routers = trades.select("blockchain", F.col("tx_to").alias("address")).distinct()
    takers = takers.join(pool_addrs, ["blockchain", "address"], "left_anti").join(
        routers, ["blockchain", "address"], "left_anti")
    return _label(takers, "DEX arbitrage trader", "dex", "arbitrage_traders", "persona")


def sandwich_attacker_labels(trades: DataFrame, txs: DataFrame) -> DataFrame:
    """Contracts (tx_to) that trade both ways in one block reversing the exact amount."""
    tx = txs.select(F.col("blockchain").alias("_c"), F.col("hash").alias("_h"), "tx_index")
    t = trades.join(tx, (F.col("blockchain") == F.col("_c")) & (F.col("tx_hash") == F.col("_h"))).select(
        "blockchain", "block_time", "tx_hash", "tx_from", "tx_to", "project_contract_address",
        "token_bought_address", "token_sold_address", "token_bought_amount_raw", "token_sold_amount_raw",
        "tx_index")
    buy = t.alias("buy")
    sell = t.alias("sell")
    cond = ((F.col("buy.blockchain") == F.col("sell.blockchain")) & (F.col("buy.block_time") == F.col("sell.block_time"))
            & (F.col("buy.tx_from") == F.col("sell.tx_from")) & (F.col("buy.tx_to") == F.col("sell.tx_to"))
            & (F.col("buy.project_contract_address") == F.col("sell.project_contract_address"))
            & (F.col("buy.token_bought_address") == F.col("sell.token_sold_address"))
            & (F.col("buy.token_sold_address") == F.col("sell.token_bought_address"))
            & (F.col("buy.token_bought_amount_raw") == F.col("sell.token_sold_amount_raw"))
            & (F.col("buy.tx_hash") != F.col("sell.tx_hash"))
            & (F.abs(F.col("buy.tx_index") - F.col("sell.tx_index")) >= 2))
    hits = buy.join(sell, cond, "left_semi").select("blockchain", F.col("tx_to").alias("address")).distinct()
    routers = (trades.groupBy("blockchain", F.col("tx_to").alias("address"))
               .agg(F.count_distinct("tx_from").alias("_senders")).filter(F.col("_senders") >= 100)
               .select("blockchain", "address"))
    hits = hits.filter(F.col("address").isNotNull()).join(routers, ["blockchain", "address"], "left_anti")
    return _label(hits, "Sandwich Attacker", "dex", "sandwich_attackers", "persona")


def _size_class(v: Column, prefix: str = "") -> Column:
    return (F.when(v < 100000, F.lit(prefix + "Turtle trader")).when(v < 500000, F.lit(prefix + "Shark trader"))
            .otherwise(F.lit(prefix + "Whale trader")))


def trader_status_labels(trades: DataFrame, as_of: dt.datetime) -> DataFrame:
    """30-day USD volume class of each sender, and former heavy traders."""
    t = trades.select("blockchain", F.col("tx_from").alias("address"), "block_time", "amount_usd")
    recent_start = as_of - dt.timedelta(days=30)
    active = (t.filter(F.col("block_time") > F.lit(recent_start))
              .groupBy("blockchain", "address").agg(F.sum("amount_usd").alias("v"))
              .filter(F.col("v") > 10000))
    active_labels = _label(active, _size_class(F.col("v")), "dex", "trader_kyt", "usage")
    year_start = F.add_months(F.lit(as_of), -12).cast("timestamp")
    month_sums = (t.filter((F.col("block_time") >= year_start) & (F.col("block_time") < F.lit(recent_start)))
                  .groupBy("blockchain", "address", F.date_trunc("month", "block_time").alias("m"))
                  .agg(F.sum("amount_usd").alias("mv"))
                  .groupBy("blockchain", "address").agg(F.max("mv").alias("best")))
    three_months = F.add_months(F.lit(as_of), -3).cast("timestamp")
    alive = (t.filter(F.col("block_time") > three_months).select("blockchain", "address").distinct())
    former = (month_sums.filter(F.col("best") > 10000)
              .join(alive, ["blockchain", "address"], "left_semi")
              .join(active.select("blockchain", "address"), ["blockchain", "address"], "left_anti"))
    former_labels = _label(former, _size_class(F.col("best"), "Former "), "dex", "trader_kyt", "usage")
    return active_labels.unionByName(former_labels)


# Token classes by registry symbol: stablecoins and wrapped majors.
STABLE_SYMBOLS = ("USDX", "DUSD")
MAJOR_SYMBOLS = ("WNAT", "WBTX")


def trade_intent_labels(trades: DataFrame) -> DataFrame:
    """Label each trade by its token classes (stablecoin, wrapped major, other).

    Off-ramp: other or major into a stablecoin; on-ramp: stablecoin into
    anything else; stable swap: stablecoin to stablecoin; de-risk: other into a
    major; major swap: major to major; speculate: major or other into other.
    """
    def cls(sym: Column) -> Column:
        return (F.when(sym.isin(*STABLE_SYMBOLS), "stable").when(sym.isin(*MAJOR_SYMBOLS), "major")
                .when(sym.isNotNull(), "other"))

    t = trades.select("blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "token_pair",
                      cls(F.col("token_sold_symbol")).alias("sold_class"),
                      cls(F.col("token_bought_symbol")).alias("bought_class"), "amount_usd")
    s, b = F.col("sold_class"), F.col("bought_class")
    intent = (F.when(s.isNull() | b.isNull(), "unknown")
              .when((s == "stable") & (b == "stable"), "stable swap")
              .when(b == "stable", "off-ramp")
              .when(s == "stable", "on-ramp")
              .when((s == "major") & (b == "major"), "major swap")
              .when((s == "other") & (b == "major"), "de-risk")
              .otherwise("speculate"))
    return t.withColumn("intent", intent)


# Skewness up to this is rounding: evenly spread weekdays need not sum to exactly 0.
SKEW_ERROR = 1e-9


def smart_dex_trader_labels(trades: DataFrame, created: DataFrame, latest_prices: DataFrame,
                            as_of: dt.datetime, days: int = 60) -> DataFrame:
    """Profitable, human-looking DEX traders over ``days``: top decile by profit / volume.

    Profit marks every bought and sold amount at the token's latest trade
    price. Kept senders are not created contracts, trade on skewed weekdays
    (non-zero skewness of day of week) and wait over an hour between trades
    on average.
    """
    start = as_of - dt.timedelta(days=days)
    t = trades.filter((F.col("block_time") > F.lit(start)) & (F.col("block_time") <= F.lit(as_of))
                      & F.col("amount_usd").isNotNull())
    t = t.join(created.select("blockchain", F.col("contract_address").alias("tx_from")),
               ["blockchain", "tx_from"], "left_anti")
    lp = latest_prices.select("blockchain", F.col("token_address").alias("_tok"), F.col("price_usd").alias("_p"))
    t = (t.join(lp.withColumnsRenamed({"_tok": "token_bought_address", "_p": "_bp"}),
                ["blockchain", "token_bought_address"], "left")
         .join(lp.withColumnsRenamed({"_tok": "token_sold_address", "_p": "_sp"}),
               ["blockchain", "token_sold_address"], "left"))
    t = t.withColumn("_pnl", F.col("token_bought_amount") * F.col("_bp") - F.col("token_sold_amount") * F.col("_sp"))
    # The mean gap between consecutive trades telescopes to (last - first) / (trades - 1): no window needed.
    span = F.max("block_time").cast("double") - F.min("block_time").cast("double")
    per = (t.groupBy("blockchain", F.col("tx_from").alias("address"))
           .agg(F.sum("amount_usd").alias("volume"), F.sum("_pnl").alias("profit"),
                F.skewness(F.dayofweek("block_time")).alias("weekday_skew"),
                F.when(F.count("*") > 1, span / (F.count("*") - 1)).alias("mean_gap")))
    per = per.filter((F.col("profit") > 0) & (F.col("volume") > 0) & (F.col("mean_gap") > 3600)
                     & ~F.isnan("weekday_skew") & (F.abs("weekday_skew") > SKEW_ERROR))
    per = _fixed(per.withColumn("_ratio", F.col("profit") / F.col("volume")))
    per = distributed_rank(per, ["blockchain"], ["_ratio"], F.floor(F.col("_ratio") * 1000), out="_rank",
                           descending=True)
    n = per.groupBy("blockchain").agg(F.count("*").alias("_n"))
    per = per.join(n, "blockchain").withColumn(
        "_pr", F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1)))
    return _label(per.filter(F.col("_pr") <= 0.1), "Smart DEX trader", "dex", "smart_dex_traders", "persona")


def label_catalog(frames: list[DataFrame]) -> DataFrame:
    """All label frames stacked into one catalogue (duplicates across sources kept)."""
    out = frames[0].select(*LABEL_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*LABEL_COLUMNS))
    return out
