"""Exchange trades: base trades from decoded swaps, enrichment, and detectors.

The base-trade layer normalises two swap shapes (four unsigned in/out amounts,
and two signed pool deltas) onto one schema. Enrichment adds symbols, decimal
amounts and a USD value; detectors (sandwiches, atomic arbitrage, routed
hops) and price derivations run on top.

Partitioning: swap events are shuffled once on (blockchain, tx_hash). That one
exchange serves the event deduplication, the join to transactions and every
per-transaction window further down, because all of those keys start with the
transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import exact_abs, exact_diff, exact_sum, negate, scaled
from ledgerlake.functions.binary import is_zero_address
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.ordinal import ordinal_join
from ledgerlake.plans.prices import price_at_minute
from ledgerlake.plans.tokens import TRUSTED_SYMBOLS

EVENT_KEY = ["blockchain", "evt_tx_hash", "evt_index"]
TRADE_KEY = ["blockchain", "tx_hash", "evt_index"]

BASE_TRADE_COLUMNS = [
    "blockchain", "project", "version", "block_month", "block_date", "block_time",
    "block_number", "token_bought_amount_raw", "token_sold_amount_raw",
    "token_bought_address", "token_sold_address", "taker", "maker",
    "project_contract_address", "tx_hash", "evt_index", "tx_from", "tx_to",
]

TRADE_COLUMNS = BASE_TRADE_COLUMNS + [
    "token_bought_symbol", "token_sold_symbol", "token_pair", "token_bought_amount",
    "token_sold_amount", "amount_usd",
]


def consistent_pools(pools: DataFrame) -> DataFrame:
    """One row per (blockchain, pool) whose creation rows agree on token0 and token1.

    Pools reported with conflicting token pairs are dropped. The result is
    pool metadata (a dimension); callers broadcast it behind a size check.
    """
    return (pools.groupBy("blockchain", "pool")
            .agg(F.count_distinct("token0", "token1").alias("_pairs"),
                 F.min("token0").alias("token0"), F.min("token1").alias("token1"),
                 F.min("version").alias("version"), F.min("fee").alias("fee"))
            .filter(F.col("_pairs") == 1).drop("_pairs"))


def pair_swap_legs(pair_swaps: DataFrame) -> DataFrame:
    """Four unsigned in/out amounts to bought and sold legs (token0/token1 roles)."""
    zero = F.lit(0).cast("decimal(38,0)")
    bought_is_1 = F.col("amount0_out") == zero
    sold_is_1 = (F.col("amount0_in") == zero) | (F.col("amount1_out") == zero)
    return pair_swaps.select(
        *EVENT_KEY, "contract_address", "evt_block_time", "evt_block_number", "project",
        F.col("to_address").alias("taker"), F.col("contract_address").alias("maker"),
        F.when(bought_is_1, 1).otherwise(0).alias("_bought_side"),
        F.when(bought_is_1, F.col("amount1_out")).otherwise(F.col("amount0_out"))
        .alias("token_bought_amount_raw"),
        F.when(sold_is_1, 1).otherwise(0).alias("_sold_side"),
        F.when(sold_is_1, F.col("amount1_in")).otherwise(F.col("amount0_in"))
        .alias("token_sold_amount_raw"),
        F.lit("pair_swaps").alias("source"))


def pool_swap_legs(pool_swaps: DataFrame) -> DataFrame:
    """Two signed pool deltas to legs: the negative delta is what the taker bought."""
    bought0 = F.col("amount0") < 0
    return pool_swaps.select(
        *EVENT_KEY, "contract_address", "evt_block_time", "evt_block_number", "project",
        F.col("recipient").alias("taker"), F.lit(None).cast("binary").alias("maker"),
        F.when(bought0, 0).otherwise(1).alias("_bought_side"),
        exact_abs(F.when(bought0, F.col("amount0")).otherwise(F.col("amount1")))
        .alias("token_bought_amount_raw"),
        F.when(bought0, 1).otherwise(0).alias("_sold_side"),
        exact_abs(F.when(bought0, F.col("amount1")).otherwise(F.col("amount0")))
        .alias("token_sold_amount_raw"),
        F.lit("pool_swaps").alias("source"))


def swap_legs(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Both swap shapes with token addresses resolved through consistent pools."""
    return resolve_legs(pair_swap_legs(pair_swaps).unionByName(pool_swap_legs(pool_swaps)), pools)


def resolve_legs(legs: DataFrame, pools: DataFrame) -> DataFrame:
    """Token addresses of swap legs from their pool's token0/token1.

    Swaps whose pool is unknown (or inconsistent) on that chain are dropped by
    the inner join to the broadcast pool dimension.
    """
    p = broadcast_if_small(consistent_pools(pools).select(
        F.col("blockchain").alias("_pchain"), F.col("pool").alias("_pool"),
        "token0", "token1", "version"))
    joined = legs.join(p, (legs.blockchain == p._pchain) & (legs.contract_address == p._pool))
    return joined.select(
        *EVENT_KEY, "contract_address", "evt_block_time", "evt_block_number", "project",
        "version", "taker", "maker", "token_bought_amount_raw", "token_sold_amount_raw",
        F.when(F.col("_bought_side") == 0, F.col("token0")).otherwise(F.col("token1"))
        .alias("token_bought_address"),
        F.when(F.col("_sold_side") == 0, F.col("token0")).otherwise(F.col("token1"))
        .alias("token_sold_address"),
        "source")


def base_trades_with_source(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame,
                            txs: DataFrame) -> DataFrame:
    """Base trades plus a ``source`` column naming the swap table each came from."""
    return base_trades_from_legs(swap_legs(pair_swaps, pool_swaps, pools), txs)


def base_trades_from_legs(legs: DataFrame, txs: DataFrame) -> DataFrame:
    """Deduplicate resolved swap legs and add transaction columns."""
    legs = distinct_events(legs.repartition("blockchain", "evt_tx_hash"))
    t = txs.select(F.col("blockchain").alias("_tchain"), F.col("hash").alias("_thash"),
                   F.col("from_address").alias("tx_from"), F.col("to_address").alias("tx_to"))
    joined = legs.join(t, (legs.blockchain == t._tchain) & (legs.evt_tx_hash == t._thash))
    return joined.select(
        "blockchain", "project", "version",
        F.trunc("evt_block_time", "month").alias("block_month"),
        F.to_date("evt_block_time").alias("block_date"),
        F.col("evt_block_time").alias("block_time"),
        F.col("evt_block_number").alias("block_number"),
        "token_bought_amount_raw", "token_sold_amount_raw",
        "token_bought_address", "token_sold_address", "taker", "maker",
        F.col("contract_address").alias("project_contract_address"),
        F.col("evt_tx_hash").alias("tx_hash"), "evt_index", "tx_from", "tx_to", "source")


def dex_base_trades(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame,
                    txs: DataFrame) -> DataFrame:
    """One deduplicated base trade per swap event with a known pool and transaction."""
    return base_trades_with_source(pair_swaps, pool_swaps, pools, txs).select(*BASE_TRADE_COLUMNS)


def swaps_from_transfers(token_transfers: DataFrame, pools: DataFrame) -> DataFrame:
    """Swaps recovered from what known pools took and paid, for venues or times without decoded swap events.

    In a transaction, the n-th transfer to a pool belongs to the n-th from it;
    ``place`` is n. Where a pool took and paid a different number of times,
    it did more than swap, as when liquidity is added, and no swap is told.
    """
    tx = ["blockchain", "tx_hash", "project_contract_address"]
    known = broadcast_if_small(consistent_pools(pools).select("blockchain", F.col("pool").alias("project_contract_address")))
    moves = distinct_events(token_transfers)

    def legs(pool: str, trader: str, role: str, party: str) -> DataFrame:
        found = moves.select(
            "blockchain", F.col("evt_tx_hash").alias("tx_hash"), F.col(pool).alias("project_contract_address"), "evt_index",
            F.col("evt_block_time").alias("block_time"), F.col(trader).alias(party), F.col("contract_address").alias(f"token_{role}_address"),
            F.col("value").alias(f"token_{role}_amount_raw")).join(known, ["blockchain", "project_contract_address"], "left_semi")
        return found.withColumn(f"_{role}", F.count("*").over(Window.partitionBy(*tx)))

    paid = legs("from_address", "to_address", "bought", "recipient")
    taken = legs("to_address", "from_address", "sold", "payer").drop("block_time")
    both = ordinal_join(paid, taken, tx, ["evt_index"], F.lit(0), out="place", how="inner")
    return both.where("_bought = _sold and token_bought_address != token_sold_address").drop("_bought", "_sold")


def token_pair(bought: Column, sold: Column) -> Column:
    """``A-B`` with the case-insensitively smaller symbol first (ties: bought first)."""
    bought_first = F.lower(bought) <= F.lower(sold)
    return F.when(bought.isNotNull() & sold.isNotNull(),
                  F.when(bought_first, F.concat_ws("-", bought, sold))
                  .otherwise(F.concat_ws("-", sold, bought)))


def dex_trades(base: DataFrame, registry: DataFrame, token_prices: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Base trades with symbols, decimal amounts, pair name and a USD value; ``extra`` columns of theirs are kept.

    USD is the first available of: trusted bought leg, trusted sold leg,
    bought leg, sold leg. The registry is a broadcast dimension (size-checked);
    prices are joined on the truncated minute through shuffle joins.
    """
    reg = broadcast_if_small(registry.select(
        "blockchain", "contract_address", "symbol", "decimals",
        F.col("symbol").isin(*TRUSTED_SYMBOLS).alias("trusted")))

    def side(prefix: str) -> DataFrame:
        return reg.select(F.col("blockchain").alias(f"_{prefix}_chain"),
                          F.col("contract_address").alias(f"_{prefix}_addr"),
                          F.col("symbol").alias(f"token_{prefix}_symbol"),
                          F.col("decimals").alias(f"_{prefix}_decimals"),
                          F.col("trusted").alias(f"_{prefix}_trusted"))

    b, s = side("bought"), side("sold")
    df = (base
          .join(b, (base.blockchain == b._bought_chain) & (base.token_bought_address == b._bought_addr), "left")
          .join(s, (base.blockchain == s._sold_chain) & (base.token_sold_address == s._sold_addr), "left"))
    df = price_at_minute(df, token_prices, chain="blockchain", token="token_bought_address",
                         time="block_time", out="_bought_price")
    df = price_at_minute(df, token_prices, chain="blockchain", token="token_sold_address",
                         time="block_time", out="_sold_price")
    bought_amount = scaled(F.col("token_bought_amount_raw"), F.col("_bought_decimals"))
    sold_amount = scaled(F.col("token_sold_amount_raw"), F.col("_sold_decimals"))
    df = df.withColumns({
        "taker": F.coalesce(F.col("taker"), F.col("tx_from")),
        "token_pair": token_pair(F.col("token_bought_symbol"), F.col("token_sold_symbol")),
        "token_bought_amount": bought_amount,
        "token_sold_amount": sold_amount,
    })
    bought_usd = F.col("token_bought_amount") * F.col("_bought_price")
    sold_usd = F.col("token_sold_amount") * F.col("_sold_price")
    df = df.withColumn("amount_usd", F.coalesce(
        F.when(F.col("_bought_trusted"), bought_usd),
        F.when(F.col("_sold_trusted"), sold_usd),
        bought_usd, sold_usd))
    return df.select(*TRADE_COLUMNS, *extra)


def dex_daily_pair_volume(trades: DataFrame) -> DataFrame:
    """Daily trades, priced trades and USD volume per chain and token pair."""
    return (trades.filter(F.col("token_pair").isNotNull())
            .groupBy("blockchain", "block_date", "token_pair")
            .agg(F.count("*").alias("trades"), F.count("amount_usd").alias("priced_trades"),
                 F.sum("amount_usd").alias("volume_usd")))


# ---------------------------------------------------------------- sandwiches

# Columns of a base trade that the search for sandwiches reads.
SANDWICH_COLUMNS = ["blockchain", "block_time", "block_number", "tx_hash", "evt_index", "tx_from",
             "project", "version", "project_contract_address", "token_bought_address",
             "token_sold_address", "token_bought_amount_raw", "token_sold_amount_raw"]


def _sandwich_pairs(base: DataFrame) -> DataFrame:
    """(front, back) pairs of one sender in one block and pool, trading opposite ways.

    The equi-keys include block time, pool, sender and the token pair, so each
    join group is one sender's trades in one pool and block.
    """
    t = base.select(*SANDWICH_COLUMNS)
    f = t.select(*[F.col(c).alias(f"f_{c}") for c in SANDWICH_COLUMNS])
    k = t.select(*[F.col(c).alias(f"k_{c}") for c in SANDWICH_COLUMNS])
    cond = ((f.f_blockchain == k.k_blockchain) & (f.f_block_time == k.k_block_time)
            & (f.f_project_contract_address == k.k_project_contract_address)
            & (f.f_tx_from == k.k_tx_from)
            & (f.f_token_sold_address == k.k_token_bought_address)
            & (f.f_token_bought_address == k.k_token_sold_address)
            & (f.f_tx_hash != k.k_tx_hash) & (f.f_evt_index + 1 < k.k_evt_index))
    return f.join(k, cond)


def _victim_candidates(base: DataFrame) -> DataFrame:
    return base.select(
        F.col("blockchain").alias("v_blockchain"), F.col("block_time").alias("v_block_time"),
        F.col("project_contract_address").alias("v_pool"),
        F.col("token_bought_address").alias("v_bought"), F.col("token_sold_address").alias("v_sold"),
        F.col("tx_from").alias("v_tx_from"), F.col("tx_hash").alias("v_tx_hash"),
        F.col("evt_index").alias("v_evt_index"))


def _victim_condition(pairs: DataFrame, v: DataFrame) -> Column:
    return ((pairs.f_blockchain == v.v_blockchain) & (pairs.f_block_time == v.v_block_time)
            & (pairs.f_project_contract_address == v.v_pool)
            & (pairs.f_token_bought_address == v.v_bought)
            & (pairs.f_token_sold_address == v.v_sold)
            & (v.v_tx_from != pairs.f_tx_from)
            & (v.v_evt_index > pairs.f_evt_index) & (v.v_evt_index < pairs.k_evt_index))


def dex_sandwiches(base: DataFrame) -> DataFrame:
    """Every trade that is the front or back leg of a sandwich with a victim, once."""
    pairs = _sandwich_pairs(base)
    v = _victim_candidates(base)
    hit = pairs.join(v, _victim_condition(pairs, v), "left_semi")
    legs = hit.select(F.explode(F.array(
        F.struct(*[F.col(f"f_{c}").alias(c) for c in SANDWICH_COLUMNS]),
        F.struct(*[F.col(f"k_{c}").alias(c) for c in SANDWICH_COLUMNS]))).alias("leg"))
    return legs.select("leg.*").dropDuplicates(TRADE_KEY)


def dex_sandwich_victims(base: DataFrame) -> DataFrame:
    """One row per victim trade and the (front, back) sandwich around it."""
    pairs = _sandwich_pairs(base)
    v = _victim_candidates(base)
    return pairs.join(v, _victim_condition(pairs, v)).select(
        F.col("f_blockchain").alias("blockchain"), F.col("v_tx_hash").alias("tx_hash"),
        F.col("v_evt_index").alias("evt_index"),
        F.col("f_tx_hash").alias("front_tx_hash"), F.col("f_evt_index").alias("front_evt_index"),
        F.col("k_tx_hash").alias("back_tx_hash"), F.col("k_evt_index").alias("back_evt_index"),
        F.col("f_block_time").alias("block_time"), F.col("v_tx_from").alias("tx_from"),
        F.col("f_tx_from").alias("attacker"),
        F.col("f_project_contract_address").alias("project_contract_address")).distinct()


# ---------------------------------------------------------- atomic arbitrage

# Row-pattern match ``A B+ D+`` over one transaction's kept trades, as a Spark
# SQL expression over the array ``t`` of struct(evt_index, sold, bought) sorted
# by evt_index. ``blen[a]`` is the length of the chain of B rows after start
# ``a`` (each sells what the row before bought); backtracking keeps the largest B count
# whose next row buys A's sold token; the D run then extends while rows buy
# that token. A left-to-right fold keeps non-overlapping matches, leftmost
# first, resuming after each match. Positions are 0-based.
_ARB_CHAIN_RUNS = """
transform(sequence(0, size(t) - 1), a -> aggregate(
  slice(chain, a + 2, size(t)), named_struct('go', true, 'c', 0),
  (s, x) -> CASE WHEN s.go AND x THEN named_struct('go', true, 'c', s.c + 1)
                 ELSE named_struct('go', false, 'c', s.c) END,
  s -> s.c))
"""

_ARB_CANDIDATES = """
transform(sequence(0, size(t) - 1), a -> named_struct(
  'a', a,
  'e', CASE WHEN blen[a] >= 1 AND a + 2 <= size(t) - 1 THEN aggregate(
      filter(sequence(a + 2, least(a + 1 + blen[a], size(t) - 1)),
             p -> t[p].bought = t[a].sold),
      CAST(NULL AS INT),
      (m, p) -> greatest(coalesce(m, p), p),
      m -> CASE WHEN m IS NULL THEN CAST(NULL AS INT) ELSE m - 1 + aggregate(
          slice(t, m + 1, size(t)), named_struct('go', true, 'c', 0),
          (s, x) -> CASE WHEN s.go AND x.bought = t[a].sold
                         THEN named_struct('go', true, 'c', s.c + 1)
                         ELSE named_struct('go', false, 'c', s.c) END,
          s -> s.c) END)
  END))
"""

_ARB_FOLD = """
aggregate(cands, named_struct('nxt', 0, 'out', CAST(array() AS array<int>)),
  (acc, c) -> CASE WHEN c.e IS NOT NULL AND c.a >= acc.nxt
                   THEN named_struct('nxt', c.e + 1, 'out', concat(acc.out, sequence(c.a, c.e)))
                   ELSE acc END,
  acc -> transform(acc.out, i -> t[i].evt_index))
"""


def arbitrage_matches(trades: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(blockchain, tx_hash, evt_index) and ``extra`` columns of trades inside an ``A B+ D+`` token loop.

    ``trades`` holds the kept trades: blockchain, tx_hash, evt_index,
    token_sold_address, token_bought_address. Every step stays in one
    transaction's group.
    """
    per_tx = (trades.groupBy("blockchain", "tx_hash")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("evt_index"), F.col("token_sold_address").alias("sold"),
                  F.col("token_bought_address").alias("bought"), *extra))).alias("t"))
              .filter(F.size("t") >= 3))
    chained = per_tx.withColumn("chain", F.expr(
        "transform(t, (x, i) -> i > 0 AND x.sold = t[greatest(i - 1, 0)].bought)"))
    runs = chained.withColumn("blen", F.expr(_ARB_CHAIN_RUNS))
    cands = runs.withColumn("cands", F.expr(_ARB_CANDIDATES))
    matched = cands.withColumn("m", F.expr(_ARB_FOLD))
    found = matched.select("blockchain", "tx_hash", F.explode(F.expr("filter(t, x -> array_contains(m, x.evt_index))")).alias("x"))
    return found.select("blockchain", "tx_hash", *[F.col("x")[c].alias(c) for c in ("evt_index", *extra)],
                        F.col("x.sold").alias("token_sold_address"), F.col("x.bought").alias("token_bought_address"))


def dex_atomic_arbitrages(base: DataFrame, txs: DataFrame) -> DataFrame:
    """Trades of one transaction forming a closed token loop with no net loss.

    Per transaction (two trades or more), a trade is kept when both its tokens
    net to zero or more over the transaction; kept trades are then matched
    against ``A B+ D+``. All of it works on the trades of one transaction at a
    time, in one pass and without joining trades to themselves.
    """
    carried = ("block_time", "block_number", "tx_from", "tx_to", "token_sold_amount_raw", "token_bought_amount_raw",
               "project_contract_address")
    per_tx = ["blockchain", "tx_hash"]
    t = base.select(*TRADE_KEY, "token_sold_address", "token_bought_address", *carried)
    t = t.withColumn("_n", F.count("*").over(Window.partitionBy(*per_tx))).filter(F.col("_n") >= 2).drop("_n")
    legs = t.select("*", F.posexplode(F.array(
        F.struct(F.col("token_bought_address").alias("token"), F.col("token_bought_amount_raw").alias("signed")),
        F.struct(F.col("token_sold_address").alias("token"), negate(F.col("token_sold_amount_raw")).alias("signed")))).alias("_side", "_leg"))
    net = exact_sum(F.col("_leg.signed"), over=Window.partitionBy(*per_tx, "_leg.token"))
    legs = legs.withColumn("_gain", F.coalesce(net >= 0, F.lit(False)))
    kept = (legs.withColumn("_keep", F.min("_gain").over(Window.partitionBy(*TRADE_KEY)))
            .filter("_keep and _side = 0"))
    out = arbitrage_matches(kept, carried)
    tx = txs.select(F.col("blockchain").alias("_c"), F.col("hash").alias("_h"), "tx_index")
    out = out.join(tx, (out.blockchain == tx._c) & (out.tx_hash == tx._h), "left")
    return out.select("blockchain", "tx_hash", "evt_index", "block_time", "block_number",
                      "tx_index", "tx_from", "tx_to", "token_sold_address",
                      "token_bought_address", "token_sold_amount_raw",
                      "token_bought_amount_raw", "project_contract_address")


# ------------------------------------------------------------- trade prices

def _trade_price_samples(trades: DataFrame) -> DataFrame:
    """Two USD price samples per priced trade, one per leg with a positive amount."""
    priced = trades.filter(F.col("amount_usd") > 0)
    legs = priced.select(
        "blockchain", "block_time", "block_number", "evt_index", "amount_usd",
        F.explode(F.array(
            F.struct(F.col("token_bought_address").alias("token"),
                     F.col("token_bought_amount").alias("amount"),
                     F.col("token_bought_amount_raw").alias("amount_raw"),
                     F.lit(1).alias("leg_rank")),
            F.struct(F.col("token_sold_address").alias("token"),
                     F.col("token_sold_amount").alias("amount"),
                     F.col("token_sold_amount_raw").alias("amount_raw"),
                     F.lit(0).alias("leg_rank")))).alias("s"))
    return (legs.select("*", "s.*").drop("s")
            .filter(F.col("amount") > 0)
            .withColumn("price", F.col("amount_usd") / F.col("amount")))


def dex_hourly_implied_prices(trades: DataFrame, min_samples: int = 5) -> DataFrame:
    """Approximate hourly median USD price per token, with at least ``min_samples``."""
    s = _trade_price_samples(trades).withColumn("hour", F.date_trunc("hour", "block_time"))
    return (s.groupBy("blockchain", F.col("token").alias("contract_address"), "hour")
            .agg(F.percentile_approx("price", 0.5, 10000).alias("median_price"),
                 F.count("*").alias("sample_size"))
            .filter(F.col("sample_size") >= min_samples)
            .select("blockchain", "contract_address", "hour",
                    F.trunc("hour", "month").alias("block_month"), "median_price", "sample_size"))


def dex_latest_trade_prices(trades: DataFrame) -> DataFrame:
    """Price of each (chain, token) from its latest priced trade."""
    s = _trade_price_samples(trades).withColumn(
        "price_usd_raw", F.col("amount_usd") / F.col("amount_raw").cast("double"))
    order = F.struct("block_time", "evt_index", "leg_rank")
    return (s.groupBy("blockchain", F.col("token").alias("token_address"))
            .agg(F.max_by(F.struct("block_time", F.col("price").alias("price_usd"),
                                   "price_usd_raw"), order).alias("_l"))
            .select("blockchain", "token_address", "_l.block_time", "_l.price_usd",
                    "_l.price_usd_raw"))


def dex_block_prices(trades: DataFrame, registry: DataFrame,
                     min_volume_usd: float = 10000.0) -> DataFrame:
    """Per-block median price of untrusted tokens traded against a trusted token."""
    reg = broadcast_if_small(registry.select(
        "blockchain", "contract_address", "symbol", "decimals",
        F.col("symbol").isin(*TRUSTED_SYMBOLS).alias("trusted")))
    rb = reg.select(F.col("blockchain").alias("rb_chain"), F.col("contract_address").alias("rb_addr"),
                    F.col("trusted").alias("_bt"), F.col("symbol").alias("_bs"),
                    F.col("decimals").alias("_bd"))
    rs = reg.select(F.col("blockchain").alias("rs_chain"), F.col("contract_address").alias("rs_addr"),
                    F.col("trusted").alias("_st"), F.col("symbol").alias("_ss"),
                    F.col("decimals").alias("_sd"))
    t = trades.filter(F.col("amount_usd") > 0)
    t = (t.join(rb, (F.col("blockchain") == F.col("rb_chain"))
                & (F.col("token_bought_address") == F.col("rb_addr")), "left")
         .join(rs, (F.col("blockchain") == F.col("rs_chain"))
               & (F.col("token_sold_address") == F.col("rs_addr")), "left"))
    bt, st = F.coalesce(F.col("_bt"), F.lit(False)), F.coalesce(F.col("_st"), F.lit(False))
    t = t.filter(bt | st)
    legs = t.select("blockchain", "block_number", "block_time", "amount_usd", F.explode(F.array(
        F.struct(F.col("token_bought_address").alias("token"), bt.alias("trusted"),
                 F.col("_bs").alias("symbol"), F.col("_bd").alias("decimals"),
                 F.col("token_bought_amount").alias("amount")),
        F.struct(F.col("token_sold_address").alias("token"), st.alias("trusted"),
                 F.col("_ss").alias("symbol"), F.col("_sd").alias("decimals"),
                 F.col("token_sold_amount").alias("amount")))).alias("s"))
    samples = (legs.select("*", "s.*").drop("s")
               .filter(~F.col("trusted") & F.col("symbol").isNotNull() & (F.col("amount") > 0))
               .withColumn("price", F.col("amount_usd") / F.col("amount")))
    volume = (samples.groupBy("blockchain", "token").agg(F.sum("amount_usd").alias("_vol"))
              .filter(F.col("_vol") >= min_volume_usd).select("blockchain", "token"))
    samples = samples.join(volume, ["blockchain", "token"], "left_semi")
    return (samples.groupBy("blockchain", F.col("token").alias("contract_address"), "block_number")
            .agg(F.min("block_time").alias("block_time"), F.first("symbol").alias("symbol"),
                 F.first("decimals").alias("decimals"), F.sum("amount").alias("amount"),
                 F.sum("amount_usd").alias("amount_usd"), F.median("price").alias("price")))


# ------------------------------------------------------------- routed hops

def merged_hops(base: DataFrame, within: list[str], carried: list[str]) -> DataFrame:
    """One row for each run of trades where one's output feeds the next, looked for ``within`` a transaction or call.

    ``carried`` columns are those of the run's first trade.
    """
    w = Window.partitionBy(*within).orderBy("evt_index")
    cont = ((F.col("token_sold_address") == F.lag("token_bought_address").over(w))
            & (F.col("token_sold_amount_raw") == F.lag("token_bought_amount_raw").over(w)))
    t = base.withColumn("_start", F.when(F.coalesce(cont, F.lit(False)), 0).otherwise(1))
    t = t.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("token_sold_address", "token_sold_amount_raw", *carried)
    last = F.struct("token_bought_address", "token_bought_amount_raw")
    return (t.groupBy(*within, "_run")
            .agg(F.min("evt_index").alias("first_evt_index"),
                 F.max("evt_index").alias("last_evt_index"),
                 F.min_by(first, "evt_index").alias("_f"), F.max_by(last, "evt_index").alias("_l"),
                 F.count("*").alias("hops"))
            .select(*within, "first_evt_index", "last_evt_index",
                    *[f"_f.{c}" for c in carried], "_f.token_sold_address",
                    "_f.token_sold_amount_raw", "_l.token_bought_address",
                    "_l.token_bought_amount_raw", "hops"))


def dex_trade_hops_collapsed(base: DataFrame) -> DataFrame:
    """Merge consecutive hops of a transaction where one's output feeds the next."""
    return merged_hops(base, ["blockchain", "tx_hash"], ["block_time", "tx_from"])


# -------------------------------------------------------------- pool metrics

def pool_token_deltas(pair_swaps: DataFrame, pool_swaps: DataFrame | None, pools: DataFrame) -> DataFrame:
    """Signed reserve change of each pool token per distinct swap event (pool swaps optional)."""
    pair = pair_swaps.select(*EVENT_KEY, "contract_address", "evt_block_time", "evt_block_number",
                             exact_diff(F.col("amount0_in"), F.col("amount0_out")).alias("d0"),
                             exact_diff(F.col("amount1_in"), F.col("amount1_out")).alias("d1"))
    events = pair
    if pool_swaps is not None:
        events = events.unionByName(pool_swaps.select(*EVENT_KEY, "contract_address", "evt_block_time",
                                                      "evt_block_number", F.col("amount0").alias("d0"),
                                                      F.col("amount1").alias("d1")))
    events = distinct_events(events)
    p = broadcast_if_small(consistent_pools(pools).select(
        F.col("blockchain").alias("_pc"), F.col("pool").alias("_pool"), "token0", "token1"))
    j = events.join(p, (events.blockchain == p._pc) & (events.contract_address == p._pool))
    return j.select(*EVENT_KEY, F.col("contract_address").alias("pool"), "evt_block_time",
                    "evt_block_number", F.explode(F.array(
                        F.struct(F.col("token0").alias("token_address"), F.col("d0").alias("delta")),
                        F.struct(F.col("token1").alias("token_address"), F.col("d1").alias("delta"))
                    )).alias("x")).select("*", "x.*").drop("x")


def dex_pool_daily_reserve_changes(pair_swaps: DataFrame, pool_swaps: DataFrame,
                                   pools: DataFrame) -> DataFrame:
    """Daily exact net reserve change per pool and token (NULL past 38 digits)."""
    d = pool_token_deltas(pair_swaps, pool_swaps, pools)
    return (d.groupBy("blockchain", "pool", "token_address", F.to_date("evt_block_time").alias("day"))
            .agg(exact_sum(F.col("delta")).alias("net_change"), F.count("*").alias("swaps")))


def dex_pool_daily_metrics(trades: DataFrame) -> DataFrame:
    """Per pool and day: trades, distinct senders, USD volume and share of the chain's day."""
    daily = (trades.groupBy("blockchain", "project_contract_address", "block_date")
             .agg(F.min("project").alias("project"), F.min("version").alias("version"),
                  F.count("*").alias("trades"),
                  F.count_distinct("tx_from").alias("distinct_traders"),
                  F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("volume_usd")))
    total = F.sum("volume_usd").over(Window.partitionBy("blockchain", "block_date"))
    return daily.withColumn("volume_share", F.when(total != 0, F.col("volume_usd") / total))


# Swap fee in hundredths of a basis point where a pool reports none.
DEFAULT_FEE = 3000
# Blocks of a pool that are sorted together when swaps look for their fee.
FEE_BUCKET = 10_000


def _with_fee(swaps: DataFrame, settings: DataFrame) -> DataFrame:
    """Adds ``fee_rate``, the fee last set strictly before each swap, to rows with a pool, block and event index."""
    return asof_join(swaps, settings.where("fee_rate is not null"), ["blockchain", "pool"], ["block_number", "evt_index"],
                     ["fee_rate"], F.floor(F.col("block_number") / FEE_BUCKET))


def _fee_settings(events: DataFrame, pool: str) -> DataFrame:
    return events.select("blockchain", F.col(pool).alias("pool"), F.col("evt_block_number").alias("block_number"), "evt_index",
                         F.col("fee").alias("fee_rate"))


def swap_fee_rates(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame, events: DataFrame) -> DataFrame:
    """Each swap with the last fee setting of its pool made strictly before it.

    Pools set a fee when created and may change it later; of two settings in
    one event the higher counts.
    """
    cols = ["blockchain", F.col("evt_tx_hash").alias("tx_hash"), "evt_index", F.col("contract_address").alias("pool"),
            F.col("evt_block_time").alias("block_time"), F.col("evt_block_number").alias("block_number")]
    swaps = pair_swaps.select(*cols).union(pool_swaps.select(*cols)).distinct()
    changes = events.filter(F.col("event_name") == "FeeChanged")
    return _with_fee(swaps, _fee_settings(pools, "pool").union(_fee_settings(changes, "contract_address")))


def protocol_fees_daily(trades: DataFrame, pools: DataFrame, events: DataFrame, nft_trades: DataFrame, flashloans: DataFrame) -> DataFrame:
    """What users paid each protocol per day: swap fees at the rate then in force, marketplace fees and flash-loan fees.

    A swap pays the fee that its pool last changed to before it, else the one
    the pool was created with, else ``DEFAULT_FEE``. ``unpriced`` counts the
    payments whose fee has no USD value.
    """
    created = pools.groupBy(F.col("blockchain").alias("_pc"), F.col("pool").alias("_pp")).agg(F.max("fee").alias("_created"))
    swaps = trades.select("blockchain", "project", F.col("project_contract_address").alias("pool"), "block_number", "evt_index",
                          "block_time", "amount_usd")
    swaps = _with_fee(swaps, _fee_settings(events.filter(F.col("event_name") == "FeeChanged"), "contract_address")).join(
        broadcast_if_small(created), (F.col("blockchain") == F.col("_pc")) & (F.col("pool") == F.col("_pp")), "left")
    rate = F.coalesce("fee_rate", "_created", F.lit(DEFAULT_FEE))
    paid = lambda df, kind, volume, fee: df.select(
        "blockchain", "project", F.lit(kind).alias("fee_type"), F.to_date("block_time").alias("day"), volume.alias("volume"), fee.alias("fee"))
    usd = F.col("amount_usd")
    each = (paid(swaps, "swap", usd, usd * rate / 1e6)
            .union(paid(nft_trades, "marketplace", F.col("price_usd"), F.col("platform_fee_amount_usd")))
            .union(paid(flashloans, "flashloan", usd, F.col("fee") * (usd / F.col("amount")))))
    return each.groupBy("blockchain", "project", "fee_type", "day").agg(
        F.count("*").alias("payments"), F.count_if(F.col("fee").isNull()).alias("unpriced"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{name}_usd") for c, name in (("volume", "volume"), ("fee", "fees"))])


# ------------------------------------------------------------------ pool TVL

# Weight of each token in a two-token constant-product or concentrated pool.
POOL_TOKEN_WEIGHT = 0.5
_Q96 = float(2 ** 96)


def pool_tvl_daily(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame, events: DataFrame, registry: DataFrame,
                   token_prices: DataFrame, end_day) -> DataFrame:
    """Daily pool reserves times token prices, extrapolating from one priced side by weight.

    Reserves are all liquidity put in and taken out plus the net flow of all
    swaps so far. A pool that was funded before the data begins has no known
    reserves: they are null, as are any that would be negative. Each side is
    priced at the day's last minute price; when only one side is priced, TVL is
    that value divided by its weight.
    """
    good = consistent_pools(pools)
    flow = lambda d0, d1, funding: [*EVENT_KEY, "contract_address", "evt_block_time", d0.alias("d0"), d1.alias("d1"),
                                    F.lit(funding).alias("funding")]
    moves = distinct_events(
        pair_swaps.select(*flow(exact_diff(F.col("amount0_in"), F.col("amount0_out")),
                                exact_diff(F.col("amount1_in"), F.col("amount1_out")), False))
        .unionByName(pool_swaps.select(*flow(F.col("amount0"), F.col("amount1"), False)))
        .unionByName(events.filter(F.col("event_name") == "LiquidityChanged").select(*flow(F.col("amount0"), F.col("amount1"), True))))
    daily = moves.groupBy("blockchain", F.col("contract_address").alias("pool"), F.to_date("evt_block_time").alias("day")).agg(
        exact_sum(F.col("d0")).alias("d0"), exact_sum(F.col("d1")).alias("d1"), F.max("funding").alias("funding"))
    so_far = Window.partitionBy("blockchain", "pool").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = [exact_sum(F.col(f"d{i}"), so_far) for i in (0, 1)]
    known = F.max("funding").over(so_far)
    snaps = daily.select("blockchain", "pool", "day", *[h.alias(f"h{i}") for i, h in enumerate(held)], known.alias("funded"))
    sound = F.col("funded") & (F.col("h0") >= 0) & (F.col("h1") >= 0)
    snaps = snaps.select("blockchain", "pool", "day", *[F.when(sound, F.col(f"h{i}").cast("double")).alias(f"reserve{i}_raw") for i in (0, 1)])
    nxt = F.lead("day").over(Window.partitionBy("blockchain", "pool").orderBy("day"))
    snaps = snaps.withColumn("_next", nxt).filter(F.col("day") <= F.lit(end_day))
    last = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end_day)), F.lit(end_day))
    days = snaps.select("blockchain", "pool", "reserve0_raw", "reserve1_raw",
                        F.explode(F.sequence("day", last, F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = days.join(good.select("blockchain", "pool", "version", "token0", "token1"), ["blockchain", "pool"])
    close = (token_prices.groupBy("blockchain", "contract_address", F.to_date("minute").alias("day"))
             .agg(F.max_by("price", "minute").alias("close")))
    reg = broadcast_if_small(registry.select("blockchain", "contract_address", "decimals"))

    def side(i: int) -> DataFrame:
        r = reg.select(F.col("blockchain").alias(f"_r{i}c"), F.col("contract_address").alias(f"_r{i}a"),
                       F.col("decimals").alias(f"_dec{i}"))
        p = close.select(F.col("blockchain").alias(f"_p{i}c"), F.col("contract_address").alias(f"_p{i}a"),
                         F.col("day").alias(f"_p{i}d"), F.col("close").alias(f"price{i}"))
        return r, p

    for i in (0, 1):
        r, p = side(i)
        tok = F.col(f"token{i}")
        days = (days.join(r, (F.col("blockchain") == F.col(f"_r{i}c")) & (tok == F.col(f"_r{i}a")), "left")
                .join(p, (F.col("blockchain") == F.col(f"_p{i}c")) & (tok == F.col(f"_p{i}a"))
                      & (F.col("day") == F.col(f"_p{i}d")), "left"))
        days = days.withColumn(f"reserve{i}", F.col(f"reserve{i}_raw") / F.pow(F.lit(10.0), F.col(f"_dec{i}")))
    v0 = F.col("reserve0") * F.col("price0")
    v1 = F.col("reserve1") * F.col("price1")
    tvl = (F.when(v0.isNotNull() & v1.isNotNull(), v0 + v1)
           .when(v0.isNotNull(), v0 / POOL_TOKEN_WEIGHT).when(v1.isNotNull(), v1 / POOL_TOKEN_WEIGHT))
    return days.select("blockchain", "pool", "version", "day", "token0", "token1", "reserve0", "reserve1",
                       "price0", "price1", tvl.alias("tvl_usd"),
                       (v0.isNull() != v1.isNull()).alias("extrapolated"))


def pool_prices_usd(pool_swaps: DataFrame, pools: DataFrame, registry: DataFrame, token_prices: DataFrame) -> DataFrame:
    """USD price that each concentrated-liquidity swap implies for one token of its pool.

    The other token is the quote: the first priced one of token0 and token1,
    trusted tokens before others.
    """
    known = broadcast_if_small(consistent_pools(pools).select(
        F.col("blockchain").alias("_c"), F.col("pool").alias("_p"), "token0", "token1"))
    swaps = distinct_events(pool_swaps).select(
        "blockchain", F.col("evt_tx_hash").alias("tx_hash"), "evt_index", F.col("evt_block_time").alias("block_time"),
        F.col("contract_address").alias("pool"), "sqrt_price_x96")
    swaps = swaps.join(known, (F.col("blockchain") == F.col("_c")) & (F.col("pool") == F.col("_p"))).drop("_c", "_p")
    for i in (0, 1):
        meta = broadcast_if_small(registry.select(
            F.col("blockchain").alias("_c"), F.col("contract_address").alias("_a"), F.col("decimals").alias(f"decimals{i}"),
            F.coalesce(F.col("symbol").isin(*TRUSTED_SYMBOLS), F.lit(False)).alias(f"trusted{i}")))
        swaps = swaps.join(meta, (F.col("blockchain") == F.col("_c")) & (F.col(f"token{i}") == F.col("_a")), "left").drop("_c", "_a")
        swaps = price_at_minute(swaps, token_prices, chain="blockchain", token=f"token{i}", time="block_time", out=f"usd{i}")
    price = (F.pow(F.col("sqrt_price_x96").cast("double") / _Q96, F.lit(2.0))
             * F.pow(F.lit(10.0), (F.col("decimals0") - F.col("decimals1")).cast("double")))
    has_price = [F.col("usd0").isNotNull(), F.col("usd1").isNotNull()]
    quote = (F.when(has_price[0] & F.col("trusted0"), 0).when(has_price[1] & F.col("trusted1"), 1)
             .when(has_price[0], 0).when(has_price[1], 1))
    priced = swaps.withColumn("price", price).withColumn("quote", quote)
    return priced.select(
        "blockchain", "tx_hash", "evt_index", "block_time", "pool", "price",
        F.when(F.col("quote") == 0, F.col("token1")).when(F.col("quote") == 1, F.col("token0")).alias("token_address"),
        F.when(F.col("price") != 0, F.when(F.col("quote") == 0, F.col("usd0") / F.col("price"))
               .when(F.col("quote") == 1, F.col("usd1") * F.col("price"))).alias("price_usd"))


def burned_value_daily(token_transfers: DataFrame, trades: DataFrame, registry: DataFrame, min_samples: int = 5) -> DataFrame:
    """Burned tokens and their USD value per token and day.

    A burn is worth its hour's median trade price; where that hour has too few
    trades, the hour before counts, else the hour after. Both sides are reduced
    to one row per token and hour before they meet.
    """
    hour = lambda time: F.date_trunc("hour", time)
    medians = (_trade_price_samples(trades).groupBy("blockchain", "token", hour("block_time").alias("hour"))
               .agg(F.percentile("price", 0.5).alias("price"), F.count("*").alias("n"))
               .filter(F.col("n") >= min_samples))
    # Each price serves its own hour first, then the next one, then the one before.
    serves = F.explode(F.array(*[F.struct(F.lit(rank).alias("rank"), (F.col("hour") + F.expr(f"INTERVAL {shift} HOUR")).alias("at"))
                                 for rank, shift in enumerate((0, 1, -1))]))
    prices = (medians.select("blockchain", "token", "price", serves.alias("s"))
              .groupBy(F.col("blockchain").alias("_c"), F.col("token").alias("_a"), F.col("s.at").alias("_hour"))
              .agg(F.min_by("price", "s.rank").alias("price")))
    burns = (distinct_events(token_transfers.filter(is_zero_address(F.col("to_address"))))
             .groupBy("blockchain", "contract_address", hour("evt_block_time").alias("hour"))
             .agg(F.count("*").alias("burns"), F.sum(F.col("value").cast("double")).alias("raw")))
    known = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"), F.col("contract_address").alias("_ra"), "decimals"))
    burns = burns.join(known, (F.col("blockchain") == F.col("_rc")) & (F.col("contract_address") == F.col("_ra")), "left").withColumn(
        "tokens", scaled(F.col("raw"), F.col("decimals")))
    return (burns.join(prices, (F.col("blockchain") == F.col("_c")) & (F.col("contract_address") == F.col("_a"))
                       & (F.col("hour") == F.col("_hour")), "left")
            .groupBy("blockchain", "contract_address", F.to_date("hour").alias("day"))
            .agg(F.sum("burns").alias("burns"), F.sum("tokens").alias("tokens_burned"),
                 F.coalesce(F.sum(F.col("tokens") * F.col("price")), F.lit(0.0)).alias("usd_burned")))


def mev_daily_summary(trades: DataFrame, sandwiches: DataFrame, victims: DataFrame,
                      arbitrages: DataFrame) -> DataFrame:
    """Per chain and day: DEX trades and volume, sandwich legs, victim trades and their USD, atomic arbitrages.

    Every input is reduced to per-(chain, day) counts before the joins, so the
    joins are between small daily aggregates.
    """
    day = F.to_date("block_time").alias("block_date")
    base = (trades.groupBy("blockchain", "block_date")
            .agg(F.count("*").alias("trades"), F.sum("amount_usd").alias("volume_usd")))
    legs = sandwiches.groupBy("blockchain", day).agg(
        F.count("*").alias("sandwich_legs"), F.count_distinct("tx_from").alias("sandwich_attackers"))
    v = victims.select("blockchain", "tx_hash", "evt_index", "block_time").distinct()
    priced = trades.select("blockchain", "tx_hash", "evt_index", "amount_usd")
    v = (v.join(priced, ["blockchain", "tx_hash", "evt_index"], "left")
         .groupBy("blockchain", day).agg(F.count("*").alias("victim_trades"),
                                        F.sum("amount_usd").alias("victim_volume_usd")))
    arb = (arbitrages.groupBy("blockchain", day)
           .agg(F.count_distinct("tx_hash").alias("arbitrage_txs"), F.count("*").alias("arbitrage_trades")))
    keys = ["blockchain", "block_date"]
    out = base.join(legs, keys, "left").join(v, keys, "left").join(arb, keys, "left")
    zero = F.lit(0).cast("long")
    return out.select(*keys, "trades", "volume_usd",
                      F.coalesce("sandwich_legs", zero).alias("sandwich_legs"),
                      F.coalesce("sandwich_attackers", zero).alias("sandwich_attackers"),
                      F.coalesce("victim_trades", zero).alias("victim_trades"),
                      F.coalesce("victim_volume_usd", F.lit(0.0)).alias("victim_volume_usd"),
                      F.coalesce("arbitrage_txs", zero).alias("arbitrage_txs"),
                      F.coalesce("arbitrage_trades", zero).alias("arbitrage_trades"))
