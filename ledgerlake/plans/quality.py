"""Data-quality checks. Each returns the failing rows; an empty result means pass."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.binary import zero_address
from ledgerlake.operators.ordinal import numbered
from ledgerlake.plans.dex import EVENT_KEY, consistent_pools


def duplicate_key_check(tables: dict[str, DataFrame], keys: list[str] | None = None) -> DataFrame:
    """Event keys occurring more than once per table, with their distinct full-row count.

    Keys are counted alone; full rows are read only for the few that repeat.
    """
    keys = keys or EVENT_KEY
    out = None
    for name, df in tables.items():
        repeated = (df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("occurrences"))
                    .filter(F.col("occurrences") > 1))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        row = F.struct(*[F.col(c) for c in df.columns])
        d = (df.join(repeated, same).groupBy(*keys, "occurrences").agg(F.count_distinct(row).alias("distinct_rows"))
             .select(F.lit(name).alias("table_name"), *keys, "occurrences", "distinct_rows"))
        out = d if out is None else out.unionByName(d)
    return out


def _rule(name: str, broken: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


def token_rule_violations(erc20_tokens: DataFrame) -> DataFrame:
    """One row per token metadata row and broken column rule (identical rows once)."""
    symbol, decimals = F.col("symbol"), F.col("decimals")
    rules = F.array(
        _rule("symbol_null", symbol.isNull()),
        _rule("symbol_whitespace", symbol != F.regexp_replace(symbol, r"^\s+|\s+$", "")),
        _rule("decimals_null", decimals.isNull()),
        _rule("decimals_range", (decimals < 0) | (decimals > 36)),
        _rule("source_value", ~F.coalesce(F.col("source").isin("automated", "curated"), F.lit(False))),
        _rule("address_length", F.length("contract_address") != 20),
        _rule("zero_address", F.col("contract_address") == zero_address()),
    )
    return (erc20_tokens.select("blockchain", "contract_address", "source", "updated_at",
                                F.explode(F.array_compact(rules)).alias("rule"))
            .distinct())


def swap_orphan_check(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame,
                      erc20_tokens: DataFrame) -> DataFrame:
    """Swaps whose pool is unknown, and pool tokens that have no metadata row."""
    swaps = (pair_swaps.select(*EVENT_KEY, "contract_address")
             .unionByName(pool_swaps.select(*EVENT_KEY, "contract_address")).dropDuplicates(EVENT_KEY))
    known = pools.select("blockchain", F.col("pool").alias("contract_address")).distinct()
    unknown = (swaps.join(known, ["blockchain", "contract_address"], "left_anti")
               .groupBy("blockchain", F.col("contract_address").alias("address"))
               .agg(F.count("*").alias("events"))
               .select(F.lit("unknown_pool").alias("kind"), "blockchain", "address", "events"))
    pool_tokens = pools.select("blockchain", "pool", F.explode(F.array("token0", "token1")).alias("address"))
    tokens = erc20_tokens.select("blockchain", F.col("contract_address").alias("address")).distinct()
    missing = (pool_tokens.join(tokens, ["blockchain", "address"], "left_anti")
               .groupBy("blockchain", "address").agg(F.count_distinct("pool").alias("events"))
               .select(F.lit("token_without_metadata").alias("kind"), "blockchain", "address", "events"))
    return unknown.unionByName(missing)


def base_trades_rowcount_reconcile(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame,
                                   txs: DataFrame, base_with_source: DataFrame) -> DataFrame:
    """(chain, source) pairs where base trades and their sources disagree in row count.

    Source events are counted independently of the trade mapping: distinct
    events with a consistent pool and a known transaction, up to the latest
    trade of that chain.
    """
    latest = base_with_source.groupBy("blockchain").agg(F.max("block_time").alias("_latest"))
    src = (pair_swaps.select(*EVENT_KEY, "contract_address", "evt_block_time",
                             F.lit("pair_swaps").alias("source"))
           .unionByName(pool_swaps.select(*EVENT_KEY, "contract_address", "evt_block_time",
                                          F.lit("pool_swaps").alias("source")))
           .dropDuplicates(EVENT_KEY))
    good = consistent_pools(pools).select("blockchain", F.col("pool").alias("contract_address"))
    tx = txs.select("blockchain", F.col("hash").alias("evt_tx_hash"))
    src = (src.join(good, ["blockchain", "contract_address"], "left_semi")
           .join(tx, ["blockchain", "evt_tx_hash"], "left_semi")
           .join(latest, "blockchain").filter(F.col("evt_block_time") <= F.col("_latest")))
    source_counts = src.groupBy("blockchain", "source").agg(F.count("*").alias("source_count"))
    output_counts = base_with_source.groupBy("blockchain", "source").agg(F.count("*").alias("output_count"))
    both = source_counts.join(output_counts, ["blockchain", "source"], "full")
    return (both.select("blockchain", "source",
                        F.coalesce(F.col("source_count"), F.lit(0)).alias("source_count"),
                        F.coalesce(F.col("output_count"), F.lit(0)).alias("output_count"))
            .filter(F.col("source_count") != F.col("output_count")))


# Event-time column of each monitored table (others use evt_block_time or block_time).
FRESHNESS_COLUMNS = {"blocks": "time", "minute_prices": "minute"}


def stale_source_check(tables: dict[str, DataFrame], as_of: dt.datetime,
                       max_age: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Source tables (per chain) whose newest row is older than ``max_age`` at ``as_of``."""
    out = None
    for name, df in tables.items():
        col = FRESHNESS_COLUMNS.get(name) or ("evt_block_time" if "evt_block_time" in df.columns else "block_time")
        d = df.filter(F.col("blockchain").isNotNull()) if name == "minute_prices" else df
        d = (d.groupBy("blockchain").agg(F.max(col).alias("newest"))
             .select(F.lit(name).alias("table_name"), "blockchain", "newest",
                     (F.lit(as_of).cast("long") - F.col("newest").cast("long")).alias("age_seconds"))
             .filter(F.col("age_seconds") > int(max_age.total_seconds())))
        out = d if out is None else out.unionByName(d)
    return out


def golden_rows_check(output: DataFrame, expected: DataFrame, match: list[str],
                      check: list[str]) -> DataFrame:
    """Expected rows that do not match exactly one output row, NULL-safe.

    Each expected row is joined to output rows equal on ``match``; it passes
    when exactly one of them also equals it on every ``check`` column (NULLs
    equal NULLs). Failing rows come back with ``matches`` (rows equal on
    ``match``) and ``exact_matches``. Extra output rows are allowed.
    """
    e = expected.select(*match, *check).withColumn("_row", F.monotonically_increasing_id())
    o = output.select(*[F.col(c).alias(f"_o_{c}") for c in match + check], F.lit(True).alias("_hit"))
    cond = None
    for c in match:
        term = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = term if cond is None else cond & term
    exact = F.lit(True)
    for c in check:
        exact = exact & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    j = e.join(o, cond, "left").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    agg = (j.groupBy("_row", *match, *check)
           .agg(F.count(F.when(F.col("_hit"), 1)).alias("matches"),
                F.count(F.when(F.col("_hit") & exact, 1)).alias("exact_matches")))
    return agg.filter(F.col("exact_matches") != 1).drop("_row")


def trades_without_transfers(base: DataFrame, swaps: DataFrame) -> DataFrame:
    """Swaps told from token transfers that the trade table does not hold exactly once, with equal tokens and amounts.

    Transfers are decoded apart from swap events, so a fault in how events are
    mapped to trades shows here. The n-th trade of a pool in a transaction is
    compared with the n-th swap told there.
    """
    match = ["blockchain", "tx_hash", "project_contract_address", "place"]
    check = [f"token_{role}_{part}" for role in ("bought", "sold") for part in ("address", "amount_raw")]
    return golden_rows_check(numbered(base, match[:3], ["evt_index"], F.lit(0), "place"), swaps, match, check)
