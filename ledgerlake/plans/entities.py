"""Flows and balances of a known set of addresses, filtered to it before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small


def entity_of_address(listings: DataFrame) -> DataFrame:
    """(blockchain, address, entity, category) of each address by its latest listing, in one spelling."""
    newest = F.max_by(F.struct(F.lower(F.trim("entity")).alias("entity"), "category"), F.struct("added_at", "entity", "category"))
    return listings.groupBy("blockchain", "address").agg(newest.alias("e")).select("blockchain", "address", "e.*")


def touching(df: DataFrame, addresses: DataFrame, ends: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` with one of ``addresses`` (blockchain, address, each once) in any of the columns ``ends``."""
    kept = df
    for i, end in enumerate(ends):
        known = broadcast_if_small(addresses.select(F.col("blockchain").alias(f"_b{i}"), F.col("address").alias(f"_a{i}")))
        kept = kept.join(known, (F.col("blockchain") == F.col(f"_b{i}")) & (F.col(end) == F.col(f"_a{i}")), "left")
    return kept.filter(F.coalesce(*[F.col(f"_a{i}") for i in range(len(ends))]).isNotNull()).select(*df.columns)


def legs_of(legs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Transfer legs whose wallet is one of ``addresses``."""
    known = broadcast_if_small(addresses.select(F.col("blockchain").alias("_b"), F.col("address").alias("_a")))
    return legs.join(known, (F.col("blockchain") == F.col("_b")) & (F.col("wallet_address") == F.col("_a")), "left_semi")


def entity_flows(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity, token and day: inflow, outflow (negative) and net, in token units and USD.

    Transfers between two addresses of one entity stay inside it and are left
    out. Amounts without decimals or price add nothing to their sums.
    """
    ends = transfers.select(
        "blockchain", F.col("block_date").alias("day"), "token_standard", "contract_address", "symbol", "amount",
        "amount_usd", "from_address", "to_address")
    for side in ("from", "to"):
        known = broadcast_if_small(entities.select(
            F.col("blockchain").alias("_b"), F.col("address").alias("_a"),
            F.struct("entity", "category").alias(f"{side}_entity")))
        ends = ends.join(known, (F.col("blockchain") == F.col("_b")) & (F.col(f"{side}_address") == F.col("_a")), "left").drop("_b", "_a")
    sides = F.explode(F.array(F.struct(F.col("to_entity").alias("e"), F.lit(1).alias("sign")),
                              F.struct(F.col("from_entity").alias("e"), F.lit(-1).alias("sign")))).alias("s")
    flows = (ends.filter(~F.col("from_entity").eqNullSafe(F.col("to_entity"))).select("*", sides)
             .filter("s.e is not null").select("*", "s.e.entity", "s.e.category", "s.sign"))
    total = lambda col, sign: F.coalesce(F.sum(F.when(F.col("sign") == sign, F.col(col) * sign)), F.lit(0.0))
    return flows.groupBy("blockchain", "day", "category", "entity", "token_standard", "contract_address").agg(
        F.max("symbol").alias("symbol"), F.count("*").alias("transfers"),
        total("amount", 1).alias("inflow"), total("amount", -1).alias("outflow"),
        total("amount_usd", 1).alias("inflow_usd"), total("amount_usd", -1).alias("outflow_usd"),
        F.coalesce(F.sum(F.col("amount_usd") * F.col("sign")), F.lit(0.0)).alias("net_usd"))
