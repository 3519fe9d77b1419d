"""Token metadata: one registry row per token, and the trusted-token set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Symbols of the tokens whose USD price is trusted when valuing a trade.
TRUSTED_SYMBOLS = ("USDX", "WNAT", "DUSD", "WBTX")

TOKEN_KEY = ["blockchain", "contract_address"]


def token_registry(erc20_tokens: DataFrame) -> DataFrame:
    """One row per (blockchain, contract_address) with symbol, name and decimals.

    Each column independently takes its first non-NULL value over automated
    rows newest first, then curated rows newest first; rows tied on
    ``updated_at`` within a source order by the value itself. Values are kept
    exactly as stored. Rows of any other source never supply a value.
    """
    source_rank = (F.when(F.col("source") == "automated", F.lit(0))
                   .when(F.col("source") == "curated", F.lit(1)))
    newest_first = -F.unix_micros(F.col("updated_at"))

    def pick(col: str):
        order = F.when(F.col(col).isNotNull() & source_rank.isNotNull(),
                       F.struct(source_rank.alias("s"), newest_first.alias("u"),
                                F.col(col).alias("v")))
        return F.min_by(F.col(col), order).alias(col)

    return erc20_tokens.groupBy(*TOKEN_KEY).agg(pick("symbol"), pick("name"), pick("decimals"))


def trusted_tokens(registry: DataFrame) -> DataFrame:
    """Tokens whose registry symbol is one of ``TRUSTED_SYMBOLS``."""
    return (registry.filter(F.col("symbol").isin(*TRUSTED_SYMBOLS))
            .select(*TOKEN_KEY).withColumn("trusted", F.lit(True)))
