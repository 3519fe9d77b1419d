"""What approved spenders could take from token owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, limbs_to_text, signed_limbs
from ledgerlake.functions.binary import word_to_text
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.plans.decoding import APPROVAL, decode_logs


def _smaller(a: Column, b: Column) -> Column:
    """The smaller of two whole numbers given as text without leading zeros."""
    return F.when(F.struct(F.length(a), a) <= F.struct(F.length(b), b), a).otherwise(b)


def _held(token_transfers: DataFrame) -> DataFrame:
    """What each owner holds of each token by its transfers, as exact text; owners below zero are left out."""
    moves = distinct_events(token_transfers).select("blockchain", "contract_address", "value", F.explode(F.array(
        F.struct(F.col("to_address").alias("owner"), F.lit(False).alias("out")),
        F.struct(F.col("from_address").alias("owner"), F.lit(True).alias("out")))).alias("m"))
    high, mid, low = signed_limbs(F.col("value"), F.col("m.out"))
    total = lambda limb: F.sum(limb).cast(AMOUNT_TYPE)
    sums = moves.groupBy("blockchain", "contract_address", F.col("m.owner").alias("owner")).agg(
        F.array(total(low), total(mid), total(high), F.lit(0).cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)).alias("limbs"))
    return sums.select("blockchain", "contract_address", "owner", limbs_to_text(F.col("limbs")).alias("balance")).filter("balance is not null")


def token_allowance_exposure(logs: DataFrame, token_transfers: DataFrame) -> DataFrame:
    """How much of an owner's tokens each approved spender could take now.

    An owner's last approval of a spender counts, and an approval of nothing
    ends it. Approvals reach 2^256 - 1 and balances may exceed 38 digits, so
    amounts are exact text. Approvals of single items, which have a fourth
    topic, are left out.
    """
    amounts = logs.filter(F.col("topic1").isNotNull() & F.col("topic2").isNotNull() & F.col("topic3").isNull() & (F.length("data") == 32))
    key = ["blockchain", "contract_address", "owner", "spender"]
    last = (decode_logs(amounts, APPROVAL).groupBy(*key)
            .agg(F.max_by(F.struct("allowance_word", "evt_block_time"), F.struct("evt_block_number", "evt_index")).alias("last"))
            .select(*key, word_to_text(F.col("last.allowance_word")).alias("allowance"), F.col("last.evt_block_time").alias("approved_at"))
            .filter("allowance <> '0'"))
    return (last.join(_held(token_transfers), ["blockchain", "contract_address", "owner"], "left")
            .withColumn("balance", F.coalesce("balance", F.lit("0")))
            .select(*key, "allowance", "balance", _smaller(F.col("allowance"), F.col("balance")).alias("exposure"), "approved_at"))
