"""Validator stakes: deposits, and withdrawals of rewards and of the stake itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE
from ledgerlake.operators.ordinal import numbered
from ledgerlake.plans.protocols import events_named

# A validator's full stake, and the least that is paid out when it leaves, in wei.
FULL_STAKE = 32 * 10 ** 18
LEAST_RETURNED = 20 * 10 ** 18


def staking_flows(events: DataFrame, full_stake: int = FULL_STAKE, least_returned: int = LEAST_RETURNED) -> DataFrame:
    """Each deposit and withdrawal with its validator's number; withdrawals split into returned stake and rewards.

    Validators of a staking contract are numbered from 0 by their first deposit,
    and deposits and withdrawals each by their place. A withdrawal below
    ``least_returned`` is all rewards; else it returns the stake, and what
    exceeds ``full_stake`` is a reward. Validators that deposited before the
    data have no number.
    """
    contract = ["blockchain", "contract_address"]
    flows = numbered(events_named(events, "Deposit", "Withdrawal"), [*contract, "event_name"], ["evt_block_number", "evt_index"],
                     F.floor(F.col("evt_block_number") / 1000), "_n").withColumn("flow_index", F.col("_n") - 1)
    first = (flows.filter("event_name = 'Deposit'").groupBy(*contract, "account").agg(F.min("flow_index").alias("_first")))
    validators = numbered(first, contract, ["_first"], F.floor(F.col("_first") / 10000), "_v").select(
        *contract, "account", (F.col("_v") - 1).alias("validator_index"))
    amount, out = F.col("amount"), F.col("event_name") == "Withdrawal"
    wei = lambda n: F.lit(str(n)).cast(AMOUNT_TYPE)
    returned = F.when(out & (amount >= wei(least_returned)), F.least(amount, wei(full_stake))).otherwise(wei(0))
    return flows.join(validators, [*contract, "account"], "left").withColumn("returned_raw", returned).select(
        *contract, F.col("evt_block_time").alias("block_time"), F.col("evt_block_number").alias("block_number"),
        F.col("evt_tx_hash").alias("tx_hash"), "evt_index", F.lower("event_name").alias("flow"), "flow_index",
        F.col("account").alias("validator"), "validator_index", F.when(out, wei(0)).otherwise(amount).alias("staked_raw"), "returned_raw",
        F.when(out, (amount - F.col("returned_raw")).cast(AMOUNT_TYPE)).otherwise(wei(0)).alias("rewards_raw"))
