"""Lending rates, wrapped coins, bridges, votes, rollups and item orders from decoded protocol events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.binary import zero_address
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.operators.joins import broadcast_if_small

RATE_UNIT = 1e27
WEI = 1e18
# Chain ids of the chains whose data is loaded.
CHAIN_IDS = {"ethereum": 1, "base": 8453}


def events_named(events: DataFrame, *names: str) -> DataFrame:
    """Distinct events of the given kinds; the kind is filtered in the scan."""
    return distinct_events(events.filter(F.col("event_name").isin(*names)))


def _event_order() -> Column:
    return F.struct("evt_block_number", "evt_index")


def interest_rate_hourly(events: DataFrame) -> DataFrame:
    """Mean yearly rates of each lending reserve per hour with an update."""
    mean = lambda rate: (F.avg(F.col(rate).cast("double")) / RATE_UNIT).alias(rate)
    return (events_named(events, "ReserveUpdated")
            .groupBy("blockchain", "reserve", F.date_trunc("hour", "evt_block_time").alias("hour"))
            .agg(mean("liquidity_rate"), mean("stable_borrow_rate"), mean("variable_borrow_rate"), F.count("*").alias("updates")))


def wrap_transfers(events: DataFrame) -> DataFrame:
    """Wraps and unwraps of the native coin as transfers of its token from and to the zero address."""
    wrapped = F.col("event_name") == "Deposit"
    return events_named(events, "Deposit", "Withdrawal").select(
        "blockchain", F.col("evt_block_time").alias("block_time"), F.col("evt_block_number").alias("block_number"),
        F.col("evt_tx_hash").alias("tx_hash"), "evt_index", "contract_address",
        F.when(wrapped, zero_address()).otherwise(F.col("account")).alias("from_address"),
        F.when(wrapped, F.col("account")).otherwise(zero_address()).alias("to_address"),
        F.col("amount").alias("amount_raw"))


def bridge_flows(events: DataFrame, chain_ids: dict[str, int] | None = None) -> DataFrame:
    """Each transfer between chains as its chain saw it: a deposit where it left, a withdrawal where it arrived.

    ``arrived`` tells whether a deposit was paid out; it is null where the other
    chain's data is not loaded.
    """
    ids = CHAIN_IDS if chain_ids is None else chain_ids
    own = F.coalesce(*[F.when(F.col("blockchain") == name, number) for name, number in ids.items()])
    name = lambda number: F.coalesce(*[F.when(F.col(number) == i, F.lit(n)) for n, i in ids.items()],
                                     F.col(number).cast("string"))
    transfer = ["project", "transfer_id", "source_chain_id", "destination_chain_id"]
    seen = events_named(events, "BridgeTransfer").withColumn(
        "direction", F.when(F.col("source_chain_id") == own, "deposit").when(F.col("destination_chain_id") == own, "withdrawal"))
    paid = seen.filter(F.col("direction") == "withdrawal").select(*transfer).distinct().withColumn("_paid", F.lit(True))
    arrived = F.when(F.col("direction") == "withdrawal", True).when(
        F.col("destination_chain_id").isin(*ids.values()), F.coalesce("_paid", F.lit(False)))
    return seen.filter("direction is not null").join(paid, transfer, "left").select(
        "blockchain", "project", "transfer_id", "direction",
        F.concat_ws(" > ", name("source_chain_id"), name("destination_chain_id")).alias("path"),
        F.col("evt_block_time").alias("block_time"), F.col("evt_tx_hash").alias("tx_hash"), "evt_index", "sender", "receiver",
        "token_address", F.col("amount").alias("amount_raw"), arrived.alias("arrived"))


def governance_proposals(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Votes for, against and abstaining, voters, participation and status of each proposal.

    A voter's last vote counts. ``participation`` compares the votes cast with
    the votes of all who ever voted in that contract. Proposals created before
    the data have no description and no end; their status stays null until an
    event tells it.
    """
    key = ["blockchain", "contract_address", "proposal_id"]
    happened = lambda name: F.max(F.col("event_name") == name).alias(name)
    proposals = events_named(events, "ProposalCreated", "ProposalQueued", "ProposalExecuted", "ProposalCanceled", "VoteCast")
    cast = (proposals.filter(F.col("event_name") == "VoteCast").groupBy(*key, "account")
            .agg(F.max_by(F.struct("support", F.col("votes").cast("double").alias("votes")), _event_order()).alias("v"))
            .select(*key, "account", "v.support", (F.col("v.votes") / WEI).alias("votes")))
    power = (cast.groupBy("blockchain", "contract_address", "account").agg(F.max("votes").alias("votes"))
             .groupBy("blockchain", "contract_address").agg(F.sum("votes").alias("power")))
    side = lambda number, name: F.coalesce(F.sum(F.when(F.col("support") == number, F.col("votes"))), F.lit(0.0)).alias(name)
    counted = cast.groupBy(*key).agg(side(1, "votes_for"), side(0, "votes_against"), side(2, "votes_abstain"),
                                     F.count("*").alias("voters"))
    created = lambda col: F.max(F.when(F.col("event_name") == "ProposalCreated", F.col(col)))
    about = proposals.groupBy(*key).agg(
        created("evt_block_time").alias("created_at"), created("account").alias("proposer"), created("start_block").alias("start_block"),
        created("end_block").alias("end_block"), created("description").alias("description"),
        *map(happened, ("ProposalQueued", "ProposalExecuted", "ProposalCanceled")))
    now = blocks.groupBy("blockchain").agg(F.max("number").alias("now"))
    status = (F.when(F.col("ProposalExecuted"), "executed").when(F.col("ProposalCanceled"), "canceled")
              .when(F.col("ProposalQueued"), "queued").when(F.col("start_block") > F.col("now"), "pending")
              .when(F.col("end_block") >= F.col("now"), "active")
              .when(F.col("end_block").isNotNull(), F.when(F.coalesce("votes_for", F.lit(0.0)) > F.coalesce("votes_against", F.lit(0.0)), "succeeded")
                    .otherwise("defeated")))
    total = F.col("votes_for") + F.col("votes_against") + F.col("votes_abstain")
    return (about.join(counted, key, "left").join(power, key[:2], "left").join(F.broadcast(now), "blockchain", "left")  # one row a chain
            .select(*key, "proposer", "created_at", "start_block", "end_block", "description",
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("votes_for", "votes_against", "votes_abstain")],
                    F.coalesce("voters", F.lit(0)).alias("voters"),
                    F.when(F.col("power") > 0, F.coalesce(total, F.lit(0.0)) / F.col("power")).alias("participation"),
                    status.alias("status")))


def governance_vote_shares(events: DataFrame) -> DataFrame:
    """Every vote cast with its weight and its share, in percent, of all votes on the proposal.

    Repeated votes of one voter all count. Shares are null where a proposal has
    no votes of any weight.
    """
    votes = events_named(events, "VoteCast").withColumn("weight", F.col("votes").cast("double"))
    proposal = ["blockchain", "contract_address", "proposal_id"]
    totals = votes.groupBy(*[F.col(c).alias(f"_{c}") for c in proposal]).agg(F.sum("weight").alias("total"))
    same = F.lit(True)
    for c in proposal:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    side = F.get(F.array(F.lit("against"), F.lit("for"), F.lit("abstain")), F.col("support"))
    return votes.join(broadcast_if_small(totals), same).select(
        "blockchain", F.col("evt_tx_hash").alias("tx_hash"), "evt_index", F.col("evt_block_time").alias("block_time"),
        F.col("contract_address").alias("dao_address"), "proposal_id", F.col("account").alias("voter_address"), side.alias("support"),
        (F.col("weight") / WEI).alias("votes"), F.when(F.col("total") != 0, 100 * F.col("weight") / F.col("total")).alias("votes_share"))


def calldata_gas(data: Column) -> Column:
    """Gas for call data: 4 per zero byte, 16 per other byte."""
    zeros = F.regexp_count(F.regexp_replace(F.hex(data), "(..)", "$1 "), F.lit("00 "))
    return 16 * F.length(data) - 12 * zeros


def rollup_economics_daily(events: DataFrame, txs: DataFrame) -> DataFrame:
    """What each rollup paid per day to post data, proofs and blobs, and what its own users paid it, in native coin.

    A transaction's fee counts once: as a proof if it carries one, else as data.
    Revenue is null for rollups whose transactions are not loaded.
    """
    fee = lambda: F.col("gas_used").cast("double") * F.col("gas_price").cast("double") / WEI
    posted = (events_named(events, "DataSubmitted", "ProofSubmitted", "BlobSubmitted")
              .groupBy("rollup", "blockchain", F.col("evt_tx_hash").alias("hash"))
              .agg(F.max(F.col("event_name") == "ProofSubmitted").alias("proof"),
                   F.coalesce(F.sum(F.col("blob_gas_used").cast("double") * F.col("blob_gas_price").cast("double")), F.lit(0.0)).alias("blob")))
    # The few posting transactions reduce the transactions before their data is looked at.
    costs = (txs.join(posted, ["blockchain", "hash"]).groupBy("rollup", F.to_date("block_time").alias("day"))
             .agg(F.count("*").alias("transactions"), F.sum(calldata_gas(F.col("data"))).alias("calldata_gas"),
                  F.sum(F.when(~F.col("proof"), fee()).otherwise(0.0)).alias("data_cost"),
                  F.sum(F.when(F.col("proof"), fee()).otherwise(0.0)).alias("proof_cost"),
                  (F.sum("blob") / WEI).alias("blob_cost")))
    revenue = (txs.groupBy(F.col("blockchain").alias("rollup"), F.to_date("block_time").alias("day"))
               .agg(F.sum(fee() + F.coalesce(F.col("l1_fee").cast("double"), F.lit(0.0)) / WEI).alias("l2_revenue")))
    rollups = posted.select("rollup").distinct()
    both = costs.join(revenue.join(rollups, "rollup", "left_semi"), ["rollup", "day"], "full")
    spent = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("data_cost", "proof_cost", "blob_cost")]
    both = both.select("rollup", "day", F.coalesce("transactions", F.lit(0)).alias("transactions"),
                       F.coalesce("calldata_gas", F.lit(0)).alias("calldata_gas"), *spent, "l2_revenue")
    return both.withColumn("profit", F.col("l2_revenue") - F.col("data_cost") - F.col("proof_cost") - F.col("blob_cost"))


ITEM = ["blockchain", "nft_contract_address", "nft_token_id"]


def listing_spans(events: DataFrame) -> DataFrame:
    """Every listing with the time at which the item's next listing, cancellation, sale or transfer ended it."""
    item = Window.partitionBy(*ITEM).orderBy("evt_block_number", "evt_index")
    return (events_named(events, "Listed", "ListingCancelled", "Sold", "Transferred")
            .withColumn("until", F.lead("evt_block_time").over(item)).filter(F.col("event_name") == "Listed")
            .select(*ITEM, F.col("from_address").alias("account"), "price_raw", F.col("evt_block_time").alias("since"), "until"))


def open_orders(events: DataFrame) -> DataFrame:
    """Listings and bids that still stand: one of each kind per item at most.

    An item's latest bid stands until it is cancelled or the bidder gets the item.
    """
    listings = listing_spans(events).filter("until is null").select(*ITEM, F.lit("listing").alias("kind"), "account", "price_raw", "since")
    last = F.max_by(F.struct("event_name", "from_address", "price_raw", F.col("evt_block_time").alias("since"),
                             _event_order().alias("at")), _event_order())
    bids = (events_named(events, "BidPlaced", "BidCancelled").groupBy(*ITEM).agg(last.alias("b"))
            .filter("b.event_name = 'BidPlaced'").select(*ITEM, F.col("b.from_address").alias("account"), "b.price_raw", "b.since", "b.at"))
    got = (events_named(events, "Sold", "Transferred").groupBy(*ITEM, F.col("to_address").alias("account"))
           .agg(F.max(_event_order()).alias("got")))
    bids = bids.join(got, [*ITEM, "account"], "left").filter(F.col("got").isNull() | (F.col("got") < F.col("at")))
    return listings.unionByName(bids.select(*ITEM, F.lit("bid").alias("kind"), "account", "price_raw", "since"))


def open_orders_with_floor(events: DataFrame, end_day: dt.date) -> DataFrame:
    """Standing orders beside the daily floor of each collection: rows of kind ``listing``, ``bid`` and ``floor``.

    A floor row holds the lowest listing that stood at the end of ``day``;
    orders carry ``end_day``.
    """
    last = F.coalesce(F.date_sub(F.to_date("until"), 1), F.lit(end_day))
    floors = (listing_spans(events).withColumn("first", F.to_date("since")).withColumn("last", F.least(last, F.lit(end_day)))
              .filter("first <= last").withColumn("day", F.explode(F.sequence("first", "last")))
              .groupBy(*ITEM[:2], "day").agg(F.min("price_raw").alias("price_raw"), F.count("*").alias("orders"))
              .withColumn("kind", F.lit("floor")))
    orders = open_orders(events).withColumn("day", F.lit(end_day)).withColumn("orders", F.lit(1).cast("long"))
    return orders.unionByName(floors, allowMissingColumns=True).select(
        "kind", *ITEM, "day", "account", (F.col("price_raw").cast("double") / WEI).alias("price"), "orders", "since")
