"""Plans over decoded protocol events, on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import dex, protocols
from ledgerlake.sources.schemas import BLOCKS, PAIR_SWAPS, POOL_SWAPS, POOLS, PROTOCOL_EVENTS, TXS

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
A, B, C, ITEMS, POOL = (bytes([i]) * 20 for i in (1, 2, 3, 4, 5))


def rows(spark, schema, *made):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in made], schema)


def event(name, n, hours=0, **more):
    """The ``n``-th event, ``hours`` after the start."""
    return {"event_name": name, "blockchain": "ethereum", "evt_tx_hash": bytes([n]), "evt_index": n, "contract_address": POOL,
            "evt_block_number": 100 + n, "evt_block_time": START + dt.timedelta(hours=hours), **more}


def test_rates_are_averaged_per_hour_and_repeats_count_once(spark):
    one = event("ReserveUpdated", 1, reserve=A, liquidity_rate=Decimal(10 ** 26), variable_borrow_rate=Decimal(2 * 10 ** 26))
    two = event("ReserveUpdated", 2, reserve=A, liquidity_rate=Decimal(3 * 10 ** 26), variable_borrow_rate=Decimal(2 * 10 ** 26))
    [r] = protocols.interest_rate_hourly(rows(spark, PROTOCOL_EVENTS, one, one, two)).collect()
    assert (r.updates, r.liquidity_rate, r.variable_borrow_rate, r.stable_borrow_rate) == (2, pytest.approx(0.2), pytest.approx(0.2), None)


def test_bridge_deposit_arrives_only_if_paid_out(spark):
    way = {"project": "p", "source_chain_id": 1, "destination_chain_id": 8453}
    found = protocols.bridge_flows(rows(
        spark, PROTOCOL_EVENTS, event("BridgeTransfer", 1, transfer_id=1, **way), event("BridgeTransfer", 2, transfer_id=2, **way),
        event("BridgeTransfer", 3, transfer_id=3, **way | {"destination_chain_id": 10}),
        event("BridgeTransfer", 4, transfer_id=1, **way) | {"blockchain": "base"}))
    assert sorted((r.transfer_id, r.blockchain, r.direction, r.path, r.arrived) for r in found.collect()) == [
        (1, "base", "withdrawal", "ethereum > base", True), (1, "ethereum", "deposit", "ethereum > base", True),
        (2, "ethereum", "deposit", "ethereum > base", False), (3, "ethereum", "deposit", "ethereum > 10", None)]


def test_last_vote_of_a_voter_counts(spark):
    vote = lambda n, who, support, votes: event("VoteCast", n, proposal_id=1, account=who, support=support, votes=Decimal(votes * 10 ** 18))
    blocks = rows(spark, BLOCKS, {"blockchain": "ethereum", "number": 1000})
    [r] = protocols.governance_proposals(rows(
        spark, PROTOCOL_EVENTS, event("ProposalCreated", 1, proposal_id=1, account=A, start_block=101, end_block=200, description="d"),
        vote(2, A, 1, 5), vote(3, A, 0, 5), vote(4, B, 1, 3)), blocks).collect()
    assert (r.votes_for, r.votes_against, r.votes_abstain, r.voters, r.participation, r.status) == (3, 5, 0, 2, 1, "defeated")


def test_posting_transaction_is_paid_once(spark):
    tx = lambda h, chain: {"hash": h, "blockchain": chain, "block_time": START, "gas_used": 10, "gas_price": Decimal(10 ** 17), "data": b"\0\1"}
    found = protocols.rollup_economics_daily(rows(
        spark, PROTOCOL_EVENTS, event("DataSubmitted", 1, rollup="base"), event("ProofSubmitted", 2, rollup="base") | {"evt_tx_hash": b"\1"},
        event("BlobSubmitted", 3, rollup="base", blob_gas_used=5, blob_gas_price=Decimal(10 ** 17)) | {"evt_tx_hash": b"\1"}),
        rows(spark, TXS, tx(b"\1", "ethereum"), tx(b"\2", "base")))
    [r] = found.collect()
    assert (r.transactions, r.calldata_gas, r.data_cost, r.proof_cost, r.blob_cost, r.l2_revenue) == (1, 20, 0, 1, 0.5, 1)


def test_standing_orders_and_floor(spark):
    item = lambda name, n, hours, token, who, to=None, price=None: event(
        name, n, hours, nft_contract_address=ITEMS, nft_token_id=Decimal(token), from_address=who, to_address=to,
        price_raw=None if price is None else Decimal(price * 10 ** 18))
    found = protocols.open_orders_with_floor(rows(
        spark, PROTOCOL_EVENTS, item("Listed", 1, 0, 1, A, price=4), item("Listed", 2, 0, 2, A, price=2), item("Sold", 6, 30, 2, A, B, 2),
        item("BidPlaced", 4, 1, 2, B, price=1), item("BidPlaced", 5, 1, 1, C, price=3)), dt.date(2024, 3, 6)).collect()
    assert sorted((r.kind, r.nft_token_id, r.account, r.price) for r in found if r.kind != "floor") == [
        ("bid", 1, C, 3), ("listing", 1, A, 4)]  # the other bidder got the item
    assert sorted((r.day.day, r.price, r.orders) for r in found if r.kind == "floor") == [(4, 2, 2), (5, 4, 1), (6, 4, 1)]


@pytest.fixture
def pool(spark):
    made = {"pool": POOL, "blockchain": "ethereum", "version": "v3", "token0": A, "token1": B, "fee": 30, "evt_block_number": 1, "evt_index": 1}
    swap = lambda n, paid: {"blockchain": "ethereum", "contract_address": POOL, "evt_tx_hash": bytes([n]), "evt_index": n, "evt_block_number": 100 + n,
                            "evt_block_time": START, "amount0": Decimal(paid), "amount1": Decimal(-1)}
    return rows(spark, PAIR_SWAPS), rows(spark, POOL_SWAPS, swap(1, 5), swap(3, 5)), rows(spark, POOLS, made)


def test_fee_change_holds_for_later_swaps_only(spark, pool):
    changes = rows(spark, PROTOCOL_EVENTS, event("FeeChanged", 1, fee=70), event("FeeChanged", 4, fee=90))
    assert sorted((r.evt_index, r.fee_rate) for r in dex.swap_fee_rates(*pool, changes).collect()) == [(1, 30), (3, 70)]


@pytest.mark.parametrize("put_in, reserves", [(100, (110, 98)), (None, (None, None)), (1, (None, None))])
def test_reserves_need_the_funding_of_the_pool(spark, pool, put_in, reserves):
    funded = [] if put_in is None else [event("LiquidityChanged", 2, amount0=Decimal(put_in), amount1=Decimal(put_in))]
    registry = spark.createDataFrame([("ethereum", A, 0), ("ethereum", B, 0)], "blockchain string, contract_address binary, decimals int")
    prices = spark.createDataFrame([("ethereum", A, START, 2.0)], "blockchain string, contract_address binary, minute timestamp, price double")
    [r] = dex.pool_tvl_daily(*pool, rows(spark, PROTOCOL_EVENTS, *funded), registry, prices, START.date()).collect()
    assert (r.reserve0, r.reserve1) == reserves
    assert r.tvl_usd == (440 if reserves[0] else None)


def test_wraps_are_mints_and_unwraps_are_burns(spark):
    found = protocols.wrap_transfers(rows(spark, PROTOCOL_EVENTS, event("Deposit", 1, account=A, amount=Decimal(5)),
                                          event("Withdrawal", 2, account=B, amount=Decimal(3)))).collect()
    assert sorted((r.evt_index, bytes(r.from_address), bytes(r.to_address), r.amount_raw) for r in found) == [
        (1, bytes(20), A, 5), (2, B, bytes(20), 3)]
