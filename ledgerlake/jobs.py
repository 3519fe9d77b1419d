"""Runnable jobs: each reads the raw tables under ``root`` and returns a DataFrame.

Every function here has the signature ``(spark, root) -> DataFrame``; the
work itself lives in ``ledgerlake.plans`` as DataFrame-to-DataFrame
functions, so the same plans run over any source (files, tables, streams).
Parameters that the refresh uses as its clock (``AS_OF``) are fixed
module constants here and plain arguments in the plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans import (aggregators, allowances, balances, contracts, decoding, dex, entities, incremental, inscriptions, labels,
                              lending, network, nft, payloads, prices, protocols, publish, quality, staking, tokens, transfers)
from ledgerlake.session import SESSION_DEFAULTS, run_folder, stored
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.schemas import EVENT_KEY, TOKEN_TRANSFERS
from ledgerlake.sources.tables import Tables
from ledgerlake.streaming import jobs as streams

# Clock of the refresh: the end of the loaded week.
AS_OF = dt.datetime(2024, 3, 11, 0, 0, tzinfo=dt.timezone.utc)
# Last full day that daily series run to.
END_DAY = dt.date(2024, 3, 10)
# First day of the window in which watched wallets are reported.
WATCH_FROM = dt.date(2024, 3, 7)


def _t(spark: SparkSession, root: str) -> Tables:
    """Raw tables under ``root``; the jobs' UTC calendar is pinned on the session first."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return Tables(spark, root)


# ---------------------------------------------------------------- raw logs

def decode_event_logs(spark: SparkSession, root: str) -> DataFrame:
    return decoding.decode_transfer_logs(_t(spark, root).logs)


def discover_pools(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return decoding.discover_pools(t.logs, t.init_calls)


def token_allowance_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return allowances.token_allowance_exposure(t.logs, t.token_transfers)


def event_layouts(spark: SparkSession, root: str) -> DataFrame:
    return decoding.event_layouts(_t(spark, root).logs)


# ---------------------------------------------------------------- tokens, prices

def token_registry(spark: SparkSession, root: str) -> DataFrame:
    return tokens.token_registry(_t(spark, root).erc20_tokens)


def price_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_daily_ohlc(_t(spark, root).minute_prices, AS_OF)


def price_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_forward_fill(_t(spark, root).minute_prices, AS_OF)


def price_latest(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_latest(_t(spark, root).minute_prices, AS_OF)


def price_with_native(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_with_native(_t(spark, root).minute_prices)


def price_spike_filter(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_spike_filter(_t(spark, root).minute_prices)


def price_feed_latency(spark: SparkSession, root: str, target: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latency row of ``as_of``, appended to the monitoring table at ``target``; a fresh one without it."""
    row = prices.price_feed_latency(_t(spark, root).minute_prices, as_of)
    return prices.append_monitoring_row(row, f"{target or run_folder(spark, 'price_feed_latency')}/monitor")


def price_quantile_sketches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quartiles of each day, from the sketches kept at ``target``; a fresh folder without one.

    A run stores the sketches of its days, replacing those of the same days, and
    the medians over all days come from everything stored.
    """
    table = BatchTable(spark, target or run_folder(spark, "price_sketches"), ["day", *prices.SERIES], nullable_keys=tuple(prices.SERIES))
    table.merge(prices.price_day_sketches(_t(spark, root).minute_prices), (table.last_batch() or 0) + 1, keys_checked=True)
    return prices.price_quantile_sketches(table.read())


# ---------------------------------------------------------------- dex

def _base(t: Tables) -> DataFrame:
    return dex.dex_base_trades(t.pair_swaps, t.pool_swaps, t.pools, t.txs)


def _trades(t: Tables) -> DataFrame:
    registry = tokens.token_registry(t.erc20_tokens)
    return dex.dex_trades(_base(t), registry, prices.token_minute_prices(t.minute_prices))


def dex_base_trades(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Base trades, written by chain and month to the new folder ``target``; to one of its own without it."""
    return incremental.write_trades(_base(_t(spark, root)), target or run_folder(spark, "dex_base_trades"))


def dex_trades(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Priced trades, written by chain and month below the new folder ``target``, in files of even size."""
    return incremental.load_trades(spark, _trades(_t(spark, root)), target or run_folder(spark, "dex_trades"))


def dex_swaps_from_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.swaps_from_transfers(t.token_transfers, t.pools)


def dex_aggregator_trades(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    routed = aggregators.aggregator_base_trades(_base(t), t.pair_swaps, t.pool_swaps, t.traces)
    return dex.dex_trades(routed, _registry(t), prices.token_minute_prices(t.minute_prices), extra=("trace_address", "swaps"))


def dex_daily_pair_volume(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_daily_pair_volume(_trades(_t(spark, root)))


def _sandwich_trades(spark: SparkSession, root: str) -> DataFrame:
    """Base trades stored once, as fronts, backs and victims are all looked for among them."""
    return stored(_base(_t(spark, root)).select(*dex.SANDWICH_COLUMNS), "sandwich_trades")


def dex_sandwiches(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_sandwiches(_sandwich_trades(spark, root))


def dex_sandwich_victims(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_sandwich_victims(_sandwich_trades(spark, root))


def dex_atomic_arbitrages(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.dex_atomic_arbitrages(_base(t), t.txs)


def dex_hourly_implied_prices(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_hourly_implied_prices(_trades(_t(spark, root)))


def dex_block_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.dex_block_prices(_trades(t), tokens.token_registry(t.erc20_tokens))


def dex_latest_trade_prices(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_latest_trade_prices(_trades(_t(spark, root)))


def dex_trade_hops_collapsed(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_trade_hops_collapsed(_base(_t(spark, root)))


def dex_pool_daily_reserve_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.dex_pool_daily_reserve_changes(t.pair_swaps, t.pool_swaps, t.pools)


def dex_pool_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return dex.dex_pool_daily_metrics(_trades(_t(spark, root)))


def pool_tvl_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.pool_tvl_daily(t.pair_swaps, t.pool_swaps, t.pools, t.protocol_events, tokens.token_registry(t.erc20_tokens),
                              prices.token_minute_prices(t.minute_prices), END_DAY)


def pool_prices_usd(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.pool_prices_usd(t.pool_swaps, t.pools, tokens.token_registry(t.erc20_tokens),
                               prices.token_minute_prices(t.minute_prices))


def burned_value_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.burned_value_daily(t.token_transfers, _trades(t), tokens.token_registry(t.erc20_tokens))


def mev_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    trades = stored(_trades(t).select(*dex.SANDWICH_COLUMNS, "tx_to", "block_date", "amount_usd"), "mev_trades")
    return dex.mev_daily_summary(trades, dex.dex_sandwiches(trades), dex.dex_sandwich_victims(trades),
                                 dex.dex_atomic_arbitrages(trades, t.txs))


def swap_fee_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.swap_fee_rates(t.pair_swaps, t.pool_swaps, t.pools, t.protocol_events)


def protocol_fees_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dex.protocol_fees_daily(_trades(t), t.pools, t.protocol_events, _nft_enriched(t), _flashloans(t))


# ---------------------------------------------------------------- other protocols

def interest_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    return protocols.interest_rate_hourly(_t(spark, root).protocol_events)


def wrap_transfers(spark: SparkSession, root: str) -> DataFrame:
    return protocols.wrap_transfers(_t(spark, root).protocol_events)


def staking_flows(spark: SparkSession, root: str) -> DataFrame:
    return staking.staking_flows(_t(spark, root).protocol_events)


def bridge_flows(spark: SparkSession, root: str) -> DataFrame:
    return protocols.bridge_flows(_t(spark, root).protocol_events)


def governance_vote_shares(spark: SparkSession, root: str) -> DataFrame:
    return protocols.governance_vote_shares(_t(spark, root).protocol_events)


def governance_proposals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return protocols.governance_proposals(t.protocol_events, t.blocks)


def rollup_economics_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return protocols.rollup_economics_daily(t.protocol_events, t.txs)


def nft_open_orders_and_floor(spark: SparkSession, root: str) -> DataFrame:
    return protocols.open_orders_with_floor(_t(spark, root).protocol_events, END_DAY)


# ---------------------------------------------------------------- network

def _native_prices(t: Tables) -> DataFrame:
    return prices.native_minute_prices(t.minute_prices)


def gas_fees(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return network.gas_fees(t.txs, t.blocks, _native_prices(t))


def gas_price_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    return network.gas_price_minute_stats(_t(spark, root).txs)


def chain_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return network.chain_hourly_metrics(t.blocks, t.txs, t.traces)


def marked_transactions(spark: SparkSession, root: str) -> DataFrame:
    return payloads.marked_transactions(_t(spark, root).txs, payloads.payload_markers(spark))


def address_pair_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return network.address_pair_hourly(t.txs, t.traces)


FIRST_SEEN_KEY = ["blockchain", "address"]


def first_activity(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Adds senders not stored at ``target`` yet; a fresh folder without one."""
    return incremental.refresh_first_facts(spark, target or run_folder(spark, "first_activity"), network.first_activity,
                                           _t(spark, root).txs, "block_time", "first_block_time", FIRST_SEEN_KEY)


def first_activity_path(spark: SparkSession, root: str) -> DataFrame:
    return network.first_activity_path(_t(spark, root).txs)


def _native_transfers(t: Tables, keep_type: bool = False) -> DataFrame:
    return transfers.native_transfers(t.traces, t.txs, _native_prices(t), keep_type=keep_type)


def first_funded_by(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Adds addresses not stored at ``target`` yet; a fresh folder without one."""
    return incremental.refresh_first_facts(spark, target or run_folder(spark, "first_funded_by"), network.first_funded_by,
                                           _native_transfers(_t(spark, root)), "block_time", "block_time", FIRST_SEEN_KEY)


# ---------------------------------------------------------------- contracts

def contract_lineage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return contracts.contract_lineage(t.traces, t.txs)


def self_destructs(spark: SparkSession, root: str) -> DataFrame:
    return contracts.self_destructs(_t(spark, root).traces)


def contract_code_classes(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_code_classes(_t(spark, root).traces)


def smart_wallet_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return contracts.smart_wallet_transactions(t.traces, t.txs)


def minimal_proxy_clones(spark: SparkSession, root: str) -> DataFrame:
    return contracts.minimal_proxy_clones(_t(spark, root).traces)


def inscription_deploys(spark: SparkSession, root: str) -> DataFrame:
    return inscriptions.inscription_deploys(_t(spark, root).txs)


def inscription_mints(spark: SparkSession, root: str) -> DataFrame:
    return inscriptions.inscription_mints(_t(spark, root).txs)


# ---------------------------------------------------------------- transfers, balances

def _registry(t: Tables) -> DataFrame:
    return tokens.token_registry(t.erc20_tokens)


def _enriched(t: Tables) -> DataFrame:
    return transfers.token_transfers_enriched(
        t.traces, t.token_transfers, t.txs, _registry(t),
        prices.token_minute_prices(t.minute_prices), _native_prices(t))


def token_transfers_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(_t(spark, root))


def transfer_signed_legs(spark: SparkSession, root: str) -> DataFrame:
    return transfers.transfer_signed_legs(_enriched(_t(spark, root)))


def transfers_from_calls(spark: SparkSession, root: str) -> DataFrame:
    return transfers.transfers_from_calls(_t(spark, root).traces)


def counterparty_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return transfers.counterparty_daily_summary(_enriched(_t(spark, root)))


def exact_net_token_totals(spark: SparkSession, root: str) -> DataFrame:
    return transfers.exact_net_token_totals(_t(spark, root).token_transfers)


def token_supply_daily(spark: SparkSession, root: str) -> DataFrame:
    return transfers.token_supply_daily(_t(spark, root).token_transfers, END_DAY)


def router_call_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return transfers.router_call_values(t.traces, _registry(t), prices.token_minute_prices(t.minute_prices), _native_prices(t))


def self_destruct_sweeps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return transfers.self_destruct_sweeps(t.traces, _native_transfers(t, keep_type=True))


def _running(t: Tables) -> DataFrame:
    return balances.wallet_daily_running_balances(transfers.transfer_signed_legs(_enriched(t)))


def wallet_daily_running_balances(spark: SparkSession, root: str) -> DataFrame:
    return _running(_t(spark, root))


def _daily_balances(t: Tables) -> DataFrame:
    return balances.daily_balances(_running(t), _registry(t), prices.token_minute_prices(t.minute_prices),
                                   _native_prices(t), END_DAY)


def daily_balances(spark: SparkSession, root: str) -> DataFrame:
    return _daily_balances(_t(spark, root))


def _transfers_touching(t: Tables, addresses: DataFrame, raw: DataFrame) -> DataFrame:
    """Enriched transfers from or to ``addresses``; ``raw`` are the token transfers to look in."""
    return transfers.token_transfers_enriched(
        entities.touching(t.traces, addresses, ("from_address", "to_address", "address")),
        entities.touching(raw, addresses, ("from_address", "to_address")), t.txs, _registry(t),
        prices.token_minute_prices(t.minute_prices), _native_prices(t))


def watchlist_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Daily balances of listed entities' wallets in trusted tokens and the native coin."""
    t = _t(spark, root)
    watched = t.entity_addresses.select("blockchain", "address").distinct()
    trusted = tokens.trusted_tokens(_registry(t)).select("blockchain", "contract_address")
    found = _transfers_touching(t, watched, t.token_transfers.join(
        broadcast_if_small(trusted), ["blockchain", "contract_address"], "left_semi"))
    running = balances.wallet_daily_running_balances(
        entities.legs_of(transfers.transfer_signed_legs(found), watched))
    return balances.daily_balances(running, _registry(t), prices.token_minute_prices(t.minute_prices),
                                   _native_prices(t), END_DAY, since=WATCH_FROM)


def entity_flows(spark: SparkSession, root: str) -> DataFrame:
    """What exchanges, DAOs and multisig wallets received and sent per day and token."""
    t = _t(spark, root)
    known = entities.entity_of_address(t.entity_addresses)
    return entities.entity_flows(_transfers_touching(t, known, t.token_transfers), known)


def latest_balances(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return balances.latest_balances(_running(t), _registry(t), prices.token_minute_prices(t.minute_prices), AS_OF)


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    legs = transfers.transfer_signed_legs(_enriched(t), extra=("block_number",))
    return balances.balance_history(legs)


def token_holders_daily(spark: SparkSession, root: str) -> DataFrame:
    return balances.token_holders_daily(_running(_t(spark, root)), END_DAY)


# ---------------------------------------------------------------- lending

def _borrow(t: Tables) -> DataFrame:
    return lending.lending_borrow_ledger(t.lending_events, _registry(t), prices.token_minute_prices(t.minute_prices))


def _supply(t: Tables) -> DataFrame:
    return lending.lending_supply_ledger(t.lending_events, _registry(t), prices.token_minute_prices(t.minute_prices))


def _flashloans(t: Tables) -> DataFrame:
    return lending.flashloans(t.lending_events, _registry(t), prices.token_minute_prices(t.minute_prices))


def lending_borrow_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _borrow(_t(spark, root))


def lending_supply_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _supply(_t(spark, root))


def flashloans(spark: SparkSession, root: str) -> DataFrame:
    return _flashloans(_t(spark, root))


def lending_market_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lending.lending_market_daily(_borrow(t), _supply(t))


def lending_positions_asof(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lending.lending_positions_asof(_borrow(t), _supply(t))


def lending_balances_with_interest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lending.lending_balances_with_interest(_borrow(t), _supply(t), t.protocol_events, END_DAY)


def lending_recent_yields(spark: SparkSession, root: str) -> DataFrame:
    return lending.lending_recent_yields(_t(spark, root).protocol_events)


# ---------------------------------------------------------------- nft

def _nft_enriched(t: Tables) -> DataFrame:
    return nft.nft_trades_enriched(t.nft_trades, _registry(t), prices.token_minute_prices(t.minute_prices),
                                   _native_prices(t))


def nft_trades_enriched(spark: SparkSession, root: str) -> DataFrame:
    return _nft_enriched(_t(spark, root))


def nft_wash_trades(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    funders = network.first_funded_by(_native_transfers(t))
    return nft.nft_wash_trades(_nft_enriched(t), funders, _flashloans(t))


def nft_wash_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    trades = _nft_enriched(t)
    funders = network.first_funded_by(_native_transfers(t))
    return nft.nft_wash_volume_daily(trades, nft.nft_wash_trades(trades, funders, _flashloans(t)))


def nft_collection_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_collection_daily_stats(_nft_enriched(_t(spark, root)), END_DAY)


def nft_top_sales(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_top_sales(_nft_enriched(_t(spark, root)))


def nft_wallet_pnl(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_wallet_pnl(_nft_enriched(_t(spark, root)))


def nft_wallet_roi(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_wallet_roi(_nft_enriched(_t(spark, root)))


def nft_linked_addresses(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_linked_addresses(_nft_enriched(_t(spark, root)))


def _nft_transfers(t: Tables) -> DataFrame:
    return nft.nft_transfers(t.nft_transfer_events, t.txs)


def nft_transfers(spark: SparkSession, root: str) -> DataFrame:
    return _nft_transfers(_t(spark, root))


def _mints(t: Tables) -> DataFrame:
    return nft.nft_mints(_nft_transfers(t), t.txs, _native_prices(t))


def nft_mints(spark: SparkSession, root: str) -> DataFrame:
    return _mints(_t(spark, root))


def nft_top_minters(spark: SparkSession, root: str) -> DataFrame:
    return nft.nft_top_minters(_mints(_t(spark, root)))


# ---------------------------------------------------------------- labels

def trader_age_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trader_age_labels(labels.trader_totals(_trades(_t(spark, root))))


def trader_frequency_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trader_frequency_labels(labels.trader_totals(_trades(_t(spark, root))))


def trader_average_value_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trader_average_value_labels(labels.trader_totals(_trades(_t(spark, root))))


def trader_dex_diversity_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trader_dex_diversity_labels(labels.trader_totals(_trades(_t(spark, root))))


def top_volume_trader_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.top_volume_trader_labels(labels.trader_totals(_trades(_t(spark, root))))


def bot_sender_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.bot_sender_labels(_t(spark, root).txs)


def bot_contract_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.bot_contract_labels(_t(spark, root).txs)


def arbitrage_trader_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.arbitrage_trader_labels(_trades(t), t.pools)


def sandwich_attacker_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.sandwich_attacker_labels(_trades(t), t.txs)


def trader_status_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trader_status_labels(_trades(_t(spark, root)), AS_OF)


def trade_intent_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.trade_intent_labels(_trades(_t(spark, root)))


def smart_dex_trader_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    trades = _trades(t)
    created = contracts.latest_creations(t.traces)
    return labels.smart_dex_trader_labels(trades, created, dex.dex_latest_trade_prices(trades), AS_OF)


def label_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All label jobs stacked; the trades and the totals of each trader are computed once."""
    t = _t(spark, root)
    trades = stored(_trades(t), "label_trades")
    traders = stored(labels.trader_totals(trades), "trader_totals")
    return labels.label_catalog([
        labels.trader_age_labels(traders), labels.trader_frequency_labels(traders),
        labels.trader_average_value_labels(traders), labels.trader_dex_diversity_labels(traders),
        labels.top_volume_trader_labels(traders), labels.bot_sender_labels(t.txs),
        labels.bot_contract_labels(t.txs), labels.arbitrage_trader_labels(trades, t.pools),
        labels.sandwich_attacker_labels(trades, t.txs), labels.trader_status_labels(trades, AS_OF),
    ])


# ---------------------------------------------------------------- data quality

EVENT_TABLES = ("token_transfers", "pair_swaps", "pool_swaps", "nft_transfer_events", "lending_events")
FRESHNESS_TABLES = ("blocks", "txs", "traces", "token_transfers", "pair_swaps", "pool_swaps", "nft_trades",
                    "nft_transfer_events", "lending_events", "minute_prices")


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.duplicate_key_check({name: getattr(t, name) for name in EVENT_TABLES})


def token_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.token_rule_violations(_t(spark, root).erc20_tokens)


def swap_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.swap_orphan_check(t.pair_swaps, t.pool_swaps, t.pools, t.erc20_tokens)


def golden_rows_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.trades_without_transfers(_base(t), dex.swaps_from_transfers(t.token_transfers, t.pools))


def base_trades_rowcount_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    base = dex.base_trades_with_source(t.pair_swaps, t.pool_swaps, t.pools, t.txs)
    return quality.base_trades_rowcount_reconcile(t.pair_swaps, t.pool_swaps, t.pools, t.txs, base)


def stale_source_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.stale_source_check({name: getattr(t, name) for name in FRESHNESS_TABLES}, AS_OF)


# ---------------------------------------------------------------- incremental loads

TRADE_KEY = ["blockchain", "tx_hash", "evt_index"]


def transfer_ingest_validated(spark: SparkSession, root: str) -> DataFrame:
    return incremental.ingest_transfers(spark, root, TOKEN_TRANSFERS, run_folder(spark, "transfer_ingest"))


def transfer_incremental_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues the table at ``target`` after its newest committed batch; a fresh folder without one."""
    table = BatchTable(spark, target or run_folder(spark, "transfer_upsert"), EVENT_KEY,
                         keep_first=("first_ingested_at",))
    return incremental.transfer_incremental_upsert(_t(spark, root).token_transfers, table)


def dex_trades_backfill_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues the table at ``target`` after its newest committed batch; a fresh folder without one."""
    t = _t(spark, root)
    table = BatchTable(spark, target or run_folder(spark, "base_trades_backfill"), TRADE_KEY)
    loaded = incremental.base_trades_by_day(t.pair_swaps, t.pool_swaps, t.pools, t.txs, table)
    return loaded.select("blockchain", "tx_hash", "evt_index", "block_time", "token_bought_address",
                         "token_sold_address", "token_bought_amount_raw", "token_sold_amount_raw")


# ---------------------------------------------------------------- streaming

def stream_transfer_dedup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues the stream whose table and checkpoint lie at ``target``; a fresh folder without one."""
    run = target or run_folder(spark, "stream_transfer_dedup")
    return streams.stream_transfer_dedup(spark, root, f"{run}/out", f"{run}/checkpoint")


def stream_gas_minute_buckets(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_gas_minute_buckets")
    return streams.stream_gas_minute_buckets(spark, root, f"{run}/out", f"{run}/checkpoint",
                                             txs=_t(spark, root).txs)


def stream_priced_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    run = run_folder(spark, "stream_priced_transfers")
    return streams.stream_priced_transfers(spark, root, _registry(t), prices.token_minute_prices(t.minute_prices),
                                           f"{run}/out", f"{run}/checkpoint")


def stream_running_balances(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues the stream whose table and checkpoint lie at ``target``; a fresh folder without one."""
    run = target or run_folder(spark, "stream_running_balances")
    table = BatchTable(spark, f"{run}/table", streams.BALANCE_KEY)
    return streams.stream_running_balances(spark, root, table, f"{run}/checkpoint")


def stream_dex_base_trades(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Continues the stream whose table and checkpoint lie at ``target``; a fresh folder without one."""
    t = _t(spark, root)
    run = target or run_folder(spark, "stream_dex_base_trades")
    table = BatchTable(spark, f"{run}/table", TRADE_KEY)
    out = streams.stream_dex_base_trades(spark, root, t.pools, t.txs, table, f"{run}/checkpoint")
    return out.select("blockchain", "tx_hash", "evt_index", "block_time", "token_bought_address",
                      "token_sold_address", "token_bought_amount_raw", "token_sold_amount_raw")


def publish_sector_tables(spark: SparkSession, root: str, target: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The scheduled refresh of the trade, transfer, NFT-trade and fee tables, with a daily report on them.

    Releases go below ``target`` and are named after the day of ``as_of``; a run that was
    stopped resumes there. Without a target each run has a folder of its own.
    """
    t = _t(spark, root)
    usd = {"dex_trades": "amount_usd", "token_transfers_enriched": "amount_usd", "nft_trades_enriched": "price_usd",
           "gas_fees": "tx_fee_usd"}
    rows = {"dex_trades": (_trades(t), TRADE_KEY), "token_transfers_enriched": (_enriched(t), incremental.ENRICHED_KEY),
            "nft_trades_enriched": (_nft_enriched(t), ["blockchain", "tx_hash", "sub_tx_trade_id"]),
            "gas_fees": (network.gas_fees(t.txs, t.blocks, _native_prices(t)), ["blockchain", "tx_hash"])}
    tables = {name: publish.Publication(df, key) for name, (df, key) in rows.items()}
    done = publish.publish(spark, target or run_folder(spark, "sector_tables"), as_of.date().isoformat(), tables)
    return publish.daily_report(done, usd)
