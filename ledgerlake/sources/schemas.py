"""Declared schemas of the raw ledger tables.

Every reader passes one of these to ``spark.read.schema``; a file whose own
schema disagrees fails the load (see ``tables.check_schema``) instead of
silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)
BIN = T.BinaryType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
DATE = T.DateType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BLOCKS = _schema(
    ("number", LONG), ("blockchain", STR), ("time", TS), ("date", DATE), ("hash", BIN),
    ("miner", BIN), ("gas_limit", LONG), ("gas_used", LONG), ("base_fee_per_gas", LONG),
    ("blob_gas_used", LONG), ("tx_count", INT))

TXS = _schema(
    ("hash", BIN), ("blockchain", STR), ("block_time", TS), ("block_date", DATE),
    ("block_number", LONG), ("tx_index", LONG), ("from_address", BIN), ("to_address", BIN),
    ("nonce", LONG), ("value", AMOUNT), ("gas_limit", LONG), ("gas_used", LONG),
    ("gas_price", AMOUNT), ("priority_fee_per_gas", AMOUNT), ("l1_fee", AMOUNT),
    ("tx_type", STR), ("success", BOOL), ("data", BIN))

TRACES = _schema(
    ("tx_hash", BIN), ("blockchain", STR), ("block_time", TS), ("block_number", LONG),
    ("tx_index", LONG), ("trace_address", STR), ("type", STR), ("call_type", STR),
    ("from_address", BIN), ("to_address", BIN), ("address", BIN), ("refund_address", BIN),
    ("value", AMOUNT), ("input", BIN), ("code", BIN), ("gas_used", LONG), ("success", BOOL),
    ("error", STR))

_ENVELOPE = (
    ("contract_address", BIN), ("blockchain", STR), ("evt_tx_hash", BIN), ("evt_index", LONG),
    ("evt_block_time", TS), ("evt_block_number", LONG))

TOKEN_TRANSFERS = _schema(
    *_ENVELOPE, ("from_address", BIN), ("to_address", BIN), ("value", AMOUNT),
    ("ingested_at", TS))

PAIR_SWAPS = _schema(
    ("blockchain", STR), ("contract_address", BIN), ("evt_tx_hash", BIN), ("evt_index", LONG),
    ("evt_block_time", TS), ("evt_block_number", LONG), ("project", STR), ("sender", BIN),
    ("to_address", BIN), ("amount0_in", AMOUNT), ("amount1_in", AMOUNT),
    ("amount0_out", AMOUNT), ("amount1_out", AMOUNT), ("ingested_at", TS))

POOL_SWAPS = _schema(
    ("blockchain", STR), ("contract_address", BIN), ("evt_tx_hash", BIN), ("evt_index", LONG),
    ("evt_block_time", TS), ("evt_block_number", LONG), ("project", STR), ("sender", BIN),
    ("recipient", BIN), ("amount0", AMOUNT), ("amount1", AMOUNT), ("sqrt_price_x96", AMOUNT),
    ("liquidity", AMOUNT), ("tick", INT), ("ingested_at", TS))

POOLS = _schema(
    ("pool", BIN), ("blockchain", STR), ("project", STR), ("version", STR), ("token0", BIN),
    ("token1", BIN), ("fee", INT), ("evt_tx_hash", BIN), ("evt_index", LONG),
    ("evt_block_time", TS), ("evt_block_number", LONG))

ERC20_TOKENS = _schema(
    ("contract_address", BIN), ("blockchain", STR), ("symbol", STR), ("name", STR),
    ("decimals", INT), ("source", STR), ("updated_at", TS))

MINUTE_PRICES = _schema(
    ("minute", TS), ("blockchain", STR), ("contract_address", BIN), ("symbol", STR),
    ("decimals", INT), ("price", DOUBLE))

NFT_TRADES = _schema(
    ("tx_hash", BIN), ("blockchain", STR), ("project", STR), ("version", STR),
    ("block_time", TS), ("block_number", LONG), ("evt_index", LONG), ("sub_tx_trade_id", INT),
    ("tx_from", BIN), ("tx_to", BIN), ("project_contract_address", BIN), ("buyer", BIN),
    ("seller", BIN), ("nft_contract_address", BIN), ("nft_token_id", AMOUNT),
    ("token_standard", STR), ("nft_amount", AMOUNT), ("trade_type", STR),
    ("trade_category", STR), ("currency_contract", BIN), ("price_raw", AMOUNT),
    ("platform_fee_amount_raw", AMOUNT), ("royalty_fee_amount_raw", AMOUNT),
    ("platform_fee_address", BIN), ("royalty_fee_address", BIN), ("ingested_at", TS))

NFT_TRANSFER_EVENTS = _schema(
    *_ENVELOPE, ("event_name", STR), ("operator", BIN), ("from_address", BIN),
    ("to_address", BIN), ("token_ids", STR), ("amounts", STR), ("ingested_at", TS))

LENDING_EVENTS = _schema(
    ("evt_tx_hash", BIN), ("blockchain", STR), ("project", STR), ("version", STR),
    ("event_name", STR), ("contract_address", BIN), ("evt_index", LONG),
    ("evt_block_time", TS), ("evt_block_number", LONG), ("reserve", BIN),
    ("user_address", BIN), ("on_behalf_of", BIN), ("amount", AMOUNT), ("premium", AMOUNT),
    ("interest_rate_mode", INT), ("collateral_asset", BIN), ("liquidator", BIN),
    ("liquidated_collateral_amount", AMOUNT), ("ingested_at", TS))

ENTITY_ADDRESSES = _schema(
    ("address", BIN), ("blockchain", STR), ("entity", STR), ("category", STR), ("added_at", TS))

PROTOCOL_EVENTS = _schema(
    *_ENVELOPE, ("event_name", STR), ("project", STR), ("account", BIN), ("amount", AMOUNT), ("amount0", AMOUNT),
    ("amount1", AMOUNT), ("fee", INT), ("reserve", BIN), ("liquidity_rate", AMOUNT), ("stable_borrow_rate", AMOUNT),
    ("variable_borrow_rate", AMOUNT), ("nft_contract_address", BIN), ("nft_token_id", AMOUNT), ("from_address", BIN),
    ("to_address", BIN), ("price_raw", AMOUNT), ("transfer_id", LONG), ("source_chain_id", LONG),
    ("destination_chain_id", LONG), ("sender", BIN), ("receiver", BIN), ("token_address", BIN), ("proposal_id", LONG),
    ("support", INT), ("votes", AMOUNT), ("start_block", LONG), ("end_block", LONG), ("description", STR),
    ("rollup", STR), ("blob_gas_used", LONG), ("blob_gas_price", AMOUNT), ("ingested_at", TS))

LOGS = _schema(
    *_ENVELOPE, ("topic0", BIN), ("topic1", BIN), ("topic2", BIN), ("topic3", BIN), ("data", BIN), ("ingested_at", TS))

INIT_CALLS = _schema(
    ("tx_hash", BIN), ("blockchain", STR), ("block_time", TS), ("block_number", LONG), ("trace_address", STR),
    ("from_address", BIN), ("to_address", BIN), ("input", BIN), ("success", BOOL))

SCHEMAS: dict[str, T.StructType] = {
    "blocks": BLOCKS,
    "txs": TXS,
    "traces": TRACES,
    "token_transfers": TOKEN_TRANSFERS,
    "pair_swaps": PAIR_SWAPS,
    "pool_swaps": POOL_SWAPS,
    "pools": POOLS,
    "erc20_tokens": ERC20_TOKENS,
    "minute_prices": MINUTE_PRICES,
    "nft_trades": NFT_TRADES,
    "nft_transfer_events": NFT_TRANSFER_EVENTS,
    "lending_events": LENDING_EVENTS,
    "entity_addresses": ENTITY_ADDRESSES,
    "protocol_events": PROTOCOL_EVENTS,
    "logs": LOGS,
    "init_calls": INIT_CALLS,
}

# Event key of every decoded event table.
EVENT_KEY = ["blockchain", "evt_tx_hash", "evt_index"]
