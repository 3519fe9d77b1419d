"""Incremental loads, upserts and streams reproduce the batch results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.plans import incremental, quality
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.batches import BatchTable, NullKeyError
from ledgerlake.sources.tables import Tables
from ledgerlake.streaming import jobs as streams

KEY = ["blockchain", "tx_hash", "evt_index"]


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def rows(df, cols=None):
    cols = cols or sorted(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_batches_update_replays_and_rejects_null_keys(spark):
    table = BatchTable(spark, fresh(spark, "batches"), ["k"], keep_first=("first",))
    b1 = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], "k int, v string, first int")
    b2 = spark.createDataFrame([(2, "c", 20), (3, "d", 20), (3, "e", 25)], "k int, v string, first int")
    table.merge(b1, 1, order="first")
    table.merge(b2, 2, order="first")
    once = rows(table.read(), ["k", "v", "first"])
    table.merge(b2, 2, order="first")
    assert rows(table.read(), ["k", "v", "first"]) == once == [(1, "a", 10), (2, "c", 10), (3, "d", 20)]
    assert table.last_batch() == 2
    with pytest.raises(NullKeyError):
        table.merge(spark.createDataFrame([(None, "x", 1)], "k int, v string, first int"), 3)
    joined = fresh(spark, "joined")
    incremental.compact_files(spark, table.path, joined, partition_by=["batch"])
    assert rows(spark.read.parquet(joined)) == rows(spark.read.parquet(table.path))


def test_hourly_upsert_equals_rebuild_and_survives_restart(spark, root):
    t = Tables(spark, root)
    src = t.token_transfers
    path = fresh(spark, "upsert")
    hours = incremental.arrival_hours(src)
    cut = hours[len(hours) // 2]
    first_half = BatchTable(spark, path, ["blockchain", "evt_tx_hash", "evt_index"],
                              keep_first=("first_ingested_at",))
    incremental.transfer_incremental_upsert(src.filter(F.floor(F.unix_seconds("ingested_at") / 3600) <= cut),
                                            first_half)
    assert first_half.last_batch() == cut
    resumed = BatchTable(spark, path, ["blockchain", "evt_tx_hash", "evt_index"], keep_first=("first_ingested_at",))
    final = incremental.transfer_incremental_upsert(src, resumed)
    expected = (src.groupBy("blockchain", "evt_tx_hash", "evt_index")
                .agg(F.min("ingested_at").alias("first_ingested_at"),
                     *[F.first(c).alias(c) for c in incremental.TRANSFER_COLUMNS
                       if c not in ("blockchain", "evt_tx_hash", "evt_index")]))
    assert rows(final) == rows(expected)


def test_backfill_by_day_equals_base_trades(spark, root):
    t = Tables(spark, root)
    table = BatchTable(spark, fresh(spark, "backfill"), KEY)
    loaded = incremental.base_trades_by_day(t.pair_swaps, t.pool_swaps, t.pools, t.txs, table)
    assert rows(loaded) == rows(jobs.dex_base_trades(spark, root))


def test_incremental_refresh_by_arrival_equals_full_rebuild(spark, root):
    t = Tables(spark, root)
    table = BatchTable(spark, fresh(spark, "refresh"), KEY)
    first = t.pair_swaps.agg(F.min("ingested_at")).first()[0]
    last = t.pair_swaps.unionByName(t.pair_swaps).agg(F.max("ingested_at")).first()[0]
    last = max(last, t.pool_swaps.agg(F.max("ingested_at")).first()[0])
    run_at = first.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    run = 0
    while run_at <= last + dt.timedelta(days=1):
        incremental.refresh_base_trades(t.pair_swaps, t.pool_swaps, t.pools, t.txs, table, run_at, run)
        run_at += dt.timedelta(days=1)
        run += 1
    assert rows(table.read()) == rows(jobs.dex_base_trades(spark, root))


def test_streams_equal_batch(spark, root):
    t = Tables(spark, root)
    base = jobs.dex_base_trades(spark, root)
    out = fresh(spark, "stream")
    trades = streams.stream_dex_base_trades(spark, root, t.pools, t.txs, BatchTable(spark, f"{out}/t", KEY),
                                            f"{out}/c")
    assert rows(trades) == rows(base)
    dedup = streams.stream_transfer_dedup(spark, root, f"{out}/d", f"{out}/dc")
    assert rows(dedup) == rows(t.token_transfers.select(*incremental.TRANSFER_COLUMNS).distinct())
    buckets = streams.stream_gas_minute_buckets(spark, root, f"{out}/g", f"{out}/gc", txs=t.txs)
    batch = (t.txs.groupBy("blockchain", F.date_trunc("minute", "block_time").alias("minute"))
             .agg(F.count("*").alias("tx_count"), F.count(F.when(~F.col("success"), 1)).alias("failed_count"),
                  F.sum("gas_used").alias("gas_used_total"),
                  F.avg(F.col("gas_price").cast("double") / 1e9).alias("avg_gas_price_gwei")))
    assert rows(buckets) == rows(batch)


def test_stream_balances_equal_batch_net(spark, root):
    out = fresh(spark, "balances")
    got = streams.stream_running_balances(spark, root, BatchTable(spark, f"{out}/t", streams.BALANCE_KEY),
                                          f"{out}/c")
    totals = jobs.exact_net_token_totals(spark, root)
    expected = sorted((r.blockchain, bytes(r.contract_address), bytes(r.wallet_address), int(r.net))
                      for r in totals.collect())
    actual = sorted((r.blockchain, bytes(r.contract_address), bytes(r.wallet_address), int(r.balance_raw))
                    for r in got.collect() if not r.overflow)
    overflowed = [r for r in got.collect() if r.overflow]
    assert len(actual) + len(overflowed) == len(expected)
    assert set(actual) <= set(expected)


def test_odd_tables_load(spark):
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    assert jobs.dex_trades(spark, path).count() == jobs.dex_base_trades(spark, path).count()


def test_top_minters_refresh_equals_full_recompute(spark, root):
    from ledgerlake.plans import nft

    mints = jobs.nft_mints(spark, root)
    last = mints.agg(F.max("block_time")).first()[0]
    cut = last - dt.timedelta(days=1)
    table = BatchTable(spark, fresh(spark, "minters"), nft.MINTER_KEY)
    table.merge(nft.nft_top_minters(mints.filter(F.col("block_time") < F.lit(cut))), 1)
    nft.refresh_top_minters(mints, table, cut, 2)
    assert rows(table.read()) == rows(nft.nft_top_minters(mints))


def test_latency_rows_append(spark, root):
    from ledgerlake.plans import prices

    path = fresh(spark, "monitor")
    row = jobs.price_feed_latency(spark, root)
    prices.append_monitoring_row(row.limit(1), path)
    table = prices.append_monitoring_row(row.limit(1), path)
    assert table.count() == 2


def test_first_facts_appended_daily_equal_full_build(spark, root):
    from ledgerlake.plans import network

    txs = Tables(spark, root).txs
    path = fresh(spark, "first_activity")
    first = txs.agg(F.min("block_time")).first()[0]
    last = txs.agg(F.max("block_time")).first()[0]
    until = first.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    stored = None
    while until <= last + dt.timedelta(days=2):
        stored = incremental.refresh_first_facts(spark, path, network.first_activity, txs, "block_time", "first_block_time",
                                                 ["blockchain", "address"], until)
        # Every third run is skipped; the next one makes up for it.
        until += dt.timedelta(days=2 if until.day % 3 == 0 else 1)
    assert rows(stored) == rows(network.first_activity(txs))


def test_trade_table_load_is_partitioned_and_complete(spark, root):
    trades = jobs.dex_trades(spark, root)
    out = fresh(spark, "trades_load")
    loaded = incremental.load_trades(spark, trades, out)
    assert sorted(loaded.columns) == sorted(trades.columns)
    assert rows(loaded) == rows(trades)
    files = loaded.inputFiles()
    assert files and all("/blockchain=" in f and "/block_month=" in f for f in files)


def test_enriched_transfer_refresh_equals_full_build(spark, root):
    from ledgerlake.plans import prices, tokens

    t = Tables(spark, root)
    registry = tokens.token_registry(t.erc20_tokens)
    token_prices, native_prices = prices.token_minute_prices(t.minute_prices), prices.native_minute_prices(t.minute_prices)
    table = BatchTable(spark, fresh(spark, "enriched"), incremental.ENRICHED_KEY,
                         nullable_keys=("evt_index", "trace_address"))
    first = min(t.traces.agg(F.min("block_time")).first()[0], t.token_transfers.agg(F.min("ingested_at")).first()[0])
    last = max(t.traces.agg(F.max("block_time")).first()[0], t.token_transfers.agg(F.max("ingested_at")).first()[0])
    run_at = first.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    run = 0
    while run_at <= last + dt.timedelta(days=1):
        incremental.refresh_transfers_enriched(t.traces, t.token_transfers, t.txs, registry, token_prices,
                                               native_prices, table, run_at, run)
        run_at += dt.timedelta(days=1)
        run += 1
    assert rows(table.read()) == rows(jobs.token_transfers_enriched(spark, root))


def _daily_runs(table, build, first, last, lookback_days=1):
    run_at = first.replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    run = 0
    while run_at <= last + dt.timedelta(days=1):
        incremental.refresh_window(table, build, run_at, run, lookback_days)
        run_at += dt.timedelta(days=1)
        run += 1
    return table.read()


def test_windowed_refreshes_equal_full_builds(spark, root):
    from ledgerlake.plans import dex, network, nft, prices, tokens

    t = Tables(spark, root)
    native = prices.native_minute_prices(t.minute_prices)
    registry = tokens.token_registry(t.erc20_tokens)
    token_prices = prices.token_minute_prices(t.minute_prices)

    lo, hi = t.txs.agg(F.min("block_time"), F.max("block_time")).first()
    fees = _daily_runs(BatchTable(spark, fresh(spark, "fees"), ["blockchain", "tx_hash"]),
                       lambda s, u: network.gas_fees(incremental.between(t.txs, "block_time", s, u), t.blocks, native),
                       lo, hi)
    assert fees.count() == jobs.gas_fees(spark, root).count()
    assert rows(fees.drop("tx_fee_breakdown_raw")) == rows(jobs.gas_fees(spark, root).drop("tx_fee_breakdown_raw"))

    lo, hi = t.nft_trades.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    enriched = _daily_runs(
        BatchTable(spark, fresh(spark, "nft"), ["blockchain", "tx_hash", "sub_tx_trade_id"]),
        lambda s, u: nft.nft_trades_enriched(incremental.between(t.nft_trades, "ingested_at", s, u), registry,
                                             token_prices, native), lo, hi)
    assert rows(enriched) == rows(jobs.nft_trades_enriched(spark, root))

    trades = jobs.dex_trades(spark, root)
    lo, hi = trades.agg(F.min("block_time"), F.max("block_time")).first()
    hourly = _daily_runs(
        BatchTable(spark, fresh(spark, "hourly"), ["hour", "blockchain", "contract_address"]),
        lambda s, u: dex.dex_hourly_implied_prices(incremental.between(trades, "block_time", s, u)), lo, hi, 7)
    full = jobs.dex_hourly_implied_prices(spark, root)
    assert rows(hourly.select("hour", "blockchain", "contract_address", "sample_size")) == \
        rows(full.select("hour", "blockchain", "contract_address", "sample_size"))


def test_first_facts_are_stored_once(spark, root):
    path = fresh(spark, "first_funded_by")
    once = rows(jobs.first_funded_by(spark, root, path))
    assert once and rows(jobs.first_funded_by(spark, root, path)) == once


def test_sketches_of_earlier_runs_are_merged(spark, root):
    path = fresh(spark, "sketches")
    # Merging sketches involves chance, so the medians over all days may differ slightly.
    exact = ["day", "blockchain", "symbol", "n", "p25", "p50", "p75"]
    once = rows(jobs.price_quantile_sketches(spark, root, path), exact)
    assert once and rows(jobs.price_quantile_sketches(spark, root, path), exact) == once
    stored = spark.read.parquet(path)
    assert dict(stored.dtypes)["sketch"] == "binary"


def test_empty_trade_table_is_loaded(spark, root):
    trades = jobs.dex_trades(spark, root)
    loaded = incremental.load_trades(spark, trades.limit(0), fresh(spark, "no_trades"))
    assert loaded.columns == trades.columns and loaded.isEmpty()


def test_swaps_told_from_transfers_are_the_decoded_ones(spark, root):
    base, swaps = jobs.dex_base_trades(spark, root), jobs.dex_swaps_from_transfers(spark, root)
    columns = ["blockchain", "tx_hash", "project_contract_address", "token_bought_address", "token_bought_amount_raw",
               "token_sold_address", "token_sold_amount_raw"]
    assert rows(base.select(*columns)) == rows(swaps.select(*columns))
    one = base.select("tx_hash").first().tx_hash
    wrong = base.withColumn("token_sold_amount_raw", F.when(F.col("tx_hash") == F.lit(bytes(one)), 1).otherwise(F.col("token_sold_amount_raw")).cast("decimal(38,0)"))
    found = quality.trades_without_transfers(wrong, swaps).collect()
    assert quality.trades_without_transfers(base, swaps).isEmpty()
    assert {bytes(r.tx_hash) for r in found} == {bytes(one)}
