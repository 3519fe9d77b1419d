"""Plan shape of every batch job, and laws the outputs must obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs

# Jobs that write tables or run streams while they are built; their plans are covered elsewhere.
WRITING_JOBS = {"transfer_ingest_validated", "transfer_incremental_upsert", "dex_trades_backfill_by_day",
                "stream_transfer_dedup", "stream_gas_minute_buckets", "stream_priced_transfers",
                "stream_running_balances", "stream_dex_base_trades", "label_catalog",
                "publish_sector_tables"}
BATCH_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                    and n not in WRITING_JOBS and getattr(jobs, n).__module__ == "ledgerlake.jobs")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_products(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_raw_scans_prune_columns(spark):
    df = jobs.gas_price_minute_stats(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<blockchain:string,block_time:timestamp,gas_price:decimal(38,0)>" in plan or \
        "struct<blockchain:string,block_time:timestamp,gas_price:decimal(38,0)>" in plan


def test_signed_legs_sum_to_zero(spark):
    legs = jobs.transfer_signed_legs(spark, data_dir("sf0.01"))
    per_transfer = legs.groupBy("blockchain", "tx_hash", "evt_index", "trace_address").agg(
        F.sum("amount_raw").alias("s"), F.count("*").alias("n"))
    assert per_transfer.filter((F.col("s") != 0) | (F.col("n") != 2)).count() == 0
    per_token = legs.groupBy("blockchain", "token_standard", "contract_address").agg(F.sum("amount_raw").alias("s"))
    assert per_token.filter(F.col("s") != 0).count() == 0


def test_enrichment_keeps_row_count(spark):
    root = data_dir("sf0.01")
    assert jobs.dex_trades(spark, root).count() == jobs.dex_base_trades(spark, root).count()
    nft = jobs.nft_trades_enriched(spark, root)
    assert nft.count() == nft.select("blockchain", "tx_hash", "sub_tx_trade_id").distinct().count()


def test_label_catalog_is_the_sum_of_its_parts(spark):
    root = data_dir("sf0.01")
    parts = ["trader_age_labels", "trader_frequency_labels", "trader_average_value_labels",
             "trader_dex_diversity_labels", "top_volume_trader_labels", "bot_sender_labels", "bot_contract_labels",
             "arbitrage_trader_labels", "sandwich_attacker_labels", "trader_status_labels"]
    assert jobs.label_catalog(spark, root).count() == sum(getattr(jobs, p)(spark, root).count() for p in parts)


def test_registry_is_one_row_per_token(spark):
    reg = jobs.token_registry(spark, data_dir("odd"))
    assert reg.count() == reg.select("blockchain", "contract_address").distinct().count()


def test_distributed_rank_equals_window_rank(spark):
    from pyspark.sql import Window

    from ledgerlake.operators.running import distributed_rank

    rows = [("a", v) for v in [5, 3, 3, 9, 1, 9, 9, 2]] + [("b", v) for v in [1, 1, 4]] + [(None, 7), (None, 7)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = distributed_rank(df, ["k"], ["v"], F.floor(F.col("v") / 3), descending=True)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_daily_summaries_add_up(spark):
    root = data_dir("sf0.01")
    mev = jobs.mev_daily_summary(spark, root).agg(
        F.sum("trades").alias("t"), F.sum("sandwich_legs").alias("s"), F.sum("victim_trades").alias("v"),
        F.sum("arbitrage_trades").alias("a")).first()
    assert mev.t == jobs.dex_trades(spark, root).count()
    assert mev.s == jobs.dex_sandwiches(spark, root).count()
    assert mev.v == jobs.dex_sandwich_victims(spark, root).select("blockchain", "tx_hash", "evt_index").distinct().count()
    assert mev.a == jobs.dex_atomic_arbitrages(spark, root).count()
    wash = jobs.nft_wash_volume_daily(spark, root).agg(F.sum("trades").alias("t"), F.sum("wash_trades").alias("w")).first()
    flags = jobs.nft_wash_trades(spark, root)
    assert wash.t == flags.count() and wash.w == flags.filter("is_wash_trade").count()


def test_distributed_next_equals_lead(spark):
    from pyspark.sql import Window

    from ledgerlake.operators.running import distributed_next

    rows = [("a", i, i * 10) for i in (1, 2, 5, 6, 7, 20, 21, 40)] + [("b", 3, 1)] + [(None, 1, 5), (None, 9, 6)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = distributed_next(df, ["k"], "o", "v", "nxt", F.floor(F.col("o") / 5))
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.select("k", "o", "v", "nxt").collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
