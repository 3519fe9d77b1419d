"""Cases in which a stored table could lose or revert rows, with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.plans import entities, incremental
from ledgerlake.session import run_folder
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.tables import SchemaMismatch, check_schema


def batch(spark, *rows):
    return spark.createDataFrame(rows, "k int, v string")


def content(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_late_and_repeated_batches(spark):
    table = BatchTable(spark, run_folder(spark, "batches"), ["k"])
    table.merge(batch(spark, (1, "a2"), (2, "b2")), 2)
    table.merge(batch(spark, (1, "a5")), 5)
    assert table.last_batch() == 5
    table.merge(batch(spark, (1, "a4"), (2, "b4"), (3, "c4")), 4)  # late: newer than batch 2, older than 5
    assert content(table) == [(1, "a5"), (2, "b4"), (3, "c4")]
    table.merge(batch(spark, (1, "a5 corrected")), 5)
    table.merge(batch(spark, (4, "d10")), 10)
    table.merge(batch(spark).limit(0), 11)
    assert content(table) == [(1, "a5 corrected"), (2, "b4"), (3, "c4"), (4, "d10")]
    assert table.last_batch() == 11


def test_a_corrected_rerun_always_wins(spark):
    table = BatchTable(spark, run_folder(spark, "batches"), ["k"])
    for value in "abcdef":
        table.merge(batch(spark, (1, value)), 1)
        assert content(table) == [(1, value)]


def test_every_file_is_checked(spark):
    path = run_folder(spark, "drift")
    good = spark.createDataFrame([(1, "x")], "k int, v string")
    good.write.mode("append").parquet(path)
    check_schema(spark, path, good.schema)
    good.select("k").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, good.schema)


def test_partitioned_compaction_sizes_files_by_partition(spark):
    src, dst = run_folder(spark, "small"), run_folder(spark, "large")
    df = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"),
                                    F.when(F.col("id") < 30_000, "big").otherwise(F.concat(F.lit("p"), F.col("id") % 5)).alias("p"))
    df.repartition(20).write.parquet(src)
    size = incremental.stored_bytes(spark, src)
    out = incremental.compact_files(spark, src, dst, target_bytes=size // 8, partition_by=["p"])
    assert out.count() == 40_000
    files = {r.p: r.n for r in out.select("p", F.input_file_name().alias("f")).groupBy("p").agg(F.countDistinct("f").alias("n")).collect()}
    assert files.pop("big") in (6, 7) and set(files.values()) == {1}


def test_watchlist_equals_filtered_daily_balances(spark):
    root = data_dir("sf0.001")
    found = jobs.watchlist_daily_balances(spark, root)
    watched = spark.read.parquet(f"{root}/entity_addresses.parquet").select("blockchain", F.col("address").alias("wallet_address"))
    whole = jobs.daily_balances(spark, root).where(
        (F.col("day") >= dt.date(2024, 3, 7)) & (F.col("token_standard").eqNullSafe("native") | F.col("symbol").isin("USDX", "WNAT", "DUSD", "WBTX")))
    expected = whole.join(watched.distinct(), ["blockchain", "wallet_address"], "left_semi")
    key = lambda df: sorted(map(str, df.select("blockchain", "day", "wallet_address", "contract_address", "balance_raw", "balance_usd").collect()))
    assert key(found) == key(expected) and key(found)


def test_entity_flows(spark):
    listed = spark.createDataFrame([("e", b"1", " Acme", "exchange", 1), ("e", b"1", "OLD", "dao", 0), ("e", b"2", "ACME", "exchange", 1),
                                    ("e", b"3", "Vault", "dao", 1)], "blockchain string, address binary, entity string, category string, added_at int")
    rows = [(b"1", b"9", 5.0, 10.0), (b"9", b"2", 2.0, None), (b"1", b"2", 7.0, 7.0), (b"3", b"1", 1.0, 3.0), (b"8", b"9", 4.0, 4.0)]
    sent = spark.createDataFrame([("e", dt.date(2024, 3, 4), "erc20", b"t", "T", *r) for r in rows],
                                 "blockchain string, block_date date, token_standard string, contract_address binary, symbol string, "
                                 "from_address binary, to_address binary, amount double, amount_usd double")
    found = {r.entity: (r.category, r.transfers, r.inflow, r.outflow, r.inflow_usd, r.outflow_usd, r.net_usd)
             for r in entities.entity_flows(sent, entities.entity_of_address(listed)).collect()}
    assert found == {"acme": ("exchange", 3, 3.0, -5.0, 3.0, -10.0, -7.0), "vault": ("dao", 1, 0.0, -1.0, 0.0, -3.0, -3.0)}
