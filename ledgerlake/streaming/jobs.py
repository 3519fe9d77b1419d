"""Structured Streaming refresh of the batch tables.

Sources are the raw tables read as file streams in arrival (file) order;
dimension tables (pools, transactions, token metadata, prices) are static.
Every query checkpoints under a folder the caller names, so a restart resumes
from the last committed micro-batch. Keyed results are written through
``foreachBatch`` into a ``BatchTable`` (one partition per micro-batch, numbered by
epoch id), which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.amounts import limbs_to_amount, signed_limbs
from ledgerlake.plans import dex
from ledgerlake.plans.incremental import TRANSFER_COLUMNS
from ledgerlake.plans.prices import price_at_minute
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.sources.batches import BatchTable
from ledgerlake.sources.schemas import EVENT_KEY, SCHEMAS
from ledgerlake.sources.tables import table_path

# Lateness allowed for transfer events (longer than any observed delay).
TRANSFER_DELAY = "3 days"
# Lateness allowed for transactions, which arrive in time order.
TX_DELAY = "10 minutes"
USD_CAP = 25_000_000_000.0


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Raw table ``name`` as a file stream with its declared schema.

    The path is given as a glob, so a table stored as one file or as a folder
    of arriving files streams the same way.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(root, name) + "*")


def _drain(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def dedup_transfers(stream: DataFrame) -> DataFrame:
    """First delivery of each transfer event; state expires 3 days behind the watermark."""
    return (stream.withWatermark("evt_block_time", TRANSFER_DELAY)
            .dropDuplicatesWithinWatermark(EVENT_KEY))


def stream_transfer_dedup(spark: SparkSession, root: str, out: str, checkpoint: str) -> DataFrame:
    """Deduplicated transfer events, appended exactly once to the Parquet sink ``out``."""
    d = dedup_transfers(stream_table(spark, root, "token_transfers")).select(*TRANSFER_COLUMNS)
    _drain(d.writeStream.format("parquet").option("path", out)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(out)


def gas_minute_buckets(stream: DataFrame) -> DataFrame:
    """Tumbling one-minute buckets per chain, closed once the watermark passes them."""
    return (stream.withWatermark("block_time", TX_DELAY)
            .groupBy("blockchain", F.window("block_time", "1 minute"))
            .agg(F.count("*").alias("tx_count"),
                 F.count(F.when(~F.col("success"), 1)).alias("failed_count"),
                 F.sum("gas_used").alias("gas_used_total"),
                 F.avg(F.col("gas_price").cast("double") / 1e9).alias("avg_gas_price_gwei"))
            .select("blockchain", F.col("window.start").alias("minute"), "tx_count", "failed_count",
                    "gas_used_total", "avg_gas_price_gwei"))


def stream_gas_minute_buckets(spark: SparkSession, root: str, out: str, checkpoint: str,
                              txs: DataFrame | None = None) -> DataFrame:
    """Minute buckets appended once each, after the watermark passes the minute.

    The input here is finite: when it is drained, the minutes still inside
    the lateness allowance are closed by aggregating the rows after the final
    watermark in batch (``txs``, the same table read statically).
    """
    q = _drain(gas_minute_buckets(stream_table(spark, root, "txs")).writeStream.outputMode("append")
               .format("parquet").option("path", out).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    emitted = spark.read.parquet(out)
    marks = [p["eventTime"].get("watermark") for p in q.recentProgress if p.get("eventTime")]
    marks = [m for m in marks if m]
    if txs is None:
        return emitted
    tail = txs
    if marks:
        watermark = F.to_timestamp(F.lit(max(marks).replace("T", " ").rstrip("Z")))
        tail = txs.filter(F.date_trunc("minute", "block_time") + F.expr("INTERVAL 1 MINUTE") > watermark)
    closing = (tail.groupBy("blockchain", F.date_trunc("minute", "block_time").alias("minute"))
               .agg(F.count("*").alias("tx_count"), F.count(F.when(~F.col("success"), 1)).alias("failed_count"),
                    F.sum("gas_used").alias("gas_used_total"),
                    F.avg(F.col("gas_price").cast("double") / 1e9).alias("avg_gas_price_gwei")))
    closing = closing.join(emitted.select("blockchain", "minute"), ["blockchain", "minute"], "left_anti")
    return emitted.unionByName(closing)


def stream_priced_transfers(spark: SparkSession, root: str, registry: DataFrame, token_prices: DataFrame,
                            out: str, checkpoint: str) -> DataFrame:
    """Deduplicated transfers priced against static token metadata and minute prices."""
    d = dedup_transfers(stream_table(spark, root, "token_transfers"))
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"), F.col("contract_address").alias("_ra"),
                                             "symbol", "decimals"))
    d = d.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("contract_address") == F.col("_ra")), "left")
    d = d.withColumn("amount", F.col("value").cast("double") / F.pow(F.lit(10.0), F.col("decimals")))
    d = price_at_minute(d, token_prices, chain="blockchain", token="contract_address",
                        time="evt_block_time", out="_price")
    usd = F.col("amount") * F.col("_price")
    d = d.select("blockchain", "evt_tx_hash", "evt_index", "contract_address", "evt_block_time", "symbol",
                 "amount", F.when(usd < USD_CAP, usd).alias("amount_usd"))
    _drain(d.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    return spark.read.parquet(out)


BALANCE_KEY = ["blockchain", "contract_address", "wallet_address"]


def stream_running_balances(spark: SparkSession, root: str, table: BatchTable, checkpoint: str) -> DataFrame:
    """Per-wallet token balances kept in streaming state; changed balances upserted per micro-batch.

    Sums are carried as base-10^12 limbs, so the state never overflows; a
    balance needing more than 38 digits is reported NULL with ``overflow``.
    """
    d = dedup_transfers(stream_table(spark, root, "token_transfers"))
    legs = d.select("blockchain", "contract_address", "evt_block_time", F.explode(F.array(
        F.struct(F.col("to_address").alias("wallet_address"), F.lit(False).alias("neg")),
        F.struct(F.col("from_address").alias("wallet_address"), F.lit(True).alias("neg")))).alias("_l"),
        "value").select("blockchain", "contract_address", "evt_block_time", "_l.*", "value")
    h, m, lo = signed_limbs(F.col("value"), F.col("neg"))
    legs = legs.select(*BALANCE_KEY, "evt_block_time", h.alias("h"), m.alias("m"), lo.alias("l"))
    state = legs.groupBy(*BALANCE_KEY).agg(F.sum("h").alias("h"), F.sum("m").alias("m"), F.sum("l").alias("l"),
                                           F.max("evt_block_time").alias("last_block_time"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        bal = limbs_to_amount(F.col("h"), F.col("m"), F.col("l"))
        table.merge(batch.select(*BALANCE_KEY, bal.alias("balance_raw"), "last_block_time",
                                 bal.isNull().alias("overflow")), epoch)

    _drain(state.writeStream.outputMode("update").foreachBatch(upsert)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return table.read()


def stream_dex_base_trades(spark: SparkSession, root: str, pools: DataFrame, txs: DataFrame,
                           table: BatchTable, checkpoint: str) -> DataFrame:
    """Swap streams turned into base trades per micro-batch and upserted on the trade key."""
    legs = (dex.pair_swap_legs(stream_table(spark, root, "pair_swaps"))
            .unionByName(dex.pool_swap_legs(stream_table(spark, root, "pool_swaps"))))

    def upsert(batch: DataFrame, epoch: int) -> None:
        trades = dex.base_trades_from_legs(dex.resolve_legs(batch, pools), txs)
        table.merge(trades.select(*dex.BASE_TRADE_COLUMNS), epoch)

    _drain(legs.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    return table.read()
