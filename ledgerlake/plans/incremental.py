"""Incremental refresh, day-by-day backfill, validated ingest and file compaction.

Batches are chosen by arrival time (``ingested_at``) where events can arrive
late, so a late event lands in the batch of its arrival and still merges onto
its key; day slices of a backfill are chosen by event time and bounded to
their day. Every batch commits on its own, and a restart resumes after the
newest committed one.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql import types as T

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans import dex
from ledgerlake.sources.batches import BatchTable, NullKeyError
from ledgerlake.sources.schemas import EVENT_KEY
from ledgerlake.sources.tables import check_schema, table_path

TRANSFER_COLUMNS = ["contract_address", "blockchain", "evt_tx_hash", "evt_index", "evt_block_time",
                    "evt_block_number", "from_address", "to_address", "value"]


def lookback_start(as_of: dt.datetime, days: int = 1) -> dt.datetime:
    """Start of the refresh window: midnight ``days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    return start.replace(hour=0, minute=0, second=0, microsecond=0)


def arrival_hours(df: DataFrame, col: str = "ingested_at") -> list[int]:
    """The distinct arrival hours (epoch hours) present, in order: the batch schedule."""
    hours = df.select(F.floor(F.unix_seconds(F.col(col)) / 3600).alias("h")).distinct().orderBy("h")
    return [int(r.h) for r in hours.collect()]


def transfer_incremental_upsert(token_transfers: DataFrame, table: BatchTable) -> DataFrame:
    """Merge hourly arrival batches of transfer events into ``table``; return the final table.

    Batch ``h`` holds the rows that arrived in epoch hour ``h``. Each batch is
    committed before the next starts, so a restart continues after the newest
    committed hour, and replaying a committed hour changes nothing. The
    target keeps the earliest arrival of each key as ``first_ingested_at``.
    """
    src = token_transfers.withColumn("_hour", F.floor(F.unix_seconds("ingested_at") / 3600))
    schedule = (src.groupBy("_hour").agg(F.max(table.null_key().cast("int")).alias("_bad"))
                .orderBy("_hour").collect())
    done = table.last_batch()
    for row in schedule:
        hour = int(row["_hour"])
        if done is not None and hour <= done:
            continue
        if row["_bad"]:
            raise NullKeyError(f"arrival batch {hour} has NULL key values; stopping before it")
        start = dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc)
        # A range of the stored column reaches the scan, so a batch costs what it holds.
        batch = (src.filter((F.col("ingested_at") >= F.lit(start))
                            & (F.col("ingested_at") < F.lit(start + dt.timedelta(hours=1))))
                 .select(*TRANSFER_COLUMNS, F.col("ingested_at").alias("first_ingested_at")))
        table.merge(batch, hour, order="first_ingested_at", keys_checked=True)
    return table.read()


def base_trades_by_day(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame,
                       txs: DataFrame, table: BatchTable) -> DataFrame:
    """Backfill base trades one UTC day of event time at a time; return the loaded table.

    Each slice reads only its own day of swap events (and of transactions),
    and commits as batch ``day number``; a restart starts at the first
    uncommitted day.
    """
    bounds = (pair_swaps.select("evt_block_time").unionByName(pool_swaps.select("evt_block_time"))
              .agg(F.to_date(F.min("evt_block_time")).alias("lo"), F.to_date(F.max("evt_block_time")).alias("hi")).first())
    if bounds.lo is None:
        raise ValueError("no swap events to backfill")
    first, last = bounds.lo, bounds.hi  # days of the session's time zone, UTC, wherever the driver runs
    done = table.last_batch()
    day = first
    while day <= last:
        number = (day - dt.date(1970, 1, 1)).days
        if done is None or number > done:
            start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
            end = start + dt.timedelta(days=1)

            def bounded(df: DataFrame, col: str) -> DataFrame:
                return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))

            trades = dex.dex_base_trades(bounded(pair_swaps, "evt_block_time"),
                                         bounded(pool_swaps, "evt_block_time"), pools,
                                         bounded(txs, "block_time"))
            table.merge(trades, number)
        day += dt.timedelta(days=1)
    return table.read()


def refresh_base_trades(pair_swaps: DataFrame, pool_swaps: DataFrame, pools: DataFrame, txs: DataFrame,
                        table: BatchTable, run_at: dt.datetime, run_id: int,
                        lookback_days: int = 1) -> None:
    """One incremental refresh: rebuild base trades of events that arrived in the lookback window.

    The window is on arrival time, so events that arrive days late are still
    merged; the upsert on the trade key makes overlapping windows harmless.
    """
    since = lookback_start(run_at, lookback_days)

    def recent(df: DataFrame) -> DataFrame:
        return df.filter((F.col("ingested_at") >= F.lit(since)) & (F.col("ingested_at") < F.lit(run_at)))

    trades = dex.dex_base_trades(recent(pair_swaps), recent(pool_swaps), pools, txs)
    table.merge(trades, run_id)


# ---------------------------------------------------------------- validated ingest

def transfer_rules() -> dict:
    """Row checks of raw transfer events: rule name to a condition that is true when broken."""
    return {
        "blockchain_value": ~F.coalesce(F.col("blockchain").isin("ethereum", "base"), F.lit(False)),
        "contract_address_length": F.coalesce(F.length("contract_address") != 20, F.lit(True)),
        "from_address_length": F.coalesce(F.length("from_address") != 20, F.lit(True)),
        "to_address_length": F.coalesce(F.length("to_address") != 20, F.lit(True)),
        "evt_tx_hash_length": F.coalesce(F.length("evt_tx_hash") != 32, F.lit(True)),
        "evt_index_negative": F.coalesce(F.col("evt_index") < 0, F.lit(True)),
        "value_negative": F.coalesce(F.col("value") < 0, F.lit(True)),
    }


def validate_transfers(raw: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the row checks each row breaks (NULLs break all)."""
    null_any = F.lit(False)
    for c in raw.columns:
        null_any = null_any | F.col(c).isNull()
    checks = [F.when(cond, F.lit(name)) for name, cond in transfer_rules().items()]
    checks.append(F.when(null_any, F.lit("null_field")))
    return raw.withColumn("failed_rules", F.array_compact(F.array(*checks)))


def clean_transfers(validated: DataFrame) -> DataFrame:
    """One clean row per event key: earliest arrival wins, then the smallest value."""
    ok = validated.filter(F.size("failed_rules") == 0)
    order = F.struct("ingested_at", "value")
    row = F.struct(*[F.col(c) for c in TRANSFER_COLUMNS if c not in EVENT_KEY])
    return (ok.groupBy(*EVENT_KEY).agg(F.min_by(row, order).alias("_r"))
            .select(*EVENT_KEY, "_r.*").select(*TRANSFER_COLUMNS))


def ingest_transfers(spark: SparkSession, root: str, schema: T.StructType, out: str) -> DataFrame:
    """Load raw transfer files under ``schema``, quarantine bad rows, store clean ones.

    The load fails when the files do not carry the declared schema. Rows that
    break a rule go, with the rules they break, to ``<out>/quarantine``; clean
    rows go to ``<out>/clean`` partitioned by blockchain and event day.
    """
    path = table_path(root, "token_transfers")
    check_schema(spark, path, schema)
    validated = validate_transfers(spark.read.schema(schema).parquet(path))
    (validated.filter(F.size("failed_rules") > 0)
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    clean = clean_transfers(validated).withColumn("evt_block_date", F.to_date("evt_block_time"))
    clean.write.mode("errorifexists").partitionBy("blockchain", "evt_block_date").parquet(f"{out}/clean")
    return (spark.read.parquet(f"{out}/clean").select(*TRANSFER_COLUMNS))


# ---------------------------------------------------------------- compaction

TARGET_FILE_BYTES = 128 * 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = TARGET_FILE_BYTES,
                  partition_by: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Rewrite the Parquet table at ``src`` into ``dst`` with files near ``target_bytes``.

    Rows are unchanged (repeats kept). The file count is the stored size over
    the target, rounded up, spread evenly; with ``partition_by`` every partition
    value gets its own count by its share of the rows. ``dst`` is a new folder
    committed as a whole, so readers switching to it never see a mix of old and
    new files. A partitioned table without rows has no file to read ``schema`` from.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(src)
    size = stored_bytes(spark, src) / target_bytes
    if partition_by:
        rows = df.groupBy(*partition_by).agg(F.count("*").alias("_rows"))
        total = max(1, df.count())
        files = rows.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by],
                            F.ceil(F.col("_rows") * F.lit(size / total)).alias("_files"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in partition_by])
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_files"))
        tasks = max(1, math.ceil(size)) + rows.count()
        out = df.join(broadcast_if_small(files), same).withColumn("_salt", salt).repartition(
            tasks, *[F.col(c) for c in partition_by], "_salt").select(*df.columns)
        out.write.mode("errorifexists").partitionBy(*partition_by).parquet(dst)
    else:
        df.repartition(max(1, math.ceil(size))).write.mode("errorifexists").parquet(dst)
    return reader.parquet(dst)


# ---------------------------------------------------------------- append-only facts

def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if it has been committed, else None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(path)


def append_new(spark: SparkSession, path: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Append the rows of ``batch`` whose key is not stored yet; stored rows never change.

    The anti-join against the stored keys is the only read of the target;
    the write is an append of new files, so nothing is rewritten.
    """
    stored = stored_or_none(spark, path)
    if stored is not None:
        known = stored.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
        batch = batch.join(known, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys]), "left_anti")
    batch.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def refresh_first_facts(spark: SparkSession, path: str, compute, source: DataFrame, time_col: str, fact_time: str,
                        keys: list[str], until: dt.datetime | None = None) -> DataFrame:
    """One run of an append-only first-seen table at ``path`` over the source rows before ``until`` (null: all).

    ``compute`` turns source rows into one first-seen row per key, with its time
    in ``fact_time``. The first run reads all history. Later ones read from the
    day before the newest stored fact: earlier rows hold stored keys only, and a
    key that is new since then has its first row there. A skipped or repeated
    run therefore does no harm.
    """
    stored = stored_or_none(spark, path)
    newest = None if stored is None else stored.agg(F.max(fact_time)).first()[0]
    rows = source if until is None else source.filter(F.col(time_col) < F.lit(until))
    if newest is not None:
        rows = rows.filter(F.col(time_col) >= F.date_sub(F.to_date(F.lit(newest)), 1).cast("timestamp"))
    return append_new(spark, path, compute(rows), keys)


# ---------------------------------------------------------------- partitioned trade table

TRADE_PARTITIONS = ["blockchain", "block_month"]


def write_trades(trades: DataFrame, path: str) -> DataFrame:
    """Write trades partitioned by chain and month to the new folder ``path`` and read them back."""
    trades.write.mode("errorifexists").partitionBy(*TRADE_PARTITIONS).parquet(path)
    return trades.sparkSession.read.schema(trades.schema).parquet(path).select(*trades.columns)


def load_trades(spark: SparkSession, trades: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write enriched trades partitioned by chain and month, then compact the partitions' files.

    The first write goes to ``<path>/load``; compaction rewrites it into
    ``<path>/compacted`` with files near ``target_bytes``, and readers use the
    compacted folder once it is committed.
    """
    write_trades(trades, f"{path}/load")
    return compact_files(spark, f"{path}/load", f"{path}/compacted", target_bytes, partition_by=TRADE_PARTITIONS,
                         schema=trades.schema).select(*trades.columns)


# Key of the priced transfer table; native rows have no event index, token rows no trace path.
ENRICHED_KEY = ["blockchain", "tx_hash", "evt_index", "trace_address"]


def refresh_transfers_enriched(traces: DataFrame, token_transfers: DataFrame, txs: DataFrame,
                               registry: DataFrame, token_prices: DataFrame, native_prices: DataFrame,
                               table: BatchTable, run_at: dt.datetime, run_id: int,
                               lookback_days: int = 1) -> None:
    """One incremental refresh of the priced transfer table, upserted on its key.

    Token events are chosen by arrival time, so late events still merge;
    native moves come from traces, which carry no arrival time, and are chosen
    by block time. Both windows reach back ``lookback_days`` to midnight.
    """
    from ledgerlake.plans import transfers

    since = lookback_start(run_at, lookback_days)
    recent_events = token_transfers.filter((F.col("ingested_at") >= F.lit(since)) & (F.col("ingested_at") < F.lit(run_at)))
    recent_traces = traces.filter((F.col("block_time") >= F.lit(since)) & (F.col("block_time") < F.lit(run_at)))
    batch = transfers.token_transfers_enriched(recent_traces, recent_events, txs, registry, token_prices, native_prices)
    table.merge(batch, run_id)


def refresh_window(table: BatchTable, build, run_at: dt.datetime, run_id: int, lookback_days: int = 1) -> None:
    """One refresh: ``build(since, until)`` recomputes the rows of the lookback window; they are upserted.

    ``since`` is midnight ``lookback_days`` before ``run_at`` and ``until`` is
    ``run_at``; the builder chooses which time column bounds its sources
    (arrival time for late-arriving events, event time otherwise).
    """
    table.merge(build(lookback_start(run_at, lookback_days), run_at), run_id)


def between(df: DataFrame, col: str, since: dt.datetime, until: dt.datetime) -> DataFrame:
    return df.filter((F.col(col) >= F.lit(since)) & (F.col(col) < F.lit(until)))
