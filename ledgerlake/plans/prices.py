"""USD price series: lookups used by enrichment jobs, and the price tables.

Minute prices are keyed by (blockchain, contract_address, minute); native-coin
rows have NULL chain and address and symbol ``NAT``. A price series is
(blockchain, contract_address, symbol, decimals) with NULLs matching NULLs, so
series work groups and windows on those columns directly (Spark groups NULLs
together) rather than joining on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["blockchain", "contract_address", "symbol", "decimals"]
NATIVE_SYMBOL = "NAT"
# Chains whose native coin is priced by the chainless NAT rows.
CHAINS = ("ethereum", "base")


def _avg_distinct(col: str) -> Column:
    return F.expr(f"avg(DISTINCT {col})")


def token_minute_prices(minute_prices: DataFrame) -> DataFrame:
    """Price per (blockchain, contract_address, minute); distinct prices averaged."""
    return (minute_prices
            .filter(F.col("blockchain").isNotNull() & F.col("contract_address").isNotNull())
            .groupBy("blockchain", "contract_address", "minute")
            .agg(_avg_distinct("price").alias("price")))


def native_minute_prices(minute_prices: DataFrame) -> DataFrame:
    """Native-coin price per minute from the chainless NAT rows."""
    return (minute_prices
            .filter(F.col("blockchain").isNull() & F.col("contract_address").isNull()
                    & (F.col("symbol") == NATIVE_SYMBOL))
            .groupBy("minute").agg(_avg_distinct("price").alias("price")))


def price_at_minute(facts: DataFrame, token_prices: DataFrame, *, chain: str, token: str,
                    time: str, out: str) -> DataFrame:
    """Left-join the token price at ``date_trunc('minute', time)`` into ``out``.

    An equi-join on the truncated minute: no fallback to earlier minutes.
    Prices are a large fact-like table, so this is left to a shuffle join.
    """
    p = token_prices.select(F.col("blockchain").alias("_pc"), F.col("contract_address").alias("_pa"),
                            F.col("minute").alias("_pm"), F.col("price").alias(out))
    return (facts.withColumn("_minute", F.date_trunc("minute", F.col(time)))
            .join(p, (F.col(chain) == F.col("_pc")) & (F.col(token) == F.col("_pa"))
                  & (F.col("_minute") == F.col("_pm")), "left")
            .drop("_pc", "_pa", "_pm", "_minute"))


def native_price_at_minute(facts: DataFrame, native_prices: DataFrame, *, time: str,
                           out: str) -> DataFrame:
    p = native_prices.select(F.col("minute").alias("_pm"), F.col("price").alias(out))
    return (facts.withColumn("_minute", F.date_trunc("minute", F.col(time)))
            .join(p, F.col("_minute") == F.col("_pm"), "left")
            .drop("_pm", "_minute"))


def series_minutes(minute_prices: DataFrame) -> DataFrame:
    """One row per series and minute; identical repeats once, distinct prices averaged."""
    return minute_prices.groupBy(*SERIES, "minute").agg(_avg_distinct("price").alias("price"))


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def price_daily_ohlc(minute_prices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily mean, open, high, low and close per series, for days before ``as_of``'s day."""
    s = series_minutes(minute_prices).withColumn("day", F.to_date("minute"))
    s = s.filter(F.col("day") < F.to_date(_ts(as_of)))
    return (s.groupBy("day", *SERIES).agg(
        F.avg("price").alias("price"),
        F.min_by("price", "minute").alias("price_open"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.max_by("price", "minute").alias("price_close"))
        .select("day", *SERIES, "price", "price_open", "price_high", "price_low", "price_close"))


def price_forward_fill(minute_prices: DataFrame, as_of: dt.datetime,
                       horizon: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Minute prices, with every minute of the last ``horizon`` filled per active series.

    Minutes up to ``as_of - horizon`` pass through. A series with a row at or
    after ``as_of - horizon`` gets one row per minute from that first row (or
    the horizon start) through ``as_of``, carrying its latest price forward.
    The spine is at most ``horizon`` minutes per series, and the carry is a
    window over one series.
    """
    start = as_of - horizon
    s = series_minutes(minute_prices)
    settled = s.filter(F.col("minute") <= F.lit(start))
    recent = s.filter((F.col("minute") >= F.lit(start)) & (F.col("minute") <= F.lit(as_of)))
    spine = (recent.groupBy(*SERIES).agg(F.min("minute").alias("_first"))
             .select(*SERIES, F.explode(F.sequence(
                 F.greatest(F.col("_first"), F.lit(start + dt.timedelta(minutes=1))),
                 F.lit(as_of), F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
             .withColumn("price", F.lit(None).cast("double")))
    merged = (recent.unionByName(spine).groupBy(*SERIES, "minute")
              .agg(F.max("price").alias("price")))
    w = (Window.partitionBy(*SERIES).orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (merged.withColumn("price", F.last("price", ignorenulls=True).over(w))
              .filter(F.col("minute") > F.lit(start)))
    return settled.unionByName(filled).select("minute", *SERIES, "price")


def price_latest(minute_prices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest minute and price per series at or before ``as_of``."""
    s = series_minutes(minute_prices).filter(F.col("minute") <= F.lit(as_of))
    return (s.groupBy(*SERIES).agg(F.max_by(F.struct("minute", "price"), "minute").alias("_l"))
            .select(*SERIES, F.col("_l.minute").alias("minute"), F.col("_l.price").alias("price")))


def price_with_native(minute_prices: DataFrame, chains: tuple[str, ...] = CHAINS) -> DataFrame:
    """Distinct price rows with native rows re-keyed to each chain's zero address.

    The chain list is configuration; native rows fan out through ``explode``
    of a literal array, not a join.
    """
    rows = minute_prices.distinct()
    tokens = rows.filter(F.col("blockchain").isNotNull())
    native = (rows.filter(F.col("blockchain").isNull() & F.col("contract_address").isNull()
                          & (F.col("symbol") == NATIVE_SYMBOL))
              .withColumn("blockchain", F.explode(F.array(*[F.lit(c) for c in chains])))
              .withColumn("contract_address", F.lit(bytearray(20))))
    cols = ["minute", "blockchain", "contract_address", "symbol", "decimals", "price"]
    return tokens.select(*cols).unionByName(native.select(*cols))


def price_spike_filter(minute_prices: DataFrame, factor: float = 1e4) -> DataFrame:
    """Keep points strictly within ``factor`` of the previous point of their series."""
    s = series_minutes(minute_prices)
    prev = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("minute"))
    return (s.withColumn("_prev", prev)
            .filter(F.col("_prev").isNotNull() & (F.col("price") > F.col("_prev") / factor)
                    & (F.col("price") < F.col("_prev") * factor))
            .select("minute", *SERIES, "price"))


def price_feed_latency(minute_prices: DataFrame, as_of: dt.datetime,
                       window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """One monitoring row: quantiles of seconds since each token's latest price."""
    recent = minute_prices.filter((F.col("minute") >= F.lit(as_of - window))
                                  & (F.col("minute") <= F.lit(as_of)))
    per_token = (recent.groupBy("blockchain", "contract_address")
                 .agg(F.max("minute").alias("latest"))
                 .select((F.lit(as_of).cast("long") - F.col("latest").cast("long"))
                         .cast("double").alias("latency")))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], 10000)
    return per_token.agg(F.count("*").alias("tokens"), q.alias("_q"),
                         F.max("latency").alias("latency_max")).select(
        F.lit(as_of).alias("recorded_at"), "tokens",
        F.col("_q")[0].alias("latency_p50"), F.col("_q")[1].alias("latency_p90"),
        F.col("_q")[2].alias("latency_p99"), "latency_max")


# KLL sketch size: large enough that a day of minutes stays within 1% rank error.
SKETCH_K = 4096


def price_day_sketches(minute_prices: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Per series and UTC day: the number of minutes and a mergeable KLL sketch (binary)."""
    s = series_minutes(minute_prices).withColumn("day", F.to_date("minute"))
    return s.groupBy("day", *SERIES).agg(F.count("*").alias("n"),
                                         F.kll_sketch_agg_double("price", F.lit(k)).alias("sketch"))


def price_quantile_sketches(day_sketches: DataFrame) -> DataFrame:
    """Quartiles per series and day from stored sketches, plus the series median
    over all days obtained by merging the day sketches."""
    merged = (day_sketches.groupBy(*SERIES)
              .agg(F.kll_merge_agg_double("sketch").alias("_all"))
              .select(*SERIES, F.kll_sketch_get_quantile_double("_all", F.lit(0.5)).alias("week_p50")))
    days = day_sketches.select(
        "day", *SERIES, "n",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.25)).alias("p25"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.75)).alias("p75"))
    cond = None
    for c in SERIES:
        term = days[c].eqNullSafe(merged[c])
        cond = term if cond is None else cond & term
    return days.join(merged, cond, "left").select(
        "day", *[days[c] for c in SERIES], "n", "p25", "p50", "p75", "week_p50")


def append_monitoring_row(row: DataFrame, path: str) -> DataFrame:
    """Append a monitoring row to the table at ``path`` (earlier rows are kept); return the table."""
    row.write.mode("append").parquet(path)
    return row.sparkSession.read.parquet(path)
