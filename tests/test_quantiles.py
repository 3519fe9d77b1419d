"""Approximate quantiles stay within the allowed rank band of the exact sorted values."""

from __future__ import annotations

import math
from collections import defaultdict

from conftest import data_dir
from ledgerlake import jobs
from ledgerlake.plans import prices
from ledgerlake.sources.tables import Tables


def within_band(value, values, q, slack=0.01):
    """``value`` lies between the values ranked floor((q - s) n) and ceil((q + s) n), 1-based and clamped."""
    v = sorted(values)
    n = len(v)
    lo = min(max(math.floor((q - slack) * n), 1), n)
    hi = min(max(math.ceil((q + slack) * n), 1), n)
    return v[lo - 1] - 1e-9 * abs(v[lo - 1]) <= value <= v[hi - 1] + 1e-9 * abs(v[hi - 1])


def test_gas_price_quantiles(spark):
    root = data_dir("sf0.01")
    groups = defaultdict(list)
    for r in Tables(spark, root).txs.select("blockchain", "block_time", "gas_price").collect():
        groups[(r.blockchain, r.block_time.replace(second=0, microsecond=0))].append(float(r.gas_price) / 1e9)
    for r in jobs.gas_price_minute_stats(spark, root).collect():
        vals = groups[(r.blockchain, r.minute)]
        assert within_band(r.tenth_percentile_gas, vals, 0.1)
        assert within_band(r.median_gas, vals, 0.5)
        assert within_band(r.ninetieth_percentile_gas, vals, 0.9)
        assert math.isclose(r.avg_gas, sum(vals) / len(vals), rel_tol=1e-9)
        assert r.min_gas == min(vals) and r.max_gas == max(vals)


def test_day_sketch_quartiles(spark):
    root = data_dir("sf0.01")
    series = prices.series_minutes(Tables(spark, root).minute_prices).collect()
    days, weeks = defaultdict(list), defaultdict(list)
    for r in series:
        key = (r.blockchain, r.contract_address, r.symbol, r.decimals)
        days[(r.minute.date(),) + key].append(r.price)
        weeks[key].append(r.price)
    out = jobs.price_quantile_sketches(spark, root).collect()
    assert out
    for r in out:
        key = (r.blockchain, r.contract_address, r.symbol, r.decimals)
        vals = days[(r.day,) + key]
        assert r.n == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert within_band(got, vals, q)
        assert within_band(r.week_p50, weeks[key], 0.5)


def test_implied_price_median_band(spark):
    root = data_dir("sf0.01")
    trades = jobs.dex_trades(spark, root).filter("amount_usd > 0").collect()
    samples = defaultdict(list)
    for t in trades:
        hour = t.block_time.replace(minute=0, second=0, microsecond=0)
        for token, amount in ((t.token_bought_address, t.token_bought_amount), (t.token_sold_address, t.token_sold_amount)):
            if amount is not None and amount > 0:
                samples[(t.blockchain, bytes(token), hour)].append(t.amount_usd / amount)
    out = jobs.dex_hourly_implied_prices(spark, root).collect()
    assert len(out) == sum(1 for v in samples.values() if len(v) >= 5)
    for r in out:
        vals = samples[(r.blockchain, bytes(r.contract_address), r.hour)]
        assert r.sample_size == len(vals)
        v = sorted(vals)
        n = len(v)
        assert v[max(math.floor(0.49 * n), 1) - 1] <= r.median_price <= v[min(math.ceil(0.51 * n), n) - 1]
