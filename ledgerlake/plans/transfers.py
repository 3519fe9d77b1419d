"""Native and fungible-token transfers: one priced table, signed legs, summaries.

``token_transfers`` is the largest table and carries hot keys (one stablecoin
holds about a tenth of the rows; the zero address takes every mint and burn).
Every aggregate here is a plain ``groupBy`` so partial aggregation collapses
hot keys before the shuffle; no step collects a key's rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import AMOUNT_TYPE, exact_sum, negate, scaled, signed_limbs
from ledgerlake.functions.binary import from_hex, is_zero_address, word, word_address, word_to_amount, zero_address
from ledgerlake.functions.order import trace_order, trace_path
from ledgerlake.operators.dedup import distinct_events
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans.prices import native_price_at_minute, price_at_minute
from ledgerlake.plans.tokens import TRUSTED_SYMBOLS

EVENT_KEY = ["blockchain", "evt_tx_hash", "evt_index"]
# USD values at or above this are treated as bad prices and dropped.
USD_CAP = 25_000_000_000.0
# Call types that move no native value of their own.
NON_VALUE_CALLS = ("delegatecall", "callcode", "staticcall")

ENRICHED_COLUMNS = [
    "blockchain", "block_month", "block_date", "block_time", "block_number", "tx_hash",
    "evt_index", "trace_address", "token_standard", "tx_from", "tx_to", "tx_index",
    "from_address", "to_address", "contract_address", "symbol", "amount_raw", "amount",
    "price_usd", "amount_usd",
]


def native_value_traces(traces: DataFrame) -> DataFrame:
    """Successful traces that move native value; a creation pays the new contract."""
    moves = (F.col("success") & (F.col("value") > 0)
             & (F.col("call_type").isNull() | ~F.col("call_type").isin(*NON_VALUE_CALLS)))
    return traces.filter(moves).select(
        "blockchain", "block_time", "block_number", "tx_hash", "trace_address", "type", "address",
        "from_address", F.coalesce(F.col("to_address"), F.col("address")).alias("to_address"),
        F.col("value").alias("amount_raw"))


def _with_tx(df: DataFrame, txs: DataFrame) -> DataFrame:
    t = txs.select(F.col("blockchain").alias("_tc"), F.col("block_number").alias("_tb"),
                   F.col("hash").alias("_th"), F.col("from_address").alias("tx_from"),
                   F.col("to_address").alias("tx_to"), "tx_index")
    return df.join(t, (F.col("blockchain") == F.col("_tc")) & (F.col("block_number") == F.col("_tb"))
                   & (F.col("tx_hash") == F.col("_th"))).drop("_tc", "_tb", "_th")


def _finish(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    usd = F.col("amount") * F.col("price_usd")
    return df.withColumns({
        "block_month": F.trunc("block_time", "month"),
        "block_date": F.to_date("block_time"),
        "amount_usd": F.when(usd < USD_CAP, usd),
    }).select(*ENRICHED_COLUMNS, *extra)


def native_transfers(traces: DataFrame, txs: DataFrame, native_prices: DataFrame,
                     keep_type: bool = False) -> DataFrame:
    """Native rows of the enriched transfer table (optionally keeping the trace type)."""
    n = _with_tx(native_value_traces(traces), txs)
    n = n.withColumns({
        "evt_index": F.lit(None).cast("long"),
        "token_standard": F.lit("native"),
        "contract_address": F.lit(None).cast("binary"),
        "symbol": F.lit("NAT"),
        "amount": F.col("amount_raw").cast("double") / 1e18,
    })
    n = native_price_at_minute(n, native_prices, time="block_time", out="price_usd")
    if keep_type:
        n = n.withColumnsRenamed({"type": "trace_type", "address": "trace_contract"})
        return _finish(n, ("trace_type", "trace_contract"))
    return _finish(n)


def token_transfer_rows(token_transfers: DataFrame, txs: DataFrame, registry: DataFrame,
                        token_prices: DataFrame) -> DataFrame:
    """Fungible-token rows of the enriched transfer table."""
    ev = distinct_events(token_transfers).select(
        "blockchain", F.col("evt_block_time").alias("block_time"),
        F.col("evt_block_number").alias("block_number"), F.col("evt_tx_hash").alias("tx_hash"),
        "evt_index", "contract_address", "from_address", "to_address",
        F.col("value").alias("amount_raw"))
    ev = _with_tx(ev, txs)
    reg = broadcast_if_small(registry.select(F.col("blockchain").alias("_rc"),
                                             F.col("contract_address").alias("_ra"),
                                             "symbol", "decimals"))
    ev = ev.join(reg, (F.col("blockchain") == F.col("_rc")) & (F.col("contract_address") == F.col("_ra")),
                 "left")
    ev = ev.withColumns({
        "trace_address": F.lit(None).cast("string"),
        "token_standard": F.lit("erc20"),
        "amount": scaled(F.col("amount_raw"), F.col("decimals")),
    })
    ev = price_at_minute(ev, token_prices, chain="blockchain", token="contract_address",
                         time="block_time", out="price_usd")
    return _finish(ev)


def token_transfers_enriched(traces: DataFrame, token_transfers: DataFrame, txs: DataFrame,
                             registry: DataFrame, token_prices: DataFrame,
                             native_prices: DataFrame) -> DataFrame:
    """Native value moves and token Transfer events in one priced table."""
    return (native_transfers(traces, txs, native_prices)
            .unionByName(token_transfer_rows(token_transfers, txs, registry, token_prices)))


LEG_COLUMNS = ["blockchain", "block_time", "tx_hash", "evt_index", "trace_address", "leg",
               "token_standard", "contract_address", "wallet_address", "amount_raw"]


def transfer_signed_legs(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two legs per transfer: ``out`` (negative) for the sender, ``in`` for the receiver.

    Both legs come from one scan through ``explode`` of a two-element array.
    """
    legs = enriched.select(
        "blockchain", "block_time", "tx_hash", "evt_index", "trace_address", "token_standard",
        "contract_address", *extra, F.explode(F.array(
            F.struct(F.lit("out").alias("leg"), F.col("from_address").alias("wallet_address"),
                     negate(F.col("amount_raw")).alias("amount_raw")),
            F.struct(F.lit("in").alias("leg"), F.col("to_address").alias("wallet_address"),
                     F.col("amount_raw").cast(AMOUNT_TYPE).alias("amount_raw")))).alias("_l"))
    return legs.select("*", "_l.*").drop("_l").select(*LEG_COLUMNS, *extra)


def counterparty_daily_summary(enriched: DataFrame) -> DataFrame:
    """Daily counts and exact amounts per address, counterparty, token and direction."""
    sides = enriched.select(
        "blockchain", "block_date", "token_standard", "contract_address", "amount_raw", "amount_usd",
        F.explode(F.array(
            F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("counterparty"),
                     F.lit("out").alias("direction")),
            F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("counterparty"),
                     F.lit("in").alias("direction")))).alias("_s"))
    return (sides.select("*", "_s.*").drop("_s")
            .groupBy("blockchain", "block_date", "address", "counterparty", "token_standard",
                     "contract_address", "direction")
            .agg(F.count("*").alias("transfers"), F.try_sum("amount_raw").alias("amount_raw"),
                 F.sum("amount_usd").alias("amount_usd")))


# --------------------------------------------------- exact totals past 38 digits

_LIMB = 10 ** 12
_LIMB_DIGITS = 12


def _limbs(value: Column) -> list[Column]:
    """A decimal(38,0) amount as three base-10^12 limbs, most significant first."""
    return signed_limbs(value)


def _normalise(a: Column, b: Column, c: Column) -> tuple[Column, Column, Column]:
    """Carry limb sums (each below 10^38) into canonical limbs b, c < 10^12."""
    lim = F.lit(_LIMB).cast("decimal(13,0)")
    c_low = F.pmod(c, lim).cast(AMOUNT_TYPE)
    b2 = (b + ((c - c_low) / lim).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    b_low = F.pmod(b2, lim).cast(AMOUNT_TYPE)
    a2 = (a + ((b2 - b_low) / lim).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
    return a2, b_low, c_low


def _pad(x: Column) -> Column:
    return F.lpad(x.cast("string"), _LIMB_DIGITS, "0")


def _limb_text(a: Column, b: Column, c: Column) -> Column:
    return (F.when(a > 0, F.concat(a.cast("string"), _pad(b), _pad(c)))
            .when(b > 0, F.concat(b.cast("string"), _pad(c)))
            .otherwise(c.cast("string")))


def exact_net_token_totals(token_transfers: DataFrame) -> DataFrame:
    """Exact received, sent and net totals per wallet and token as base-10 text.

    Amounts are split into three base-10^12 limbs; each limb is summed as a
    decimal (no overflow below 10^24 legs), then carried once per group, so
    the totals are exact at any size.
    """
    ev = distinct_events(token_transfers)
    legs = ev.select("blockchain", "contract_address", F.explode(F.array(
        F.struct(F.col("to_address").alias("wallet_address"), F.lit(True).alias("inflow"),
                 F.col("value").alias("value")),
        F.struct(F.col("from_address").alias("wallet_address"), F.lit(False).alias("inflow"),
                 F.col("value").alias("value")))).alias("_l")).select(
        "blockchain", "contract_address", "_l.*")
    h, m, lo = _limbs(F.col("value"))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    legs = legs.select("blockchain", "contract_address", "wallet_address",
                       F.when(F.col("inflow"), h).otherwise(zero).alias("rh"),
                       F.when(F.col("inflow"), m).otherwise(zero).alias("rm"),
                       F.when(F.col("inflow"), lo).otherwise(zero).alias("rl"),
                       F.when(~F.col("inflow"), h).otherwise(zero).alias("sh"),
                       F.when(~F.col("inflow"), m).otherwise(zero).alias("sm"),
                       F.when(~F.col("inflow"), lo).otherwise(zero).alias("sl"))
    sums = legs.groupBy("blockchain", "contract_address", "wallet_address").agg(
        *[F.sum(c).cast(AMOUNT_TYPE).alias(c) for c in ("rh", "rm", "rl", "sh", "sm", "sl")],
        F.count("*").alias("events"))
    ra, rb, rc = _normalise(F.col("rh"), F.col("rm"), F.col("rl"))
    sa, sb, sc = _normalise(F.col("sh"), F.col("sm"), F.col("sl"))
    sums = sums.select("blockchain", "contract_address", "wallet_address", "events",
                       ra.alias("ra"), rb.alias("rb"), rc.alias("rc"),
                       sa.alias("sa"), sb.alias("sb"), sc.alias("sc"))
    r_ge_s = F.struct("ra", "rb", "rc") >= F.struct("sa", "sb", "sc")
    big = [F.when(r_ge_s, F.col(x)).otherwise(F.col(y)) for x, y in (("ra", "sa"), ("rb", "sb"), ("rc", "sc"))]
    small = [F.when(r_ge_s, F.col(y)).otherwise(F.col(x)) for x, y in (("ra", "sa"), ("rb", "sb"), ("rc", "sc"))]
    lim = F.lit(_LIMB).cast(AMOUNT_TYPE)
    dc = big[2] - small[2]
    borrow1 = F.when(dc < 0, 1).otherwise(0)
    dc = F.when(dc < 0, dc + lim).otherwise(dc)
    db = big[1] - small[1] - borrow1
    borrow2 = F.when(db < 0, 1).otherwise(0)
    db = F.when(db < 0, db + lim).otherwise(db)
    da = big[0] - small[0] - borrow2
    magnitude = _limb_text(da.cast(AMOUNT_TYPE), db.cast(AMOUNT_TYPE), dc.cast(AMOUNT_TYPE))
    net = F.when(r_ge_s | (magnitude == "0"), magnitude).otherwise(F.concat(F.lit("-"), magnitude))
    return sums.select("blockchain", "contract_address", "wallet_address",
                       _limb_text(F.col("ra"), F.col("rb"), F.col("rc")).alias("received"),
                       _limb_text(F.col("sa"), F.col("sb"), F.col("sc")).alias("sent"),
                       net.alias("net"), "events")


def token_supply_daily(token_transfers: DataFrame, end_day: dt.date) -> DataFrame:
    """Minted, burned and outstanding amount per token and day, as exact base-10 text.

    A transfer from the zero address mints, one to it burns. Days run from a
    token's first mint or burn to ``end_day``, idle ones included; days on which
    more was burned than the data saw minted are left out.
    """
    minted, burned = is_zero_address(F.col("from_address")), is_zero_address(F.col("to_address"))
    day = F.to_date("evt_block_time")
    events = distinct_events(token_transfers.filter((minted | burned) & (day <= F.lit(end_day))))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    sums = [F.sum(F.coalesce(F.when(side, limb), zero)).cast(AMOUNT_TYPE).alias(f"{name}{i}")
            for name, side in (("m", minted), ("b", burned)) for i, limb in enumerate(_limbs(F.col("value")))]
    daily = events.groupBy("blockchain", "contract_address", day.alias("day")).agg(*sums)
    by_day = Window.partitionBy("blockchain", "contract_address").orderBy("day")
    supply = [F.sum(F.col(f"m{i}") - F.col(f"b{i}")).over(by_day).cast(AMOUNT_TYPE) for i in range(3)]
    daily = daily.select("*", *[s.alias(f"s{i}") for i, s in enumerate(supply)], F.lead("day").over(by_day).alias("next"))
    parts = {name: _normalise(*[F.col(f"{name}{i}") for i in range(3)]) for name in "mbs"}
    until = F.coalesce(F.date_sub("next", 1), F.lit(end_day))
    changed = F.col("d") == F.col("day")
    return (daily.filter(parts["s"][0] >= 0)
            .select("blockchain", "contract_address", "day", *[_limb_text(*p).alias(n) for n, p in parts.items()],
                    F.explode(F.sequence("day", until)).alias("d"))
            .select("blockchain", "contract_address", F.col("d").alias("day"),
                    F.when(changed, F.col("m")).otherwise("0").alias("minted_raw"),
                    F.when(changed, F.col("b")).otherwise("0").alias("burned_raw"), F.col("s").alias("supply_raw")))


# ----------------------------------------------------------- calls to transfers

# 4-byte selectors of the token methods read from call traces.
TRANSFER_SELECTOR = "a9059cbb"
TRANSFER_FROM_SELECTOR = "23b872dd"
MINT_SELECTOR = "40c10f19"


def transfers_from_calls(traces: DataFrame) -> DataFrame:
    """Token and native transfers recovered from successful plain calls by selector."""
    c = traces.filter(F.col("success") & (F.col("call_type") == "call"))
    sel = F.lower(F.hex(F.substring("input", 1, 4)))
    length = F.length("input")
    w1, w2, w3 = (word(F.col("input"), i) for i in (1, 2, 3))
    kind = (F.when(sel == TRANSFER_SELECTOR, "transfer")
            .when(sel == TRANSFER_FROM_SELECTOR, "transferFrom")
            .when(sel == MINT_SELECTOR, "mint"))
    need = F.when(kind == "transferFrom", 4 + 3 * 32).otherwise(4 + 2 * 32)
    amount = F.when(kind == "transferFrom", word_to_amount(w3)).otherwise(word_to_amount(w2))
    tfrom = (F.when(kind == "transferFrom", word_address(w1))
             .when(kind == "mint", zero_address()).otherwise(F.col("from_address")))
    tto = F.when(kind == "transferFrom", word_address(w2)).otherwise(word_address(w1))
    c = c.withColumns({"_kind": kind, "_ok": length >= need, "_amount": amount})
    token_rows = c.filter(F.col("_kind").isNotNull() & F.col("_ok") & F.col("_amount").isNotNull()).select(
        "blockchain", "tx_hash", "trace_address", "block_time", F.col("_kind").alias("call_kind"),
        F.col("to_address").alias("token_address"), tfrom.alias("transfer_from"),
        tto.alias("transfer_to"), F.col("_amount").alias("amount_raw"))
    native_rows = c.filter(F.col("_kind").isNull() & (F.col("value") > 0)).select(
        "blockchain", "tx_hash", "trace_address", "block_time", F.lit("native").alias("call_kind"),
        F.lit(None).cast("binary").alias("token_address"), F.col("from_address").alias("transfer_from"),
        F.col("to_address").alias("transfer_to"), F.col("value").alias("amount_raw"))
    return token_rows.unionByName(native_rows)


# Selector of the router method whose calls are valued.
ROUTER_SELECTOR = "5ae401dc"


def router_call_values(traces: DataFrame, registry: DataFrame, token_prices: DataFrame,
                       native_prices: DataFrame) -> DataFrame:
    """USD value of each router call, from the transfers made below it in the call tree.

    A transfer belongs to the deepest router call above it. The largest
    transfer that touches the caller or an outside account (one that no trace
    created) tells the value; transfers of trusted tokens and the native coin
    are believed first. The list of router calls is one transaction's.
    """
    chain, tx = F.col("blockchain") == F.col("_c"), F.col("tx_hash") == F.col("_h")
    calls = traces.filter(F.col("success") & (F.col("call_type") == "call")
                          & (F.substring("input", 1, 4) == from_hex(ROUTER_SELECTOR))).select(
        "blockchain", "tx_hash", "trace_address", "block_time", F.col("from_address").alias("call_from"),
        F.col("to_address").alias("call_to"))
    of_tx = calls.groupBy(F.col("blockchain").alias("_c"), F.col("tx_hash").alias("_h")).agg(
        F.collect_list(F.struct(trace_path(F.col("trace_address")).alias("path"), "trace_address", "call_from")).alias("calls"))
    own = trace_path(F.col("trace_address"))
    above = F.filter("calls", lambda c: F.slice(own, F.lit(1), F.size(c["path"])) == c["path"])
    deepest = F.array_max(F.transform(above, lambda c: F.struct(F.size(c["path"]).alias("depth"), c.alias("call"))))
    moved = (transfers_from_calls(traces).join(of_tx, chain & tx).withColumn("call", deepest["call"])
             .filter("call is not null").drop("_c", "_h", "calls"))
    known = broadcast_if_small(registry.select(F.col("blockchain").alias("_c"), F.col("contract_address").alias("_a"),
                                               "symbol", "decimals"))
    moved = moved.join(known, chain & (F.col("token_address") == F.col("_a")), "left").drop("_c", "_a")
    moved = price_at_minute(moved, token_prices, chain="blockchain", token="token_address", time="block_time", out="_price")
    moved = native_price_at_minute(moved, native_prices, time="block_time", out="_native")
    native = F.col("call_kind") == "native"
    moved = moved.withColumn("usd", F.when(native, scaled(F.col("amount_raw"), 18) * F.col("_native"))
                             .otherwise(scaled(F.col("amount_raw"), F.col("decimals")) * F.col("_price")))
    created = traces.filter(F.col("success") & (F.col("type") == "create")).select(
        F.col("blockchain").alias("_c"), F.col("address").alias("_a")).distinct()
    for end in ("from", "to"):
        moved = moved.join(created, chain & (F.col(f"transfer_{end}") == F.col("_a")), "left").withColumn(
            f"{end}_outside", F.col("_a").isNull()).drop("_c", "_a")
    outside = F.col("from_outside") | F.col("to_outside")
    caller = (F.col("transfer_from") == F.col("call.call_from")) | (F.col("transfer_to") == F.col("call.call_from"))
    trusted = native | F.col("symbol").isin(*TRUSTED_SYMBOLS)
    largest = {"u": outside, "c": caller, "a": F.lit(True)}
    best = [F.max(F.when(test & sure, F.col("usd"))).alias(name + mark)
            for mark, sure in (("t", trusted), ("", F.lit(True))) for name, test in largest.items()]
    values = moved.groupBy(F.col("blockchain").alias("_c"), F.col("tx_hash").alias("_h"),
                           F.col("call.trace_address").alias("_t")).agg(F.count("*").alias("transfers"), *best)
    both = lambda x, y: F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.greatest(x, y))
    return calls.join(values, chain & tx & (F.col("trace_address") == F.col("_t")), "left").select(
        *calls.columns, F.coalesce("transfers", F.lit(0)).alias("transfers"),
        F.coalesce(both("ut", "ct"), both("u", "c"), "ut", "ct", "u", "c", "at", "a").alias("amount_usd"))


# ------------------------------------------------------------ self-destructs

def self_destruct_sweeps(traces: DataFrame, native: DataFrame) -> DataFrame:
    """Native value each self-destruct swept: net flow since the previous creation or destruction.

    ``native`` is the native transfer table with the trace type and contract
    kept (``native_transfers(..., keep_type=True)``); a destruction's own
    value transfer is left out of every window. Markers
    (creations and destructions) are few, so each destruction's window is
    computed from markers alone; flows of destroyed contracts then meet their
    window in a range join keyed by (chain, contract), where adaptive
    execution splits a contract with very many flows.
    """
    pos = trace_order(F.col("block_number"), F.col("tx_index"), F.col("trace_address"))
    markers = (traces.filter(F.col("success") & F.col("type").isin("create", "suicide")
                             & F.col("address").isNotNull())
               .select("blockchain", F.col("address").alias("contract"), F.col("type"),
                       pos.alias("pos"), "tx_hash", "trace_address", "block_time", "refund_address")
               .dropDuplicates(["blockchain", "tx_hash", "trace_address"]))
    w = Window.partitionBy("blockchain", "contract").orderBy("pos")
    windows = (markers.withColumn("start", F.lag("pos").over(w))
               .filter(F.col("type") == "suicide"))
    flows = native.select("blockchain", pos.alias("fpos"), "trace_type", "trace_contract", F.explode(F.array(
        F.struct(F.col("to_address").alias("contract"), F.col("amount_raw").alias("signed")),
        F.struct(F.col("from_address").alias("contract"), negate(F.col("amount_raw")).alias("signed"))
    )).alias("_f")).select("blockchain", "fpos", "trace_type", "trace_contract", "_f.*")
    own_destruct = (F.col("trace_type") == "suicide") & (F.col("trace_contract") == F.col("contract"))
    flows = flows.filter(~F.coalesce(own_destruct, F.lit(False)))
    flows = flows.join(windows.select(F.col("blockchain").alias("_wc"), F.col("contract").alias("_wa"))
                       .distinct(), (F.col("blockchain") == F.col("_wc")) & (F.col("contract") == F.col("_wa")),
                       "left_semi")
    f = flows.select(F.col("blockchain").alias("_fc"), F.col("contract").alias("_fa"), "fpos", "signed")
    inside = ((F.col("_fc") == F.col("blockchain")) & (F.col("_fa") == F.col("contract"))
              & (F.col("fpos") < F.col("pos"))
              & (F.col("start").isNull() | (F.col("fpos") > F.col("start"))))
    j = windows.join(f, inside, "left")
    key = ["blockchain", "contract", "tx_hash", "trace_address"]
    return (j.groupBy(*key).agg(F.any_value("block_time").alias("block_time"),
                                F.any_value("refund_address").alias("refund_address"),
                                exact_sum(F.col("signed")).alias("_s"), F.count("signed").alias("_n"))
            .select("blockchain", F.col("contract").alias("contract_address"), "tx_hash", "trace_address",
                    "block_time", "refund_address",
                    F.when(F.col("_n") == 0, F.lit(0).cast(AMOUNT_TYPE)).otherwise(F.col("_s"))
                    .cast(AMOUNT_TYPE).alias("swept_raw")))
