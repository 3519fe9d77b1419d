"""Raw event logs decoded by configured layouts, and pool discovery from creation logs.

A layout names an event signature (its ``topic0``) and where each field sits:
an indexed topic or a 32-byte word of ``data``. Decoding is a filter on
``topic0`` (pushed into the scan) followed by fixed-offset slices, so it runs
in the JVM with no per-row code. Raw logs carry the envelope columns
``blockchain, contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number``
plus ``topic0``..``topic3`` and ``data``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.binary import from_hex, selector, word_address, word_to_amount
from ledgerlake.operators.dedup import distinct_events


@dataclass(frozen=True)
class Field:
    name: str
    topic: int | None = None   # 1..3 for indexed fields
    word: int | None = None    # 1-based 32-byte word of data otherwise
    kind: str = "uint"         # "address", "uint" (decimal(38,0)), "uint24", "int24" or "word" (as it is)


@dataclass(frozen=True)
class EventLayout:
    name: str
    topic0: str
    fields: tuple[Field, ...]


# Event signature hashes (topic0) of the decoded events, as published for these ABIs.
TRANSFER = EventLayout(
    "Transfer", "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    (Field("from_address", topic=1, kind="address"), Field("to_address", topic=2, kind="address"),
     Field("value", word=1), Field("value_word", word=1, kind="word"), Field("item_word", topic=3, kind="word")))
APPROVAL = EventLayout(
    "Approval", "8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
    (Field("owner", topic=1, kind="address"), Field("spender", topic=2, kind="address"), Field("allowance_word", word=1, kind="word")))
INITIALIZE = "485cc955"  # selector of the call that sets the tokens of a pair
PAIR_CREATED = EventLayout(
    "PairCreated", "0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9",
    (Field("token0", topic=1, kind="address"), Field("token1", topic=2, kind="address"),
     Field("pool", word=1, kind="address"), Field("pair_index", word=2)))
POOL_CREATED = EventLayout(
    "PoolCreated", "783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118",
    (Field("token0", topic=1, kind="address"), Field("token1", topic=2, kind="address"),
     Field("fee", topic=3, kind="uint24"), Field("tick_spacing", word=1, kind="int24"),
     Field("pool", word=2, kind="address")))

ENVELOPE = ["contract_address", "blockchain", "evt_tx_hash", "evt_index", "evt_block_time", "evt_block_number"]


def _raw(logs: DataFrame, f: Field) -> Column:
    if f.topic is not None:
        return F.col(f"topic{f.topic}")
    return F.substring(F.col("data"), 32 * (f.word - 1) + 1, 32)


def _typed(w: Column, kind: str) -> Column:
    if kind == "address":
        return word_address(w)
    if kind == "word":
        return w
    if kind == "uint":
        return word_to_amount(w)
    small = F.conv(F.hex(F.substring(w, 30, 3)), 16, 10).cast("int")
    if kind == "uint24":
        return small
    if kind == "int24":
        return F.when(small >= 2 ** 23, small - 2 ** 24).otherwise(small)
    raise ValueError(f"unknown field kind {kind}")


def decode_logs(logs: DataFrame, layout: EventLayout) -> DataFrame:
    """Logs whose ``topic0`` is the layout's signature, with one typed column per field.

    Logs too short for a field get NULL in it (a truncated word is not read).
    """
    sel = logs.filter(F.col("topic0") == from_hex(layout.topic0))
    cols = []
    for f in layout.fields:
        w = _raw(sel, f)
        cols.append(F.when(F.length(w) == 32, _typed(w, f.kind)).alias(f.name))
    return sel.select(*ENVELOPE, *cols)


def decode_transfer_logs(logs: DataFrame) -> DataFrame:
    """Every Transfer event in raw logs once, in the decoded-event schema plus two exact 32-byte words.

    ``value`` is NULL for amounts past 38 digits; ``value_word`` holds them all.
    Transfers of single items carry ``item_word`` and no amount. Tokens that
    index no field have sender, receiver and amount in the data instead.
    """
    plain = F.col("topic1").isNull()
    data = F.col("data")
    placed = distinct_events(logs).withColumns({
        "topic1": F.when(plain, F.substring(data, 1, 32)).otherwise(F.col("topic1")),
        "topic2": F.when(plain, F.substring(data, 33, 32)).otherwise(F.col("topic2")),
        "data": F.when(plain, F.substring(data, 65, 32)).when(F.col("topic3").isNull(), data)})
    return decode_logs(placed, TRANSFER)


# Creation events and the pool version each one creates.
POOL_LAYOUTS = ((PAIR_CREATED, "v2"), (POOL_CREATED, "v3"))


def discover_pools(logs: DataFrame, init_calls: DataFrame, layouts=POOL_LAYOUTS) -> DataFrame:
    """Pools found in creation logs of the configured layouts.

    Pools created twice, or whose tokens were set again by a later successful
    call, are dropped: their logs no longer tell which tokens they trade.
    """
    logs, found = distinct_events(logs), None
    for layout, version in layouts:
        d = decode_logs(logs, layout)
        fee = F.col("fee") if "fee" in [f.name for f in layout.fields] else F.lit(None).cast("int")
        d = d.select("blockchain", "pool", F.lit(version).alias("version"), "token0", "token1", fee.alias("fee"),
                     F.col("contract_address").alias("factory"), "evt_tx_hash", "evt_index", "evt_block_time", "evt_block_number")
        found = d if found is None else found.unionByName(d)
    repeated = (found.groupBy("blockchain", "pool").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") > 1).select("blockchain", "pool"))
    set_again = (init_calls.filter(F.col("success") & (selector(F.col("input")) == from_hex(INITIALIZE))).distinct()
                 .groupBy("blockchain", F.col("to_address").alias("pool")).agg(F.count("*").alias("_n"))
                 .filter(F.col("_n") > 1).select("blockchain", "pool"))
    return found.join(repeated.union(set_again), ["blockchain", "pool"], "left_anti")


# Types that a 32-byte word can have, from the narrowest to the widest.
WORD_TYPES = ("bool", "int", "string", "address", "bytes32")
_LARGEST_INT = 999_999_999_999_999_999


def word_type(word: Column) -> Column:
    """Number in ``WORD_TYPES`` of the narrowest type that a 32-byte word fits."""
    h = F.hex(word)
    small = F.conv(F.substring(h, 49, 16), 16, 10).cast("decimal(20,0)") <= _LARGEST_INT
    return (F.when(h.rlike("^0{63}[01]$"), 0).when(h.startswith("0" * 48) & small, 1)
            .when(h.rlike("^(?:[2-6][0-9A-F]|7[0-9A-E])*(?:00)*$"), 2).when(h.startswith("0" * 24), 3).otherwise(4))


def event_layouts(logs: DataFrame) -> DataFrame:
    """The likely field types of every kind of event, guessed from the words of its logs.

    A kind is an event signature with a number of indexed fields and a length of
    data. Each word of a log takes the narrowest type that fits it, and a field
    the most frequent type among its kind's logs; ties go to the narrower one.
    """
    indexed = F.filter(F.array("topic1", "topic2", "topic3"), lambda t: t.isNotNull())
    whole = F.filter(F.sequence(F.lit(0), F.floor(F.length("data") / 32)), lambda i: (i + 1) * 32 <= F.length("data"))
    words = F.concat(indexed, F.transform(whole, lambda i: F.col("data").substr((i * 32 + 1).cast("int"), F.lit(32))))
    kind = ["topic0", "topics", "data_length"]
    each = distinct_events(logs.filter("topic0 is not null")).select(
        "topic0", F.size(indexed).alias("topics"), F.length("data").alias("data_length"), F.posexplode(words).alias("at", "word"))
    typed = each.groupBy(*kind, "at", word_type(F.col("word")).alias("type")).count()
    names = F.array(*map(F.lit, WORD_TYPES))
    return typed.groupBy(*kind, "at").agg(
        F.max(F.struct("count", (-F.col("type")).alias("type"))).alias("top"), F.sum("count").alias("logs")).select(
        *kind, (F.col("at") + 1).alias("position"), F.get(names, -F.col("top.type")).alias("data_type"),
        (F.col("top.count") / F.col("logs")).alias("share"), "logs")
