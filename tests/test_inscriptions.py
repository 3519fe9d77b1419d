"""Inscription parsing on hand-made call data (all texts are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.inscriptions import inscription_deploys, inscription_mints
from ledgerlake.sources.schemas import TXS

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def tx(i, data, success=True):
    return (i.to_bytes(32, "big"), "ethereum", T0, T0.date(), 1, i, b"\x01" * 20, b"\x02" * 20, 0, Decimal(0),
            21000, 21000, Decimal(1), None, None, "legacy", success, data)


def test_deploys_and_mints(spark):
    rows = [
        tx(1, b'data:,{"p":"erc-20","op":"deploy","tick":"abcd","max":"21000000","lim":"1000"}'),
        tx(2, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"1000"}'),
        tx(3, b'data:,{"p":"erc-20","op":"MINT","tick":"abcd","amt":"1000"}'),
        tx(4, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"1000"} trailing'),
        tx(5, b'data:,{"p":"erc-20","op":"mint","tick":"ab\xffcd","amt":"5"}'),
        tx(6, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":1000}'),
        tx(7, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"-3"}'),
        tx(8, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"7"}', success=False),
        tx(9, b'data:,{"p":"erc-20","op":"deploy","tick":"x","max":"1e5"}'),
        tx(10, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"9"}}'),
        tx(11, b'data:,{"p":"erc-20","op":"mint","tick":"abcd","amt":"9"},{"x":1}'),
    ]
    df = spark.createDataFrame(rows, TXS)
    mints = {int.from_bytes(r.tx_hash, "big"): r for r in inscription_mints(df).collect()}
    assert sorted(mints) == [2, 5, 6, 7]
    assert mints[2].amount == Decimal(1000)
    assert mints[5].inscription_symbol == "ab�cd"
    assert mints[6].amount is None and mints[7].amount is None
    deploys = {int.from_bytes(r.tx_hash, "big"): r for r in inscription_deploys(df).collect()}
    assert deploys[1].max_supply == Decimal(21000000) and deploys[1].mint_limit == Decimal(1000)
    assert deploys[9].max_supply is None and deploys[9].mint_limit is None
    assert deploys[1].full_inscription.startswith('{"p"')
