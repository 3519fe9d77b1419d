"""Jobs over raw logs against plain Python decoding of the same files."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from ledgerlake import jobs
from ledgerlake.plans.decoding import PAIR_CREATED, POOL_CREATED, TRANSFER

ROOT = os.path.join(os.environ.get("TEST_DATA_DIR", "/root/testdata"), "sf0.01")


def logs_of(*topics: str) -> list[dict]:
    rows = pq.read_table(f"{ROOT}/logs.parquet").to_pylist()
    return list({(r["blockchain"], r["evt_tx_hash"], r["evt_index"]): r for r in rows
                 if r["topic0"] and r["topic0"].hex() in topics}.values())


def test_every_transfer_in_the_logs_is_decoded(spark):
    expected = set()
    for r in logs_of(TRANSFER.topic0):
        a, b, item, data = r["topic1"], r["topic2"], r["topic3"], r["data"]
        if a is None:
            a, b, data = data[:32], data[32:64], data[64:]
        word = data[:32] if item is None and len(data) >= 32 else None
        value = int.from_bytes(word) if word and int.from_bytes(word) < 10 ** 38 else None
        expected.add((r["evt_tx_hash"], r["evt_index"], a[12:], b[12:], value, word, item))
    found = [(bytes(r.evt_tx_hash), r.evt_index, bytes(r.from_address), bytes(r.to_address),
              None if r.value is None else int(r.value), r.value_word and bytes(r.value_word), r.item_word and bytes(r.item_word))
             for r in jobs.decode_event_logs(spark, ROOT).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(f[4] is None and f[5] for f in found) and any(f[6] for f in found)


def test_pools_come_from_the_logs_unless_their_tokens_were_set_again(spark):
    calls = Counter((r["blockchain"], r["to_address"]) for r in pq.read_table(f"{ROOT}/init_calls.parquet").to_pylist() if r["success"])
    created = [(r["blockchain"], r["data"][12:32] if r["topic0"].hex() == PAIR_CREATED.topic0 else r["data"][44:64])
               for r in logs_of(PAIR_CREATED.topic0, POOL_CREATED.topic0)]
    expected = {p for p, n in Counter(created).items() if n == 1 and calls[p] < 2}
    found = [(r.blockchain, bytes(r.pool)) for r in jobs.discover_pools(spark, ROOT).collect()]
    assert sorted(found) == sorted(expected)
    assert len(found) < len(set(created))
