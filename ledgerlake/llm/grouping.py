"""Feeding whole groups of sorted rows to a vectorised function, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups batches sorted by ``keys`` into tables that never split a group.

    Memory holds one batch plus one group, so callers bound the size of a group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.slice(batch.num_rows - 1)
        same = None
        for key in keys:
            equal = pc.equal(batch[key], last[key][0])
            same = equal if same is None else pc.and_(same, equal)
        cut = batch.num_rows - pc.sum(same).as_py()
        if cut or held and any(held[-1][k][-1] != last[k][0] for k in keys):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pieces(table: pa.Table, key: str, column: str, size: int) -> Iterator[pa.Table]:
    """Cuts a table sorted by ``key`` between groups: a piece has up to ``size`` bytes in ``column``, or is one larger group."""
    keys = table[key].to_numpy()
    ends = np.r_[np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    filled = np.cumsum(pc.binary_length(table[column]).to_numpy().astype(np.int64))[ends - 1]
    group, row, done = 0, 0, 0
    while row < len(keys):
        group = max(group + 1, int(np.searchsorted(filled, done + size, "right")))
        yield table.slice(row, ends[group - 1] - row)
        row, done = int(ends[group - 1]), int(filled[group - 1])
