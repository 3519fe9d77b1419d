"""Removes every byte string of a given length that occurs more than once in a corpus.

Two equal strings of ``min_bytes`` (windows) contain the same anchor, the part
with the smallest hash. Consecutive windows with one anchor form a run, so a
text is cut into few runs, and only runs whose anchor stands in more than one
place can hold a repeated window. Their bytes meet in groups by anchor. There a
Burrows-Wheeler transform of the group is searched backward, breadth first:
round n extends the strings of n bytes by one byte to the left and finds all
neighbours in suffix order with exactly n common bytes. After ``min_bytes``
rounds the neighbours not found yet share at least that much.

An anchor with very many surroundings would make a group too large for one
task. The windows around it are compared by 128-bit fingerprints instead, which
are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.grouping import pieces, whole_groups
from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

MIN_BYTES = 400
MAX_PLACES = 4096  # runs that one group may hold; beyond it windows are compared one by one
BLOCK = 1 << 16  # bytes hashed at once; positions in a block fit the lowest 16 bits of a hash
GROUP_BYTES = 1 << 20  # bytes of small groups that are searched together
PLACE = np.int32  # places in the text of one search, which stays far below 2 GB


def window_runs(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts that stand back to back: (anchor, start, windows, places).

    ``ends`` holds where each text ends; no window crosses an end. ``places`` is
    2 if the anchor itself stands in the run more than once, else 1.
    """
    part = 1 << max(0, (size // 3).bit_length() - 1)  # bytes of an anchor
    reach = size - part + 1  # anchors to choose from in a window
    found = [np.zeros((4, 0), np.int64)]
    for first in range(0, len(data) - size + 1, BLOCK - size):
        h = data[first:first + BLOCK].astype(np.uint64) + np.uint64(1)
        step = 1
        while step < part:
            h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
            h ^= h >> np.uint64(31)
            step *= 2
        low = (h * np.uint64(0xD6E8FEB86659FD93)) & ~np.uint64(0xFFFF) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width < reach:
            shift = min(width, reach - width)
            low = np.minimum(low[:-shift], low[shift:])
            width += shift
        low = low[:BLOCK - size]
        anchor = low >> np.uint64(16)
        cut = np.ones(len(low), bool)
        cut[1:] = anchor[1:] != anchor[:-1]
        a, b = np.searchsorted(ends, [first, first + len(low)])
        cut[ends[a:b] - first] = True
        starts = np.flatnonzero(cut)
        moved = np.r_[False, low[1:] != low[:-1]]
        moved[starts] = False
        places = 1 + np.bitwise_or.reduceat(moved, starts).astype(np.int64)
        # A run is at most as long as its anchor allows; longer ones are periodic and cut.
        lengths = np.diff(np.r_[starts, len(low)])
        pieces = -(-lengths // reach)
        at = np.repeat(starts, pieces) + reach * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        last = np.minimum(at + reach, np.repeat(starts + lengths, pieces))
        last = np.minimum(last, ends[np.searchsorted(ends, at + first, "right")] - size + 1 - first)
        runs = np.stack([anchor[at].astype(np.int64), at + first, last - at, np.repeat(places, pieces)])
        found.append(runs[:, runs[2] > 0])
    return tuple(np.concatenate(found, axis=1))


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values back to back, and where each value ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets[1:] - offsets[0]).astype(np.int64)


def _runs_of_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = _texts(batch.column(1))
        anchor, start, windows, places = window_runs(data, ends, size)
        owner = np.searchsorted(ends, start, "right")
        runs = pa.StructArray.from_arrays(
            [pa.array(anchor), pa.array((start - np.r_[0, ends][owner]).astype(np.int32)), pa.array(windows.astype(np.int32)),
             pa.array(places.astype(np.int32))], ["anchor", "start", "windows", "places"])
        bounds = pa.array(np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, runs)], ["text_id", "runs"])


def _cut_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every run in ``runs``."""
    for batch in batches:
        for text_id, text, runs in zip(*batch.columns):
            data, runs = text.as_buffer(), runs.values
            anchor, start, windows = (runs.field(c) for c in ("anchor", "start", "windows"))
            parts = [data[s:s + n + size - 1] for s, n in zip(start.to_pylist(), windows.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [anchor, pa.array([text_id.as_py()] * len(parts), pa.binary()), start, pa.array(map(bytes, parts), pa.binary())],
                ["anchor", "text_id", "start", "bytes"])


def _cut_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A fingerprint of every window in ``runs``."""
    for batch in batches:
        for text_id, text, runs in zip(*batch.columns):
            data = memoryview(text.as_buffer())
            for start, n in zip(runs.values.field("start").to_pylist(), runs.values.field("windows").to_pylist()):
                prints = [xxhash.xxh3_128_digest(data[i:i + size]) for i in range(start, start + n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints, pa.binary()), pa.array([text_id.as_py()] * n, pa.binary()),
                     pa.array(np.arange(start, start + n, dtype=np.int32))], ["print", "text_id", "start"])


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all rotations of ``symbols``, sorted by at least their first ``depth`` symbols."""
    n = len(symbols)
    keys, known = symbols.astype(np.int64), 7
    for i in range(1, known):
        keys <<= 9
        keys |= np.roll(symbols, -i)
    order = np.argsort(keys).astype(PLACE)
    rank, open_, keys = np.empty(n, PLACE), np.arange(n, dtype=PLACE), keys[order]
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new), dtype=PLACE), 0))
        rank[order[open_]] = open_[first]
        alone = new & np.r_[new[1:], True]
        open_ = open_[~alone]
        if known >= depth or not len(open_):
            return order
        rows = order[open_]
        keys = rank[rows].astype(np.int64)
        keys *= n
        keys += rank[(rows.astype(np.int64) + known) % n]
        sort = np.argsort(keys)
        order[open_], keys = rows[sort], keys[sort]
        known *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in ``order``, whether it shares at least ``limit`` symbols with the place before.

    Intervals of ``order`` whose rotations start with the same string are
    extended to the left over the Burrows-Wheeler transform. An interval that
    ends where no common prefix is known yet fixes it there, in rising order of
    its length; all others can find nothing new and are left out.
    """
    n = len(symbols)
    before = symbols[order - 1]
    back = np.empty(n, PLACE)  # where the rotation that starts one symbol earlier stands
    back[np.argsort(before, kind="stable")] = np.arange(n, dtype=PLACE)
    # Equal symbols in a row are stepped over together.
    starts = np.flatnonzero(np.r_[True, before[1:] != before[:-1]]).astype(PLACE)
    stops = np.append(starts[1:] - 1, PLACE(n - 1))
    run = np.zeros(n, PLACE)
    run[starts[1:]] = 1
    np.cumsum(run, out=run)
    by_symbol = np.argsort(before[starts], kind="stable")
    same = before[starts][by_symbol][1:] == before[starts][by_symbol][:-1]
    earlier, later = np.full(len(starts), -1, PLACE), np.full(len(starts), len(starts), PLACE)
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    later[by_symbol[:-1][same]] = by_symbol[1:][same]

    unknown = np.ones(n + 1, bool)
    unknown[0] = False
    low, high = np.array([0], PLACE), np.array([n - 1], PLACE)
    for _ in range(limit):
        a, b = run[low], run[high]
        sizes = b - a + 1
        owner = np.repeat(np.arange(len(a), dtype=PLACE), sizes)
        r = np.arange(len(owner), dtype=PLACE) - np.repeat(np.cumsum(sizes, dtype=PLACE) - sizes - a, sizes)
        first, last = earlier[r] < a[owner], later[r] > b[owner]
        # The new intervals are disjoint, so sorted starts and ends belong together.
        new_low = np.sort(back[np.maximum(starts[r[first]], low[owner[first]])])
        new_high = np.sort(back[np.minimum(stops[r[last]], high[owner[last]])])
        new = unknown[new_high + 1]
        low, high = new_low[new], new_high[new]
        unknown[high + 1] = False
        if not len(low):
            break
    return unknown[:n]


def repeated_windows(parts: list[bytes], size: int) -> list[np.ndarray]:
    """For each of the ``parts``, which are all different: whether each window also starts elsewhere."""
    lengths = np.array([len(p) for p in parts])
    ends = np.cumsum(lengths + 1)
    symbols = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    order = suffix_order(symbols, size)
    shared = common_prefixes(symbols, order, size)
    found = np.zeros(len(symbols), bool)
    found[order[shared]] = True
    found[order[np.roll(shared, -1)]] = True
    return [found[e - n - 1:e - size] for e, n in zip(ends, lengths)]


def _search_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Stretches of bytes covered by repeated windows, from runs sorted by anchor."""
    def search(table: pa.Table) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(b, len(numbers)) for b in table["bytes"].to_pylist()])
        copies = np.bincount(which)
        repeated = repeated_windows(list(numbers), size)
        rows, begins, ends = [], [], []
        for row, (part, start) in enumerate(zip(which, table["start"].to_pylist())):
            hit = np.ones(len(repeated[part]), bool) if copies[part] > 1 else repeated[part]
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False])) + start
            rows += [row] * (len(edges) // 2)
            begins.append(edges[::2])
            ends.append(edges[1::2] + size - 1)
        return pa.RecordBatch.from_arrays(
            [table["text_id"].combine_chunks().take(pa.array(rows, pa.int64())),
             *(pa.array(np.concatenate(x).astype(np.int32)) for x in (begins, ends))], ["text_id", "begin", "end"])

    for table in whole_groups(batches, ["anchor"]):
        yield from map(search, pieces(table, "anchor", "bytes", GROUP_BYTES))


def _remove(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Merges the stretches of each text and cuts them out."""
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        removed, kept = [], []
        for text, copied, stretches in zip(*batch.columns[-3:]):
            data, cuts = memoryview(text.as_buffer()), []
            if copied.as_py() and len(data) >= size:
                cuts = [(0, len(data))]
            elif stretches.is_valid:
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, stretches.values.field("begin").to_numpy(), 1)
                np.add.at(depth, stretches.values.field("end").to_numpy(), -1)
                edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth) > 0])).tolist()
                cuts = list(zip(edges[::2], edges[1::2]))
            bounds = [0, *(x for cut in cuts for x in cut), len(data)]
            removed.append([{"begin": a, "end": b} for a, b in cuts])
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-3], pa.array(removed, span), pa.array(kept, pa.binary())], [*batch.schema.names[:-3], "removed", "kept"])


def repeated_stretches(texts: DataFrame, size: int = MIN_BYTES, max_places: int = MAX_PLACES) -> DataFrame:
    """(text_id, begin, end) of bytes covered by repeated windows, from different texts (text_id, bytes); they may overlap."""
    runs = stored(texts.mapInArrow(
        partial(_runs_of_texts, size=size),
        "text_id binary, runs array<struct<anchor: long, start: int, windows: int, places: int>>"), "window_runs")
    each = runs.select("text_id", F.explode("runs").alias("run")).select("text_id", "run.*")
    places = each.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select(
        "anchor", (F.col("n") > max_places).alias("common"))
    wanted = stored(each.join(places, "anchor").groupBy("text_id", "common").agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("runs")), "shared_runs")

    def holding(common: bool) -> DataFrame:
        rows = wanted.where(F.col("common") == common).select("text_id", "runs")
        return texts.join(broadcast_if_small(rows, 32 << 20), "text_id").select("text_id", "bytes", "runs")

    groups = holding(False).mapInArrow(partial(_cut_runs, size=size), "anchor long, text_id binary, start int, bytes binary")
    found = groups.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_search_groups, size=size), "text_id binary, begin int, end int")
    windows = stored(holding(True).mapInArrow(partial(_cut_windows, size=size), "print binary, text_id binary, start int"),
                     "common_windows")
    again = windows.groupBy("print").count().where("count > 1").select("print")
    return found.union(windows.join(again, "print").select("text_id", "start", F.col("start") + size))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = MIN_BYTES,
                   max_places: int = MAX_PLACES) -> DataFrame:
    """Every document without the bytes that repeated strings of ``size`` bytes cover: (doc_id, n_bytes, removed, kept).

    A string counts as repeated if it also starts anywhere else in the UTF-8
    texts, in the same text too; strings never cross texts, and all occurrences
    go. ``removed`` lists the removed stretches as (begin, end) in bytes and
    ``kept`` holds the other bytes, which may start or end inside a character.
    Null counts as an empty text; texts shorter than ``size`` stay whole.
    Repeated rows are copies of a text, whatever their ids, so both lose all
    they share. Rows without an id are treated alike; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("bytes")).withColumn(
        "text_id", F.unhex(F.sha2("bytes", 256)))
    copied = stored(rows.where(F.length("bytes") >= size).groupBy("text_id").count().where("count > 1")
                    .select("text_id", F.lit(True).alias("copied")), "copied_texts")
    marked = rows.join(broadcast_if_small(copied, 32 << 20), "text_id", "left")
    texts = marked.where(F.length("bytes") >= size).select("text_id", "bytes", "copied")
    once = texts.where("copied is null").drop("copied").union(
        stored(texts.where("copied").drop("copied").dropDuplicates(["text_id"]), "texts_of_copies"))
    stretches = stored(repeated_stretches(once, size, max_places).groupBy("text_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("stretches")), "repeated_stretches")
    return (marked.join(broadcast_if_small(stretches, 32 << 20), "text_id", "left")
            .select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), "bytes", "copied", "stretches")
            .mapInArrow(partial(_remove, size=size),
                        "doc_id long, n_bytes long, removed array<struct<begin: int, end: int>>, kept binary"))
