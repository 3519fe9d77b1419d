"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by a Gray-ordered index.

Fingerprints that differ in at most three bits agree on one of four 16-bit
parts. Four copies of the distinct fingerprints, each rotated to bring another
part to the front, are therefore sorted by Gray rank. Neighbours in that order
share long bit patterns, so runs of it become index nodes that hold the bits
common to all their members. Two nodes are compared only if their first part
is the same and their common bits differ in no more places than allowed;
inside a pair of nodes the same test prunes smaller groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import block_labels, connected_components
from ledgerlake.llm.storage import numbered, stored
from ledgerlake.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_BITS = 3
NODE_SIZE = 1024  # fingerprints in an index node
GROUP_SIZE = 32  # fingerprints in the groups below it
BLOCK = 1 << 16  # shingles hashed at once, so that a very long text needs little memory

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned integer; 0 if it has no words.

    ``bytes`` lower-cases A-Z only and splits at ASCII blanks only.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = zip(*(part[i:] for i in range(size))) if len(part) >= size else [part]
        hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, code) per document; ``code`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.where("id is not null").mapInArrow(run, "id long, code long")


def _gray_rank(code: Column) -> Column:
    """Position of a code in the reflected Gray order (as a signed long, which only swaps the halves)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows (turn, rank, code) into nodes of one first part with their common bits."""
    for batch in batches:
        if not batch.num_rows:
            continue
        turn, rank, code = (batch.column(i).to_numpy() for i in range(3))
        part = (rank.view(np.uint64) >> np.uint64(48)).astype(np.int32)
        new = np.r_[True, (part[1:] != part[:-1]) | (turn[1:] != turn[:-1])]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        starts = np.flatnonzero((np.arange(len(new)) - first) % NODE_SIZE == 0)
        every, some = np.bitwise_and.reduceat(code, starts), np.bitwise_or.reduceat(code, starts)
        offsets = pa.array(np.r_[starts, len(code)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(turn[starts]), pa.array(part[starts]), pa.array(rank[starts]), pa.array(every),
             pa.array(~(every ^ some)), pa.ListArray.from_arrays(offsets, pa.array(code))],
            ["turn", "part", "first", "bits", "common", "codes"])


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of codes within ``max_bits``; groups whose common bits differ in more are skipped."""
    if len(a) <= GROUP_SIZE and len(b) <= GROUP_SIZE:
        return np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
    tops = []
    for codes in (a, b):
        starts = np.arange(0, len(codes), GROUP_SIZE)
        every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
        tops.append((every, ~(every ^ some)))
    (bits_a, common_a), (bits_b, common_b) = tops
    differ = (bits_a[:, None] ^ bits_b[None, :]) & common_a[:, None] & common_b[None, :]
    found = [(np.zeros(0, np.int64),) * 2]
    for i in np.flatnonzero((open_ := np.bitwise_count(differ) <= max_bits).any(axis=1)):
        rows = a[i * GROUP_SIZE:(i + 1) * GROUP_SIZE]
        cols = (np.flatnonzero(open_[i])[:, None] * GROUP_SIZE + np.arange(GROUP_SIZE)).ravel()
        cols = cols[cols < len(b)]
        x, y = np.nonzero(np.bitwise_count(rows[:, None] ^ b[cols][None, :]) <= max_bits)
        found.append((x + i * GROUP_SIZE, cols[y]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """From node pairs (codes, other): one link from each near fingerprint to its label in the pair."""
    for batch in batches:
        out = [np.zeros((2, 0), np.int64)]
        for x, y in zip(batch.column(0), batch.column(1)):
            a, b = x.values.to_numpy(), y.values.to_numpy()
            i, j = _near(a.view(np.uint64), b.view(np.uint64), max_bits)  # signed numbers would count bits of |x|
            both = np.concatenate([a, b])
            labels = block_labels(len(both), i, j + len(a))
            out.append(np.stack([both, both[labels]])[:, labels != np.arange(len(both))])
        links = np.concatenate(out, axis=1)
        links = links[:, links[0] != links[1]]
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two distinct codes with at most ``max_bits`` (up to 3) differing bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("four parts find differences of at most 3 bits")
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), _gray_rank(F.shiftleft("code", 16 * i).bitwiseOR(
            F.shiftrightunsigned("code", 64 - 16 * i)) if i else F.col("code")).alias("rank")) for i in range(4)]))
    nodes = stored(codes.select(turned.alias("t"), "code").select("t.turn", "t.rank", "code")
                   .repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank")
                   .mapInArrow(_nodes, "turn int, part int, first long, bits long, common long, codes array<long>"),
                   "gray_nodes")
    other = nodes.select("turn", "part", *[F.col(c).alias(f"o_{c}") for c in ("first", "bits", "common", "codes")])
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("o_bits")).bitwiseAND(F.col("common"))
                        .bitwiseAND(F.col("o_common")))
    pairs = nodes.join(other, ["turn", "part"]).where(
        (F.col("first") <= F.col("o_first")) & (apart <= max_bits)
        & ((F.col("first") != F.col("o_first")) | (F.size("codes") > 1)))
    return pairs.select("codes", "o_codes").mapInArrow(partial(_link, max_bits=max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the
    smallest id that a chain of links reaches, the document's own included.
    Texts that are null or have no words share fingerprint zero, which links
    like any other. Exact copies are compared once. Repeated rows give repeated
    results, rows without an id give none, and other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("code").agg(F.min("id").alias("first_id")), "fingerprint_classes")
    reached = connected_components(near_links(classes.select("code"), max_bits))
    linked = classes.join(reached, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_code = linked.join(smallest, "component").select("code", "component_id")
    return prints.join(by_code, "code").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` from every group of near-duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated and missing ids
    lose no other text. Rows without an id come last, and of rows with equal ids
    one stays. Null texts and those without words are a group too. Only the
    numbers to drop are joined, and broadcast while they are few, so texts stay
    where they are.
    """
    rows = numbered(docs, "numbered_documents")
    parts = rows.select("number", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    groups = stored(near_duplicates(parts, "number").select(F.col("doc_id").alias("number"), "component_id"), "groups")
    first = (groups.join(parts.select("number", "id"), "number").groupBy("component_id")
             .agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "number")).alias("first")).where("n > 1")
             .select("component_id", F.col("first.number").alias("kept")))
    dropped = stored(groups.join(first, "component_id").where("number != kept").select("number"), "dropped")
    return rows.join(broadcast_if_small(dropped, 32 << 20), "number", "left_anti").select("row.*")
