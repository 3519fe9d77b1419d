"""Best-fit packing of documents into training sequences that avoids mixing related documents.

Documents are dealt over shards of bounded size. In a shard the longest go
first, each into the fullest bin with room for it whose source and
duplicate-cluster bitmaps it does not touch; the search goes on to the next
emptier bin until one fits, and opens a new bin if none does.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import word_count

CAPACITY = 2048  # words in a training sequence
SHARD_ROWS = 8192


class Bins:
    """Bins of one shard, found by the room that they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms = capacity, 0  # bit r of rooms is set if a bin has room r
        self.by_room: dict[int, list[int]] = {}
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def put(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """The tightest compatible bin for a piece, and where it starts there. source and cluster are bitmaps."""
        above = self.rooms >> size
        room = size - 1
        while above:
            step = (above & -above).bit_length()
            room, above = room + step, above >> step
            for i, b in enumerate(bins := self.by_room[room]):
                if not (self.sources[b] & source or self.clusters[b] & cluster):
                    bins[i] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms ^= 1 << room
                    return self._keep(b, room, size, source, cluster)
        self.sources.append(0)
        self.clusters.append(0)
        return self._keep(len(self.sources) - 1, self.capacity, size, source, cluster)

    def _keep(self, b: int, room: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        self.sources[b] |= source
        self.clusters[b] |= cluster
        if left := room - size:
            self.by_room.setdefault(left, []).append(b)
            self.rooms |= 1 << left
        return b, self.capacity - room


def _bits(values: pd.Series) -> list[int]:
    """A bit per distinct value; none for nulls, which conflict with nothing."""
    return [1 << c if c >= 0 else 0 for c in pd.factorize(values)[0].tolist()]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str | None = "source",
                   cluster_col: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Places every document in bins of ``capacity`` words: one row per piece.

    Returns doc_id, piece (from 0), first_word and n_words of the piece in its
    document, bin_id and bin_start. Documents longer than a bin are cut into
    full pieces, each a bin of its own, and a rest that is packed like a short
    document. A bin never holds two documents of one source or of one duplicate
    cluster: ``cluster_col``, or equal texts where it is not given. Null sources
    and clusters conflict with nothing. Null and wordless texts take no room and
    get one row with null bin_id and bin_start. Repeated rows are packed each.
    """
    cluster = F.col(cluster_col) if cluster_col else F.xxhash64(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), cluster.cast("string").alias("cluster"),
        (F.col(source_col) if source_col else F.lit(None)).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"))
    shards = -(-rows.count() // SHARD_ROWS) or 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        number = int(shard["shard"].iloc[0])
        shard = shard.assign(s=_bits(shard["source"]), c=_bits(shard["cluster"]), rest=shard["size"] % capacity)
        shard = shard.sort_values(["rest", "size", "doc_id"], ascending=[False, False, True], kind="stable")
        bins, out = Bins(capacity), []
        for doc, size, rest, s, c in shard[["doc_id", "size", "rest", "s", "c"]].itertuples(index=False, name=None):
            full = size // capacity
            for piece in range(full):
                out.append((doc, piece, piece * capacity, capacity, *bins.put(capacity, s, c)))
            if rest:
                out.append((doc, full, full * capacity, rest, *bins.put(rest, s, c)))
            elif not full:
                out.append((doc, 0, 0, 0, None, None))
        found = pd.DataFrame(out, columns=["doc_id", "piece", "first_word", "n_words", "bin_id", "bin_start"])
        found["bin_id"] = found["bin_id"].astype("Int64") + (number << 32)
        return found.astype({"doc_id": "Int64", "bin_start": "Int64"})

    # The row's place in its input spreads repeated rows too.
    spread = F.pmod(F.xxhash64("doc_id", "size", F.monotonically_increasing_id()), F.lit(shards))
    return rows.withColumn("shard", spread).groupBy("shard").applyInPandas(
        pack, "doc_id long, piece long, first_word long, n_words long, bin_id long, bin_start long")
