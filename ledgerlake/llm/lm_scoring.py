"""Scores documents by how much better a target language model predicts them than a background one.

Both models interpolate bigrams with single words. Their counts come from every
document; those of the larger corpus are scaled to the token total of the
smaller, so both are smoothed alike.

Words and pairs are counted under 64-bit keys, so the models grow with the
corpus and no machine holds one whole. Documents are put into blocks of numbered
words. A block asks for each of its different grams once, in slices by key
range; every range adds up its grams and answers each block in the order asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import broadcast_if_small

BIGRAM_WEIGHT = 0.6
BLOCK = 1 << 20  # tokens after which a block is closed; a document is never split
RANGE = 1 << 19  # tokens of the corpus for each key range
START = 1  # key of the place before a text's first word; keys of words are even, all others odd


class _Numbers(dict):
    """Numbers of a block's words in order of appearance, from 1; 0 is the start of a text."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self) + 1
        return found


def _pack(numbers: np.ndarray) -> bytes:
    """How many bytes the largest number needs, then the lowest bytes of all numbers, the next ones, and so on.

    Most numbers are small, so rows stay a fraction of the size of plain numbers, in memory too.
    """
    used = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([used]) + numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize)[:, :used].T.tobytes()


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8)
    planes = data[1:].reshape(used := int(data[0]), (len(data) - 1) // used)
    numbers = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    numbers[:, :used] = planes.T
    return numbers.view(kind).ravel()


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, with their words as numbers and a key for each number."""

    def block() -> pa.RecordBatch:
        keys = np.fromiter((int.from_bytes(blake2b(w, digest_size=8).digest()) & ~1 for w in numbers), np.uint64, len(numbers))
        ids, targets, sizes = zip(*docs)
        n_target = sum(n for n, target in zip(sizes, targets) if target)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([sum(sizes)]), pa.array([n_target]), pa.array([ids], pa.list_(pa.int64())),
             pa.array([targets]), pa.array([sizes], pa.list_(pa.int64())), pa.array([_pack(keys)]),
             pa.array([_pack(np.concatenate(tokens))])],
            ["block", "n", "n_target", "ids", "targets", "sizes", "keys", "tokens"])

    numbers, docs, tokens, n = _Numbers(), [], [], 0
    for batch in batches:
        for i, text, target in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            words = (text.as_py() or b"").lower().split()
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            docs.append((i, target, len(words)))
            n += len(words)
            if n >= BLOCK or len(docs) >= BLOCK:
                yield block()
                numbers, docs, tokens, n = _Numbers(), [], [], 0
    if docs:
        yield block()


class _Grams:
    """The different words and pairs of one block; their order depends on nothing but the block."""

    def __init__(self, keys: pa.Scalar, tokens: pa.Scalar, sizes: pa.Scalar):
        self.sizes = sizes.values.to_numpy()
        self.tokens = _unpack(tokens, np.uint32)
        pairs = np.zeros(len(self.tokens), np.uint64)
        pairs[1:] = self.tokens[:-1]
        pairs[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = 0
        pairs <<= np.uint64(32)
        pairs |= self.tokens
        pairs, found = np.unique(pairs, return_inverse=True)
        self.pair_of_token = found.astype(np.uint32)
        self.first, self.second = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        words = np.r_[np.uint64(START), _unpack(keys, np.uint64)]
        self.n_words = len(words)  # with the start
        follow = words[self.first] * np.uint64(0x9E3779B97F4A7C15) + words[self.second] | np.uint64(1)
        keys = np.r_[words, follow]
        self.order = np.argsort(keys).astype(np.uint32)
        self.keys = keys[self.order]

    def counts(self, of: np.ndarray) -> np.ndarray:
        """How often each gram occurs in the documents that ``of`` marks, in the order of the keys."""
        kept = np.repeat(of, self.sizes)
        words = np.bincount(self.tokens[kept], minlength=self.n_words)
        words[0] = (self.sizes[of] > 0).sum()
        return np.r_[words, np.bincount(self.pair_of_token[kept], minlength=len(self.first))][self.order]


def _add_up(asked: pa.Table) -> pa.Table:
    """The whole corpus's counts of one key range, for each block in the order of its keys."""
    keys = [_unpack(k, np.uint64) for k in asked["keys"]]
    grams, which = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    columns = []
    for name in ("target", "whole"):
        total = np.bincount(which, np.concatenate([_unpack(c, np.uint32) for c in asked[name]])).astype(np.int64)
        columns.append(pa.array(map(_pack, np.split(total[which], ends)), pa.binary()))
    n_words = np.zeros(len(keys), np.int64)
    n_words[0] = (grams & np.uint64(1) == 0).sum()
    return pa.table([asked["block"], asked["range"], pa.array(n_words), *columns],
                    ["block", "range", "n_words", "target", "whole"])


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) for every document.

    ``target_ids`` holds the ids of the documents that show the wanted kind of
    text; the background model learns from all documents. Losses are mean nats
    per token and ``score`` is target minus background loss: the lower, the
    more a document resembles the target. Null and empty texts have no tokens
    and null losses. Without target documents both models are the same and
    scores are 0. Repeated rows are scored and counted each time; rows without
    an id count for the models but get no score.
    """
    wanted = target_ids.select(F.col(target_ids.columns[0]).cast("long").alias("wanted")).distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    marks = stored(rows.select("id").distinct().join(wanted, F.col("id") == F.col("wanted"), "left_semi"), "target_ids")
    # Broadcast while the ids are few, so that texts need no shuffle.
    marked = rows.join(broadcast_if_small(marks.withColumn("target", F.lit(True))), "id", "left").select(
        "id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    blocks = stored(marked.mapInArrow(
        _number_words, "block string, n long, n_target long, ids array<long>, targets array<boolean>, sizes array<long>, "
                       "keys binary, tokens binary"), "numbered_words")
    n, n_target = (int(x or 0) for x in blocks.agg(F.sum("n"), F.sum("n_target")).first())
    ranges = n // RANGE + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, targets, sizes, keys, tokens in zip(*batch.columns):
                grams = _Grams(keys, tokens, sizes)
                target = grams.counts(targets.values.to_numpy(zero_copy_only=False)).astype(np.uint32)
                whole = grams.counts(np.ones(len(grams.sizes), bool)).astype(np.uint32)
                at = (grams.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                edges = np.r_[0, np.flatnonzero(np.diff(at)) + 1, len(at)]
                for a, b in zip(edges[:-1], edges[1:]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.as_py()]), pa.array([int(at[a])]),
                         *(pa.array([_pack(x[a:b])]) for x in (grams.keys, target, whole))],
                        ["block", "range", "keys", "target", "whole"])

    asked = blocks.select("block", "targets", "sizes", "keys", "tokens").mapInArrow(
        ask, "block string, range long, keys binary, target binary, whole binary")
    answers = stored(asked.groupBy("range").applyInArrow(
        _add_up, "block string, range long, n_words long, target binary, whole binary"), "gram_counts")
    n_words = int(answers.agg(F.sum("n_words")).first()[0] or 0)
    totals = np.array([n_target or n, n], float)
    total = totals.min()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, answers = _Grams(*(block[c][0] for c in ("keys", "tokens", "sizes"))), answers.sort_by("range")
        counts = np.empty((2, len(grams.keys)))
        for i, name in enumerate(("target" if n_target else "whole", "whole")):
            counts[i, grams.order] = np.concatenate([_unpack(c, np.int64) for c in answers[name]]) * (total / max(totals[i], 1))
        words, pairs = counts[:, :grams.n_words], counts[:, grams.n_words:]
        single = (words[:, grams.second] + 1) / (total + n_words)
        follows = (pairs + single) / (words[:, grams.first] + 1)
        nats = -np.log(BIGRAM_WEIGHT * follows + (1 - BIGRAM_WEIGHT) * single)
        doc = np.repeat(np.arange(len(grams.sizes)), grams.sizes)
        loss = [np.bincount(doc, x[grams.pair_of_token], len(grams.sizes)) / np.maximum(grams.sizes, 1) for x in nats]
        none = grams.sizes == 0
        found = pa.table([block["ids"][0].values, pa.array(grams.sizes), *(pa.array(x, mask=none) for x in (*loss, loss[0] - loss[1]))],
                         ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])
        return found.filter(found["doc_id"].is_valid())

    return (blocks.select("block", "ids", "sizes", "keys", "tokens").groupBy("block")
            .cogroup(answers.select("block", "range", "target", "whole").groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, target_loss double, background_loss double, score double"))
