"""Connected components of a link table, and the linear-size summary of links inside one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

# A node's links are spread over this many join keys, so that the centre of a large group is no single task.
SALTS = 8


def block_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by ``left[i] - right[i]``: the smallest node each can reach.

    A block of n nodes may hold n * n links; one link from each node to its
    label connects the same nodes.
    """
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _with_lowest(links: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest neighbour of ``a``, to links (a, b) by a salted join."""
    lowest = (links.groupBy("a").agg(F.min("b").alias("low"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return links.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS))).join(lowest, ["a", "salt"]).drop("salt")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path; every round is a few
    shuffles of the links, and none gathers a component in one task. Links
    with a null end, and those from a node to itself, are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    now = stored(links.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct(), "links")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark or not state[0]:
            return (now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
                    .union(now.select("b", "b").distinct()))
        mark = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_with_lowest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        smaller = _with_lowest(larger)
        now = stored(smaller.select("a", F.col("low").alias("b"))
                     .union(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                     .distinct(), "links")
