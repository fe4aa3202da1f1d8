"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, functions as F

from flightops.session import Scratch


def roots(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` rows held in memory the smallest row that ``pairs`` of row numbers lead to."""
    root = np.arange(size)
    while True:
        before = root
        root = root.copy()
        for a, b in pairs:
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def block_pairs(rows: DataFrame, group: list[str], node: str, block: int) -> DataFrame:
    """``rows`` dealt out so that every two rows of a group meet in one task.

    The rows of a group are split into blocks of about ``block`` rows. Each row is repeated
    for every block that its own one meets. Adds ``mine``, and ``first`` and ``second``, the blocks that meet.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = rows.join(blocks, group).withColumn("mine", F.pmod(F.xxhash64(node), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("first", F.least("mine", "other")).withColumn("second", F.greatest("mine", "other")).drop("blocks", "other")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps that keep components whole while links turn into stars
    around their smallest nodes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the longest chain. Nodes with very many links are only ever
    aggregated and joined, never gathered.
    """
    scratch = Scratch(links.sparkSession, "components")
    now = scratch.keep(links.select("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "round-0")
    seen = None
    for i in count(1):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Each node of a star now has one smaller neighbour, unless it links two stars.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        now = scratch.keep(smaller.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                           .union(smaller.select("a", F.col("least").alias("b"))).distinct(), f"round-{i}")
        scratch.drop(f"round-{i - 1}")
        # Two counts and a sum of hashes tell whether the round changed anything.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
