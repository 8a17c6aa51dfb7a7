"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import checkpointed


def labels_of_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each member's smallest fellow member) after linking members ``a`` and ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def smallest_members(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns ``a``, ``b``) can reach: node, group.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each step keeps the number of links and
    groups by node; a node with very many links is combined before the shuffle. The rounds
    grow with the logarithm of the longest chain. Links are cut from their history with
    checkpoint(), so a lost executor costs no earlier round.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = checkpointed(_hooked(_hooked(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    groups = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return groups.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


def _hooked(links: DataFrame, larger: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    tied = both.join(least, "a")
    if larger:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select("b", "m", "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x")).select(F.col("x.b").alias("a"), F.col("x.m").alias("b"))
    return tied.filter("a != b").distinct()
