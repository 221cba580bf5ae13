"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.session import shared_root

#: Links that a task joins up at a time.
CHUNK = 500_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of links as one link from every node to the smallest that it reaches within the chunk."""

    def star(parent: dict[int, int]) -> pa.RecordBatch:
        ends = [(root(parent, node), node) for node in parent]
        ends = [e for e in ends if e[0] != e[1]]
        return pa.record_batch([pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], names=["low", "high"])

    def root(parent: dict[int, int], node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(parent, parent.setdefault(a, a)), root(parent, parent.setdefault(b, b))
            parent[max(a, b)] = min(a, b)
        if len(parent) > CHUNK:
            yield star(parent)
            parent = {}
    yield star(parent)


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of links(a, b) can reach, as (node, component).

    Works in rounds.  In each, every node links all its larger neighbours to the
    smallest node that it knows, then all smaller ones (Kiveris et al. 2014,
    "Connected components in MapReduce and beyond"); paths halve, so the number
    of rounds grows with the logarithm of the longest one.  Before the first
    round each task joins up its own links, which saves rounds.  Links are summed up
    before they are shuffled, so a node with very many neighbours does no harm.
    Rounds end when no link has changed.  NULL ends and links of a node to
    itself are ignored.
    """
    shared_root(links.sparkSession)
    links = links.filter("a != b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = links.mapInArrow(_stars, "low long, high long").distinct().checkpoint()
    known = _state(links)
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            both.join(least, "node").filter("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high")
        links = (
            small.select(F.col("least").alias("low"), "high")
            .union(small.select(F.col("least").alias("low"), F.col("low").alias("high")))
            .filter("low != high")
            .distinct()
            .checkpoint()
        )
        state = _state(links)
        if state == known:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        known = state
