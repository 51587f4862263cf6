"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from zonedispatch.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of the links (a, b) the smallest node that it can reach.

    Every round first hooks each node's larger neighbours to its smallest neighbour, then hooks each
    node and its smaller neighbours to the smallest of them. Both keep components intact and
    together need a number of rounds near the logarithm of the longest path. Minima are combined
    before the shuffle, so a node with very many links is no burden. Nodes without links get no row.
    """
    edges, state = _stored_edges(_hooked(links.where("a != b").select("a", "b")))
    last = None
    while state != last:
        last = state
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.inline(F.array(F.struct("a", "b"), turned)))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, state = _stored_edges(_hooked(larger.where("a != b")))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _hooked(edges: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    hooked = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    return hooked.union(low.select("a", F.col("low").alias("b"))).distinct()


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Write the links, and take their number and a hash of them on the way."""
    seen = Observation()
    edges = edges.observe(seen, F.count("*").alias("links"), F.expr("bit_xor(xxhash64(a, b))").alias("hash"))
    return stored(edges, "components"), seen.get
