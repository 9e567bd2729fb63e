"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import persist_table


def signature(links: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", rows: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node reachable from it.

    Edges are rewired in rounds until every node points at the smallest node of
    its component: first each node's larger neighbours are linked to the smallest
    neighbour, then its smaller ones.  This keeps components connected, needs
    about log(size)^2 rounds at most, and never gathers a node's neighbours in one
    place: the smallest neighbour is an aggregate, written before it is joined, so
    that Spark can split the join of a node with very many edges.  Each round is
    written to the shared folder, a small graph in few files.  ``rows`` is about the
    number of edges, if it is known beforehand.  Edges with a null end are ignored;
    a loop gives a node of its own.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    pairs = persist_table(given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links", rows)
    loops = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    links = pairs.where("u <> v")
    after = signature(links)
    while True:
        most = 2 * after[0]  # rows of any table of this round
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = persist_table(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest", most)
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = persist_table(large, "links", most)
        lowest = persist_table(large.groupBy("u").agg(F.min("v").alias("low")), "lowest", most)
        ends = F.explode(F.array("u", "v"))
        small = large.join(lowest, "u").select(ends.alias("u"), F.col("low").alias("v"))
        links = persist_table(small.where("u <> v").distinct(), "links", most)
        before, after = after, signature(links)
        if after == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
