"""Assign rows to shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """Shards ``0 .. shards - 1`` of weight 1 in regions of ``racks`` racks of ``per_rack`` shards."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def literal(tree: Tree) -> Column:
    """The tree as nested arrays; a node weighs as much as its shards, and nodes without weight are left out."""
    def node(name: str, weight: float, child: tuple[str, Column]) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), child[1].alias(child[0]))

    regions = []
    for region, racks in tree.items():
        held = []
        for rack, shards in racks.items():
            if weight := sum(shards.values()):
                leaves = [node(f"shard-{s}", w, ("shard", F.lit(s))) for s, w in shards.items() if w]
                held.append((weight, node(rack, weight, ("shards", F.array(*leaves)))))
        if held:
            regions.append(node(region, sum(w for w, _ in held), ("racks", F.array(*[n for _, n in held]))))
    return F.array(*regions)


def draw(children: Column, key_cols: list[str]) -> Column:
    """The child with the smallest exponential draw: each wins with a chance in proportion to its weight.

    A draw depends on the key, the child's name and its weight only.  When one
    weight changes, keys move to or from that child and no others.
    """
    def drawn(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(*key_cols, child["name"]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.ln(even) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, drawn))["child"]


def assign_shards(df: DataFrame, key_cols: list[str], tree: Tree, out: str = "shard") -> DataFrame:
    """Add ``out``: the shard of each row, decided by its key and the tree alone.

    A change of weights moves rows only into or out of the regions, racks and
    shards whose weights change; a new region takes rows only into itself.  Rows
    with equal keys share a shard; a null is a key like any other.  An existing
    column ``out`` is replaced.
    """
    region = draw(literal(tree), key_cols)
    return (df.withColumn("_region", region).withColumn("_rack", draw(F.col("_region.racks"), key_cols))
            .withColumn(out, draw(F.col("_rack.shards"), key_cols)["shard"]).drop("_region", "_rack"))
