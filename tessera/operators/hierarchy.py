"""Parent/child hierarchies stored as (id, parent id, materialised path, depth).

All operators are joins and generators; none recurses row by row.  Chains of
parent links are resolved by pointer jumping, which needs ``log2(depth)``
join rounds instead of ``depth``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import nonempty_segments, path_segment_count, trim_trailing
from tessera.operators.joins import spread_join
from tessera.sources.tables import persist_table


def parent_lookup(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                  label_col: str = "name", out: str = "parent") -> DataFrame:
    """Left self-join that attaches the parent's label; roots and orphans get NULL.

    Every row of ``nodes`` is kept, once per parent row with a matching id (so
    repeated parent rows repeat the child).  Only ``(id, label)`` of the parent
    side is shuffled; nodes without a parent id skip the join (see
    :func:`spread_join`).
    """
    parents = nodes.select(F.col(id_col).alias("_pid"), F.col(label_col).alias(out))
    return spread_join(nodes, parents, parent_col, "_pid", "left").drop("_pid")


def flatten_hierarchy(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                      path_col: str = "path", label_col: str = "name", depth_col: str = "depth",
                      mode: str = "parent") -> DataFrame:
    """Explode each node's path and attach a name, giving ``(Id, name, parent, depth)``.

    ``mode="parent"``: one row per path segment, each carrying the *direct*
    parent's name, so a node appears ``depth + 1`` times.  The segment is never
    output, so only the segment count travels through the join and rows are
    multiplied after it.

    ``mode="ancestors"``: one row per non-empty segment, naming the node the
    segment refers to (see :func:`ancestors`).
    """
    if mode == "ancestors":
        return ancestors(nodes, id_col, path_col, label_col, depth_col).select(
            "Id", "name", F.col("ancestor").alias("parent"), "depth")
    if mode != "parent":
        raise ValueError(f"unknown mode {mode!r}")
    counted = nodes.select(
        F.col(id_col).alias("Id"), F.col(label_col).alias("name"), F.col(parent_col).alias("_parent_id"),
        F.col(depth_col).alias("depth"), path_segment_count(F.col(path_col)).alias("_n"))
    joined = parent_lookup(counted, id_col="Id", parent_col="_parent_id", label_col="name")
    return (joined.where(F.col("_n") > 0)
            .select("Id", "name", "parent", "depth", F.explode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_k"))
            .drop("_k"))


def ancestors(nodes: DataFrame, id_col: str = "node_id", path_col: str = "path", label_col: str = "name",
              depth_col: str = "depth") -> DataFrame:
    """One row per node row and non-empty path segment, naming that ancestor.

    ``ancestor_id`` is the segment as an integer (NULL if it is not one) and
    ``ancestor`` the name of each node row with that id (NULL if none).  A node
    without segments gives one row with both NULL.  Ancestors near the root
    are hot join keys (every descendant names them), which Spark's adaptive
    skew join splits; nodes without an ancestor skip the join.
    """
    exploded = nodes.select(
        F.col(id_col).alias("Id"), F.col(label_col).alias("name"), F.col(depth_col).alias("depth"),
        F.explode_outer(nonempty_segments(F.col(path_col))).alias("_seg"))
    exploded = exploded.withColumn("ancestor_id", F.col("_seg").try_cast("bigint")).drop("_seg")
    names = nodes.select(F.col(id_col).alias("_aid"), F.col(label_col).alias("ancestor"))
    return (spread_join(exploded, names, "ancestor_id", "_aid", "left")
            .select("Id", "name", "ancestor_id", "ancestor", "depth"))


def subtree_sizes(nodes: DataFrame, id_col: str = "node_id", path_col: str = "path") -> DataFrame:
    """Per distinct node id, the number of *other* node ids whose path names it.

    Paths are taken as stored; each node id counts once however many copies or
    repeated segments it has.  The count is an aggregation (partial counts are
    combined before the shuffle), so hot ancestors cost nothing extra.
    """
    distinct_nodes = nodes.select(id_col, path_col).dropDuplicates([id_col])
    mentions = (distinct_nodes
                .select(F.col(id_col).cast("string").alias("_self"),
                        F.explode(F.array_distinct(nonempty_segments(F.col(path_col)))).alias("_seg"))
                .where(F.col("_seg") != F.col("_self"))
                .groupBy("_seg").agg(F.count(F.lit(1)).alias("descendants")))
    ids = distinct_nodes.select(id_col)
    return (ids.join(mentions, F.col(id_col).cast("string") == mentions["_seg"], "left")
            .select(id_col, F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def resolve_chains(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                   root_parent: int = -1) -> DataFrame:
    """Follow parent links to the root for every distinct node id.

    Returns ``(node_id, chain)`` where ``chain`` lists the ancestor ids from the
    root down to the direct parent (``[]`` for a root), or NULL when the chain
    reaches a missing parent or loops.

    Pointer jumping: each node keeps a pointer ``p`` and the ids already passed
    between ``p`` and itself.  A round joins every unresolved node with the
    state of its pointer and jumps to the pointer's pointer, so a chain of
    length ``L`` resolves in about ``log2(L)`` rounds.  A chain that passes an
    id twice loops.  Each round writes the nodes that were still unresolved to the
    shared folder, which cuts the lineage; resolved ones are not written again.
    """
    base = nodes.select(F.col(id_col).alias("x"), F.col(parent_col).alias("p")).dropDuplicates(["x"])
    is_root = F.coalesce(F.col("p") == root_parent, F.lit(False))
    state = persist_table(base.select(
        "x", "p",
        F.array().cast("array<bigint>").alias("acc"),
        is_root.alias("done"),
        F.when(is_root, F.array().cast("array<bigint>")).alias("chain"),
    ), "chains")
    total = state.count()
    max_rounds = int(math.log2(max(total, 2))) + 2
    finished, active = state.where("done"), state.where("not done")
    for _ in range(max_rounds):
        if active.isEmpty():
            break
        look = finished.unionByName(active).select(
            F.col("x").alias("y"), F.col("p").alias("yp"), F.col("acc").alias("yacc"),
            F.col("done").alias("ydone"), F.col("chain").alias("ychain"))
        j = spread_join(active, look, "p", "y", "left")
        via = F.concat(F.col("yacc"), F.array(F.col("p")), F.col("acc"))
        missing = F.col("y").isNull()
        new_acc = F.when(~missing & ~F.col("ydone"), via).otherwise(F.col("acc"))
        loops = F.size(F.array_distinct(F.array_union(new_acc, F.array(F.col("x"))))) < F.size(new_acc) + 1
        stepped = j.select(
            "x",
            F.when(missing | F.col("ydone"), F.col("p")).otherwise(F.col("yp")).alias("p"),
            new_acc.alias("acc"),
            (missing | F.col("ydone") | loops).alias("done"),
            F.when(missing | loops, F.lit(None).cast("array<bigint>"))
             .when(F.col("ydone"), F.when(F.col("ychain").isNotNull(),
                                         F.concat(F.col("ychain"), F.array(F.col("p")), F.col("acc"))))
             .alias("chain"),
        )
        stepped = persist_table(stepped, "chains")
        finished, active = finished.unionByName(stepped.where("done")), stepped.where("not done")
    unresolved_as_null = F.when(F.col("done"), F.col("chain"))
    return finished.unionByName(active).select(F.col("x").alias("node_id"), unresolved_as_null.alias("chain"))


def resolve_roots(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                  root_parent: int = -1) -> DataFrame:
    """``(node_id, root_id)`` for every distinct node id; NULL when the chain reaches a missing parent or loops.

    Pointer jumping as in :func:`resolve_chains`, but a node carries one pointer
    and no list.  As long as some unresolved chain ends, the node nearest to its
    end is resolved in the next round; so once a round resolves none, all that
    are left loop.
    """
    base = nodes.select(F.col(id_col).alias("x"), F.col(parent_col).alias("p")).dropDuplicates(["x"])
    is_root = F.coalesce(F.col("p") == root_parent, F.lit(False))
    state = persist_table(base.select("x", F.when(is_root, F.col("x")).otherwise(F.col("p")).alias("p"), is_root.alias("done")), "roots")
    finished, active = state.where("done"), state.where("not done")
    while not active.isEmpty():
        look = finished.unionByName(active).select(F.col("x").alias("y"), F.col("p").alias("yp"), F.col("done").alias("ydone"))
        stepped = persist_table(spread_join(active, look, "p", "y", "left").select(
            "x", F.col("yp").alias("p"), F.coalesce("ydone", F.lit(True)).alias("done")), "roots")
        resolved, active = stepped.where("done"), stepped.where("not done")
        if resolved.isEmpty():
            break
        finished = finished.unionByName(resolved)
    return finished.unionByName(active).select(F.col("x").alias("node_id"), F.when(F.col("done"), F.col("p")).alias("root_id"))


def root_of(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
            label_col: str = "name", root_parent: int = -1) -> DataFrame:
    """``(node_id, root_id, root_name)``: the root reached by parent links (a root is its own)."""
    roots = resolve_roots(nodes, id_col, parent_col, root_parent)
    names = nodes.select(F.col(id_col).alias("_rid"), F.col(label_col).alias("root_name")).dropDuplicates(["_rid"])
    return (spread_join(roots, names, "root_id", "_rid", "left")
            .select("node_id", "root_id", "root_name"))


def repair_paths(nodes: DataFrame, id_col: str = "node_id", parent_col: str = "parent_id",
                 path_col: str = "path", depth_col: str = "depth", root_parent: int = -1) -> DataFrame:
    """Recompute path and depth from parent links and flag stored values that disagree."""
    chains = resolve_chains(nodes, id_col, parent_col, root_parent)
    stored = nodes.select(F.col(id_col).alias("_sid"), F.col(path_col).alias("_path"),
                          F.col(depth_col).alias("_depth")).dropDuplicates(["_sid"])
    computed_path = F.when(F.size("chain") == 0, F.lit("")).otherwise(
        F.concat(F.lit("/"), F.array_join(F.transform("chain", lambda i: i.cast("string")), "/")))
    out = chains.select("node_id", computed_path.alias("computed_path"),
                        F.size("chain").cast("int").alias("computed_depth"),
                        F.col("chain").isNull().alias("_broken"))
    out = out.withColumn("computed_path", F.when(~F.col("_broken"), F.col("computed_path")))
    out = out.withColumn("computed_depth", F.when(~F.col("_broken"), F.col("computed_depth")))
    j = out.join(stored, out["node_id"] == stored["_sid"], "left")
    ok = F.coalesce((trim_trailing(F.col("_path")) == F.col("computed_path"))
                    & (F.col("_depth") == F.col("computed_depth")), F.lit(False))
    return j.select("node_id", "computed_path", "computed_depth", ok.alias("path_ok"))


def nest_children(nodes: DataFrame, parent_col: str = "parent_id", id_col: str = "node_id",
                  label_col: str = "name", out: str = "children") -> DataFrame:
    """One row per parent id with ``array<struct<id, name>>`` of all its child rows.

    Children are ordered by id, then name with NULL last; repeated rows repeat.
    A parent's children are sorted in id ranges by several tasks (see
    :func:`tessera.operators.grouping.ordered_collect`).
    """
    from tessera.operators.grouping import ordered_collect

    item = F.struct(F.col(id_col).alias("k"), F.col(label_col).isNull().alias("n"),
                    F.col(label_col).alias("v"))
    arr = ordered_collect(nodes, parent_col, item, [id_col], "_all")
    return arr.select(parent_col,
                      F.transform("_all", lambda s: F.struct(s["k"].alias(id_col), s["v"].alias(label_col))).alias(out))
