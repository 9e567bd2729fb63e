"""Join documents whose sets of word n-grams are nearly the same, and label the groups that the links form.

Documents with equal sets count once.  A filter on rare n-grams finds the
documents that can have a partner at all.  Linked sets have similar sizes, so
families are formed for each size level and the next one, and every link lies in
one of them.  Inside a family, the sets are stored in a prefix tree, and each set
is looked up in it.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.words import SPACES, shingle_hashes, slices, word_hashes
from tessera.operators.components import connected_components
from tessera.sources.tables import persist_table

EDGE = 32  # n-grams on one edge of the prefix tree


@dataclass(frozen=True)
class Similarity:
    """Two sets link when ``whole * |A & B| >= part * |A | B|``."""

    words: int = 5
    part: int = 80
    whole: int = 100

    def overlap(self, size: int) -> int:
        """The least that a set of this size shares with any partner; also its smallest partner's size."""
        return -(-size * self.part // self.whole)

    def shared(self, size: int) -> int:
        """How many n-grams two linked sets share among their heads (if the smaller has this size)."""
        return max(1, size // 20)

    def head(self, size: int) -> int:
        """Linked sets share ``shared`` n-grams among this many first ones, in any order common to all sets."""
        return size - self.overlap(size) + self.shared(size)

    def spare(self, size: int) -> int:
        """Linked sets still share an n-gram when each leaves out this many of its head."""
        return self.shared(self.overlap(size)) - 1

    def level(self, size: str) -> Column:
        """A number that grows with the logarithm of the size; those of linked sets differ by one at most."""
        return F.floor(F.log(size) / (math.log(self.whole / self.part) + 1e-9))


def shingle_sets(texts: pa.Array, words: int):
    """The distinct n-grams of each whole text in ascending order of their hashes."""
    for data, offsets in slices(texts):
        values, bounds = shingle_hashes(*word_hashes(data, offsets, SPACES), words)
        values = values.view(np.int64)
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(values[first:end])


def outlines(docs: DataFrame, like: Similarity) -> DataFrame:
    """``(row, id, n, print, spare, head)``: a number for each row, its set's size, a 128-bit fingerprint and the head."""
    @arrow_udf("struct<n bigint, print binary, spare bigint, head array<bigint>>")
    def outline(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, like.words))
        heads = [s[:like.head(len(s))] for s in sets]
        ends = np.cumsum([0, *map(len, heads)])
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([like.spare(len(s)) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *heads])))],
            ["n", "print", "spare", "head"])

    return docs.select("id", outline("text").alias("o")).select(F.monotonically_increasing_id().alias("row"), "id", "o.*")


def families(sets: DataFrame, like: Similarity) -> DataFrame:
    """``(row, upper, component)`` for the sets that may have a partner; every link lies within a component.

    ``sets`` has ``(row, n, head, spare)``, one row per distinct set.  An n-gram is
    the rarer, the fewer heads hold it.  Only n-grams that another head also holds
    are followed up, and of these each set leaves out its ``spare`` most frequent
    ones; a set with no more than that has no partner.  A set meets those of its own
    size level and the next one, and as ``upper`` also those of the level below, so
    sets of very different sizes never form one family by a chain of others.
    """
    heads = sets.select("row", F.explode("head").alias("gram"))
    common = heads.groupBy("gram").agg(F.count("row").alias("holders")).where("holders > 1")
    shared = (heads.join(common, "gram").groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("grams")).join(sets.select("row", "n", "spare"), "row"))
    rarest = (shared.where(F.size("grams") > F.col("spare"))
              .select("row", like.level("n").alias("level"), F.explode(F.slice("grams", F.lit(1), F.size("grams") - F.col("spare"))).alias("g")))
    placed = persist_table(rarest.select("row", "level", "g.gram", F.explode(F.array(F.lit(0), F.lit(1))).alias("upper"))
                           .select((F.col("row") * 2 + F.col("upper")).alias("place"), "gram", (F.col("level") - F.col("upper")).alias("level")), "rarest")
    rows = placed.count()
    hubs = persist_table(placed.groupBy("gram", "level").agg(F.min("place").alias("hub")), "hubs", rows)
    found = connected_components(placed.join(hubs, ["gram", "level"]).where("place <> hub").select("place", "hub"), "place", "hub", rows)
    return found.select(F.shiftright("node", 1).alias("row"), (F.col("node") % 2 == 1).alias("upper"), "component")


class PrefixTree:
    """Sets of numbered n-grams, rarest first; sets that begin alike share their first edges.

    Each level holds the next :data:`EDGE` n-grams of every path.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, blank: int):
        self.levels, self.sizes = [], sizes
        alive, parent = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        depth = 0
        while len(alive):
            edges = np.full((len(alive), EDGE), blank, np.int32)
            for row, k in enumerate(alive):
                part = sets[k][depth:depth + EDGE]
                edges[row, :len(part)] = part
            keyed = np.column_stack((parent.astype(np.int32), edges))
            _, first, node = np.unique(np.ascontiguousarray(keyed).view(f"V{keyed.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
            rest = np.array([len(sets[k]) for k in alive]) - depth - EDGE
            below, smallest = np.zeros(len(first), np.int64), np.full(len(first), np.iinfo(np.int64).max)
            np.maximum.at(below, node, rest)
            np.minimum.at(smallest, node, sizes[alive])
            ends = rest <= 0
            self.levels.append((edges[first], parent[first], np.maximum(below, 0), smallest, node[ends], alive[ends]))
            alive, parent, depth = alive[~ends], node[~ends], depth + EDGE

    def search(self, present: np.ndarray, shared: int, size: int, like: Similarity) -> np.ndarray:
        """The sets linked with the set that ``present`` marks: ``shared`` marked n-grams, ``size`` in all.

        Paths share the overlap counted on their common edges; a subtree is left
        when even all its remaining n-grams could not make a link.
        """
        linked, over, alive = [], np.zeros(1, np.int64), np.ones(1, bool)
        for edges, parent, below, smallest, node, member in self.levels:
            near = np.flatnonzero(alive[parent])
            if not len(near):
                break
            so_far, alive = np.zeros(len(edges), np.int64), np.zeros(len(edges), bool)
            so_far[near] = over[parent[near]] + present[edges[near]].sum(axis=1)
            most = np.minimum(so_far[near] + below[near], shared)
            alive[near] = (like.whole + like.part) * most >= like.part * (size + smallest[near])
            enough = (like.whole + like.part) * so_far[node] >= like.part * (size + self.sizes[member])
            linked.append(member[alive[node] & enough])
            over = so_far
        return np.concatenate(linked)


def link_family(ids: list, blobs: list[bytes], left: np.ndarray, right: np.ndarray, like: Similarity) -> list[tuple]:
    """Links between ``left`` and ``right`` sets of one family, as few as keep linked sets connected."""
    sets = [np.frombuffer(b, np.int64) for b in blobs]
    sizes = np.array([len(s) for s in sets])
    grams, numbers, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int32)
    rank[np.lexsort((grams, holders))] = np.arange(len(grams))
    lonely = int((holders == 1).sum())
    bounds = np.cumsum(sizes)[:-1]
    shared = [np.sort(part[part >= lonely]) for part in np.split(rank[numbers], bounds)]
    members = np.flatnonzero(right)
    tree = PrefixTree([shared[k] for k in members], sizes[members], len(grams))
    present, root = np.zeros(len(grams) + 1, np.uint8), np.arange(len(sets))
    for k in np.flatnonzero(left):
        if (root[members] == root[k]).all():  # nothing left to connect
            continue
        present[shared[k]] = 1
        linked = members[tree.search(present, len(shared[k]), sizes[k], like)]
        present[shared[k]] = 0
        joined = np.unique(root[np.append(linked, k)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return [(ids[k], ids[r]) for k, r in enumerate(root) if k != r]


def similar_groups(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text",
                   block_grams: int = 4_000_000) -> DataFrame:
    """One row per input row: ``(<id_col>, n_shingles, component_id)``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included.  Words are separated by white space and A-Z is lower-cased; a text
    of fewer words than ``like.words`` has them all as its one n-gram.  Rows
    without words (a null text too) have size 0 and link with nothing.  Rows that
    share an id count as one document; a row without an id belongs to the group
    of an equal set, if any has an id.

    No task holds more than two blocks of about ``block_grams`` n-grams of a
    family; larger families are compared block by block.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = persist_table(outlines(texts, like), "outlines")
    equal = (sets.where("n > 0 and id is not null").groupBy("print").agg(F.min(F.struct("id", "row")).alias("one"))
             .select("print", F.col("one.id").alias("first"), "one.row"))
    single = sets.join(equal.select("row"), "row", "left_semi")
    near = persist_table(families(single, like).join(single.select("row", "id", "n"), "row"), "families", 2 * sets.count())
    weight = (near.groupBy("component").agg(F.ceil(F.sum("n") / block_grams).cast("int").alias("blocks"), F.every("upper").alias("above"))
              .where("not above").drop("above"))  # sets of the upper level alone meet in the next family
    places = near.join(weight, "component").groupBy("id").agg(F.collect_set(F.struct("component", "upper", "blocks")).alias("places"))

    @arrow_udf("binary")
    def whole_set(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(column, like.words)], pa.binary())

    placed = (places.hint("merge").join(texts.where("id is not null"), "id")  # both sides grow with the corpus
              .select("id", "places", whole_set("text").alias("grams"))
              .select("id", "grams", F.explode("places").alias("p")).select("id", "grams", "p.*")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    meetings = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("id", "component", "upper", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "grams"))
    id_type = docs.schema[id_col].dataType

    def link(table: pa.Table) -> pa.Table:
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        ids, upper = table["id"].to_pylist(), table["upper"].to_numpy()
        seeking = (block == low) & ~(upper & (low == high))
        pairs = link_family(ids, table["grams"].to_pylist(), seeking, block == high, like)
        kind = table["id"].type
        return pa.table({"a": pa.array([a for a, _ in pairs], kind), "b": pa.array([b for _, b in pairs], kind)})

    links = meetings.groupBy("component", "low", "high").applyInArrow(link, f"a {id_type.simpleString()}, b {id_type.simpleString()}")
    groups = connected_components(links, rows=near.count()).withColumnRenamed("node", "first")
    named = equal.join(groups, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return (sets.join(named, "print", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
