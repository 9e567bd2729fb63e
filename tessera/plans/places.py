"""Jobs over the place hierarchy (``areas`` holds the top levels, ``places`` the rest).

Each node row carries its id, name, parent id (-1 for a root), materialised
path of ancestor ids and depth.  ``places`` may repeat rows and may name
parents that exist in neither table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.paths import nonempty_segments, path_segments
from tessera.operators import hierarchy
from tessera.sources.sinks import sink_json
from tessera.sources.tables import new_folder, node_table

# DuckDB text shared by the SQL versions below: the union of both tables.
NODES_SQL = """nodes AS (
  SELECT node_id, name, parent_id, path, depth FROM areas
  UNION ALL SELECT node_id, name, parent_id, path, depth FROM places)"""


def place_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every node's path and attach its direct parent's name.

    One row per node row and path segment (times the parent's copies); a node
    thus appears ``depth + 1`` times with the same parent.  Columns
    ``Id, name, parent, depth``.
    """
    return hierarchy.flatten_hierarchy(node_table(spark, data_dir), mode="parent")


PLACE_HIERARCHY_FLATTEN_SQL = f"""
WITH {NODES_SQL},
counted AS (
  SELECT *, regexp_replace(path, '/+$', '') AS t FROM nodes),
n AS (
  SELECT node_id, name, parent_id, depth,
         CASE WHEN path IS NULL OR strpos(path, '/') = 0 THEN 1
              WHEN t = '' THEN 0
              ELSE length(t) - length(replace(t, '/', '')) + 1 END AS nseg
  FROM counted)
SELECT Id, name, parent, depth FROM (
  SELECT c.node_id AS Id, c.name, p.name AS parent, c.depth, unnest(range(c.nseg)) AS k
  FROM n c LEFT JOIN nodes p ON c.parent_id = p.node_id)
"""


def place_parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each node's direct parent name by a left self-join on the parent id."""
    nodes = node_table(spark, data_dir).select(F.col("node_id").alias("Id"), "name", "parent_id")
    return hierarchy.parent_lookup(nodes, id_col="Id").select("Id", "name", "parent_id", "parent")


PLACE_PARENT_LOOKUP_SQL = f"""
WITH {NODES_SQL}
SELECT c.node_id AS Id, c.name, c.parent_id, p.name AS parent
FROM nodes c LEFT JOIN nodes p ON c.parent_id = p.node_id
"""


def place_path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node row and path segment, with the segment's position from 0."""
    nodes = node_table(spark, data_dir)
    return nodes.select(F.col("node_id").alias("Id"),
                        F.posexplode(path_segments(F.col("path"))).alias("pos", "segment"))


PLACE_PATH_SEGMENTS_SQL = f"""
WITH {NODES_SQL},
s AS (
  SELECT node_id, CASE WHEN path IS NULL OR strpos(path, '/') = 0 THEN [NULL::VARCHAR]
                       WHEN regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS segs
  FROM nodes)
SELECT node_id AS Id, (generate_subscripts(segs, 1) - 1)::INT AS pos, unnest(segs) AS segment FROM s
"""


def place_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every node row, each ancestor id named in its path with that ancestor's name."""
    return hierarchy.ancestors(node_table(spark, data_dir))


PLACE_ANCESTORS_SQL = f"""
WITH {NODES_SQL},
s AS (
  SELECT node_id, name, depth,
         list_filter(string_split(regexp_replace(coalesce(path, ''), '/+$', ''), '/'), lambda x: x <> '') AS segs
  FROM nodes),
e AS (
  SELECT node_id, name, depth, TRY_CAST(seg AS BIGINT) AS ancestor_id FROM (
    SELECT node_id, name, depth, unnest(CASE WHEN len(segs) = 0 THEN [NULL::VARCHAR] ELSE segs END) AS seg FROM s))
SELECT e.node_id AS Id, e.name, e.ancestor_id, a.name AS ancestor, e.depth
FROM e LEFT JOIN nodes a ON e.ancestor_id = a.node_id
"""


def place_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node id, the number of other node ids whose stored path runs through it."""
    return hierarchy.subtree_sizes(node_table(spark, data_dir))


PLACE_SUBTREE_SIZES_SQL = f"""
WITH {NODES_SQL},
d AS (SELECT node_id, any_value(path) AS path FROM nodes GROUP BY node_id),
m AS (
  SELECT seg, count(DISTINCT node_id) AS c FROM (
    SELECT node_id, unnest(string_split(regexp_replace(path, '/+$', ''), '/')) AS seg FROM d WHERE path IS NOT NULL)
  WHERE seg <> '' AND seg <> node_id::VARCHAR GROUP BY seg)
SELECT d.node_id, coalesce(m.c, 0)::BIGINT AS descendants FROM d LEFT JOIN m ON m.seg = d.node_id::VARCHAR
"""


def place_root_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every node id to the root of its parent chain (NULL for broken or looping chains)."""
    return hierarchy.root_of(node_table(spark, data_dir))


PLACE_ROOT_COUNTRY_SQL = f"""
WITH RECURSIVE {NODES_SQL},
d AS (SELECT node_id, any_value(parent_id) AS parent_id, any_value(name) AS name FROM nodes GROUP BY node_id),
walk(node_id, cur, steps) AS (
  SELECT node_id, node_id, 0 FROM d
  UNION ALL
  SELECT w.node_id, d.parent_id, w.steps + 1 FROM walk w JOIN d ON d.node_id = w.cur
  WHERE d.parent_id <> -1 AND w.steps < (SELECT count(*) FROM d)),
last AS (SELECT node_id, arg_max(cur, steps) AS top FROM walk GROUP BY node_id)
SELECT l.node_id, CASE WHEN r.parent_id = -1 THEN r.node_id END AS root_id,
       CASE WHEN r.parent_id = -1 THEN r.name END AS root_name
FROM last l LEFT JOIN d r ON r.node_id = l.top
"""


def place_path_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute path and depth from parent links and flag stored paths that disagree."""
    return hierarchy.repair_paths(node_table(spark, data_dir))


PLACE_PATH_REPAIR_SQL = f"""
WITH RECURSIVE {NODES_SQL},
d AS (SELECT node_id, any_value(parent_id) AS parent_id, any_value(path) AS path, any_value(depth) AS depth
      FROM nodes GROUP BY node_id),
walk(node_id, cur, chain, steps) AS (
  SELECT node_id, parent_id, []::BIGINT[], 0 FROM d
  UNION ALL
  SELECT w.node_id, d.parent_id, list_prepend(w.cur, w.chain), w.steps + 1
  FROM walk w JOIN d ON d.node_id = w.cur
  WHERE w.cur <> -1 AND w.steps < (SELECT count(*) FROM d)),
last AS (SELECT node_id, arg_max(cur, steps) AS top, arg_max(chain, steps) AS chain FROM walk GROUP BY node_id),
res AS (
  SELECT node_id,
         CASE WHEN top = -1 AND len(chain) = len(list_distinct(chain)) AND NOT list_contains(chain, node_id)
              THEN chain END AS chain
  FROM last)
SELECT r.node_id,
       CASE WHEN r.chain IS NULL THEN NULL WHEN len(r.chain) = 0 THEN ''
            ELSE '/' || array_to_string(r.chain, '/') END AS computed_path,
       len(r.chain)::INT AS computed_depth,
       coalesce(regexp_replace(d.path, '/+$', '') = (CASE WHEN len(r.chain) = 0 THEN '' ELSE '/' || array_to_string(r.chain, '/') END)
                AND d.depth = len(r.chain), false) AS path_ok
FROM res r JOIN d ON d.node_id = r.node_id
"""


def places_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each parent's child rows into one array and write it as JSON Lines.

    The output folder is new for every run (writing fails if it exists); the
    rows returned are those read back from it.
    """
    nested = hierarchy.nest_children(node_table(spark, data_dir))
    path = new_folder(spark, "places-nested")
    sink_json(nested, path, mode="errorifexists")
    return spark.read.schema(nested.schema).json(path)


def place_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents named by some node that exist in neither table, with what hangs below them.

    One row per missing parent id: ``orphans`` is the number of distinct node
    ids naming it as their parent, ``descendants`` the number of distinct node
    ids whose stored path runs through it.  Roots (parent -1) are not orphans.
    """
    nodes = node_table(spark, data_dir).select("node_id", "parent_id", "path").dropDuplicates(["node_id"])
    ids = nodes.select(F.col("node_id").alias("_id"))
    missing = (nodes.where(F.col("parent_id") != -1)
               .join(ids, F.col("parent_id") == F.col("_id"), "left_anti")
               .groupBy("parent_id").agg(F.count(F.lit(1)).alias("orphans")))
    mentions = (nodes.select(F.explode(F.array_distinct(nonempty_segments(F.col("path")))).alias("_seg"))
                .groupBy("_seg").agg(F.count(F.lit(1)).alias("descendants")))
    return (missing.join(mentions, F.col("parent_id").cast("string") == F.col("_seg"), "left")
            .select("parent_id", "orphans", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


PLACE_ORPHANS_SQL = f"""
WITH {NODES_SQL},
ids AS (SELECT DISTINCT node_id FROM nodes),
missing AS (
  SELECT parent_id, count(DISTINCT node_id) AS orphans FROM nodes
  WHERE parent_id <> -1 AND parent_id NOT IN (SELECT node_id FROM ids) GROUP BY parent_id),
d AS (SELECT node_id, any_value(path) AS path FROM nodes GROUP BY node_id),
m AS (
  SELECT seg, count(DISTINCT node_id) AS c FROM (
    SELECT node_id, unnest(string_split(regexp_replace(path, '/+$', ''), '/')) AS seg FROM d WHERE path IS NOT NULL)
  WHERE seg <> '' GROUP BY seg)
SELECT parent_id, orphans, coalesce(m.c, 0)::BIGINT AS descendants
FROM missing LEFT JOIN m ON m.seg = missing.parent_id::VARCHAR
"""


LEVELS = ["country", "province", "city", "district", "neighbourhood"]


def place_level_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place with the name at each level of its parent chain, from the root down to itself.

    All names are NULL when the chain loops or reaches a missing parent.
    """
    nodes = node_table(spark, data_dir)
    chains = hierarchy.resolve_chains(nodes)
    levels = chains.select("node_id", F.posexplode_outer(F.slice(F.concat("chain", F.array("node_id")), 1, len(LEVELS))).alias("level", "at"))
    names = nodes.select(F.col("node_id").alias("id"), "name").dropDuplicates(["id"])
    return (levels.join(names, F.col("at") == F.col("id"), "left").groupBy("node_id")
            .agg(*[F.max(F.when(F.col("level") == i, F.col("name"))).alias(level) for i, level in enumerate(LEVELS)]))


PLACE_LEVEL_NAMES_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT node_id, name, parent_id FROM (SELECT node_id, name, parent_id FROM areas UNION ALL SELECT node_id, name, parent_id FROM places)),
down AS (SELECT node_id, [name] AS names FROM n WHERE parent_id = -1
         UNION ALL SELECT n.node_id, list_append(d.names, n.name) FROM n JOIN down d ON n.parent_id = d.node_id)
SELECT n.node_id, names[1] AS country, names[2] AS province, names[3] AS city, names[4] AS district, names[5] AS neighbourhood
FROM (SELECT DISTINCT node_id FROM n) n LEFT JOIN down USING (node_id)
"""
