"""Jobs over the keyed feed: JSON Lines ``{ref, source, attrs{colour, size, grade, origin}}``.

The catalogue's sample document for ``keyed_records`` declares the expected
keys; lines may add keys (``attrs.weight``, ``extra``), miss some, or be broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import is_json_object, leaf_pairs, sample_schema
from tessera.plans.people import leaf_pairs_sql
from tessera.sources.landing import feed_lines, non_blank
from tessera.sources.tables import read_table


def catalog_value(spark: SparkSession, data_dir: str, dataset: str, column: str) -> str:
    """One cell of the dataset catalogue (a few rows of metadata, read on the driver)."""
    row = (read_table(spark, data_dir, "dataset_catalog").where(F.col("dataset") == dataset)
           .select(column).limit(1).collect())
    if not row or row[0][0] is None:
        raise ValueError(f"the catalogue has no {column} for {dataset!r}")
    return row[0][0]


def keyed_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """The all-text schema taken from the catalogue's sample keyed record."""
    return sample_schema(catalog_value(spark, data_dir, "keyed_records", "sample_json"))


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines(read_table(spark, data_dir, "landing_files"), "keyed")


def keyed_json_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read keyed lines with the sample's schema: unknown keys dropped, missing keys NULL, all leaves text."""
    schema = keyed_schema(spark, data_dir)
    lines = keyed_lines(spark, data_dir).where(non_blank("line"))
    return lines.select(F.when(is_json_object("line"), F.from_json("line", schema)).alias("r")).select(
        *[F.col(f"r.{f}").alias(f) for f in schema.fieldNames()])


def unknown_keys(line: Column, schema: T.StructType) -> Column:
    """Key paths in a JSON object line that ``schema`` does not declare, without repeats.

    Top-level keys are checked, and the keys inside each declared object;
    undeclared objects are not searched further.
    """
    def level(raw: Column, st: T.StructType, prefix: str) -> list[Column]:
        known = F.array(*[F.lit(f.name) for f in st.fields]) if st.fields else F.array().cast("array<string>")
        keys = F.coalesce(F.json_object_keys(raw), F.array().cast("array<string>"))
        found = [F.transform(F.filter(keys, lambda k: ~F.array_contains(known, k)), lambda k: F.concat(F.lit(prefix), k))]
        objects = [f for f in st.fields if isinstance(f.dataType, T.StructType)]
        if objects:
            texts = F.from_json(raw, T.StructType([T.StructField(f.name, T.StringType()) for f in objects]))
            for f in objects:
                found += level(texts[f.name], f.dataType, f"{prefix}{f.name}.")
        return found

    return F.array_distinct(F.flatten(F.array(*level(line, schema, ""))))


def keyed_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in keyed lines that the catalogue sample does not declare, with the number of lines holding each."""
    schema = keyed_schema(spark, data_dir)
    lines = keyed_lines(spark, data_dir).where(is_json_object(F.col("line")))
    return (lines.select(F.explode(unknown_keys(F.col("line"), schema)).alias("key_path"))
            .groupBy("key_path").agg(F.count(F.lit(1)).alias("lines")))


def keyed_attr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed record flattened by one level into ``(key, value)`` text pairs."""
    lines = keyed_lines(spark, data_dir)
    return lines.select("path", "line_no", F.inline(leaf_pairs(F.col("line"))))


KEYED_UNKNOWN_KEYS_SQL = r"""
WITH lines AS (
  SELECT path, unnest(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10))) AS line
  FROM landing_files WHERE starts_with(path, 'keyed/') AND content <> ''),
o AS (SELECT row_number() OVER () AS rid, line::JSON AS j FROM lines
      WHERE CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END),
s AS (SELECT sample_json::JSON AS sj FROM dataset_catalog WHERE dataset = 'keyed_records'),
sk AS (SELECT unnest(json_keys(sj)) AS k FROM s),
so AS (SELECT k FROM sk, s WHERE json_type(json_extract(sj, '$."' || k || '"')) = 'OBJECT'),
top AS (SELECT DISTINCT rid, unnest(json_keys(j)) AS k FROM o),
u1 AS (SELECT rid, k AS key_path FROM top WHERE k NOT IN (SELECT k FROM sk)),
inner_keys AS (
  SELECT DISTINCT o.rid, so.k AS parent, unnest(json_keys(json_extract(o.j, '$."' || so.k || '"'))) AS k2
  FROM o, so WHERE json_type(json_extract(o.j, '$."' || so.k || '"')) = 'OBJECT'),
declared_inner AS (SELECT so.k AS parent, unnest(json_keys(json_extract(s.sj, '$."' || so.k || '"'))) AS k2 FROM so, s),
u2 AS (SELECT i.rid, i.parent || '.' || i.k2 AS key_path FROM inner_keys i
       ANTI JOIN declared_inner d ON d.parent = i.parent AND d.k2 = i.k2)
SELECT key_path, count(*) AS lines FROM (SELECT DISTINCT rid, key_path FROM (SELECT * FROM u1 UNION ALL SELECT * FROM u2))
GROUP BY key_path
"""


KEYED_ATTR_PAIRS_SQL = leaf_pairs_sql("keyed")
