"""Jobs over the people feed: JSON Lines of ``name, phone, price, address{street, number, postcode}``.

Lines may be broken, empty, repeated, repeat a key, miss or add keys, hold
numbers where text is expected, or nulls.  ``price`` holds zero or more
amounts such as ``USD 12,345.67``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import is_json_object, leaf_fields, leaf_pairs
from tessera.functions.text import USD_PATTERN, declared_names, regex_matches, regex_nth_match
from tessera.operators.columns import RecordTypeError
from tessera.sources.jsonl import CORRUPT, infer_json_schema
from tessera.sources.landing import feed_lines, non_blank
from tessera.sources.tables import new_folder, read_table

# The person record type: name, phone and a nested address, all text.
ADDRESS = T.StructType([T.StructField("street", T.StringType()), T.StructField("number", T.StringType()),
                        T.StructField("postcode", T.StringType())])
PERSON = T.StructType([T.StructField("name", T.StringType()), T.StructField("phone", T.StringType()),
                       T.StructField("address", ADDRESS)])

_TOP_TEXT = T.StructType([T.StructField("name", T.StringType()), T.StructField("phone", T.StringType()),
                          T.StructField("price", T.StringType()), T.StructField("address", T.StringType())])


def people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, line_no, line)`` of every people file, blank lines included."""
    return feed_lines(read_table(spark, data_dir, "landing_files"), "people")


def people_schema(lines: DataFrame) -> T.StructType:
    """The schema Spark infers from every non-blank people line."""
    return infer_json_schema(lines.where(non_blank("line")))


def _top_text(lines: DataFrame) -> DataFrame:
    """Valid object lines with their top-level values as text and the address as raw JSON text."""
    objs = lines.where(is_json_object(F.col("line")))
    return objs.select("path", "line_no", "line", F.from_json("line", _TOP_TEXT).alias("t"))


def people_address_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person line: top-level values and the address fields as plain text columns.

    An address that is missing, null or not an object gives NULL fields.
    """
    return flat_people(people_lines(spark, data_dir))


def flat_people(lines: DataFrame) -> DataFrame:
    """:func:`people_address_flat` of given lines; where a key repeats, its last value counts."""
    t = _top_text(lines)
    raw_addr = F.col("t.address")
    vtype = F.schema_of_variant(F.element_at(F.variant_get(F.try_parse_json("line"), "$", "map<string,variant>"),
                                             F.lit("address")))
    addr_is_obj = F.coalesce(vtype.startswith("OBJECT"), F.startswith(F.ltrim(raw_addr), F.lit("{")))
    addr = F.when(addr_is_obj, F.from_json(raw_addr, ADDRESS))
    return t.select("path", "line_no", F.col("t.name").alias("name"), F.col("t.phone").alias("phone"),
                    F.col("t.price").alias("price"), addr["street"].alias("street"),
                    addr["number"].alias("number"), addr["postcode"].alias("postcode"))


def people_all_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every USD amount in each person's price text, left to right, with its index from 0."""
    t = _top_text(people_lines(spark, data_dir)).where(F.col("t.price").isNotNull())
    return t.select("path", "line_no", F.posexplode(regex_matches(F.col("t.price"), USD_PATTERN)).alias("idx", "amount")
                    ).select("path", "line_no", F.col("idx").cast("int"), "amount")


def people_usd_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, dollar amounts and their exact total per postcode area (the first four digits); equal lines count once.

    An amount is a match of the amount pattern without ``USD`` and commas, if that
    is a plain decimal number.  A total that does not fit is NULL.
    """
    people = flat_people(people_lines(spark, data_dir).where(non_blank("line")).dropDuplicates(["line"]))
    area = F.when(F.col("postcode").rlike(r"\A[0-9]{4}"), F.substring("postcode", 1, 4))
    numbers = F.transform(regex_matches(F.col("price"), USD_PATTERN), lambda m: F.replace(F.replace(m, F.lit("USD "), F.lit("")), F.lit(","), F.lit("")))
    amounts = people.select(area.alias("area"), F.posexplode_outer(F.filter(numbers, lambda n: n.rlike(r"\A[0-9]+(\.[0-9]+)?\z"))).alias("pos", "number"))
    value = F.when(~F.col("number").rlike(r"\.[0-9]{18}[0-9]*[1-9]"), F.expr("try_cast(number as decimal(38, 18))"))
    exact = F.count("number") == F.count("value")
    return amounts.withColumn("value", value).groupBy("area").agg(
        F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("people"), F.count("number").alias("amounts"),
        F.when(exact & (F.count("number") == 0), F.lit(0)).when(exact, F.try_sum("value")).cast("decimal(38, 18)").alias("total"))


def people_nth_usd_amount(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Load people lines with an inferred schema, check the person type, and extract the n-th USD amount.

    The schema is inferred from all lines; loading stops with an error when
    name, phone or address is missing from it.  Broken lines are set aside in a
    quarantine folder.
    """
    lines = people_lines(spark, data_dir).where(non_blank("line"))
    require_fields(people_schema(lines), PERSON)
    broken = lines.where(~is_json_object("line")).select("path", "line_no", "line")
    broken.write.mode("errorifexists").parquet(new_folder(spark, "people-broken"))
    return _top_text(lines).select("t.name", "t.phone", "t.price", regex_nth_match(F.col("t.price"), n).alias("priceInDollars"))


def require_fields(found: T.StructType, expected: T.StructType) -> None:
    """Raise :class:`RecordTypeError` when a field of the record type, nested ones included, is missing from an inferred schema."""
    missing = [name for name, _, _, status in record_type_report(found, expected) if status == "missing"]
    if missing:
        raise RecordTypeError(f"missing fields: {', '.join(missing)}")


def people_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema inferred from all people lines, one row per leaf field (dot-joined path and type)."""
    schema = people_schema(people_lines(spark, data_dir))
    return spark.createDataFrame(leaf_fields(schema), "field string, data_type string")


def record_type_report(found: T.StructType, expected: T.StructType) -> list[tuple[str, str, str | None, str]]:
    """``(field, expected_type, found_type, status)`` for each field of ``expected``, recursively."""
    out = []

    def walk(exp: T.StructType, got: T.StructType | None, prefix: str) -> None:
        fields = {f.name: f for f in got.fields} if got is not None else {}
        for f in exp.fields:
            name = prefix + f.name
            g = fields.get(f.name)
            found = g.dataType.simpleString() if g is not None else None
            if g is None:
                status = "missing"
            elif isinstance(f.dataType, T.StructType):
                status = "ok" if isinstance(g.dataType, T.StructType) else "mismatch"
            else:
                status = "ok" if g.dataType == f.dataType else "mismatch"
            out.append((name, f.dataType.simpleString(), found, status))
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, g.dataType if g is not None and isinstance(g.dataType, T.StructType) else None,
                     name + ".")

    walk(expected, found, "")
    return out


def people_record_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the inferred people schema against the person record type, field by field.

    Typed use must stop when a field is ``missing``; :func:`require_fields` does so.
    """
    schema = people_schema(people_lines(spark, data_dir))
    return spark.createDataFrame(record_type_report(schema, PERSON),
                                 "field string, expected_type string, found_type string, status string")


def people_declared_vs_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names in exactly one of: the catalogue's declared people columns, the inferred top-level fields."""
    schema = people_schema(people_lines(spark, data_dir))
    inferred = spark.createDataFrame([(n,) for n in schema.fieldNames() if n != CORRUPT], "column_name string")
    cat = read_table(spark, data_dir, "dataset_catalog").where(F.col("dataset") == "people")
    declared = (cat.select(F.explode(declared_names(F.col("declared_columns"))).alias("column_name"))
                .where(F.col("column_name") != "").distinct())
    d = declared.withColumn("d", F.lit(True))
    i = inferred.distinct().withColumn("i", F.lit(True))
    both = d.join(i, "column_name", "full")
    return both.where(F.col("d").isNull() | F.col("i").isNull()).select(
        "column_name", F.when(F.col("d"), F.lit("declared_only")).otherwise(F.lit("inferred_only")).alias("side"))


def people_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside non-blank people lines that are not valid JSON objects, with file and line number."""
    lines = people_lines(spark, data_dir)
    bad = lines.where(non_blank("line") & ~is_json_object(F.col("line")))
    path = new_folder(spark, "people-quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def people_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank people lines occurring twice or more, with their count and the number of files holding them."""
    lines = people_lines(spark, data_dir).where(non_blank("line"))
    return (lines.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files"))
            .where(F.col("occurrences") >= 2))


def people_leaf_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each people object flattened by one level into ``(key, value)`` text pairs."""
    lines = people_lines(spark, data_dir)
    return lines.select("path", "line_no", F.inline(leaf_pairs(F.col("line"))))


# DuckDB: every line of the people files with its number, blank lines included.
_PEOPLE_LINES_SQL = r"""
lines AS (
  SELECT path, unnest(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10))) AS line,
         generate_subscripts(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10)), 1)::INT AS line_no
  FROM landing_files WHERE starts_with(path, 'people/') AND content <> '')"""

PEOPLE_DUPLICATE_LINES_SQL = f"""
WITH {_PEOPLE_LINES_SQL}
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files FROM lines
WHERE trim(line) <> '' GROUP BY line HAVING count(*) >= 2
"""

PEOPLE_ALL_USD_AMOUNTS_SQL = f"""
WITH {_PEOPLE_LINES_SQL},
p AS (SELECT path, line_no, json_extract_string(line, '$.price') AS price FROM lines
      WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'),
m AS (SELECT path, line_no, regexp_extract_all(price, 'USD (\\d+),?(\\d+).\\d+') AS ms FROM p WHERE price IS NOT NULL)
SELECT path, line_no, (generate_subscripts(ms, 1) - 1)::INT AS idx, unnest(ms) AS amount FROM m
"""

PEOPLE_ADDRESS_FLAT_SQL = f"""
WITH {_PEOPLE_LINES_SQL},
o AS (SELECT path, line_no, line::JSON AS j FROM lines WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT')
SELECT path, line_no, json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.phone') AS phone,
       json_extract_string(j, '$.price') AS price,
       CASE WHEN json_type(j, '$.address') = 'OBJECT' THEN json_extract_string(j, '$.address.street') END AS street,
       CASE WHEN json_type(j, '$.address') = 'OBJECT' THEN json_extract_string(j, '$.address.number') END AS number,
       CASE WHEN json_type(j, '$.address') = 'OBJECT' THEN json_extract_string(j, '$.address.postcode') END AS postcode
FROM o
"""

PEOPLE_QUARANTINE_SQL = f"""
WITH {_PEOPLE_LINES_SQL}
SELECT path, line_no, line FROM lines
WHERE trim(line) <> '' AND NOT (CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END)
"""

PEOPLE_NTH_USD_AMOUNT_SQL = f"""
WITH {_PEOPLE_LINES_SQL},
o AS (SELECT line::JSON AS j FROM lines
      WHERE trim(line) <> '' AND CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END),
p AS (SELECT json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.phone') AS phone,
             json_extract_string(j, '$.price') AS price FROM o)
SELECT name, phone, price,
       CASE WHEN price IS NULL THEN NULL
            ELSE coalesce(regexp_extract_all(price, 'USD (\\d+),?(\\d+).\\d+')[3], '') END AS priceInDollars
FROM p
"""

PEOPLE_DECLARED_VS_INFERRED_SQL = f"""
WITH {_PEOPLE_LINES_SQL},
inferred AS (
  SELECT DISTINCT unnest(json_keys(line::JSON)) AS column_name FROM lines
  WHERE trim(line) <> '' AND CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END),
declared AS (
  SELECT DISTINCT split_part(trim(e), ' ', 1) AS column_name
  FROM (SELECT unnest(string_split(regexp_replace(declared_columns, '\\([^()]*\\)', '', 'g'), ',')) AS e
        FROM dataset_catalog WHERE dataset = 'people')
  WHERE split_part(trim(e), ' ', 1) <> '')
SELECT coalesce(d.column_name, i.column_name) AS column_name,
       CASE WHEN i.column_name IS NULL THEN 'declared_only' ELSE 'inferred_only' END AS side
FROM declared d FULL OUTER JOIN inferred i ON d.column_name = i.column_name
WHERE d.column_name IS NULL OR i.column_name IS NULL
"""


def leaf_pairs_sql(folder: str) -> str:
    """DuckDB text for one-level flattening of the JSON object lines under ``folder``."""
    return f"""
WITH lines AS (
  SELECT path, unnest(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10))) AS line,
         generate_subscripts(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10)), 1)::INT AS line_no
  FROM landing_files WHERE starts_with(path, '{folder}/') AND content <> ''),
o AS (SELECT path, line_no, line::JSON AS j FROM lines
      WHERE CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END),
top AS (SELECT path, line_no, j, unnest(json_keys(j)) AS k, generate_subscripts(json_keys(j), 1) AS i FROM o),
vals AS (SELECT *, json_extract(j, '$."' || replace(k, '"', '\\"') || '"') AS v FROM top),
nested AS (SELECT path, line_no, i, v, unnest(json_keys(v)) AS k2 FROM vals WHERE json_type(v) = 'OBJECT'),
nv AS (SELECT *, json_extract(v, '$."' || replace(k2, '"', '\\"') || '"') AS v2 FROM nested),
pairs AS (
  SELECT path, line_no, i, k AS key, json_extract_string(v, '$') AS value FROM vals WHERE json_type(v) = 'VARCHAR'
  UNION ALL
  SELECT path, line_no, i, k2 AS key,
         CASE WHEN json_type(v2) = 'VARCHAR' THEN json_extract_string(v2, '$')
              WHEN json_type(v2) = 'NULL' THEN 'null'
              WHEN json_type(v2) IN ('OBJECT', 'ARRAY') THEN ''
              ELSE v2::VARCHAR END FROM nv),
dup AS (
  SELECT DISTINCT path, line_no FROM top GROUP BY path, line_no, k HAVING count(*) > 1
  UNION SELECT DISTINCT path, line_no FROM nested GROUP BY path, line_no, i, k2 HAVING count(*) > 1)
SELECT path, line_no, key, arg_max(value, i) AS value FROM pairs
WHERE (path, line_no) NOT IN (SELECT (path, line_no) FROM dup)
GROUP BY path, line_no, key
"""


PEOPLE_LEAF_PAIRS_SQL = leaf_pairs_sql("people")


PEOPLE_SCHEMA_INFERENCE_SQL = f"""
WITH RECURSIVE {_PEOPLE_LINES_SQL},
st AS (
  SELECT json_group_structure(line::JSON) AS s FROM lines
  WHERE trim(line) <> '' AND CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END),
walk(field, v) AS (
  SELECT k, json_extract(s, '$."' || k || '"') FROM st, unnest(json_keys(s)) AS t(k)
  UNION ALL
  SELECT field || '.' || k2, json_extract(v, '$."' || k2 || '"') FROM walk, unnest(json_keys(v)) AS t(k2)
  WHERE json_type(v) = 'OBJECT')
SELECT field, CASE json_extract_string(v, '$') WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
                   WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS data_type
FROM walk WHERE json_type(v) <> 'OBJECT'
UNION ALL
SELECT '_corrupt_record', 'string' WHERE EXISTS (
  SELECT 1 FROM lines WHERE trim(line) <> '' AND NOT (CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END))
"""
