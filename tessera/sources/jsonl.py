"""JSON Lines readers: inferred schemas, schemas from a sample document, and line parsing."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import is_json_object, sample_schema

CORRUPT = "_corrupt_record"


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines and infer a nested schema from every line.

    Fields are sorted by name; a field with mixed numbers and text becomes a
    string, and ``_corrupt_record`` is added when a line is broken.
    """
    return spark.read.json(path)


def scan_json_template(spark: SparkSession, path: str, sample: str) -> DataFrame:
    """Read JSON Lines with the all-text schema of a sample document (see :func:`sample_schema`).

    Keys absent from the sample are dropped, missing keys are NULL, numbers
    become their JSON text and a broken line becomes an all-NULL row.
    """
    return spark.read.schema(sample_schema(sample)).json(path)


def single_values(lines: DataFrame, col: str, deepest: int) -> DataFrame:
    """Lines with one value each that together have the schema of the JSON objects in ``lines[col]``.

    A repeated key gives one line for each of its values, and objects and arrays
    below ``deepest`` levels become text.
    """
    def split(batches):
        # Self-contained, so that Spark ships the function by value.
        import json

        import pyarrow as pa

        samples = {str: '""', bool: "true", float: "0.5", type(None): "null", tuple: "{}", list: "[]"}
        for batch in batches:
            found = set()
            for line in batch.column(0).to_pylist():
                stack = [((), json.loads(line, object_pairs_hook=tuple, strict=False))]
                while stack:
                    path, value = stack.pop()
                    if len(path) == deepest and isinstance(value, tuple | list):
                        value = ""
                    found.add((path, samples.get(type(value)) or str(value if abs(value) >> 63 else 0)))
                    stack += [((*path, key), child) for key, child in (value if isinstance(value, tuple) else ((0, v) for v in value) if isinstance(value, list) else ())]
            texts = []
            for path, text in found:
                for key in reversed(path):
                    text = f"[{text}]" if key == 0 else f"{{{json.dumps(key)}:{text}}}"
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["line"])

    return lines.select(col).mapInArrow(split, "line string").distinct()


def infer_json_schema(lines: DataFrame, col: str = "line", deepest: int = 50) -> T.StructType:
    """The nested schema of all JSON objects in ``lines[col]``, fields sorted by name.

    Every line counts, those that repeat a key included, and names that differ
    only in case are different fields.  Mixed numbers and text give a string, and
    so does a field that is always null and whatever is nested below ``deepest``
    levels.  ``_corrupt_record`` is added when some line is not a JSON object.

    Spark's JSON reader infers the schema on the executors.  Only lines that it
    would misread, because they repeat a key or may be nested too deeply, are first
    taken apart in Python.
    """
    spark = lines.sparkSession
    objects = lines.where(is_json_object(col)).select(F.col(col).alias("line"))
    brackets = F.length("line") - F.length(F.translate("line", "[{", ""))
    plain = F.try_parse_json("line").isNotNull() & (brackets <= deepest)
    texts = objects.where(plain).union(single_values(objects.where(~plain), "line", deepest))
    strings = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    schema = T.StructType.fromJson(json.loads(spark._jsparkSession.read().json(strings).schema().json()))
    if lines.where(~is_json_object(col)).isEmpty():
        return schema
    return T.StructType(sorted(with_corrupt_field(schema).fields, key=lambda f: f.name))


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """``schema`` with a trailing ``_corrupt_record`` string field (if it has none)."""
    if CORRUPT in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def parse_json_lines(line: Column | str, schema: T.StructType) -> Column:
    """Parse one JSON object per line in permissive mode; broken lines fill ``_corrupt_record``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_json(c, with_corrupt_field(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def parse_json_array(df: DataFrame, col: str, element: T.StructType, pos: str | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """One row per element of a JSON array held as text in ``col``, typed by ``element``.

    ``keep`` names columns of ``df`` to carry along; with ``pos`` set, the
    element's position (from 0) is added under that name, so element order
    survives.  Text that is not an array of objects gives no rows.
    """
    arr = F.from_json(F.col(col), T.ArrayType(element))
    keep = keep or []
    if pos is None:
        return df.select(*keep, F.inline(arr))
    exploded = df.select(*keep, F.posexplode(arr).alias(pos, "_e"))
    return exploded.select(*keep, pos, *[F.col(f"_e.`{f}`").alias(f) for f in element.fieldNames()])
