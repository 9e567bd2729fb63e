"""JSON expressions: object checks, one-level flattening, schemas from samples."""

from __future__ import annotations

import json
from collections import OrderedDict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text) -> Column:
    """True when the whole of ``text`` is one valid JSON value; repeated keys are allowed.

    The text is read as the first of two array elements.  Anything left over
    before, inside or after it gives another array or none.  The second element
    is a checksum, which a text cannot contain by accident.
    """
    t = _col(text)
    mark = F.xxhash64(t).cast("string")
    pair = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, 1) == mark), F.lit(False))


def is_json_object(text) -> Column:
    """True when ``text`` is one valid JSON object (repeated keys allowed) and nothing else."""
    return F.coalesce(_col(text).rlike(r"\A[ \t\r\n]*\{"), F.lit(False)) & is_valid_json(text)


def is_json_array(text) -> Column:
    """True when ``text`` is one valid JSON array and nothing else."""
    return F.coalesce(_col(text).rlike(r"\A[ \t\r\n]*\["), F.lit(False)) & is_valid_json(text)


def quote_numbers(text) -> Column:
    """Valid JSON text with every number put in quotes, so that parsing keeps it as written (``12.50``, ``1e3``)."""
    between = r'(?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+'
    return F.regexp_replace(_col(text), rf"(?s)\G({between})(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def _value_text(v: Column, written: Column) -> Column:
    """Text of a nested JSON value: strings as they are, ``null`` as 'null', containers as '', others as ``written``."""
    kind = F.schema_of_variant(v)
    return (F.when(kind == "STRING", F.variant_get(v, "$", "string"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
            .otherwise(written))


def leaf_pairs(text) -> Column:
    """Flatten a JSON object by one level into ``array<struct<key, value>>``.

    Top-level string values are kept; top-level numbers, booleans, arrays and
    nulls are dropped; each nested object's children are lifted without a
    prefix, as text (see :func:`_value_text`).  When two pairs share a key the
    later one in document order wins.  Texts that are not objects, and objects
    that repeat a key, give NULL.

    Everything happens inside the row, so flattening never shuffles.  The
    object is parsed once into a map of typed values in document order; each
    pair carries the position of its top-level entry (siblings inside one
    object never share a key), and sorting by key and descending position
    leaves each key's winner first.
    """
    t = _col(text)
    v = F.try_parse_json(t)
    valid = v.isNotNull() & is_json_object(t)
    written = F.from_json(quote_numbers(t), "map<string,string>")
    entries = F.map_entries(F.from_json(t, "map<string,variant>"))
    pair = "struct<key:string,npos:int,value:string>"

    def per_entry(e, i):
        kind = F.schema_of_variant(e["value"])
        top = F.array(F.struct(e["key"].alias("key"), (-i).alias("npos"),
                               F.variant_get(e["value"], "$", "string").alias("value")))
        texts = F.from_json(F.try_element_at(written, e["key"]), "map<string,string>")
        children = F.transform(
            F.map_entries(F.variant_get(e["value"], "$", "map<string,variant>")),
            lambda c: F.struct(c["key"].alias("key"), (-i).alias("npos"), _value_text(c["value"], F.try_element_at(texts, c["key"])).alias("value")))
        return (F.when(kind == "STRING", top).when(kind.startswith("OBJECT"), children)
                .otherwise(F.array().cast(f"array<{pair}>")))

    ranked = F.array_sort(F.flatten(F.transform(entries, per_entry)))
    winners = F.filter(ranked, lambda x, i: (i == 0) | (F.get(ranked, i - 1)["key"] != x["key"]))
    out = F.transform(winners, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))
    return F.when(valid, out)


def json_leaf_map(text) -> Column:
    """:func:`leaf_pairs` as a ``map<string,string>`` (keys are already unique)."""
    return F.map_from_entries(leaf_pairs(text))


def sample_schema(sample: str) -> T.StructType:
    """An all-text schema with every key of a sample JSON object, in the sample's order.

    Nested objects become structs; every other value becomes a string field.
    """
    doc = json.loads(sample, object_pairs_hook=OrderedDict)
    if not isinstance(doc, dict):
        raise ValueError("the sample must be a JSON object")

    def build(obj) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else T.StringType()) for k, v in obj.items()])

    return build(doc)


def declared_key_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, bool]]:
    """``(dot-joined path, is_object)`` for every field of a schema, parents before children."""
    out: list[tuple[str, bool]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        is_obj = isinstance(f.dataType, T.StructType)
        out.append((path, is_obj))
        if is_obj:
            out.extend(declared_key_paths(f.dataType, path + "."))
    return out


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """``(dot-joined path, type name)`` for every leaf of a schema; structs are followed."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_fields(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString()))
    return out
