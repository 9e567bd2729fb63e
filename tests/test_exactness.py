"""Unusual rows: text around JSON, exact numbers, names that differ in case, late deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.json import is_json_array, is_json_object, leaf_pairs
from tessera.plans.ledger import exact_total
from tessera.sources.jsonl import infer_json_schema


def test_only_whole_json_values_are_valid(spark):
    # made-up lines, most deliberately corrupted
    good = ['{"a":1}', ' {"a":1,"a":2} ', "{}", '{"a":{"b":[1,2]}}']
    bad = ['{"a":1},', '{"a":1} junk', '{"a":1}}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1},"x"] y', "[1]", "null", "", '"{"', '{"a":NaN}', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)
    arrays = spark.createDataFrame([("[]",), ('[{"a":1},2]',), ("[1] junk",), ("[1]]",), ('{"a":1}',)], "t string")
    assert [r[0] for r in arrays.select(is_json_array("t")).collect()] == [True, True, False, False, False]


def test_leaf_numbers_keep_their_text(spark):
    df = spark.createDataFrame([('{"o":{"a":12.50,"b":1.0,"c":1e3,"d":null,"e":[1]}}',), ('{"o":{"a":1}} x',)], "t string")
    rows = [r[0] for r in df.select(leaf_pairs("t")).collect()]
    assert {x.key: x.value for x in rows[0]} == {"a": "12.50", "b": "1.0", "c": "1e3", "d": "null", "e": ""}
    assert rows[1] is None


def test_every_line_counts_for_the_schema(spark):
    # made-up lines: a repeated key, names that differ in case, an address that is text
    lines = ['{"phone":1,"only":2,"only":3}', '{"Phone":"x","address":{"n":1}}', '{"address":"here","big":1.5,"empty":null}', '{"big":2}']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    assert infer_json_schema(df).simpleString() == "struct<Phone:string,address:string,big:double,empty:string,only:bigint,phone:bigint>"
    assert "_corrupt_record" in infer_json_schema(df.union(spark.createDataFrame([("{x",)], "line string"))).fieldNames()


def test_exact_totals(spark):
    cases = [("3", "0.25", "3.25"), ("-3", "0.25", "-2.75"), ("-1", "0.999999999999999999", "-0.000000000000000001"), ("0", "2.5", "2.5"),
             ("90000000000000000000", "0.000000000000000001", "90000000000000000000.000000000000000001"), ("100000000000000000000", "0", None), ("-5", "0", "-5")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in cases], "a decimal(31,0), b decimal(29,18)")
    got = [r[0] for r in df.select(exact_total(F.col("a"), F.col("b"))).collect()]
    assert got == [None if want is None else Decimal(want) for _, _, want in cases]


def test_lines_taken_apart_have_the_schema_of_whole_lines(spark):
    # made-up lines: a null that only a line with a repeated key fills, numbers too large for a bigint, a key named 0
    lines = ['{"a":null,"b":[],"o":{}}', '{"a":1,"a":2,"b":[{"0":1.5}],"b":[{"0":2,"x":true}]}', '{"z":12345678901234567890,"z":1}',
             '{"t":"x","w":[' + ",".join(['{"k":[1]}'] * 60) + "]}"]
    schema = infer_json_schema(spark.createDataFrame([(t,) for t in lines], "line string"))
    assert schema.simpleString() == ("struct<a:bigint,b:array<struct<0:double,x:boolean>>,t:string,w:array<struct<k:array<bigint>>>,"
                                     "z:decimal(20,0)>")
