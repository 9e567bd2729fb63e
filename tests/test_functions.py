"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.json import is_json_object, json_leaf_map, leaf_pairs, sample_schema
from tessera.functions.paths import nonempty_segments, path_segment_count, path_segments
from tessera.functions.text import declared_names, file_lines, hash_key, regex_matches, regex_nth_match, \
    token_from_end


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_token_from_end_whole_file_example(spark):
    df = spark.createDataFrame([("a@one.txt", "x:y:z"), ("b@c@two.txt", "solo"), ("d@three.txt", "p:q::")],
                               "path string, content string")
    got = df.select(F.substring_index("path", "@", -1), token_from_end(F.col("content"), ":", 2)).collect()
    assert [tuple(r) for r in got] == [("one.txt", "y"), ("two.txt", "solo"), ("three.txt", "p")]


def test_token_from_end_edges(spark):
    # made-up post bodies, some deliberately malformed
    rows = one_col(spark, ["", ":::", "a:b\n", "a:b::\n", None, "a::b"]).select(
        token_from_end(F.col("s"), ":", 2).alias("t")).collect()
    assert [r.t for r in rows] == ["", None, "a", "", None, ""]


def test_regex_nth_match_people_example(spark):
    prices = ["USD 11,765.00 USD 1,765.0 USD 0,5.00 USD 2,5.0",
              "USD 200,765.00 USD 20,765.0 USD 0,6.00 USD 10,10.0",
              "USD 200,765.00 USD 521,765.0 USD 0,7.00 USD200,765.0"]
    df = one_col(spark, prices)
    got = df.select(regex_nth_match(F.col("s"), 2).alias("m2"), regex_nth_match(F.col("s"), 3).alias("m3")).collect()
    assert [(r.m2, r.m3) for r in got] == [("USD 0,5.00", "USD 2,5.0"), ("USD 0,6.00", "USD 10,10.0"),
                                          ("USD 0,7.00", "")]


def test_regex_edges(spark):
    df = one_col(spark, ["USD 5.00", "USD 1234", None, "USD5.00 EUR 1,2.3"])
    got = df.select(regex_nth_match(F.col("s"), 0).alias("m"), regex_matches(F.col("s")).alias("all")).collect()
    assert [r.m for r in got] == ["", "USD 1234", None, ""]
    assert [r.all for r in got] == [[], ["USD 1234"], None, []]


def test_hash_key_matches_sha256_and_nulls(spark):
    df = spark.createDataFrame([(4, "01/01/2017"), (1, None)], "id int, date string")
    got = [r.h for r in df.select(hash_key("id", "date").alias("h")).collect()]
    assert got[0] == "6e8480d61a3c10dc6dd8ae8413e0ddeb371b39e54a6e22db3e4042a0c2c6af38"
    assert got[0] == hashlib.sha256(b"401/01/2017").hexdigest()
    assert got[1] is None
    sep = df.limit(1).select(hash_key("id", "date", sep="|").alias("h")).first().h
    assert sep == hashlib.sha256(b"4|01/01/2017").hexdigest()


def test_path_segments_java_split_rules(spark):
    paths = ["", "/55", "/55/77", "/5/", "/", "55", None, "//", "/5//7/"]
    df = one_col(spark, paths)
    got = df.select(path_segments(F.col("s")).alias("p"), path_segment_count(F.col("s")).alias("n"),
                    nonempty_segments(F.col("s")).alias("ne")).collect()
    assert [r.p for r in got] == [[None], ["", "55"], ["", "55", "77"], ["", "5"], [], [None], [None], [],
                                  ["", "5", "", "7"]]
    assert [r.n for r in got] == [len(r.p) for r in got]
    assert [r.ne for r in got] == [[], ["55"], ["55", "77"], ["5"], [], ["55"], [], [], ["5", "7"]]


def test_declared_names_keep_parenthesised_types(spark):
    df = one_col(spark, ["id int,id2 int, location_lat decimal(18,14), lat decimal(18,14)"])
    assert df.select(declared_names(F.col("s")).alias("n")).first().n == ["id", "id2", "location_lat", "lat"]


def test_file_lines(spark):
    df = one_col(spark, ["a\nb\n", "a\n\nb", "", "\n", "x"])
    assert [r.l for r in df.select(file_lines(F.col("s")).alias("l")).collect()] == [
        ["a", "b"], ["a", "", "b"], [], [""], ["x"]]


def test_leaf_pairs_and_edges(spark):
    # example documents of the input format, some deliberately broken
    docs = [
        '{"name": "Alex", "phone": "2322321", "address": {"street": "Lincoln", "number": "65", "postcode": "1121LN"}}',
        '{"n":"A","i":5,"o":{"k":6,"d":{"q":1},"e":null,"n":"B"}}',
        '{"a": "x", "a": "y"}',
        '[1, 2]',
        '{"broken": ',
        '{"z": [1], "t": true, "s": "kept", "o": {"arr": [1, 2], "f": 1.5, "b": false}}',
    ]
    rows = one_col(spark, docs).select(leaf_pairs(F.col("s")).alias("p")).collect()
    as_dicts = [None if r.p is None else [(x.key, x.value) for x in r.p] for r in rows]
    assert sorted(as_dicts[0]) == sorted([("name", "Alex"), ("phone", "2322321"), ("street", "Lincoln"),
                                          ("number", "65"), ("postcode", "1121LN")])
    assert sorted(as_dicts[1]) == sorted({"n": "B", "k": "6", "d": "", "e": "null"}.items())
    assert as_dicts[2] is None and as_dicts[3] is None and as_dicts[4] is None
    assert sorted(as_dicts[5]) == sorted({"s": "kept", "arr": "", "f": "1.5", "b": "false"}.items())


def test_is_json_object(spark):
    # made-up texts, some deliberately broken
    vals = ['{"a": 1}', '{"a": 1, "a": 2}', "[1]", "42", "null", '{"a": ', "", None]
    got = [r.o for r in one_col(spark, vals).select(is_json_object(F.col("s")).alias("o")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_sample_schema_keeps_sample_order():
    st = sample_schema(json.dumps({"key1": "a", "key2": 2, "key3": {"key3_k1": "x", "key3_k2": None}}))
    assert st.simpleString() == "struct<key1:string,key2:string,key3:struct<key3_k1:string,key3_k2:string>>"


def test_json_leaf_map(spark):
    df = one_col(spark, ['{"name": "Alex", "address": {"street": "Lincoln", "name": "B"}}', '[1]'])
    got = [r.m for r in df.select(json_leaf_map(F.col("s")).alias("m")).collect()]
    assert got == [{"name": "B", "street": "Lincoln"}, None]
