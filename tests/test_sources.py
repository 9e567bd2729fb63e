"""Readers and sinks on files written by the tests into their own scratch folders."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F
from tessera.sources.jsonl import scan_json_inferred, scan_json_template
from tessera.sources.landing import feed_lines, scan_whole_files
from tessera.sources.sinks import sink_csv_single, sink_json, sink_partitions
from tessera.sources.tables import new_folder, shared_dir
from tessera.sources.views import view_roundtrip

SPEC = json.dumps([
    {"trim": True, "name": "id", "nullable": True, "id": None, "position": 0, "table": "e", "_type": "integer",
     "primaryKey": True},
    {"trim": True, "name": "salary", "nullable": True, "position": 1, "table": "e", "_type": "double"},
    {"trim": True, "name": "dob", "nullable": True, "position": 2, "table": "e", "_type": "date"},
    {"trim": True, "name": "department", "nullable": False, "position": 3, "table": "e", "_type": "string"},
])


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_scan_json_template_and_inferred(spark, tmp_dir):
    # example records of the input format; the last line is deliberately broken
    lines = ['{"key1":"val1","key2":"source1","key3":{"key3_k1":"key3_v1","key3_k2":"key3_v2","key3_k3":"key3_v3"}}',
             '{"key1":"val2","key2":"source2","key3":{"key3_k1":"key3_v12","key3_k2":"key3_v22","key3_k3":"key3_v32"},'
             '"extra":1}',
             '{"key1":"val2","key2":2,"key3":{"key3_k1":"key3_v13","key3_k2":"key3_v23"}}',
             '{"broken":']
    write(f"{tmp_dir}/j/data.json", "\n".join(lines) + "\n")
    rows = scan_json_template(spark, f"{tmp_dir}/j", lines[0]).collect()
    assert rows[0].key3.key3_k3 == "key3_v3"
    assert (rows[2].key2, rows[2].key3.key3_k3) == ("2", None)
    assert tuple(rows[3]) == (None, None, None)
    inferred = scan_json_inferred(spark, f"{tmp_dir}/j")
    assert "_corrupt_record" in inferred.columns and "extra" in inferred.columns


def test_scan_whole_files_and_lines(spark, tmp_dir):
    write(f"{tmp_dir}/land/posts/a@one.txt", "x:y:z")
    write(f"{tmp_dir}/land/posts/b@c@two.txt", "solo\n")
    write(f"{tmp_dir}/land/posts/sp ace+plus@three.txt", "p:q::")
    files = scan_whole_files(spark, f"{tmp_dir}/land/posts/*", root=f"file:{tmp_dir}/land")
    got = sorted((r.path, r.content) for r in files.collect())
    assert got == [("posts/a@one.txt", "x:y:z"), ("posts/b@c@two.txt", "solo\n"),
                   ("posts/sp ace+plus@three.txt", "p:q::")]
    lines = feed_lines(files, "posts").collect()
    assert sorted((r.path, r.line_no, r.line) for r in lines)[1] == ("posts/b@c@two.txt", 1, "solo")


def test_sinks_and_view(spark, tmp_dir):
    df = spark.createDataFrame([([992, 704], 0), ([993, 705], 1)], "c1 array<int>, c2 int")
    seen = view_roundtrip(df, "sink_test_view", replace=True)
    assert seen.count() == 2
    flat = seen.select(F.get("c1", 0).alias("_1"), F.col("c2").alias("_2"))
    sink_csv_single(flat.repartition(3), f"{tmp_dir}/csv")
    parts = glob.glob(f"{tmp_dir}/csv/part-*.csv")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["_1,_2", "992,0", "993,1"]
    sink_json(df, f"{tmp_dir}/json")
    back = spark.read.schema(df.schema).json(f"{tmp_dir}/json")
    assert sorted(back.collect()) == sorted(df.collect())
    try:
        sink_json(df, f"{tmp_dir}/json")
        raise AssertionError("writing over an existing folder must fail")
    except Exception as e:  # the writer refuses an existing path
        assert "already exists" in str(e).lower() or "path_already_exists" in str(e).lower()


def test_sink_partitions_writes_each_partition_once(spark, tmp_dir):
    out = f"{tmp_dir}/parts"
    os.makedirs(out)

    def writer(rows):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        with open(f"{out}/part-{pid}.txt", "w") as fh:
            fh.write("\n".join(str(r.id) for r in rows))

    sink_partitions(spark.range(100).repartition(4), writer)
    ids = sorted(int(x) for p in glob.glob(f"{out}/part-*.txt") for x in open(p).read().split())
    assert ids == list(range(100))


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    root = shared_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.split(":", 1)[-1].startswith(configured.split(":", 1)[-1].rstrip("/"))
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_version_array_nested_and_written_as_one_json_line(spark, tmp_dir):
    from pyspark.sql import types as T

    from tessera.operators.grouping import nest_rows
    from tessera.sources.jsonl import parse_json_array

    text = ('[{"version":"1.2.3.4","count":4051},\n{"version":"1.2.3.5","count":1},\n'
            '{"version":"1.2.4.6","count":1},\n{"version":"2.0.0.1","count":30433},\n'
            '{"version":"3.1.2.3","count":112195},\n{"version":"3.1.0.4","count":11457}]')
    element = T.StructType([T.StructField("version", T.StringType()), T.StructField("count", T.DecimalType(38, 0))])
    rows = parse_json_array(spark.createDataFrame([(text,)], "doc string"), "doc", element, pos="pos")
    nested = nest_rows(rows, "versionData", ["version", "count"], header={"totalUsers": 100500}, order_by=["pos"])
    nested = nested.select(F.col("totalUsers").cast("int").alias("totalUsers"), "versionData")
    sink_json(nested, f"{tmp_dir}/versions")
    lines = [line for p in glob.glob(f"{tmp_dir}/versions/part-*") for line in open(p).read().splitlines()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert doc["totalUsers"] == 100500
    assert [(v["version"], v["count"]) for v in doc["versionData"]] == [
        ("1.2.3.4", 4051), ("1.2.3.5", 1), ("1.2.4.6", 1), ("2.0.0.1", 30433), ("3.1.2.3", 112195), ("3.1.0.4", 11457)]


def test_whole_file_scan_round_trips_the_landing_table(spark, test_data_dir, tmp_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(test_data_dir, "odd", "landing_files.parquet")).to_pylist()
    for r in rows:
        write(f"{tmp_dir}/landing/{r['path']}", r["content"])
    scanned = scan_whole_files(spark, f"{tmp_dir}/landing", root=f"file:{tmp_dir}/landing")
    got = {(r.path, r.content) for r in scanned.collect()}
    want = {(r["path"], r["content"]) for r in rows if r["content"]}
    assert got == want
