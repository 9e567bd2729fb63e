"""Encoding, filter audit and collocations on small hand-made tables, against plain Python."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import collocations, encoding, filters, tries
from tessera.llm.executors import provide_package
from tests.llm import brute


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated phrases, odd white space, copies, empty ones and one without any space."""
    pick = random.Random(8)
    words = ["sea", "Sea", "hill", "don't", "we'll", "12", "x1", "été", "你好", "😀", "=", "#tag"]
    phrases = ["old stone bridge", "Stone Bridge", "red  fox", "a a a a"]
    out = {}
    for k in range(120):
        parts = [pick.choice(phrases if pick.random() < 0.3 else words) for _ in range(pick.choice([1, 5, 60, 200]))]
        out[k] = "".join(p + pick.choice([" ", " ", " ", "  ", ". ", "\n\n", "\t", ", "]) for p in parts)
    out |= {200 + k: out[k] for k in range(0, 60, 2)}
    return out | {-5: out[7], 300: None, 301: "", 302: " ", 303: "w" * 3000, 304: "'" * 500 + "ll" * 300, 305: " \n" * 700}


@pytest.fixture(scope="module")
def docs(spark, texts):
    provide_package(spark)
    langs = ["en", "de", None]
    rows = [(k, t, langs[k % 3]) for k, t in texts.items()]
    # extra columns with the names that the operators use for their results
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
            .withColumns({c: F.lit(1) for c in ("row", "id", "n", "rank", "tokens", "failed", "bytes", "_first")}))


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 12), (200, 50), (40, 10)])
def test_texts_are_encoded_as_in_one_piece(docs, texts, chunk, overlap):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = encoding.encoder(vocabulary, encoding.PATTERN)
    coded = encoding.encode_texts(docs, vocabulary, chunk=chunk, overlap=overlap)
    assert sorted(coded.columns) == sorted(docs.columns)
    rows = coded.select("doc_id", "tokens", encoding.decode_tokens("tokens", vocabulary).alias("back"), encoding.written_ids("tokens").alias("ids")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == whole.encode_ordinary(text) and bytes(r.back) == text.encode()
        assert r.ids == ",".join(map(str, r.tokens))


def test_first_holders_of_texts(docs, texts):
    first = {}
    for k in sorted(texts):
        first.setdefault(texts[k] or "", k)
    for room in (1 << 24, 2000):
        assert sorted(r.doc_id for r in tries.first_holders(docs.union(docs), task_bytes=room).collect()) == sorted(first.values())


def test_text_trie():
    trie = tries.TextTrie()
    for key, text in enumerate([b"abc", b"ab", b"abd", b"", b"abc", b"b", b"abcde"]):
        trie.insert(text, 10 - key)
    assert dict(trie.texts()) == {b"abc": 6, b"ab": 9, b"abd": 8, b"": 7, b"b": 5, b"abcde": 4}


def test_filter_audit(spark, docs, texts):
    labels = {k: (k % 2, int(k % 5 == 0)) for k in texts if k % 7}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    named = docs.withColumn("part", F.coalesce("lang", F.lit("")))
    failed = filters.failed_filters(named, filters.text_filters(F.coalesce("text", F.lit("")))).join(table, "doc_id", "left")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filters.audit_filters(failed, "ABCDE").collect()}
    first, rows = {}, []
    for k in sorted(texts):
        text = texts[k] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, k) != k}
        rows.append((["en", "de", ""][k % 3], {name for name, bad in fails.items() if bad}, *labels.get(k, (None, None))))
    assert got == brute.filter_audit(rows, "ABCDE") and len(got) == 3 * 120 * 5


def test_collocations(docs, texts):
    rows = [(t, ["en", "de", None][k % 3]) for k, t in texts.items()]
    for least, top in ((10, 2000), (3, 7)):
        got = collocations.mine_collocations(docs, least=least, top=top, filter_bits=1 << 12).collect()
        assert sorted(map(tuple, got)) == sorted(brute.collocations(rows, least, top))


def test_phrase_counts_do_not_depend_on_the_room():
    pick = np.random.default_rng(4)
    words = pick.integers(1, 60, (20_000, 2)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    want = {(int(a), int(b)): int(n) for (a, b), n in zip(*np.unique(words, axis=0, return_counts=True), strict=True)}
    for room, burst in ((1 << 20, 1 << 10), (500, 100)):
        trie, runs = collocations.PhraseTrie(room, burst), []
        for part in np.array_split(words, 40):
            runs += trie.add(np.column_stack((part, np.zeros(len(part), np.uint64), np.ones(len(part), np.uint64))))
        runs += trie.spill(0)
        got = {}
        for a, b, _, n in np.concatenate(runs).tolist():
            got[a, b] = got.get((a, b), 0) + n
        assert got == want


def test_empty_table(docs):
    none = docs.where("doc_id < -9")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert encoding.encode_texts(none, vocabulary).collect() == []
    assert tries.first_holders(none).collect() == []
    assert collocations.mine_collocations(none).collect() == []
