"""The queries over whole document tables, digests included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from tessera.llm import queries, secrets
from tests.llm import brute


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held(key: int, parts: int) -> bool:
    return zlib.crc32(str(key).encode()) % parts == 0


def test_packed_sequences(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    for key, found in pieces.items():
        ids, at = [*tokenizer.encode(docs[key].text or "", add_special_tokens=False).ids, 0], 0
        for k, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and r.length <= 2048 and (k == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for found in places.values():
        found.sort()
        assert [offset for offset, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= 2048


def test_secret_spans(spark, folder, docs):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text, spans = docs[r.doc_id].text or "", []
        for order, rule in enumerate(secrets.BASE_RULES):
            spans += [(m.start(), order, f"{rule.kind}:{m.start()}:{m.end()}") for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
        assert r.base_sha256 == digest(",".join(s for _, _, s in sorted(spans)))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(order == k for _, order, _ in spans) for k in range(3)]


def test_benchmark_contamination(spark, folder, docs):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.ascii_lower(text))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(r.text)
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 13])].add(str(r.item_id))
    widths = {len(w) for w in windows}
    for r in queries.benchmark_contamination(spark, folder).collect():
        words, hit, items = words_of(docs[r.doc_id].text), set(), set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if found := windows.get(tuple(words[i:i + width])):
                    hit.update(range(i, i + width))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(items), digest(",".join(sorted(items))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_classifiers_return_scores_for_every_document(spark, folder, docs):
    quality = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in quality} == {k: held(k, 5) for k in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality)
    languages = queries.predicted_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {k: held(k, 5) for k in docs}
    known = {r.lang for k, r in docs.items() if not held(k, 5)} | {"und"}
    assert all(0 <= r.score <= 1 and r.lang_pred in known for r in languages)


def test_similar_documents(spark, folder, docs):
    want = brute.groups({k: r.text for k, r in docs.items()}, 4, 85)
    rows = queries.similar_documents(spark, folder).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(brute.shingles(r.text, 4)) for k, r in docs.items()}


def test_document_shards(spark, folder, docs):
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_exact_copies(spark, folder, docs):
    groups = defaultdict(list)
    for k, r in docs.items():
        groups[brute.ascii_lower(r.text)].append(k)
    want = {k: (max(ks), len(ks), k == max(ks), digest(text)) for text, ks in groups.items() for k in ks}
    assert {r[0]: tuple(r)[1:] for r in queries.exact_copies(spark, folder).collect()} == want


def test_text_probabilities(spark, folder, docs):
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", brute.ascii_lower(r.text)), None] for k, r in docs.items()}
    counts = Counter(w for k, found in words.items() if not held(k, 10) for w in found)
    total = sum(counts.values())
    for r in queries.text_probabilities(spark, folder).collect():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id, 10), len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_collocations(spark, folder, docs):
    want = brute.collocations([(r.text, r.lang) for r in docs.values()], 10, 2000)
    assert sorted(map(tuple, queries.leading_collocations(spark, folder).collect())) == sorted(want)


def test_every_stage_of_the_pipeline(spark, folder, docs):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in kept.select("doc_id").collect()}
        kept = spark.createDataFrame(stage(spark, kept, folder).toArrow())
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == table.columns and after < before and len(after) > len(before) / 2, name
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == after


def test_the_pipeline_hands_long_texts_to_python_in_small_batches(spark):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    corpus_pipeline.prepare(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    assert texts.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 10e6
