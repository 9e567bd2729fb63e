"""Operators for training data on small hand-made tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import contamination, exact_dedup, jaccard, language, loglinear, packing, preferences, quality, secrets, sharding
from tessera.llm.executors import provide_package
from tessera.llm.positions import number_in_groups
from tests.llm import brute


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, null, very short, very long, repeated and nearly repeated ones."""
    pick = random.Random(5)
    base = [[pick.choice("abcdefgh") * pick.randint(1, 3) + str(pick.randint(0, 99)) for _ in range(pick.choice([3, 6, 40, 150]))] for _ in range(12)]
    out = {}
    for k in range(150):
        words = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2, 4])):
            words[pick.randrange(len(words))] = pick.choice("xyz") + str(pick.randint(0, 999))
        out[k] = " ".join(words) + (" the same closing passage stands at the end of many of these texts" if k % 3 else "")
    return out | {200: None, 201: "", 202: "  ", 203: "One", 204: "ONE", 205: " one", 206: "Été ÉTÉ", 207: "word " * 30_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    provide_package(spark)
    # extra columns with the names that the operators use for their results
    return (spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
            .withColumns({c: F.lit(1) for c in ("row", "id", "spans", "score", "matches", "length", "hash")}))


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(brute.ascii_lower(t), []).append(k)
    for keep, pick in (("smallest", min), ("largest", max)):
        for r in exact_dedup.exact_duplicates(docs, keep=keep).collect():
            text = brute.ascii_lower(texts[r.doc_id])
            assert (r.keep_id, r.group_size, r.kept) == (pick(groups[text]), len(groups[text]), r.doc_id == pick(groups[text]))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_similar_groups(docs, texts, block):
    few = docs.where("doc_id < 207")
    want = brute.groups({k: t for k, t in texts.items() if k < 207}, 4, 85)
    got = jaccard.similar_groups(few, jaccard.Similarity(4, 85), block_grams=block).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(brute.shingles(texts[r.doc_id], 4)) for r in got)


def test_contamination(spark, docs, texts):
    items = {"a": texts[1], "b": "one", "c": "closing passage stands", "d": None, "e": "!?"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for block in (1 << 24, 1):
        found = contamination.judge_contamination(contamination.find_passages(docs, table, block_bytes=block))
        for r in found.select("doc_id", "n_words", "n_hit", "matches.item_id").collect():
            n, hit, which = brute.contamination(texts[r.doc_id], items)
            assert (r.n_words, r.n_hit, set(r.item_id)) == (n, hit, which)


def test_tokens_and_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = texts | {208: "see <|endoftext|> here", 209: "<|endoftext|>"}
    marked = docs.sparkSession.createDataFrame([(k, texts[k]) for k in (208, 209)], "doc_id long, text string")
    pieces = packing.token_pieces(docs.select("doc_id", "text").union(marked), path, 64).drop("text")
    rows = packing.pack_pieces(pieces, ["doc_id", "piece"], 64).collect()
    ids, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {k: plain.encode(t or "", add_special_tokens=False).ids + [0] for k, t in texts.items()}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(used) <= 1.05 * sum(map(len, ids.values())) / 64 + 1


def test_words_are_tokenised_once_whatever_stands_around_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    calls = []

    class Counted(packing.ChunkTokens):
        def encode(self, text):
            calls.append(text)
            return super().encode(text)

    known = Counted(path)
    known.whole("The naïve reader, then;\nAnother line")
    calls.clear()
    text = "The reader;\nAnother naïve, line,\nAnother reader, größer"
    assert known.whole(text) == packing.ChunkTokens(path).encode(text)
    assert calls == ["The"]

    pick = random.Random(3)
    parts = ["a", "Word", "don", "s", "'s", "'", "é", "ǆ", "ʰ", "ж", "中", "’", ".", ",", "!?", "_", "1", "²", "\n", "\r", "\t", "\x1f", "\x00", "\xa0", "\u0301"]
    for _ in range(3000):
        text = "".join(pick.choice([*parts, *[" "] * 6]) for _ in range(pick.randint(0, 14)))
        assert known.whole(text) == packing.ChunkTokens.encode(known, text), text
    lines = "x " + "\n".join(["word"] * 5000)
    assert known.whole(lines) == packing.ChunkTokens.encode(known, lines)


def test_plan_is_close_to_the_least_number_of_sequences():
    pick = random.Random(1)
    counts = {length: pick.randint(1, 50) for length in pick.sample(range(1, 2049), 900)}
    plan = packing.plan_sequences(counts, 2048)
    assert sum(row[2] for row in plan) == sum(counts.values())
    least = max(sum(k * n for k, n in counts.items()) / 2048, sum(n for k, n in counts.items() if k > 1024))
    assert max(row[3] + row[2] for row in plan) <= 1.03 * least


def test_secrets(docs, spark):
    # made-up credentials
    lines = ["password = hunter2hunter2 x", "TOKEN:short token:'abcdefgh1234'", "é AKIAABCDEFGHIJKL12 AKIASHORT", "0123456789abcdef" * 3,
             "token=secret:abcdefgh", "api_key=ABCDEFGH apikey: zzzzzzzzz", None, "", "ghp_" + "a" * 36]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").withColumn("spans", F.lit(1))
    for r in secrets.find_secrets(df).collect():
        want = []
        for order, rule in enumerate(secrets.BASE_RULES + secrets.MORE_RULES):
            want += [(m.start(), order, m.end(), rule.kind) for m in re.finditer(rule.pattern, lines[r.doc_id] or "") if len(m.group(rule.group)) >= rule.least]
        assert [tuple(s) for s in r.spans] == sorted(want)
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == []
    assert secrets.trigram_query(r"(abcd|xyz)[0-9]") == [[["abc", "bcd"], ["xyz"]]]


def test_shards_move_only_where_weights_change(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(16)
    before = {r.doc_id: r.shard for r in sharding.assign_shards(ids, ["doc_id"], tree).collect()}
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(ids, ["doc_id"], tree | {"new": {"new": {16: 1.0}}}).collect()}
    assert set(before.values()) == set(range(16)) and {grown[k] for k in grown if grown[k] != before[k]} == {16}
    heavier = {region: {rack: {s: 3.0 if s == 0 else w for s, w in shards.items()} for rack, shards in racks.items()} for region, racks in tree.items()}
    moved = {r.doc_id: r.shard for r in sharding.assign_shards(ids, ["doc_id"], heavier).collect()}
    assert all(moved[k] in (0, 1, 2, 3) for k in moved if moved[k] != before[k])  # the region whose weight grew
    placed = number_in_groups(sharding.assign_shards(ids, ["doc_id"], tree), ["shard"], ["doc_id"], "slot").collect()
    for shard in range(16):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_preferences(spark):
    # made-up chat turns
    turns = [(1, side, t, role, text) for side, last in (("chosen", "Yes."), ("rejected", "No.")) for t, role, text in
             ((0, "user", "Is it?"), (1, "assistant", last), (2, "user", None))]
    turns += [(2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"), (3, "chosen", 0, "user", "Alone"), (None, "chosen", 0, "user", "x")]
    df = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    rows = {r.pair_id: r for r in preferences.format_preferences(df).collect()}
    assert rows[1].prompt == "<|user|>\nIs it?<|end|>\n"
    assert [tuple(x) for x in rows[1].chosen] == [("<|assistant|>\nYes.<|end|>\n", True), ("<|user|>\n<|end|>\n", False)]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\nSame<|end|>\n", [], [])
    assert (rows[3].prompt, len(rows[3].chosen), rows[3].rejected) == ("", 1, [])
    assert set(rows) == {1, 2, 3}


def test_classifiers_hold_out_accuracy(spark, test_data_dir):
    provide_package(spark)
    read = lambda name: spark.read.parquet(os.path.join(test_data_dir, "sf0.01", f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    taught, held = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    model = quality.fit_quality(taught, labels)
    right = quality.score_quality(held, model).join(labels, "doc_id").select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    speaks = language.predict_language(held.where("lang is not null"), language.fit_language(taught))
    assert speaks.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_empty_tables_and_missing_labels(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()} == {0.5}
    assert language.predict_language(none, language.fit_language(none.withColumn("lang", F.lit("x")))).collect() == []
    assert exact_dedup.exact_duplicates(none).collect() == jaccard.similar_groups(none).collect() == []
    assert loglinear.score_texts(none, none).collect() == []
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack_pieces(packing.token_pieces(none.select("doc_id", "text"), path), ["doc_id", "piece"]).collect() == []


def test_text_probabilities(docs, texts):
    import math
    from collections import Counter

    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", brute.ascii_lower(t)), None] for k, t in texts.items()}
    counts = Counter(w for k, ws in words.items() if k % 2 for w in ws)
    total = sum(counts.values())
    for table in (1 << 17, 20):
        for r in loglinear.score_texts(docs, docs.where("doc_id % 2 = 1"), table_words=table).collect():
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]), total)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_rare_words_are_told_apart_by_context(spark):
    """Words behind the 130 most frequent ones are likelier after words that they usually follow."""
    provide_package(spark)
    pick = random.Random(2)
    topics = [[f"{name}{i}" for i in range(40)] for name in ("sea", "hill")]
    # made-up texts: frequent words by themselves, and rarer ones of one topic each
    texts = [" ".join(pick.choices([f"often{i}" for i in range(130)], k=200)) for _ in range(400)]
    texts += [" ".join(pick.choices(topic, k=60)) for topic in topics for _ in range(200)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id")
    sea, hill = topics
    asked = {0: " ".join(sea), 1: " ".join(hill), 2: " ".join(w for pair in zip(sea[::2], hill[::2]) for w in pair),
             3: " ".join(w for pair in zip(sea[1::2], hill[1::2]) for w in pair)}
    scores = {r.doc_id: r.score for r in loglinear.score_texts(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), training).collect()}
    assert scores[0] + scores[1] > scores[2] + scores[3] + 10


def test_word_probabilities_add_up_to_one():
    counts = np.arange(400, 0, -1)
    model = loglinear.LogBilinear(loglinear.number_words(np.arange(400) * 7, counts, 50, 1275))
    model.vectors *= 10
    size = len(model.vocabulary.classes)
    assert size == 352 and len(model.vocabulary.shares) > 5
    for before, last in ((0, 0), (3, 351), (200, 17)):
        chances = 10 ** model.log_chances(np.full(size, before), np.full(size, last), np.arange(size))
        assert np.isclose(chances.sum(), 1, atol=1e-4)
