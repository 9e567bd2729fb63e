"""The operators applied to whole document tables.

Each function takes the session and a folder of Parquet tables and returns one
row per document (or per piece of a document).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (collocations, contamination, encoding, exact_dedup, filters, jaccard, language, loglinear, packing, quality,
                         secrets, sharding)
from tessera.llm.executors import provide_package
from tessera.llm.positions import number_in_groups
from tessera.sources import tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    provide_package(spark)
    return tables.read_table(spark, data_dir, name)


def held_out(parts: int) -> Column:
    """Documents kept from training: one in ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in training sequences of ``capacity`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    packed = packing.pack_pieces(pieces, ["doc_id", "piece", "ids_crc32"], capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (contamination.judge_contamination(found.select("doc_id", "n_words", "matches"))
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality with a model that saw none of the held-out ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs.where(~held_out(5)), read_table(spark, data_dir, "labels").where(~held_out(5)))
    scored = quality.score_quality(docs, model).select("doc_id", held_out(5).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 85 % of their 4-word shingles."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"), jaccard.Similarity(words=4, part=85))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of equal texts and the row with the largest id that stays of each."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that saw none of the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(~held_out(5)))
    return (language.predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score"))


def of_kind(kind: str):
    return lambda k: F.when(k == kind, k)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential found in the documents, as counts, positions and a digest of the base rules' finds."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, of_kind(kind)))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Deal documents to shards by id, with each one's place in its shard and its shard after adding one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.even_tree(shards)
    dealt = sharding.assign_shards(docs, ["doc_id"], tree)
    grown = sharding.assign_shards(dealt, ["doc_id"], tree | {"region-new": {"rack-new": {shards: 1.0}}}, "grown_shard")
    return (number_in_groups(grown, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by word frequencies and by a language model that saw none of the held-out ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = loglinear.score_texts(docs, docs.where(~held_out(10)))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failed = filters.failed_filters(docs, filters.text_filters(text)).join(labels, "doc_id", "left")
    return filters.audit_filters(failed, "ABCDE")


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and back again, with digests of both."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encoding.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(encoding.written_ids("tokens"), 256).alias("ids_sha256"),
                          F.sha2(encoding.decode_tokens("tokens", vocabulary), 256).alias("decoded_sha256"))
