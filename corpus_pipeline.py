"""Turn a table of documents into packed training sequences.

Low-quality texts, exact copies, near copies and texts taken from the benchmark
are removed one after the other; what is left is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, exact_dedup, jaccard, packing, quality
from tessera.llm.executors import provide_package
from tessera.sources.tables import persist_table, read_table


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package and get texts in batches of at most 8 MB.

    Spark's own limit is 64 MB, which the executor and each of its workers hold
    several times: as rows, as Arrow data and as results.
    """
    provide_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least 0.3 for quality."""
    prepare(spark)
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, out="_quality").where("_quality >= 0.3").drop("_quality")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing at least 80 % of their 5-word shingles."""
    prepare(spark)
    others = jaccard.similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    prepare(spark)
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), n_words="_words", out="_matches")
    return contamination.judge_contamination(found, n_words="_words", matches="_matches").where("not contaminated").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2048 tokens."""
    prepare(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(docs.select("doc_id", "text"), tokenizer).drop("text"), ["doc_id", "piece"])


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each on what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = persist_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
