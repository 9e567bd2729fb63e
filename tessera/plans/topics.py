"""Post topic classification with Spark ML.

A post's label is the topic in its file name (after the last '@', without
``.txt``; about one in twenty is wrong).  The model sees the post's content
only: word counts hashed into a fixed-width vector, weighted by inverse
document frequency, and a multinomial naive Bayes classifier, all fitted and
applied as distributed Spark ML stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import text_after_last
from tessera.sources.landing import feed_files
from tessera.sources.tables import read_table

SPLIT_AT = dt.datetime(2026, 7, 1)


def topic_label(path) -> F.Column:
    """The topic named at the end of a post's path (``...@sql.txt`` gives ``sql``)."""
    return F.regexp_replace(text_after_last(F.col(path) if isinstance(path, str) else path, "@"), r"\.txt\z", "")


def topic_pipeline(features: int = 1 << 18, smoothing: float = 0.5) -> Pipeline:
    """Tokenise, hash word counts, weight by IDF, and fit naive Bayes on indexed labels."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
        RegexTokenizer(inputCol="content", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=smoothing),
    ])


def post_topic_classifier(spark: SparkSession, data_dir: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    """Train on posts that arrived before ``split_at``; predict the topic of every later post."""
    posts = feed_files(read_table(spark, data_dir, "landing_files"), "posts").select(
        "path", "content", "arrived_at", topic_label("path").alias("label"))
    cutoff = F.lit(split_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    train = posts.where(F.col("arrived_at") < cutoff)
    later = posts.where(F.col("arrived_at") >= cutoff)
    model = topic_pipeline().fit(train)
    labels = model.stages[0].labelsArray[0]
    predicted = model.transform(later.withColumn("label", F.lit(labels[0])))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    return names.transform(predicted).select("path", "predicted")
