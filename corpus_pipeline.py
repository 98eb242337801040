"""Turns a raw document table into sharded training data, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Its result is written before the next
stage reads it, so a stage that fails is run again from there.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.decontamination import remove_contaminated
from tenderscope.llm.jaccard_join import drop_near_copies
from tenderscope.llm.mixing import mixed_documents
from tenderscope.llm.quality import KEEP_SCORE, score_quality, train_quality
from tenderscope.llm.rows import packed, unpacked
from tenderscope.llm.sharding import shard_documents
from tenderscope.session import work_dir
from tenderscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    network = train_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs.select(packed(docs).alias("doc"), "text"), network)
    return unpacked(scored.where(F.col("score") >= KEEP_SCORE), "doc", docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; every stage's result is written under the shared checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
