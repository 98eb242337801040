"""A learned procurement-division model for descriptions the rulebook leaves unclassified.

Training data are the rule-classified register contracts (description -> division). Text goes through
a tokenizer, feature hashing and IDF, and a multinomial Naive Bayes model, all Spark ML stages whose
fitting is a distributed aggregation. Held-out accuracy comes from a split on a hash of the row id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from tenderscope import config as C
from tenderscope.functions.text import clean_text


def labelled_descriptions(contracts: DataFrame, source: str = C.SOURCE_REGISTER) -> DataFrame:
    rows = contracts.where(F.col("source") == source).select(
        "source", "ingest_seq", clean_text("description").alias("text"), "cpv", "sector")
    return rows.where(F.col("text").isNotNull())


def category_pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def held_out(rows: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test): one row in `share` goes to the test side, chosen by a hash of the row id."""
    bucket = F.pmod(F.xxhash64("source", "ingest_seq"), F.lit(share))
    return rows.where(bucket != 0), rows.where(bucket == 0)


def fit(train: DataFrame):
    """(label names, fitted pipeline); the division labels are indexed on the training rows only."""
    indexer = StringIndexer(inputCol="sector", outputCol="label", handleInvalid="skip").fit(train)
    return indexer.labels, category_pipeline().fit(indexer.transform(train))


def predict(fitted, rows: DataFrame) -> DataFrame:
    labels, model = fitted
    scored = model.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels)
    return back.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def learned_category_model(contracts: DataFrame) -> DataFrame:
    """Predicted division for every unclassified register description with text, from a model trained
    on all rule-classified ones; each row also carries the model's held-out accuracy."""
    rows = labelled_descriptions(contracts)
    known = rows.where(F.col("cpv") != C.UNCLASSIFIED_CODE)
    unknown = rows.where(F.col("cpv") == C.UNCLASSIFIED_CODE)
    train, test = held_out(known)
    check = predict(fit(train), test)
    accuracy = check.agg(F.avg((F.col("predicted_sector") == F.col("sector")).cast("double")).alias("accuracy"))
    out = predict(fit(known), unknown).select("source", "ingest_seq", F.col("text").alias("description"),
                                              "predicted_sector", "confidence")
    value = accuracy.first()["accuracy"]
    return out.withColumn("held_out_accuracy", F.lit(value).cast("double"))
