"""A quality classifier: a convolutional network over the bytes of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.arrow_text import utf8_bytes
from tenderscope.llm.byte_network import ByteNetwork
from tenderscope.llm.rows import packed, unpacked
from tenderscope.llm.training_rows import collected, held_out, sampled
from tenderscope.sources.tables import read_table

KEEP_SCORE = 0.3
MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 16_000
MIN_STEPS = 560
BATCH = 64


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                  max_bytes: int = MAX_TRAINING_BYTES) -> ByteNetwork | None:
    """A network for `quality` (1 good, 0 bad), fitted on at most `max_rows` labelled documents of at most
    `max_bytes` bytes outside the held-out fifth; None without such documents.

    The two classes weigh alike however rare one is. Nothing but the text is an input.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    picked = F.broadcast(sampled(known, F.col("doc_id"), max_rows))
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes).join(picked, "doc_id")
    table = collected(rows.select("doc_id", "quality", "text").limit(2 * max_rows))
    if not table.num_rows:
        return None
    good = table["quality"].to_numpy().astype(np.int64)
    share = np.bincount(good, minlength=2) / len(good)
    network = ByteNetwork(2, widths=(16, 32), n_filters=32, n_hidden=32)
    epochs = max(6, -(-MIN_STEPS * BATCH // len(good)))
    weight = (0.5 / np.maximum(share, 0.01))[good].astype(np.float32)
    network.fit(*utf8_bytes(table["text"].chunk(0)), good, epochs, BATCH, weight=weight, least_share=0.3)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """`docs` with `score`, the probability that a document is good, from its whole text.

    A null text scores like an empty one; without a network every score is 0.5. An input column `score` is
    replaced. An empty table gives no rows. Memory does not depend on the length of a text.
    """
    if network is None:
        return unpacked(docs.select(packed(docs).alias("row")), "row", docs.columns, score=F.lit(0.5))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.exp(network.log_probabilities(*utf8_bytes(texts))[:, 1].astype(np.float64)))

    scored = docs.select(packed(docs).alias("row"), score(F.col("text")).alias("score"))
    return unpacked(scored, "row", docs.columns, score=F.col("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
