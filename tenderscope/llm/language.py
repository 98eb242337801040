"""Language identification: a convolutional network over fixed-length windows of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.arrow_text import utf8_bytes
from tenderscope.llm.byte_network import ByteNetwork
from tenderscope.llm.rows import packed, unpacked
from tenderscope.llm.training_rows import collected, held_out, sampled_evenly
from tenderscope.sources.tables import read_table

UNDETERMINED = "und"
WINDOW_BYTES = 512
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 16_000
MIN_STEPS = 500
BATCH = 64


def windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts every text into windows of 512 bytes; the last is shorter, and an empty text has one empty window.
    Returns the windows' starts and ends and the number of each text's first window."""
    counts = np.maximum(-(-(ends - starts) // WINDOW_BYTES), 1)
    first = np.cumsum(counts) - counts
    begins = np.repeat(starts, counts) + (np.arange(counts.sum()) - np.repeat(first, counts)) * WINDOW_BYTES
    return begins, np.minimum(begins + WINDOW_BYTES, np.repeat(ends, counts)), first


def train_language(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                   max_bytes: int = MAX_TRAINING_BYTES) -> tuple[ByteNetwork | None, list[str]]:
    """A network for `lang` and the languages it knows, fitted on at most `max_rows` documents of at most
    `max_bytes` bytes outside the held-out fifth. Languages weigh alike, and rare ones are sampled as much as others;
    without labelled texts there are none."""
    known = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= max_bytes) & ~held_out(F.col("doc_id")))
    table = collected(sampled_evenly(known.select("doc_id", "lang", "text"), F.col("doc_id"), "lang", max_rows))
    if not table.num_rows:
        return None, []
    names, lang = np.unique(table["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    data, starts, ends = utf8_bytes(table["text"].chunk(0))
    begins, stops, first = windows(starts, ends)
    # One window of each text, each time another place in the text.
    counts = np.diff(np.append(first, len(begins)))
    picked = first + np.random.default_rng(1).integers(0, counts)
    every = np.concatenate([np.arange(len(lang)), np.arange(len(lang))])
    places = np.concatenate([picked, first])
    share = np.bincount(lang) / len(lang)
    network = ByteNetwork(len(names), widths=(8, 16), n_filters=16, n_hidden=16)
    network.fit(data, begins[places], stops[places], lang[every], max(4, -(-MIN_STEPS * BATCH // len(every))), BATCH,
                weight=(1 / len(names) / share)[lang[every]].astype(np.float32))
    return network, names.tolist()


def predict_language(docs: DataFrame, network: ByteNetwork | None, names: list[str]) -> DataFrame:
    """`docs` with `lang_pred` and its probability `score`.

    Every window of the whole text is classified; the mean of their log probabilities, weighted by length,
    decides. Texts that are null or have no letter are `und` with score 0, and so are all without a network.
    Input columns named like an added one are replaced. An empty table gives no rows.
    """
    row = docs.select(packed(docs).alias("row"), F.col("text").alias("body"))
    if network is None:
        return unpacked(row, "row", docs.columns, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))

    @F.arrow_udf("struct<name:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, starts, ends = utf8_bytes(texts)
            begins, stops, first = windows(starts, ends)
            size = np.maximum(stops - begins, 1)[:, None]
            logs = np.add.reduceat(network.log_probabilities(data, begins, stops) * size, first) / np.add.reduceat(size, first)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best = logs.argmax(axis=1)
            score = (odds.max(axis=1) / odds.sum(axis=1)).astype(np.float64)
            yield pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(score)], ["name", "score"])

    found = row.select("row", predict(F.col("body")).alias("found"), F.coalesce(F.rlike("body", F.lit(r"\p{L}")), F.lit(False)).alias("letters"))
    return unpacked(found, "row", docs.columns, lang_pred=F.when(F.col("letters"), F.col("found.name")).otherwise(UNDETERMINED),
                    score=F.when(F.col("letters"), F.col("found.score")).otherwise(0.0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = predict_language(docs.select("doc_id", "text"), *train_language(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
