"""Dropping lines that many documents share, such as navigation, licence and footer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.rows import ASCII_SPACE, ascii_lower, packed, unpacked
from tenderscope.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` with its lines shared by `min_documents` or more documents dropped from `text`, and `n_lines`,
    `n_dropped`.

    Lines are compared without ASCII white space at their ends and without ASCII case, by a 128-bit hash; those
    under `min_chars` characters always stay. The largest doc_id holding a line keeps it. A null or empty text
    is one empty line; its text comes back empty. Rows that share a doc_id count as one document when holders are
    counted, whatever their texts, and a null doc_id as the smallest; each row loses only lines of its own text. An
    empty table gives no rows. Input columns named like an added one are replaced.

    Only hashes and positions are exploded and shuffled by line; texts move once, to meet their positions. A
    line found everywhere is counted before the shuffle, and its rows join a single row.
    """
    texts = docs.select(packed(docs).alias("row"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
                        F.coalesce("text", F.lit("")).alias("body")).withColumn("text_hash", F.xxhash64("body"))
    keys = F.transform(F.split(ascii_lower(F.col("body")), "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    lines = (
        texts.select("id", "text_hash", F.posexplode(keys).alias("pos", "line")).where(F.char_length("line") >= min_chars)
        .select("id", "text_hash", "pos", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    )
    shared = (
        lines.groupBy("a", "b").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents).drop("n")
    )
    dropped = (
        lines.join(shared, ["a", "b"]).where("id < keeper")
        .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(F.col("pos") + 1)).alias("gone"))
    )
    joined = texts.join(dropped, ["id", "text_hash"], "left").withColumn("lines", F.split("body", "\n"))
    joined = joined.withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    # The kept lines are the runs between dropped positions: 0, gone..., n + 1.
    ends = F.concat("gone", F.array(F.size("lines") + 1))
    runs = F.transform(F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("gone")).alias("a"), ends.alias("b")),
                       lambda r: F.slice("lines", r["a"] + 1, r["b"] - r["a"] - 1))
    return unpacked(joined, "row", docs.columns, text=F.array_join(F.flatten(runs), "\n"),
                    n_lines=F.size("lines").cast("long"), n_dropped=F.size("gone").cast("long"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
