"""Reading the landed tables of a data folder."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def input_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """Digest of the input files (path, size, modification time), so staged results are reused only
    for unchanged inputs. Only file metadata is read, and the digest is an order-free aggregate of two
    64-bit hashes per file computed by Spark, so one row reaches the driver however many files there are."""
    paths = [table_path(data_dir, n) for n in names]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select("path", "length", "modificationTime")
    )
    wide = "decimal(38,0)"
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast(wide)).alias("a"),
        F.sum(F.hash("path", "length", "modificationTime").cast(wide)).alias("b"),
    ).first()
    digest = hashlib.sha256("|".join(str(v) for v in (*paths, row.n, row.a, row.b)).encode())
    return digest.hexdigest()[:20]


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows (manifests, commit records) built on the JVM side, so no Python
    worker is started for it. All rows are in one partition: they are read by one task and written as one file."""
    template = spark.createDataFrame([], schema)
    fields = template.schema.fields
    if not rows:
        return template
    values = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*values)))
