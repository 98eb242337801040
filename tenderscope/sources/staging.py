"""Staged Parquet tables that are reused only when a previous write finished.

Each build writes to a fresh folder; a small manifest naming that folder is written only after the data
write has committed. A reader takes the newest manifest, so an interrupted build is never read (its
folder is simply ignored and a new build starts from scratch). Nothing is deleted or overwritten, which
also makes retried builds safe when executors are lost mid-write.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.sources.tables import literal_rows

MANIFEST_SCHEMA = "data_path string, build_id string, written_at timestamp, n_rows bigint"


def latest_build(spark: SparkSession, base: str) -> str | None:
    """Data folder of the newest completed build under `base`, or None."""
    try:
        manifests = (
            spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
            .json(posixpath.join(base, "manifests"))
        )
        newest = manifests.orderBy(F.desc("written_at"), F.desc("build_id")).limit(1).collect()
    except AnalysisException:
        return None
    return newest[0].data_path if newest else None


def write_build(df: DataFrame, base: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Write `df` to a new build folder and then record it in a manifest; returns the data folder."""
    spark = df.sparkSession
    build_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
    data_path = posixpath.join(base, "builds", build_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(data_path)
    manifest = literal_rows(spark, [(data_path, build_id, datetime.now(timezone.utc), None)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(posixpath.join(base, "manifests", build_id))
    return data_path


def staged_table(spark: SparkSession, base: str, build: Callable[[], DataFrame], schema: str,
                 partition_by: tuple[str, ...] = (), reuse: bool = True) -> DataFrame:
    """The saved table under `base` if a completed build exists (and `reuse`), else build and save it.

    `schema` is declared on read so an empty table and partition columns come back with their types.
    """
    data_path = latest_build(spark, base) if reuse else None
    if data_path is None:
        data_path = write_build(build(), base, partition_by)
    columns = spark.createDataFrame([], schema).columns
    table = spark.read.schema(schema).parquet(data_path)
    return table.select(*columns)


TAKEN_SCHEMA = "path string, length bigint, modificationTime timestamp, generation int"


def state_folder(spark: SparkSession, base: str, inputs: list[str]) -> str:
    """Folder for the state of an incremental load of `inputs`: the same one as long as files are only added.

    The files taken in are listed under `base`. If one of them was rewritten since, what the state holds of it
    is no longer true and a file stream would not read it again, so the load starts anew in the next folder.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(inputs)
               .select("path", "length", "modificationTime"))
    files = posixpath.join(base, "files")
    try:
        known = spark.read.schema(TAKEN_SCHEMA).option("recursiveFileLookup", "true").parquet(files)
        generation = known.agg(F.max("generation")).first()[0] or 0
    except AnalysisException:
        known, generation = spark.createDataFrame([], TAKEN_SCHEMA), 0
    taken = known.where(F.col("generation") == generation)
    now = listing.select("path", F.col("length").alias("l"), F.col("modificationTime").alias("m"))
    if not taken.join(now, "path").where("length <> l or modificationTime <> m").isEmpty():
        generation, taken = generation + 1, taken.limit(0)
    added = listing.join(taken.select("path"), "path", "left_anti").withColumn("generation", F.lit(generation))
    added.write.parquet(posixpath.join(files, uuid.uuid4().hex))
    return posixpath.join(base, f"state-{generation}")
