"""Shards cut from a Hilbert curve over several metadata dimensions.

Every dimension is quantised into levels that hold about equally many rows, and a row's levels are a cell of
a grid. The Hilbert curve visits all cells so that neighbours on the curve are neighbours in the grid; rows
sorted along it and cut into runs of equal length give shards that each span a narrow range of *every*
dimension, so a reader that filters on any of them skips most files.
"""

from __future__ import annotations

import itertools
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.llm.rows import packed, unpacked
from tenderscope.sources.tables import read_table

LEVEL_BITS = 4
PIECES = 1024


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve (Skilling's transform), with 2**bits levels a dimension."""
    x, top = list(cell), 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i, v in enumerate(x):
            if v & bit:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = 0, top
    while bit > 1:
        flip ^= (bit - 1) * bool(x[-1] & bit)
        bit >>= 1
    index = 0
    for b in reversed(range(bits)):
        for v in x:
            index = index << 1 | (v ^ flip) >> b & 1
    return index


def name_cuts(df: DataFrame, column: str, shares: list[float]) -> list[str]:
    """The names at which running counts, in name order, reach these shares of all rows; nulls are left out.

    Names are counted before they are sorted, and sums run over sorted parts, so any number of names, however alike
    their beginnings, and any share of rows for one of them will do. The driver holds a number for each part.
    """
    named = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    parts = named.orderBy("name").withColumn("part", F.spark_partition_id()).checkpoint()
    offsets, total = {}, 0
    for part, n in sorted(tuple(r) for r in parts.groupBy("part").agg(F.sum("n")).collect()):
        offsets[part], total = total, total + n
    if not total:
        return []
    before = F.get(_ints([offsets.get(i, 0) for i in range(max(offsets) + 1)]), F.col("part"))
    upto = before + F.sum("n").over(Window.partitionBy("part").orderBy("name").rowsBetween(Window.unboundedPreceding, 0))
    reached = [F.min(F.when(F.col("upto") >= share * total, F.col("name"))).alias(f"c{i}") for i, share in enumerate(shares)]
    return list(parts.withColumn("upto", upto).agg(*reached).first())


def text_size(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes and an 8-byte length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _ints(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def curve_shards(df: DataFrame, dimensions: list[Column], identity: Column, n_shards: int,
                 bits: int = LEVEL_BITS) -> DataFrame:
    """`df` with `shard` (0 to n_shards - 1) and `slot` (0, 1, ... within the shard, in curve order).

    Shards differ by one row at most. `dimensions` are numeric or text expressions; nulls sort first. Ties on the
    curve are broken by a hash of `identity`, then by it; equal rows are placed in any order. An empty table
    gives no rows. Columns `shard` and `slot` of the input are replaced.

    A grid cell may hold any share of the rows, so each is ranked in 1,024 pieces by hash. What reaches the
    driver is one count a cell, 2**(bits * dimensions) at most.
    """
    n_levels = 1 << bits
    values = [d.alias(f"v{i}") for i, d in enumerate(dimensions)]
    keyed = df.select(packed(df).alias("row"), *values, identity.alias("id"), F.xxhash64(identity).alias("h"))
    shares = [i / n_levels for i in range(1, n_levels)]
    names = {c for c, kind in keyed.dtypes if kind == "string"}
    numbers = [f"v{i}" for i in range(len(values)) if f"v{i}" not in names]
    cuts = keyed.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(c).cast("double"), shares, 10000).alias(c) for c in numbers]).first().asDict()
    cuts |= {f"v{i}": name_cuts(keyed, f"v{i}", shares) for i in range(len(values)) if f"v{i}" in names}
    level = lambda i: sum((F.when(F.col(f"v{i}") > c, 1).otherwise(0) for c in cuts[f"v{i}"] or []), F.lit(0))
    cell = F.lit(0)
    for i in range(len(values)):
        cell = cell * n_levels + level(i)
    curve = _ints([hilbert_index(c, bits) for c in itertools.product(range(n_levels), repeat=len(values))])
    placed = keyed.select("row", "id", "h", cell.alias("cell")).select(
        "row", "id", "h", F.get(curve, F.col("cell")).alias("at"), F.shiftrightunsigned("h", 54).alias("piece"))

    pieces = placed.groupBy("at", "piece").agg(F.count(F.lit(1)).alias("n"))
    starts, total = [0] * n_levels ** len(values), 0
    for at, n in sorted(tuple(r) for r in pieces.groupBy("at").agg(F.sum("n")).collect()):
        starts[at], total = total, total + n
    before = Window.partitionBy("at").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("at", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("at", "piece").orderBy("h", "id")
    ranked = placed.join(offsets, ["at", "piece"]).withColumn(
        "rank", F.get(_ints(starts), F.col("at").cast("int")) + F.col("before") + F.row_number().over(order) - 1)
    shard = F.expr(f"rank * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return unpacked(ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first), "row", df.columns,
                    shard=F.col("shard").cast("int"), slot=F.col("slot"))


def shard_documents(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Documents with `shard` and `slot`, along a curve over source, language and text size. Null sources, languages and
    texts sort first; repeated rows each have a slot; an empty table gives no rows."""
    dimensions = [F.col("source"), F.col("lang"), text_size(F.col("text"))]
    return curve_shards(docs, dimensions, F.col("doc_id"), n_shards)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder a shard, each sorted along the curve, so row groups can be skipped too. An empty table gives
    an empty folder."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(posixpath.join(path, "shards")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"))
    dimensions = [F.col("source"), F.col("lang"), F.col("size")]
    return curve_shards(docs, dimensions, F.col("doc_id"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
