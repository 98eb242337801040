"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.llm.rows import count_words, packed, unpacked
from tenderscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17


def water_fill(sizes: Sequence[int], weights: Sequence[float], max_epochs: float) -> list[float]:
    """Target size of each source: the total of `sizes` shared by weight, no source above `max_epochs` times
    its size; what a capped source cannot take is shared again by weight until no source is above its cap."""
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] / weight > max_epochs * sizes[i]}
        if not full:
            for i in free:
                targets[i] = rest * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """`docs` with `size`, `source_size`, `target` (of its source) and `copies`, how often the mix repeats it.

    Sources in code point order, null last, take `weights` in turn. A source whose target is r times its size
    repeats each document floor(r) times; the documents with the lowest seeded hashes are taken once more, up
    to where their sizes reach what is still missing, so a source misses its target by half a document's size
    at most (equal rows share a hash and are taken or left together). The same rows give the same mix in any
    order and partitioning. Sources without any size get 0 copies; an empty table gives no rows. Input columns
    named like an added one are replaced.

    A source may hold any share of the rows: its hashes are summed in 1,024 ranges, and only the range in
    which the target is reached is ordered. The driver holds one row a source.
    """
    spark = docs.sparkSession
    rows = docs.select(packed(docs).alias("row"), F.col("source").alias("src"), size.cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("h"))
    rows = rows.withColumn("part", F.shiftright("h", 54))
    parts = rows.groupBy("src", "part").agg(F.sum("size").alias("n"))
    found = sorted(((r.src is None, r.src or "", r.n) for r in parts.groupBy("src").agg(F.sum("n").alias("n")).collect()))
    sizes = [n for _, _, n in found]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(found))], max_epochs)
    plan = []
    for (missing, name, n), target in zip(found, targets):
        whole = int(target // n) if n else 0
        plan.append((None if missing else name, n, target, whole, target - whole * n))
    schema = "src string, source_size long, target double, whole int, still double"
    sources = spark.createDataFrame(plan, schema)

    before = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(sources.withColumnRenamed("src", "s"), F.col("src").eqNullSafe(F.col("s")))
        .where("before < still and still <= before + n")
        .select("s", F.col("part").alias("p"), "before", "still")
    )
    in_order = Window.partitionBy("s").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        rows.join(reached, F.col("src").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .groupBy("s", "h", "p", "before", "still").agg(F.sum("size").alias("n"))
        .withColumn("upto", F.col("before") + F.sum("n").over(in_order))
        .groupBy("s", "p").agg(F.max(F.when(F.col("upto") - F.col("n") / 2 <= F.col("still"), F.col("h"))).alias("last"))
    )
    cut = {r.s: r.last if r.last is not None else (r.p << 54) - 1 for r in last.collect()}
    lowest = -(1 << 63)
    final = spark.createDataFrame([(*p[:4], max(cut.get(p[0], lowest), lowest), p[0] in cut) for p in plan],
                                  "s string, source_size long, target double, whole int, last long, partly boolean")
    mixed = rows.join(final, F.col("src").eqNullSafe(F.col("s")))
    copies = F.col("whole") + (F.col("partly") & (F.col("h") <= F.col("last"))).cast("int")
    return unpacked(mixed, "row", docs.columns, size=F.col("size"), source_size=F.col("source_size"),
                    target=F.col("target"), copies=copies)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as `mix_sources` repeats it, with the columns of `docs`."""
    mixed = mix_sources(docs.select(packed(docs).alias("doc"), "source", "doc_id", "text"), count_words(F.col("text")))
    repeated = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return unpacked(repeated, "doc", docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, count_words(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
