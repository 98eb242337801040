"""Finding and removing benchmark passages in a training corpus, with column expressions only.

Both sides are cut into lower-cased words and hashed in windows of ten. The benchmark's windows are broadcast
as a hash set, every window of every document is looked up in it, and a hit is verified on its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.rows import ASCII_UPPER, packed, unpacked
from tenderscope.sources.tables import read_table

WINDOW = 10
MAX_BROADCAST_WINDOWS = 1_000_000

#: ASCII characters that are neither letters nor digits; they part words.
DELIMITERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all non-ASCII characters, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), DELIMITERS + ASCII_UPPER,
                        " " * len(DELIMITERS) + ASCII_UPPER.lower())
    trimmed = F.btrim(plain)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +"))


def _shifted_pair(left: str, right: str, by: int) -> Column:
    """Hash of each left[i] with right[i + by], as long as both exist."""
    n = F.greatest(F.size(right) - by, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1 + by, n), lambda a, b: F.xxhash64(a, b))


def with_window_hashes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """`df`, which has `words`, with an array `w<length>` of the hashes of all windows of each length.

    Hashes of 1, 2, 4, ... words are joined pairwise, so a window costs a few steps whatever its length.
    """
    df = df.withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
    power = 1
    while power * 2 <= max(lengths, default=1):
        df = df.withColumn(f"h{power * 2}", _shifted_pair(f"h{power}", f"h{power}", power))
        power *= 2
    for length in lengths:
        powers = [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]
        df, done = df.withColumn(f"w{length}", F.col(f"h{powers[0]}")), powers[0]
        for p in powers[1:]:
            df, done = df.withColumn(f"w{length}", _shifted_pair(f"w{length}", f"h{p}", done)), done + p
    return df


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: `length`, `hash`, `passage` (its words) and the `items` holding it.
    An item of fewer words than `window` is one window; one without words has none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    spans = items.withColumn("length", F.least(F.size("words"), F.lit(window))).select(
        "item", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"), "words")
    passages = (
        spans.groupBy("length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("passage"))
        .agg(F.collect_set("item").alias("items"))
    )
    hashed = with_window_hashes(passages.withColumn("words", F.split("passage", " ")), list(range(1, window + 1)))
    own = reduce(lambda c, n: c.when(F.col("length") == n, F.col(f"w{n}")[0]), range(2, window + 1),
                 F.when(F.col("length") == 1, F.col("w1")[0]))
    return hashed.select("length", own.alias("hash"), "passage", "items")


def find_passages(df: DataFrame, benchmark: DataFrame, keys: list[str], window: int = WINDOW,
                  max_broadcast: int = MAX_BROADCAST_WINDOWS, every_row: bool = True) -> DataFrame:
    """Benchmark windows in the `text` of `df`: `keys`, `n_words`, and for each hit `start`, `length`, `items`.

    With `every_row`, each input row also gives one row whose `start` is null, so rows without hits stay.

    The windows are broadcast only up to `max_broadcast` of them. A larger benchmark is split by hash into
    parts of that size and the corpus is scanned once for each, so no window of the corpus is ever shuffled.
    """
    grams = benchmark_windows(benchmark, window)
    counts = {r.length: r["count"] for r in grams.groupBy("length").count().collect()}
    lengths = sorted(counts, reverse=True)
    n_parts = max(1, -(-sum(counts.values()) // max_broadcast))
    texts = with_window_hashes(df.select(*keys, words_of(F.col("text")).alias("words")), lengths)
    hashes = F.concat(F.array(F.lit(None).cast("long")), *[F.col(f"w{n}") for n in lengths])
    # The array is never empty; the outer form keeps the optimizer from testing its size, which would hash twice.
    windows = texts.select(*keys, "words", hashes.alias("hashes")).select(
        *keys, "words", F.posexplode_outer("hashes").alias("at", "hash"))

    # Windows of each length follow one another in the exploded array; `at` tells length and start.
    passed, length, start = F.lit(0), F.lit(None).cast("int"), F.lit(None).cast("int")
    for n in lengths:
        here = (F.col("at") > passed) & (F.col("at") <= passed + F.greatest(F.size("words") - n + 1, F.lit(0)))
        length, start = F.when(here, n).otherwise(length), F.when(here, F.col("at") - passed).otherwise(start)
        passed = passed + F.greatest(F.size("words") - n + 1, F.lit(0))

    found = []
    for part in range(n_parts):
        own = grams.where(F.pmod("hash", F.lit(n_parts)) == part).select(
            F.col("hash").alias("gram"), F.col("length").alias("gram_length"), "passage", "items")
        hits = windows.join(F.broadcast(own), F.col("hash") == F.col("gram"), "left")
        same = (length == F.col("gram_length")) & (F.array_join(F.slice("words", start, length), " ") == F.col("passage"))
        row = (F.col("at") == 0) if every_row and part == 0 else F.lit(False)
        found.append(hits.where(row | (F.col("gram").isNotNull() & same)).select(
            *keys, F.size("words").alias("n_words"), F.when(F.col("at") > 0, start).alias("start"),
            F.when(F.col("at") > 0, length).alias("length"), "items"))
    return reduce(DataFrame.unionByName, found)


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans, an array of (start, length) sorted by start."""
    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(end, done["end"]).alias("end"), (done["n"] + new).alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda done: done["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every doc_id: `n_words`, `n_hit` (words inside benchmark windows) and the sorted `items` found.

    Null and empty texts have no words; null item ids are not listed. Rows that share a doc_id are reported
    together, with the words of the longest. Empty tables give no rows or no hits.
    """
    hits = find_passages(docs, benchmark, ["doc_id"], window)
    span = F.when(F.col("start").isNotNull(), F.struct("start", "length"))
    return (
        hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
                                   F.collect_set("items").alias("items"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered_words(F.col("spans")).cast("long").alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark window; all other rows and columns stay as they are.

    Rows are told apart by a 128-bit hash of their text, so ids may be null or repeated.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(packed(docs).alias("row"), "text", F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    hits = find_passages(keyed, benchmark, ["a", "b"], window, every_row=False).select("a", "b").distinct()
    return unpacked(keyed.join(hits, ["a", "b"], "left_anti"), "row", docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document: words hit, items found and their digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = contamination_report(docs, read_table(spark, data_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
