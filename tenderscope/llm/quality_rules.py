"""Quality rules whose cutoffs are chosen so that good documents are rarely rejected.

Each rule rejects documents above a cutoff of one text statistic. Labelled good documents tell how many a
cutoff would reject; an exact binomial bound turns that count into a rate that holds with confidence, in every
length stratum on its own. Cutoffs are tried from the laxest on and tightened only while the bound stays within
the allowed rate, so one test a rule and stratum is spent, and those are corrected for their number.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tenderscope.llm.rows import packed, unpacked
from tenderscope.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STRATUM_STARTS = (0, 100, 500)
LEVELS = 100
MAX_REJECTED = 0.05
CONFIDENCE = 0.95

_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = b" \t\n\x0b\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside any window of `window` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return 0
    starts = order[np.append(equal, False) | np.insert(equal, 0, False)]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The statistics `COUNTS` of one text; null is empty."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, _NOT_COUNTED)), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(COUNTS))


def rule_levels() -> dict[str, Column]:
    """Each rule's statistic as a level from 0 (nothing found) to `LEVELS`."""
    def percent(part: Column, whole: str) -> Column:
        return F.ceil(F.least(F.lit(1.0), part / F.greatest(F.col(whole), F.lit(1))) * LEVELS).cast("int")
    return {"symbols": percent(F.col("n_symbols"), "word_chars"), "repeats": percent(F.col("n_repeat_words"), "n_words"),
            "lines": percent(F.col("n_dup_lines") * 10, "n_words"), "long_words": percent(F.col("word_chars") / 40, "n_words")}


def stratum() -> Column:
    return sum(((F.col("n_words") >= n).cast("int") for n in STRATUM_STARTS[1:]), F.lit(0))


def _beta_share(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(1 - x, b, a)
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    value, above, below = 2.0, 2.0, 1.0
    for i in range(1, 100_000):
        m = i // 2
        if i % 2:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        above, below = 1 + term / above, 1 / (1 + term * below)
        value *= above * below
        if abs(above * below - 1) < 1e-12:
            break
    return scale * (value - 1)


def rate_bound(rejected: int, total: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rate, exceeded with probability `error` at most."""
    if rejected >= total:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - _beta_share(middle, rejected + 1, total - rejected) > error else (low, middle)
    return high


def choose_cutoffs(good: dict[tuple[int, str], dict[int, int]], max_rejected: float = MAX_REJECTED,
                   confidence: float = CONFIDENCE) -> dict[tuple[int, str], int]:
    """Highest level that each (stratum, rule) still accepts, from counts of good documents by level.

    A stratum's rules share `max_rejected`, and all tests share the error left by `confidence`. A rule that
    cannot be shown to be safe, as with few labels, accepts everything.
    """
    n_rules = max(len({rule for _, rule in good}), 1)
    error = (1 - confidence) / max(len(good), 1)
    cutoffs = {}
    for key, levels in good.items():
        total, cutoff, rejected = sum(levels.values()), LEVELS, 0
        while cutoff > 0:
            rejected += levels.get(cutoff, 0)
            if rate_bound(rejected, total, error) > max_rejected / n_rules:
                break
            cutoff -= 1
        cutoffs[key] = cutoff
    return cutoffs


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with the statistics `COUNTS`, `base_failed` and `kept`.

    Under 20 words, or over 30% of words in repeated passages, fail at once. The others are kept unless a rule
    calibrated on documents labelled `quality` 1 rejects them. Null texts have no words. Without labels no
    rule applies. An empty table gives no rows; input columns named like an added one are replaced.

    The texts are read once, and their statistics written to the shared checkpoint folder.
    """
    counted = docs.select(packed(docs.drop("text")).alias("row"), F.col("doc_id").alias("id"), _counted("text").alias("n"))
    counted = counted.select("row", "id", "n.*").withColumn("stratum", stratum()).checkpoint()
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    levels = rule_levels()

    good = labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct()
    tested = counted.where(~base_failed).join(good, "id").select("stratum", F.explode(F.create_map(
        *[c for name, level in levels.items() for c in (F.lit(name), level)])).alias("rule", "level"))
    found: dict[tuple[int, str], dict[int, int]] = defaultdict(dict)
    for r in tested.groupBy("stratum", "rule", "level").count().collect():
        found[r.stratum, r.rule][r.level] = r["count"]
    rejected = F.lit(False)
    for (band, rule), cutoff in sorted(choose_cutoffs(found).items()):
        rejected = rejected | ((F.col("stratum") == band) & (levels[rule] > cutoff))
    names = [c for c in docs.columns if c != "text"]
    return unpacked(counted, "row", names, **{c: F.col(c) for c in COUNTS}, base_failed=base_failed, kept=~base_failed & ~rejected)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the rules' verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_rules(docs, read_table(spark, data_dir, "labels"))
