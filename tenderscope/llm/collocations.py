"""Phrases whose words occur together more than apart, ranked for each language.

Only the longest windows are counted: at every word, the phrase that begins there, padded where its piece of text
ends. Shorter phrases are beginnings of longer windows, so a ROLLUP over the window's columns sums their counts, down to
single words and the total, and no text is taken apart once for each phrase length.

Most phrases are rare, and no frequent phrase begins with a rare one. So hashes are counted first: those of words and
pairs, then those of longer phrases whose pairs are all frequent. The frequent ones are marked in a bitmap of fixed size,
and a window ends where the phrase that it would become is not marked. Hashes that meet only mark more, so no count of a
frequent phrase changes, and few different windows are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.llm.arrow_text import slices, utf8_bytes
from tenderscope.llm.shingles import joined_hashes, mixed, word_bounds, word_hashes
from tenderscope.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
MAX_PHRASES = 2000

UNKNOWN_LANGUAGE = "und"
SLICE_BYTES = 4_000_000
#: The hashes of this much text are counted together.
PART_BYTES = 8_000_000
#: Size of the bitmap, 8 MB, and of the pieces in which it is put together.
BITMAP_BITS, PIECE_BITS = 26, 15

#: A-Z become lower case; . , ; : ! ? and line ends all become line ends, which no phrase crosses.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10


class _Words:
    """The words of some texts, one after another, with their hashes and languages."""

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
        """Words of a bounded part of the batches at a time."""
        for batch in batches:
            for at, n in slices(batch.column("text"), SLICE_BYTES):
                yield cls(batch.slice(at, n))

    def __init__(self, batch: pa.RecordBatch):
        data, starts, stops = utf8_bytes(batch.column("text"))
        offset = starts[0] if len(starts) else 0
        self.data = _PLAIN[data[offset:stops[-1] if len(stops) else 0]]
        self.begin, self.end, counts = word_bounds(self.data, starts - offset, stops - offset)
        self.hashes = word_hashes(self.data, self.begin, self.end)
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary
        text = np.repeat(np.arange(len(counts)), counts)
        self.language = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text]
        piece = np.searchsorted(np.flatnonzero(self.data == 10), self.begin)
        #: Whether a word and the next one are in the same piece.
        self.goes_on = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])

    def codes(self, size: int, n_parts: int) -> np.ndarray:
        """Hash of the phrase of `size` words from each word on, as far as there are such: the part that counts it, and 32
        more bits. Languages share hashes, which only adds to them."""
        hashes = self.hashes if size == 1 else joined_hashes(self.hashes, size)
        return hashes % np.uint64(n_parts) << np.uint64(32) | hashes >> np.uint64(32)

    def linked(self, links: np.ndarray, size: int) -> np.ndarray:
        """Whether all words of each such phrase are linked to the next one, by `links` from word to word."""
        n = max(len(self.hashes) - size + 1, 0)
        return np.logical_and.reduce([np.ones(n, bool), *[links[k:k + n] for k in range(size - 1)]])


def _places(codes: np.ndarray) -> np.ndarray:
    """Place of each hash in the bitmap."""
    return (mixed(codes) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _known(marked: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked."""
    at = _places(codes)
    return marked[at >> 3] >> (at & 7) & 1 > 0


def _hash_counts(sizes: range, marked: np.ndarray | None, n_parts: int, enough: int):
    """How often a slice of a task holds each phrase of these sizes, up to `enough`: hashes and counts for each part. If
    pairs are marked already, only phrases made of marked ones are counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _Words.of(batches):
            links = words.goes_on if marked is None else words.goes_on & _known(marked, words.codes(2, n_parts))
            found = [words.codes(size, n_parts)[words.linked(links, size)] for size in sizes]
            codes, counts = np.unique(np.concatenate(found), return_counts=True)
            hashes, counts = codes.astype(np.uint32), np.minimum(counts, enough).astype(np.uint16)
            part = codes >> np.uint64(32)
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(codes)] if len(codes) else [0]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[a]) for a, _ in spans], pa.int64()), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "hashes", "counts"])
    return count


def _frequent_places(enough: int):
    """Places of the phrases of one part that occur `enough` times."""
    def add(part: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.uint16)
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        frequent = hashes[first][np.add.reduceat(counts, first) >= enough].astype(np.uint64)
        return pa.table({"place": _places(np.uint64(part["part"][0].as_py()) << np.uint64(32) | frequent)})
    return add


def _marked(texts: DataFrame, sizes: range, marked: np.ndarray | None, n_parts: int, min_count: int) -> np.ndarray:
    """The bitmap, in which every phrase of these sizes that occurs `min_count` times is marked too."""
    enough = min(min_count, 65535)
    counts = texts.mapInArrow(_hash_counts(sizes, marked, n_parts, enough), "part long, hashes binary, counts binary")
    places = counts.groupBy("part").applyInArrow(_frequent_places(enough), "place long")
    pieces = places.groupBy(F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << PIECE_BITS) - 1)).alias("bits")).toArrow()
    bitmap = np.zeros((1 << BITMAP_BITS - PIECE_BITS, 1 << PIECE_BITS - 3), np.uint8)
    for piece, bits in zip(pieces["piece"].to_pylist(), pieces["bits"].to_pylist()):
        bitmap[piece] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel() if marked is None else bitmap.ravel() | marked


def _windows(marked: np.ndarray, n_parts: int, max_words: int):
    """The longest window that is marked from each word on, and how often each begins in a slice of a task."""
    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _Words.of(batches):
            n = len(words.begin)
            if not n:
                continue
            _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            spelled = pa.array([words.data[a:b].tobytes() for a, b in zip(words.begin[first], words.end[first])] + [b""],
                               pa.binary()).cast(pa.string())
            # Column k leads the first by k words; the window is padded with the empty word, numbered last.
            inside, columns = np.ones(n, bool), []
            for k in range(max_words):
                reached = words.linked(words.goes_on, k + 1) & _known(marked, words.codes(k + 1, n_parts))
                inside &= np.append(reached, np.zeros(n - len(reached), bool))
                columns.append(np.where(inside, np.roll(word, -k), len(first)))

            # Windows of one length are counted together: their words so far are numbered, then the next one added.
            rows, key, found, counts = np.arange(n), words.language, [], []
            for k in range(max_words):
                key = key * (len(first) + 1) + columns[k][rows]
                ended = columns[k + 1][rows] == len(first) if k + 1 < max_words else np.ones(len(rows), bool)
                _, at, times = np.unique(key[ended], return_index=True, return_counts=True)
                found.append(rows[ended][at])
                counts.append(times)
                rows, key = rows[~ended], np.unique(key[~ended], return_inverse=True)[1]
            at = np.concatenate(found)
            yield pa.RecordBatch.from_arrays(
                [words.languages.take(pa.array(words.language[at])), *[spelled.take(pa.array(c[at])) for c in columns],
                 pa.array(np.concatenate(counts), pa.int64())], ["lang", *[f"w{k}" for k in range(max_words)], "n"])
    return window


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of 1 to `max_words` words that occur `min_count` times or more in a language: `lang`, `words` (an array),
    `phrase` (joined by spaces) and `n`; and a row without words for each language, whose `n` counts all its words.

    Pieces of text end at . , ; : ! ? and line ends, words at spaces and tabs; ASCII case is ignored. Counts are exact and
    include overlaps. Null and blank texts have no words, a null language is `und`. Rows count as often as they are
    repeated; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    n_parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    marked = _marked(texts, range(1, 3), None, n_parts, min_count)
    if max_words > 2:
        marked = _marked(texts, range(3, max_words + 1), marked, n_parts, min_count)

    columns = [f"w{k}" for k in range(max_words)]
    windows = texts.mapInArrow(_windows(marked, n_parts, max_words), f"lang string, {', '.join(c + ' string' for c in columns)}, n long")
    # Each window is summed once before the rollup repeats it for its beginnings.
    summed = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n")).rollup("lang", *columns).agg(F.sum("n").alias("n"))
    # A column that is rolled up is null; a padded window is no phrase of its own.
    for column in columns:
        summed = summed.where(F.coalesce(F.col(column), F.lit("-")) != "")
    kept = summed.where(F.col("lang").isNotNull() & ((F.col("n") >= min_count) | F.col(columns[0]).isNull()))
    words = F.filter(F.array(*columns), lambda w: w.isNotNull())
    return kept.select("lang", words.alias("words"), F.array_join(words, " ").alias("phrase"), "n")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT,
                 max_phrases: int = MAX_PHRASES) -> DataFrame:
    """The `max_phrases` phrases of each language that hold together most: `lang`, `rank`, `phrase`, `a` (how often it
    occurs), `l` and `r` (how often its two parts do), `n` (words of the language) and `score`.

    A phrase is cut in two where the score, 2,000,000 * a / (l + r) rounded down, is lowest; the first such cut counts. A
    phrase is left out if a longer frequent one holds it and occurs `covered_percent` as often or more. Ranks go by
    score, then `a`, then the phrase in code point order. See `frequent_phrases` for what counts as a word, and for nulls.
    """
    phrases = frequent_phrases(docs, max_words, min_count).checkpoint()
    wide = lambda column: F.col(column).cast("decimal(20,0)")
    whole = phrases.where(F.size("words") > 1)
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cut = whole.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumn("first", F.array_join(F.slice("words", 1, F.col("k")), " ")).withColumn(
        "rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")).drop("words")
    cut = cut.join(parts.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
    cut = cut.join(parts.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    cut = cut.withColumn("wide_a", wide("a")).withColumn("wide_parts", wide("l") + wide("r")).withColumn(
        "score", F.expr("2000000 * wide_a div wide_parts"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = whole.where(F.size("words") > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inside = inside.select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    longer = inside.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * wide("longer") < covered_percent * wide("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_phrases)
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
