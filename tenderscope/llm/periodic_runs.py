"""Runs of words that repeat with a fixed period, found with a suffix automaton and link-cut access.

Each state of a text's suffix automaton stands for some of its phrases; a state's link leads to shorter endings of
them. The links from the state of the text's first i words to the start therefore pass all phrases that end at word
i. Appending word i colours this path with i, as link-cut trees do: the path becomes one splay tree, and every
stretch of it that had one colour until now is met once. A stretch of colour j whose longest phrase has n words
says that these n words ended at word j before. If i - j is n at most, the two occurrences touch or overlap: a square of
period i - j ends here, and its run reaches back to the start of the earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.arrow_text import slices, utf8_bytes
from tenderscope.llm.rows import packed, unpacked
from tenderscope.llm.shingles import joined_hashes, mixed, word_bounds, word_hashes

MIN_WORDS = 12

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Link and longest phrase of every state, and the state of each of the text's beginnings. State 0 is the empty
    phrase; its link is -1."""
    link, longest, follow, ends, last = [-1], [0], [{}], [], 0
    for word in words:
        state = len(link)
        longest.append(longest[last] + 1)
        follow.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            known = follow[at][word]
            if longest[known] > longest[at] + 1:  # only its shorter phrases end here too: they get a state of their own
                split = len(link)
                longest.append(longest[at] + 1)
                follow.append(follow[known].copy())
                link.append(link[known])
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = split
                    at = link[at]
                link[known] = known = split
            link[state] = known
        ends.append(state)
        last = state
    return link, longest, ends


class ColouredPaths:
    """A rooted tree that colours whole paths to its root. Each path of one colour is a splay tree ordered by depth;
    its root knows the colour and, through `above`, the node that the path hangs from."""

    def __init__(self, parents: list[int]):
        self.above = parents.copy()
        self.upper, self.lower = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _lift(self, node: int) -> None:
        """Rotate a node above the one it is a child of."""
        above, upper, lower = self.above, self.upper, self.lower
        old = above[node]
        top = above[old]
        if top >= 0:
            if upper[top] == old:
                upper[top] = node
            elif lower[top] == old:
                lower[top] = node
        if upper[old] == node:
            moved = upper[old] = lower[node]
            lower[node] = old
        else:
            moved = lower[old] = upper[node]
            upper[node] = old
        if moved >= 0:
            above[moved] = old
        above[old], above[node] = node, top
        self.colour[node] = self.colour[old]

    def _splay(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower
        while True:
            old = above[node]
            if old < 0 or (upper[old] != node and lower[old] != node):
                return
            top = above[old]
            if top >= 0 and (upper[top] == old or lower[top] == old):
                self._lift(old if (upper[top] == old) == (upper[old] == node) else node)
            self._lift(node)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from `node` to the root; returns the stretches that it had, each as its former colour and
        its deepest node."""
        met, below = [], -1
        while node >= 0:
            self._splay(node)
            if self.colour[node] >= 0:
                met.append((self.colour[node], node))
            if self.lower[node] >= 0:
                self.colour[self.lower[node]] = self.colour[node]
            self.lower[node] = below
            below, node = node, self.above[node]
        self.colour[below] = colour
        return met


def periodic_runs(words: Sequence, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in this order: the longest stretches in which each word equals
    the one a period before, of two periods and `min_words` words at least."""
    link, longest, ends = suffix_automaton(words)
    paths, last = ColouredPaths(link), {}
    for i, state in enumerate(ends):
        for before, deepest in paths.access(state, i):
            period = i - before
            if period <= longest[deepest]:
                last[i + 1 - longest[deepest] - period, period] = i
    found = ((start, end + 1 - start, period) for (start, period), end in last.items())
    return sorted((s, n, p) for s, n, p in found if n >= min_words)


def _repeating(words: np.ndarray, texts: np.ndarray, width: int) -> np.ndarray:
    """Stretches (first word, word after the last) that may hold runs; each lies in one text.

    In a run of at least 2 * `width` words and two periods, every word belongs to a phrase of `width` words that
    the run holds twice. So a run never leaves the words covered by phrases that repeat nearby, and cutting at
    uncovered words, again and again, leaves all runs whole.
    """
    phrases = joined_hashes(words, width)
    at = np.flatnonzero(texts[:len(phrases)] == texts[width - 1:]) if len(phrases) else np.zeros(0, np.int64)
    stretch, n_before = texts.astype(np.int64), -1
    while True:
        key = mixed(phrases[at] ^ mixed(stretch[at].astype(np.uint64)))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        at = at[twice]
        # Phrases that overlap or touch within a former stretch form a new one.
        apart = np.ones(len(at), bool)
        apart[1:] = (at[1:] > at[:-1] + width) | (stretch[at[1:]] != stretch[at[:-1]])
        first = np.flatnonzero(apart)
        if len(at) == n_before:
            stops = at[np.append(first[1:], len(at)) - 1] + width if len(at) else at
            return np.stack([at[first], stops], axis=1)
        n_before = len(at)
        stretch = stretch.copy()
        stretch[at] = np.cumsum(apart)


def text_runs(texts: pa.Array, min_words: int = MIN_WORDS) -> tuple[list[bytes], list[list[tuple[int, int, int]]]]:
    """For each text, its words without those that only repeat a run's first period, joined by spaces, and its runs."""
    data, starts, stops = utf8_bytes(texts)
    begin, end, counts = word_bounds(data, starts, stops)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    before = np.cumsum(counts) - counts
    words = [data[a:b].tobytes().split() for a, b in zip(starts, stops)]
    for first, stop in _repeating(word_hashes(data, begin, end), owner, max(min_words // 2, 1)).tolist():
        text = owner[first]
        at = int(first - before[text])
        runs[text] += [(at + s, n, p) for s, n, p in periodic_runs(words[text][at:at + stop - first], min_words)]
    for text, found in enumerate(runs):
        if found:
            found.sort()
            gone = np.zeros(len(words[text]) + 1, np.int64)
            for start, length, period in found:
                gone[start + period] += 1
                gone[start + length] -= 1
            words[text] = [w for w, n in zip(words[text], np.cumsum(gone).tolist()) if not n]
    return [b" ".join(w) for w in words], runs


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with each text's periodic runs collapsed to their first period, and `runs`, an array of (start, length,
    period) in words, by start, then period.

    Words end at ASCII white space and are compared exactly; the kept ones are joined by single spaces. A run has
    two periods and `min_words` words at least. Null stays null and has no runs, as have empty and blank texts.
    Repeated rows stay; an empty table gives no rows; input columns named `runs` are replaced. Texts are worked on
    where they are read; only parts that repeat themselves go through the automaton.
    """
    @F.arrow_udf("text string, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for at, n in slices(batch):
                part = batch.slice(at, n)
                texts, runs = text_runs(part, min_words)
                kept = pa.array([t if v else None for t, v in zip(texts, part.is_valid().to_pylist())], pa.binary()).cast(pa.string())
                found = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs], RUNS)
                parts.append(pa.StructArray.from_arrays([kept, found], ["text", "runs"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("text", pa.string()), ("runs", RUNS)]))

    found = docs.select(packed(docs).alias("row"), collapse(F.col("text")).alias("found"))
    return unpacked(found, "row", docs.columns, text=F.col("found.text"), runs=F.col("found.runs"))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run (the first of equally long ones, then the one of the
    smallest period; nulls without a run), and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    found = collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", "text", "runs", F.array_max(F.transform("runs", order)).alias("top"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
