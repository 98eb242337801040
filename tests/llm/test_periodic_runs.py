"""Periodic runs against a plain search over all periods, and collapsing on odd input."""

import random

import pytest
from corpus_rows import odd_frame
from pyspark.sql import functions as F

from tenderscope.llm import periodic_runs as runs


def plain_runs(words, min_words):
    """Every maximal stretch of each period that no smaller period explains."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        at = period
        while at < n:
            start = at
            while at < n and words[at] == words[at - period]:
                at += 1
            length = at - start + period
            stretch = words[start - period:at]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if at > start and length >= max(min_words, 2 * period) and not smaller:
                found.append((start - period, length, period))
            at += 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_runs_match_plain_search(letters):
    r = random.Random(letters)
    for _ in range(200):
        words = r.choices([f"w{i}" for i in range(letters)], k=r.randint(0, 50))
        words += words[:r.randint(0, 12)] * r.randint(0, 4)
        for least in (2, 5, 12):
            assert runs.periodic_runs(words, least) == plain_runs(words, least)


def test_fibonacci_words_and_long_runs():
    a, b = ["a"], ["a", "b"]
    while len(b) < 300:
        a, b = b, b + a
    assert runs.periodic_runs(b, 2) == plain_runs(b, 2)
    assert runs.periodic_runs(["x"] * 50_000) == [(0, 50_000, 1)]


def test_collapsed_texts(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[:20] + words[3:10] * 3), "A b\tc\n" * 5 + "d", "a b " * 5, None, "", " \n ", "x" * 100_000,
             " ".join(r.choices(words, k=3000) * 3)]
    for _ in range(60):
        begun = r.choices(words[:r.randint(1, 40)], k=r.randint(1, 60))
        texts.append("  ".join(begun + begun[-r.randint(1, 20):] * r.randint(0, 5) + r.choices(words, k=5)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in runs.collapse_runs(docs).collect():
        text = texts[row.doc_id]
        if text is None:
            assert row.text is None and row.runs == []
            continue
        own = text.split()
        expected = plain_runs(own, 12) if len(own) < 5000 else [(0, 9000, 3000)]
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(x) for x in row.runs] == expected
        assert row.text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b c d " * 4 + "x " + "e f g h " * 4), (2, "a b")], "doc_id long, text string")
    first, none = runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 16, 4, 4000)
    assert tuple(none)[:6] == (2, 0, None, None, None, None)


def test_odd_rows(spark):
    docs = odd_frame(spark).withColumn("runs", F.lit("replaced"))
    found = runs.collapse_runs(docs).collect()
    assert len(found) == docs.count() and all(r["doc"] == "kept" for r in found)
    assert runs.collapse_runs(docs.limit(0)).collect() == []
