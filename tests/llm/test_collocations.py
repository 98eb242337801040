"""Collocations against plain counting of all phrases."""

import collections
import random
import re

import numpy as np
import pytest
from corpus_rows import ascii_lowered, odd_frame

from tenderscope.llm import collocations as co


def plain_collocations(rows, min_count, max_phrases):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", ascii_lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = collections.defaultdict(list)
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p[1]) > 1}
    longer = collections.Counter()
    for (lang, words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[lang, words[i:i + k]] = max(a, longer[lang, words[i:i + k]])
    for (lang, words), a in frequent.items():
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        if 100 * longer[lang, words] < 80 * a:
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, own in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(own)[:max_phrases], 1))


def made_up_texts():
    r = random.Random(12)
    words = ["The", "the", "of", "a", "New", "York", "é", "É", "漢字", "x-y", "s\x1cs", "in", "no break"]
    rows = [(r.choice(["en", "fr", None, "und"]), r.choice(["", " ", "\t"]).join(
        r.choice(words) + r.choice([" ", " ", " ", "\t ", ". ", ", ", "\n", "\x0b"]) for _ in range(r.randint(0, 80)))) for _ in range(400)]
    return rows + [("en", "new york city hall " * 50), ("en", None), ("en", ""), ("de", "nur selten"), ("xx", "a" * 200_000), ("en", ",,.;")]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counting(spark, top):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    expected = plain_collocations(rows, 30, top)
    assert len(expected) > 15
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)  # a task counts its texts in several parts
    try:
        assert sorted(tuple(r) for r in co.collocations(docs, max_phrases=top).collect()) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_counts_hold_when_nothing_is_known_to_be_rare(spark, monkeypatch):
    """As in a table so large that every place is marked."""
    monkeypatch.setattr(co, "_marked", lambda *_: np.full(1 << co.BITMAP_BITS - 3, 255, np.uint8))
    rows = made_up_texts()
    found = co.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 30, 2000)


def test_scores_of_very_large_counts(spark, monkeypatch):
    """Counts near the limit of 64 bits, as a table of phrases could give them."""
    n = 9 * 10**18
    table = spark.createDataFrame([("en", [], "", n), ("en", ["a"], "a", n), ("en", ["b"], "b", n - 1), ("en", ["a", "b"], "a b", n - 2)],
                                  "lang string, words array<string>, phrase string, n long")
    monkeypatch.setattr(co, "frequent_phrases", lambda *_: table)
    assert [tuple(r) for r in co.collocations(table).collect()] == [("en", 1, "a b", n - 2, n, n - 1, n, 2000000 * (n - 2) // (2 * n - 1))]


def test_odd_and_empty_tables(spark):
    docs = odd_frame(spark)
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], 3, 2000)
    assert sorted(tuple(r) for r in co.collocations(docs, min_count=3).collect()) == expected
    assert co.collocations(docs.limit(0)).collect() == []
