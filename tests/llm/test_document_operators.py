"""Corpus operators against brute-force versions, and on odd, empty and clashing input."""

import collections
import itertools
import random
import re

import pytest
from corpus_rows import ascii_lowered, documents, frame, odd_frame, sentence
from pyspark.sql import functions as F

from tenderscope.llm import decontamination, jaccard_join, line_dedup, mixing, quality_rules, rows, sharding

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_hilbert_neighbours_touch():
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda c: sharding.hilbert_index(c, 3))
    assert sorted(sharding.hilbert_index(c, 3) for c in cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(spark):
    found = collections.defaultdict(list)
    for r in sharding.shard_documents(frame(spark, documents()), 7).collect():
        found[r.shard].append(r.slot)
    assert sorted(found) == list(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    assert max(map(len, found.values())) - min(map(len, found.values())) <= 1


def test_shards_span_few_values_of_each_dimension(spark):
    table = spark.range(4096).selectExpr("id as doc_id", "id % 64 as x", "id div 64 as y")
    spans = (sharding.curve_shards(table, [F.col("x"), F.col("y")], F.col("doc_id"), 16)
             .groupBy("shard").agg(F.max("x") - F.min("x"), F.max("y") - F.min("y")).collect())
    assert max(max(r[1], r[2]) for r in spans) < 32


def test_names_that_begin_alike_get_their_own_places(spark):
    """Two sources with the same first 20 characters hold half of the rows each; they never share a shard."""
    start = "https://example.org/"
    docs = frame(spark, [(i, "x" * (i % 50), "en", f"{start}{'ab'[i % 2]}", 0) for i in range(400)])
    assert sharding.name_cuts(docs, "source", [0.25, 0.5, 0.75]) == [start + "a", start + "a", start + "b"]
    held = sharding.shard_documents(docs, 8).groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()
    assert [r.n for r in held] == [1] * 8


def test_shards_follow_a_plain_sort(spark):
    """Levels, curve and slots worked out by sorting all rows, for two dimensions without ties."""
    table = spark.range(256).selectExpr("id as doc_id", "cast(id % 16 as string) as name", "id div 16 as y")
    found = {r.doc_id: (r.shard, r.slot) for r in sharding.curve_shards(table, [F.col("name"), F.col("y")], F.col("doc_id"), 5).collect()}
    names = sorted(map(str, range(16)))
    order = sorted(range(256), key=lambda i: sharding.hilbert_index((names.index(str(i % 16)), i // 16), 4))
    firsts = [-(-256 * s // 5) for s in range(6)]
    assert found == {i: (s, place - firsts[s]) for place, i in enumerate(order) for s in range(5) if firsts[s] <= place < firsts[s + 1]}


def test_written_shards_are_sorted(spark, scratch):
    docs = sharding.shard_documents(frame(spark, documents()), 4)
    sharding.write_shards(docs, scratch + "/sharded")
    back = spark.read.parquet(scratch + "/sharded/shards")
    assert back.count() == docs.count()
    assert [r.slot for r in back.where("shard = 2").collect()] == list(range(back.where("shard = 2").count()))


def test_water_filling():
    assert mixing.water_fill([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    targets = mixing.water_fill([10, 1000, 500, 0], [5, 2, 1, 5], 3)
    assert targets[0] == 30 and targets[3] == 0
    assert sum(targets) == pytest.approx(1510) and targets[1] == pytest.approx(2 * targets[2])
    assert mixing.water_fill([], [], 3) == []


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = frame(spark, [r for r in documents() if r[0] < 100])
    mixed = mixing.mix_sources(docs, rows.count_words(F.col("text")))
    first = by_id(mixed, "source", "size", "target", "copies")
    again = mixing.mix_sources(docs.repartition(5), rows.count_words(F.col("text")))
    assert first == by_id(again, "source", "size", "target", "copies")
    for source in ("s0", "s1", "s2"):
        own = [v for v in first.values() if v[0] == source]
        assert abs(sum(s * c for _, s, _, c in own) - own[0][2]) <= max(s for _, s, _, _ in own)
    assert max(c for *_, c in first.values()) <= 3


def test_mixed_documents_keep_columns(spark):
    docs = frame(spark, documents())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = by_id(mixing.mix_sources(docs, rows.count_words(F.col("text"))), "copies")
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: c for i, (c,) in copies.items() if c}


def test_shared_lines(spark):
    table, holders = documents(), collections.defaultdict(set)
    keys = lambda text: [ascii_lowered(line).strip(" \t\n\x0b\f\r") for line in (text or "").split("\n")]
    for i, text, *_ in table:
        for key in keys(text):
            holders[key].add(i)
    expected = {}
    for i, text, *_ in table:
        kept = [line for line, key in zip((text or "").split("\n"), keys(text))
                if len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])]
        expected[i] = ("\n".join(kept), len(keys(text)), len(keys(text)) - len(kept))
    assert any(dropped for *_, dropped in expected.values())
    assert by_id(line_dedup.drop_repeated_lines(frame(spark, table)), "text", "n_lines", "n_dropped") == expected


def test_shared_lines_of_repeated_and_missing_ids(spark):
    """Rows that share an id, or have none, have different texts; each loses only its own shared lines."""
    line, own = "this line stands in many documents", "this line stands in one document only"
    table = [(1, f"a\n{line}"), (1, f"{line}\n{own}\nb"), (2, line), (3, line), (None, f"{line}\nc"), (None, "d"), (None, None),
             (1, f"a\n{line}"), (3, f"e\n{line}")]
    rows_in = [(i, text, "en", "s", 0) for i, text in table]
    found = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(frame(spark, rows_in)).collect())
    assert found == sorted([(1, "a", 1), (1, f"{own}\nb", 1), (2, "", 1), (3, line, 0), (0, "c", 1), (0, "d", 0), (0, "", 0), (1, "a", 1),
                            (3, f"e\n{line}", 0)])


def test_benchmark_windows(spark):
    table = documents()
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowered(text))
    items = [(1, " ".join(words(table[4][1])[2:20]).upper()), (2, table[7][1]), (3, None), (4, "..."), (5, "ka-RO"), (None, "漢字")]
    grams = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            grams[tuple(w[k:k + n])].add(str(item) if item is not None else None)
    expected = {}
    for i, text, *_ in table:
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in grams:
                    hit.update(range(k, k + n))
                    found |= grams[tuple(w[k:k + n])]
        expected[i] = (len(w), len(hit), sorted(found - {None}))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    report = decontamination.contamination_report(frame(spark, table), benchmark)
    assert by_id(report, "n_words", "n_hit", "items") == expected

    clean = {i for i, (_, hit, _) in expected.items() if not hit}
    assert set(by_id(decontamination.remove_contaminated(frame(spark, table), benchmark))) == clean
    # A benchmark too large for one broadcast is looked up in parts, with the same hits.
    docs = frame(spark, table)
    whole, parts = (decontamination.find_passages(docs, benchmark, ["doc_id"], max_broadcast=n) for n in (1000, 5))
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_text_statistics(spark):
    r = [d[1] for d in documents()] + ["a b c d e f g h i " * 3, "x\nx\n\n\nx y\nx", "a b c d e f g h a b c d e f g h"]
    for text in r:
        words = WORD.findall(text or "")
        seen = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert quality_rules.text_counts(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                                   len(lines) - len(set(lines)), len(repeated))


def test_rejection_bound_is_exact():
    import math
    for rejected, total in ((0, 50), (3, 500), (40, 90)):
        bound = quality_rules.rate_bound(rejected, total, 0.01)
        below = sum(math.comb(total, i) * bound**i * (1 - bound) ** (total - i) for i in range(rejected + 1))
        assert below == pytest.approx(0.01, rel=1e-6)
    assert quality_rules.rate_bound(5, 5, 0.01) == 1


def test_cutoffs_reject_few_good_documents():
    levels = {0: 9000, 10: 900, 50: 90, 90: 10}
    cutoff = quality_rules.choose_cutoffs({(0, "symbols"): levels, (1, "symbols"): {0: 5}})
    assert cutoff[0, "symbols"] == 10  # 100 of 10,000 lie above, 1,000 would be too many
    assert cutoff[1, "symbols"] == quality_rules.LEVELS  # five labels show nothing


def components(table):
    sets = {}
    for i, text, *_ in table:
        w = WORD.findall(ascii_lowered(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies(spark):
    table = documents()
    expected = components(table)
    assert sum(i != root for i, (_, root) in expected.items()) > 5
    assert by_id(jaccard_join.similar_components(frame(spark, table)), "n_shingles", "component_id") == expected
    kept = by_id(jaccard_join.drop_near_copies(frame(spark, table)))
    assert set(kept) == {i for i, (n, root) in expected.items() if i == root}


def test_near_copies_among_common_passages(spark, monkeypatch):
    """A chain of small edits over a long common passage, with every shared shingle counted as common."""
    monkeypatch.setattr(jaccard_join, "COMMON_SETS", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)  # groups are verified in several blocks
    words = [f"w{i}" for i in range(60)]
    table = []
    for i in range(40):
        words[(7 * i) % 60] = f"edit{i}"
        table.append((i, " ".join(words), "en", "s", 0))
    table += [(100 + i, " ".join([f"w{k}" for k in range(20)] + [f"own{i}x{k}" for k in range(60)]), "en", "s", 0) for i in range(30)]
    assert by_id(jaccard_join.similar_components(frame(spark, table)), "n_shingles", "component_id") == components(table)


def test_all_sketch_words_joined(spark):
    table = [r for r in documents() if r[0] < 110]
    assert by_id(jaccard_join.similar_components(frame(spark, table), None), "n_shingles", "component_id") == components(table)


def test_one_of_repeated_rows_stays(spark):
    r = random.Random(8)
    texts = [sentence(r, 40) for _ in range(4)]
    table = [(1, texts[0]), (1, texts[0]), (1, texts[0] + " more"), (2, texts[0]), (3, texts[1]), (3, texts[1]), (3, texts[2]),
             (None, texts[3]), (None, texts[3]), (None, texts[2]), (4, None), (4, None), (None, " ")]
    kept = jaccard_join.drop_near_copies(frame(spark, [(i, t, "en", "s", 0) for i, t in table])).collect()
    assert sorted(str((r.doc_id, r.text)) for r in kept if r.doc_id != 1) == sorted(map(str, [
        (3, texts[1]), (3, texts[2]), (None, texts[3]), (4, None), (4, None), (None, " ")]))
    assert len([r for r in kept if r.doc_id == 1]) == 1


def test_near_copies_are_compared_in_proportion(spark, monkeypatch):
    """A group twice as large sends twice as many texts to be compared, and still ends as one."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 64)
    r, sent = random.Random(9), []
    base = sentence(r, 80).split(" ")
    links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda texts, sets, placed: (sent.append(placed.count()), links(texts, sets, placed))[1])
    totals = []
    for n in (500, 1000, 2000):
        table = [(i, " ".join([*base[:i % 80], f"edit{i}", *base[i % 80:]]), "en", "s", 0) for i in range(n)]
        found = jaccard_join.similar_components(frame(spark, table))
        assert {row.component_id for row in found.collect()} == {0}
        totals.append(sum(sent))
        sent.clear()
    assert totals[2] < 2.3 * totals[1] < 2.3 * 2.3 * totals[0]


OPERATORS = {
    "shards": lambda d, b, l: sharding.shard_documents(d),
    "mix": lambda d, b, l: mixing.mix_sources(d, rows.count_words(F.col("text"))),
    "lines": lambda d, b, l: line_dedup.drop_repeated_lines(d),
    "benchmark": lambda d, b, l: decontamination.remove_contaminated(d, b),
    "rules": lambda d, b, l: quality_rules.apply_rules(d, l),
    "near copies": lambda d, b, l: jaccard_join.similar_components(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_frame(spark)
    benchmark = spark.createDataFrame([(1, "no such words anywhere")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    result = OPERATORS[name](docs, benchmark, labels)
    found = result.collect()
    assert len(found) == docs.count()
    assert all(r["doc"] == "kept" for r in found)
    assert OPERATORS[name](docs.limit(0), benchmark.limit(0), labels.limit(0)).collect() == []


