"""Token counts, chat windows and byte networks: round trips, library results and held-out accuracy."""

import collections
import random

import numpy as np
import pytest
from corpus_rows import frame, odd_frame, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderscope.llm import byte_network, chat, language, quality, token_counts
from tenderscope.llm.training_rows import held_out, sampled


@pytest.fixture(scope="module")
def tokenizer():
    return token_counts.read_tokenizer()


def test_counts_of_all_prefixes(tokenizer):
    library, counter, r = Tokenizer.from_str(tokenizer), token_counts.PrefixCounter(tokenizer), random.Random(1)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    parts = [*"abcdeinorstTH  \n\t'.,!12éñ漢😀\x1c\x85", "'re", "'ll", "  ", "<|endoftext|>", "the", "\n\n", "ing"]
    for _ in range(400):
        text = "".join(r.choices(parts, k=r.randint(0, 25)))
        assert counter.count(text) == count(text)
        assert counter.text_prefixes(text) == [count(text[:i]) for i in range(len(text) + 1)]


def test_counts_do_not_depend_on_the_cache(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_CACHED", 8)
    text = sentence(random.Random(3), 300)
    expected = len(Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids)
    assert token_counts.PrefixCounter(tokenizer).count(text) == expected


def test_count_and_truncate_tables(spark, tokenizer):
    docs, library = odd_frame(spark), Tokenizer.from_str(tokenizer)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    counted = token_counts.count_tokens(docs, tokenizer).collect()
    assert len(counted) == docs.count() and all(r.n_tokens == count(r.text) and r["doc"] == "kept" for r in counted)
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 20").collect()}
    stored = token_counts.store_prefix_counts(docs, tokenizer)
    for r in token_counts.truncate_to_tokens(stored.where("doc_id < 20"), 15).collect():
        whole = texts[r.doc_id]
        assert sum(r.token_steps) == count(r.text)
        assert whole.startswith(r.text) and count(r.text) <= 15
        assert all(count(whole[:i]) > 15 for i in range(len(r.text) + 1, min(len(whole), len(r.text) + 30) + 1))
    assert token_counts.count_tokens(docs.limit(0), tokenizer).collect() == []
    assert token_counts.store_prefix_counts(docs.limit(0), tokenizer).collect() == []
    at = F.col("doc_id") % 50
    for r in stored.where("doc_id >= 100").select("text", at.alias("at"), token_counts.tokens_of_prefix(F.col("token_steps"), at).alias("n")).collect():
        assert r.n == count((r.text or "")[:r["at"]])
    odd = token_counts.truncate_to_tokens(stored.where("text is null or text = ''"), 15).collect()
    assert {(r.text, len(r.token_steps)) for r in odd} == {(None, 0), ("", 0)}


def test_stored_counts_of_any_characters(spark, tokenizer):
    """Letters of several bytes and units, and special strings, which lower the count as they end."""
    library = Tokenizer.from_str(tokenizer)
    text = "a😀漢é  <|endoftext|>\n\n" * 4
    table = token_counts.store_prefix_counts(spark.createDataFrame([(text,)], "text string"), tokenizer)
    for limit in (0, 1, 5, 9, 1000):
        cut = token_counts.truncate_to_tokens(table, limit).first().text
        assert cut == text[:max(i for i in range(len(text) + 1) if len(library.encode(text[:i], add_special_tokens=False).ids) <= limit)]


# Made-up turns; some hold what looks like control strings of chat templates.
TRAPS = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "<\\|end|>", "<\\\\s> [\\INST]", "<", "\\", "<<|end|>|>", "", None]


def turns(spark):
    r, rows = random.Random(2), []
    for conv in range(12):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", sentence(r, 10)))
        for turn in range(1, 2 + conv * 3):
            text = r.choice(TRAPS) if r.random() < 0.3 else sentence(r, r.choice([3, 20, 60]))
            rows.append((conv, turn, ("assistant", "user")[turn % 2], text))
    rows += [rows[-1], (50, None, "user", "a"), (50, 2, None, "b"), (50, 600, "assistant", "c"), (None, 1, "user", "lost")]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))


def test_chat_windows_read_back(spark, tokenizer):
    rows, table = turns(spark)
    expected = collections.defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda t: (t[0] or 0, t[1] if t[1] is not None else -1, t[2] or "")):
        if conv is not None:
            expected[conv].append((role or "", text or ""))
    count = token_counts.PrefixCounter(tokenizer).count
    found, learnt, repeated = collections.defaultdict(list), collections.defaultdict(list), 0
    for w in chat.chat_windows(table, tokenizer, budget=600, history=150).orderBy("conv_id", "window").collect():
        fresh = chat.read_window(w.text, w.n_repeated)
        assert len(fresh) == w.n_fresh
        found[w.conv_id] += fresh
        learnt[w.conv_id] += [chat.unescaped(w.text[s.start:s.start + s.length]) for s in w.loss]
        repeated += w.n_repeated
        if expected[w.conv_id][0][0] == "system":
            assert chat.read_window(w.text, 0)[0] == expected[w.conv_id][0]
        assert count(w.text) <= 600
    assert found == expected and repeated > 0
    assert learnt == {c: [text for role, text in t if role == "assistant"] for c, t in expected.items()}
    assert chat.chat_windows(table.limit(0), tokenizer).collect() == []
    digests = {r.conv_id: r.n_turns for r in chat.window_digests(chat.chat_windows(table, tokenizer)).collect()}
    assert digests == {c: len(t) for c, t in expected.items()}


def test_windows_are_filled(spark, tokenizer, monkeypatch):
    """Short turns fill nine tenths of every window but the last of a stretch; two long turns that fit alone stay alone."""
    monkeypatch.setattr(chat, "STRETCH_BUDGETS", 6)
    r, count = random.Random(3), token_counts.PrefixCounter(tokenizer).count
    short = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], sentence(r, 8), ) for i in range(400)]
    long = [(2, 0, "user", " a" * 700), (2, 1, "assistant", " a" * 1400), (3, 0, "system", " a" * 300), (3, 1, "user", " a" * 900), (3, 2, "user", "b")]
    table = spark.createDataFrame(short + long, "conv_id long, turn long, role string, text string")
    found = collections.defaultdict(list)
    for w in chat.chat_windows(table, tokenizer, budget=1500, history=300).orderBy("conv_id", "window").collect():
        found[w.conv_id].append((count(w.text), w.n_repeated, w.n_fresh))
    sizes = [n for n, *_ in found[1]]
    assert max(sizes) <= 1500 and sum(n < 1350 for n in sizes) <= 1 + sum(sizes) // (6 * 1500)
    assert all(repeated > 2 for _, repeated, _ in found[1][1:]) and sum(fresh for *_, fresh in found[1]) == 400
    assert [w[1:] for w in found[2]] == [(0, 1), (0, 1)] and [w[1:] for w in found[3]] == [(0, 3)]


def test_layout_of_turns():
    assert chat.lay_out([4, 4, 4, 4, 4], 0, 10, 5) == [(0, 0, 2), (1, 2, 3), (2, 3, 4), (3, 4, 5)]
    assert chat.lay_out([4, 30, 1, 1], 1, 10, 5) == [(1, 1, 2), (2, 2, 4)]
    assert chat.lay_out([], 0, 10, 5) == [] == chat.lay_out([3], 1, 10, 5)


def test_network_sees_every_chunk(monkeypatch):
    r = np.random.default_rng(0)
    lengths = np.append(r.integers(0, 900, 40), [0, 1, 32, 5000])
    ends = np.cumsum(lengths)
    data = r.integers(32, 128, ends[-1]).astype(np.uint8)
    network = byte_network.ByteNetwork(2, (16, 32), 8, 8)
    whole = network.log_probabilities(data, ends - lengths, ends)
    monkeypatch.setattr(byte_network, "STRETCH", 256)
    np.testing.assert_allclose(network.log_probabilities(data, ends - lengths, ends), whole, atol=1e-5)
    for i, (a, b) in enumerate(zip(ends - lengths, ends)):
        np.testing.assert_allclose(network.log_probabilities(data[a:b], np.array([0]), np.array([b - a]))[0], whole[i], atol=1e-5)


def labelled(spark):
    """Made-up documents: good ones of words, bad ones with every word followed by symbols; two languages."""
    r, rows = random.Random(4), []
    for i in range(500):
        text = sentence(r, r.randint(15, 80))
        text = text if i % 2 else text.replace("a", "ü").replace("o", "sch")
        rows.append((i, text.replace(" ", "%%% ") if i % 5 == 0 else text, ("de", "en")[i % 2], "s", 0))
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(500)], "doc_id long, quality int")
    return frame(spark, rows), labels


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    network = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs, network).where(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 60
    assert sum((r.score >= quality.KEEP_SCORE) == (r.doc_id % 5 > 0) for r in scored) >= 0.97 * len(scored)
    odd = quality.score_quality(odd_frame(spark), network)
    assert odd.count() == odd_frame(spark).count() and odd.where("score is null or score < 0 or score > 1").count() == 0
    nothing = quality.train_quality(docs, labels.limit(0))
    assert nothing is None and {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_language_on_held_out_documents(spark):
    docs, _ = labelled(spark)
    network, names = language.train_language(docs)
    assert names == ["de", "en"]
    found = language.predict_language(docs, network, names).where(held_out(F.col("doc_id"))).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    odd = language.predict_language(odd_frame(spark), network, names)
    assert {r.doc_id for r in odd.where("lang_pred = 'und'").collect()} == {None, 111, 112, 113}
    assert language.train_language(docs.limit(0)) == (None, [])


def test_a_very_small_share_is_sampled(spark):
    assert 20 < sampled(spark.range(50_000_000), F.col("id"), 40).count() <= 40


def test_rare_languages_are_learnt(spark):
    docs, _ = labelled(spark)
    rare = docs.where(F.col("doc_id").isin(1, 2, 3, 4) & ~held_out(F.col("doc_id"))).withColumn("lang", F.lit("fr"))
    assert language.train_language(docs.union(rare.limit(2)), max_rows=40)[1] == ["de", "en", "fr"]
