"""Exact token counts of texts and of all their prefixes, for a byte-level BPE tokenizer.

The last token of a prefix's encoding is the only vocabulary entry that ends there and may follow the encoding
of the prefix before it. So one pass over a word finds the count at every prefix, and a text's prefixes follow
from those of its words. `store_prefix_counts` keeps them beside each text; budgets and cuts are answered from there,
without encoding again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tenderscope.llm.rows import packed, unpacked
from tenderscope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MAX_CACHED = 600_000
#: Longer words are counted each time.
MAX_CACHED_CHARS = 64

#: How byte-level BPE cuts a text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


SPACES = regex.compile(r"\p{White_Space}*").match


class PrefixCounter(dict):
    """Token counts of words, found once each; holds `MAX_CACHED` short words at most."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.words = tokenizer.model, regex.compile(WORDS).findall
        letters = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b for b in range(128)}
        # Each byte stands for itself or, if it does not print, for the next free letter from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letter = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        assert all(self.letter[b] == c for c, b in letters.items())
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.ids = {t: i for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.pairs: dict[int, bool] = {}
        self.heads: dict[str, tuple[list[int], list[int]]] = {}

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens' joint text is encoded as just these two."""
        if len(self.pairs) >= MAX_CACHED:
            self.pairs.clear()
        found = [t.id for t in self.model.tokenize(self.tokens[left] + self.tokens[right])]
        known = self.pairs[left << 32 | right] = found == [left, right]
        return known

    def _states(self, text: str) -> tuple[list[int], list[int]]:
        """Count and last token at each prefix of a word in the vocabulary's letters. Words that begin alike share
        the states of their first 4, 8 or 12 letters."""
        begun = (len(text) - 1) // 4 * 4
        if 4 <= begun <= 12:
            head = text[:begun]
            known = self.heads.get(head)
            if known is None:
                if len(self.heads) >= MAX_CACHED // 4:
                    self.heads.clear()
                known = self.heads[head] = self._states(head)
            counts, last = known[0].copy(), known[1].copy()
        else:
            begun, counts, last = 0, [0], [-1]
        token_of, pair_of = self.ids.get, self.pairs.get
        for end in range(begun + 1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = token_of(text[start:end])
                if token is not None:
                    if start:
                        left = last[start]
                        fits = pair_of(left << 32 | token)
                        if not (self._may_follow(left, token) if fits is None else fits):
                            continue
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts, last

    def at_prefixes(self, word: str) -> list[int]:
        """Token count of each prefix of a word's bytes, from the empty one to the whole."""
        return self._states("".join(map(self.letter.__getitem__, word.encode())))[0]

    def __missing__(self, word: str) -> int:
        count = self.at_prefixes(word)[-1]
        if len(word) <= MAX_CACHED_CHARS:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text. Special strings count as the one token they are."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts)

    def text_prefixes(self, text: str) -> list[int]:
        """Token count of text[:i] for every i from 0 to len(text)."""
        counts, begin = [0], 0
        for found in [*(self.special.finditer(text) if self.special else ()), None]:
            # Until its last character, a special string is ordinary text.
            end = found.end() - 1 if found else len(text)
            counts += self._ordinary(text[begin:end], counts[-1])
            if found:
                counts.append(counts[found.start()] + 1)
                begin = found.end()
        return counts

    def _ordinary(self, text: str, done: int) -> list[int]:
        counts, run, before = [], "", done
        for word in self.words(text):
            shown = word[SPACES(word).end():]
            for space in word[:len(word) - len(shown)]:
                # A text that ends in white space ends in one word of it, however a longer text divides it.
                before = before if run else done
                run += space
                counts.append(before + self[run])
            if shown:
                run = ""
                if word[0] == "'" and len(word) == 3 and word[1:].isalpha():
                    counts += [done + self["'"], done + self["'"] + self[word[1]], done + self[word]]
                else:
                    prefixes = self.at_prefixes(word)
                    size = len(word[:len(word) - len(shown)].encode())
                    for letter in shown:
                        size += len(letter.encode())
                        counts.append(done + prefixes[size])
            done += self[word]
        return counts


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


_counters: dict[int, PrefixCounter] = {}


def counter(tokenizer_json: str) -> PrefixCounter:
    """This Python process's counter for a tokenizer; words counted in one task serve the next."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """`docs` with `n_tokens` of the whole text; null and empty texts have none. An input column of that name
    is replaced. An empty table gives no rows."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(tokenizer_json)
        for texts in batches:
            yield pa.array([tokens.count(t.as_py() or "") for t in texts], pa.int64())

    counted = docs.select(packed(docs).alias("row"), count(F.col("text")).alias("n"))
    return unpacked(counted, "row", docs.columns, n_tokens=F.col("n"))


def store_prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """`docs` with `token_steps`: by how much each character of the text changes its number of tokens.

    The first i steps add up to the tokens of the first i characters. Most steps are 0 or 1, so a Parquet file stores
    several in a byte. Null and empty texts have no steps; an input column of that name is replaced. An empty table gives
    no rows.
    """
    @F.arrow_udf("array<smallint>")
    def steps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(tokenizer_json)
        for texts in batches:
            yield pa.array([np.diff(tokens.text_prefixes(t.as_py() or "")).astype(np.int16) for t in texts], pa.list_(pa.int16()))

    counted = docs.select(packed(docs).alias("row"), steps(F.col("text")).alias("steps"))
    return unpacked(counted, "row", docs.columns, token_steps=F.col("steps"))


def tokens_of_prefix(steps: Column, n_chars: Column) -> Column:
    """Tokens of a text's first `n_chars` characters, from its stored steps; of the whole text if it has fewer."""
    return F.aggregate(F.slice(steps, F.lit(1), n_chars), F.lit(0).cast("long"), lambda total, step: total + step)


def truncate_to_tokens(stored: DataFrame, limit: int) -> DataFrame:
    """`stored` (text and token_steps) with each text cut to its longest prefix of at most `limit` tokens, and its steps
    with it; null stays null."""
    @F.arrow_udf("int")
    def longest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for steps in batches:
            counts = (np.cumsum(np.append(0, s.values.to_numpy(zero_copy_only=False).astype(np.int64))) for s in steps)
            yield pa.array([int(np.flatnonzero(c <= limit)[-1]) for c in counts], pa.int32())

    cut = stored.select(packed(stored).alias("row"), "text", "token_steps", longest(F.col("token_steps")).alias("n"))
    return unpacked(cut, "row", stored.columns, text=F.substring("text", F.lit(1), F.col("n")), token_steps=F.slice("token_steps", F.lit(1), F.col("n")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), read_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
