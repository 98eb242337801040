"""Formatting conversations as training windows that fit a token budget.

Running sums of the turns' tokens place every turn. A window repeats the opening system turn and some recent history, and
ends where the next turn no longer fits; only assistant texts that are fresh in it are under the loss mask, so each is
learnt once. Windows are laid out from the numbers alone, in stretches of a conversation that are apart from each other;
texts move once the windows are known.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.token_counts import count_tokens, counter

TOKEN_BUDGET = 2048
HISTORY_TOKENS = 512
TURNS_PER_PIECE = 256
#: A stretch has so many budgets' worth of turns; no window's fresh turns go beyond it.
STRETCH_BUDGETS = 64

#: A turn is written as TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Control strings of this and other chat templates. Inside a role or text they get a backslash after their first
#: character, as do strings that already have some there; taking one away gives the text back.
CONTROL = r"(\||/?s>|/?INST\])"
ESCAPE, UNESCAPE = r"([<\[])(\\*)" + CONTROL, re.compile(r"([<\[])\\(\\*)" + CONTROL)

_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPE), F.lit(r"$1\\$2$3"))


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def _placed(turns: DataFrame) -> DataFrame:
    """`turns` with `start`, the tokens before each in its conversation. A conversation of any length is summed in
    pieces of 256 turn numbers, then over the pieces."""
    turns = turns.withColumn("piece", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PIECE), F.lit(-(1 << 62))))
    pieces = turns.groupBy("conv_id", "piece").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("conv_id", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conv_id", "piece").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    return turns.join(offsets, ["conv_id", "piece"]).withColumn(
        "start", F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))


def lay_out(tokens: list[int], n_before: int, budget: int, history: int) -> list[tuple[int, int, int]]:
    """Windows over turns of these tokens, each as its first turn, first fresh turn, and the turn after its last. The first
    `n_before` turns are history only. A window of one fresh turn may exceed the budget, others never do."""
    found, fresh = [], n_before
    while fresh < len(tokens):
        first, end, used = fresh, fresh + 1, tokens[fresh]
        room = min(history, budget - used) + used
        while first > 0 and used + tokens[first - 1] <= room:
            first -= 1
            used += tokens[first]
        while end < len(tokens) and used + tokens[end] <= budget:
            used += tokens[end]
            end += 1
        found.append((first, fresh, end))
        fresh = end
    return found


def _assigned(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """The turns of each window: `conv_id`, `window`, `start` of the turn, and whether it is `fresh` there. A window is
    named by the start of its first fresh turn."""
    @F.arrow_udf("array<struct<window: bigint, start: bigint, fresh: boolean>>")
    def windows(turns: pa.Array, system: pa.Array) -> pa.Array:
        rows = []
        for own, taken in zip(turns.to_pylist(), system.to_pylist()):
            own = [t for t in own if not (t["start"] == 0 and taken and not t["fresh"])]  # the system turn is no history
            opens = bool(own) and own[0]["start"] == 0 and taken > 0
            # The system turn is in every window, so its tokens are taken off the budget, not counted as a turn's.
            tokens = [0 if opens and i == 0 else t["n_tokens"] for i, t in enumerate(own)]
            spans = lay_out(tokens, sum(not t["fresh"] for t in own), budget - taken, history)
            rows.append([{"window": own[fresh]["start"], "start": own[i]["start"], "fresh": i >= fresh}
                         for first, fresh, end in spans for i in range(max(first, int(opens and fresh > 0)), end)])
        return pa.array(rows, pa.list_(pa.struct([("window", pa.int64()), ("start", pa.int64()), ("fresh", pa.bool_())])))

    length = STRETCH_BUDGETS * budget
    own, last = F.floor(F.col("start") / length), F.floor((F.col("start") + history) / length)
    stretches = placed.select("conv_id", "start", "n_tokens", "is_system", own.alias("own"), F.explode(F.sequence(own, last)).alias("stretch"))
    turn = F.struct("start", "n_tokens", (F.col("own") == F.col("stretch")).alias("fresh"))
    system = placed.where("is_system").select("conv_id", F.col("n_tokens").alias("system_tokens"))
    laid = (stretches.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(turn)).alias("turns")).join(system, "conv_id", "left")
            .select("conv_id", F.explode(windows("turns", F.coalesce("system_tokens", F.lit(0)))).alias("w")))
    return laid.select("conv_id", "w.*")


def chat_windows(turns: DataFrame, tokenizer_json: str, budget: int = TOKEN_BUDGET, history: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of conversations: `conv_id`, `window` (rising along the conversation), `text`, `n_repeated`
    (turns at its start that an earlier window had fresh), `n_fresh` and `loss`, the (start, length) in characters
    of every text to learn.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by number, then role,
    then text, nulls first; repeated rows are repeated turns. Null roles and texts count as empty, a null conv_id
    forms no conversation. No turn is cut: a window exceeds the budget only if a single turn does, together with the
    system turn. An empty table gives no windows.
    """
    body = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rendered = body.withColumn("head", F.char_length(head)).withColumn("text", F.concat(head, "body", F.lit(END)))
    # Where turns meet, the end of one marker and the start of the next are encoded together.
    count = counter(tokenizer_json).count
    seam = max(0, count(END[-2:] + TURN[:2]) - count(END[-2:]) - count(TURN[:2]))
    counted = count_tokens(rendered, tokenizer_json).withColumn("n_tokens", F.col("n_tokens") + seam)
    placed = _placed(counted).select(
        "conv_id", "role", "text", "head", F.char_length("body").alias("length"), "start", "n_tokens",
        F.expr("start = 0 and role = 'system'").alias("is_system")).checkpoint()

    system = placed.where("is_system").select("conv_id", F.col("text").alias("system"))
    taken = placed.join(_assigned(placed, budget, history), ["conv_id", "start"])
    part = F.struct("start", "fresh", "role", "text", "head", "length")
    windows = taken.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    opening = F.struct(F.lit(0).cast("long").alias("start"), F.lit(False).alias("fresh"), F.lit("system").alias("role"),
                       F.col("system").alias("text"), F.lit(0).alias("head"), F.lit(0).alias("length"))
    lacks_system = F.col("system").isNotNull() & ~F.exists("parts", lambda p: p["fresh"] & (p["start"] == 0))
    windows = windows.join(system, "conv_id", "left").select(
        "conv_id", "window", F.when(lacks_system, F.concat(F.array(opening), "parts")).otherwise(F.col("parts")).alias("parts"))

    def add(done: Column, p: Column) -> Column:
        learnt = F.array(F.struct((done["at"] + p["head"]).alias("start"), p["length"].alias("length")))
        return F.struct((done["at"] + F.char_length(p["text"])).alias("at"),
                        F.when(p["fresh"] & (p["role"] == "assistant"), F.concat(done["loss"], learnt)).otherwise(done["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
        F.size(F.filter("parts", lambda p: ~p["fresh"])).alias("n_repeated"), F.size(F.filter("parts", lambda p: p["fresh"])).alias("n_fresh"),
        F.aggregate("parts", none, add, lambda done: done["loss"]).alias("loss"))


def read_window(text: str, n_repeated: int) -> list[tuple[str, str]]:
    """Role and text of a window's fresh turns, as they were before formatting."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURNS.findall(text)[n_repeated:]]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its windows, which come in order; only running digests are held."""
    current, n_turns, loss_chars, chars = None, 0, 0, 0
    turns, loss = hashlib.sha256(), hashlib.sha256()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["conv_id"] != current:
                if current is not None:
                    done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                current, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, body in read_window(row["text"], row["n_repeated"]):
                turns.update(f"{role}\n{body}\n".encode())
                n_turns += 1
            for span in row["loss"]:
                learnt = unescaped(row["text"][span["start"]:span["start"] + span["length"]])
                loss.update(learnt.encode())
                loss_chars += len(learnt)
            chars += len(row["text"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current is not None:
        last = (current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in last], names)


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows say when read back, for each conversation: turns, texts to learn, and their digests.

    A digest runs over a conversation in order, so one task streams its windows; it holds one at a time."""
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "n_repeated", "loss").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
