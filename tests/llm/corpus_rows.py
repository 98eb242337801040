"""Small document tables for the tests of corpus operators. All texts are made up from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use themselves; as extra input columns they must do no harm.
CLASHING = ("row", "doc", "id", "size", "shard", "rank", "h", "window", "words", "hash", "node", "a", "n", "n_words", "score")


def sentence(random_source: random.Random, n_words: int) -> str:
    syllables = ["ka", "ro", "ti", "mel", "su", "van", "lo", "Pri", "é", "do"]
    return " ".join("".join(random_source.choices(syllables, k=random_source.randint(1, 4))) for _ in range(n_words))


def documents() -> list[tuple]:
    """120 documents with copies, near copies, shared lines, and nulls, blanks, repeated rows and a long text."""
    r = random.Random(5)
    shared, rows = sentence(r, 12), []
    for i in range(100):
        text = "\n".join(sentence(r, r.randint(3, 40)) for _ in range(r.randint(1, 4)))
        if i % 9 == 0:
            text += "\n  " + shared.upper() + "\t"
        rows.append([i, text, ("en", "fr")[i % 2], f"s{i % 3 if i % 4 else 0}"])
    for i in range(100, 110):
        words = rows[i - 100][1].split(" ")
        words[len(words) // 2] = "changed"
        rows.append([i, " ".join(words), "en", "s0"])
    rows += [[110, rows[3][1], "en", "s1"], [111, None, None, None], [112, "", "en", None], [113, " \n\t ", "en", "s1"],
             [114, "ka ro", "en", "s2"], [115, "KA\tro", "en", "s2"], [116, "ka", None, "s2"],
             [117, sentence(r, 30_000), "en", "s2"], [118, "#*$ | <b> & 漢字 😀", "en", "s1"]]
    return [(*row, len(row[1] or "")) for row in rows]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_frame(spark: SparkSession) -> DataFrame:
    """The documents with a repeated row, null ids, and extra columns named like those that operators add."""
    rows = documents()
    rows += [rows[5], (None, rows[6][1], None, None, None), (None, None, None, None, None), (None, None, None, None, None)]
    df = frame(spark, rows)
    for name in CLASHING:
        df = df.selectExpr("*", f"'kept' as `{name}`")
    return df


def ascii_lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
