"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\f\r"


def packed(df: DataFrame) -> Column:
    """The whole row as one struct, so an operator's own columns cannot clash with the input's."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, row: str, names: list[str], **added: Column) -> DataFrame:
    """The columns `names` of struct `row` again, followed by `added`; an added column replaces an input
    column of the same name."""
    taken = {c.lower() for c in added}
    kept = [F.col(row).getField(c).alias(c) for c in names if c.lower() not in taken]
    return df.select(*kept, *[c.alias(n) for n, c in added.items()])


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
