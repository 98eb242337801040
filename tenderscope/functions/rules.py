"""Ordered rulebook classification compiled to one CASE WHEN chain.

The rulebook is configuration: a small table of (rule_no, pattern, code, label). It is collected once,
and each pattern becomes a literal `rlike`, so Spark compiles every regex once per
task and evaluates the chain inside generated code. The first matching rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import UNCLASSIFIED_CODE, UNCLASSIFIED_LABEL
from tenderscope.functions.text import col_of, strip_space


@dataclass(frozen=True)
class Rule:
    rule_no: int
    pattern: str
    code: str
    label: str


def load_rulebook(rules: DataFrame) -> list[Rule]:
    """The whole rulebook in evaluation order."""
    rows = rules.select("rule_no", "pattern", "code", "label").collect()
    return sorted((Rule(int(r.rule_no), r.pattern, r.code, r.label) for r in rows), key=lambda r: r.rule_no)


def match_text(description: Column | str) -> Column:
    """The text rules look at: trimmed and lower-cased, accents kept."""
    return F.lower(strip_space(col_of(description)))


def first_rule(text: Column, rulebook: list[Rule]) -> Column:
    """Struct (rule_no, code, label) of the first rule whose pattern occurs in `text`; null when none does."""
    if not rulebook:
        return F.lit(None).cast("struct<rule_no:int,code:string,label:string>")
    chain = None
    for rule in rulebook:
        entry = F.struct(F.lit(rule.rule_no).alias("rule_no"), F.lit(rule.code).alias("code"),
                         F.lit(rule.label).alias("label"))
        hit = text.rlike(rule.pattern)
        chain = F.when(hit, entry) if chain is None else chain.when(hit, entry)
    return F.when(text != F.lit(""), chain)


def with_classification(df: DataFrame, description: str, rulebook: list[Rule],
                        prefix: str = "cpv") -> DataFrame:
    """Add `rule_no`, `<prefix>` and `<prefix>_label`; unmatched, null or blank text gets the default."""
    hit = "_rule_hit"
    return (
        df.withColumn("_rule_text", match_text(description))
        .withColumn(hit, first_rule(F.col("_rule_text"), rulebook))
        .withColumn("rule_no", F.col(f"{hit}.rule_no"))
        .withColumn(prefix, F.coalesce(F.col(f"{hit}.code"), F.lit(UNCLASSIFIED_CODE)))
        .withColumn(f"{prefix}_label", F.coalesce(F.col(f"{hit}.label"), F.lit(UNCLASSIFIED_LABEL)))
        .drop(hit, "_rule_text")
    )
