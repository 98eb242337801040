"""Loading the two sources into canonical contracts.

Register (source A): sheet rows below the title rows -> earliest row per trimmed contract id -> typed
columns -> award years 2023-2025 -> rulebook classification -> division. Deduplication runs before the period
filter, so a contract first listed with a 2022 date stays out even if a later batch re-dates it.

Feed (source B): successful pages exploded in place -> typed columns -> minor, non-annulled awards in
[2023-01-01, 2026-01-01). The feed already carries codes, so nothing is classified or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.codes import division
from tenderscope.functions.dates import day_first_full_year
from tenderscope.functions.rules import Rule, with_classification
from tenderscope.functions.text import clean_text
from tenderscope.operators.cleaning import clean_feed, clean_register, dedupe_first, filter_eligible, filter_period


# Sheet cells that contracts are made of; the scan reads no others.
CONTRACT_CELLS = ("batch", "batch_rank", "fila", "contract_id", "buyer", "description", "contract_type",
                  "supplier_id", "supplier_name", "tender_text", "gross_text", "award_text")


def canonical(df: DataFrame) -> DataFrame:
    return df.select(*C.CONTRACT_COLUMNS)


def prepare_register(register_raw: DataFrame, rulebook: list[Rule],
                     first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Canonical, deduplicated, classified register contracts of source A.

    Only the key is cleaned before the deduplication shuffle; amounts, dates and the rulebook are
    evaluated after it, spread over the shuffle's partitions and only on the rows that survive.
    """
    return register_from_kept(dedupe_first(keyed_register(register_raw)), rulebook, first, last)


def keyed_register(register_raw: DataFrame) -> DataFrame:
    """The needed cells of sheet rows, with the deduplication key (trimmed register number, blank as null)."""
    return register_raw.select(*CONTRACT_CELLS).withColumn("contract_id", clean_text("contract_id"))


def register_from_kept(kept: DataFrame, rulebook: list[Rule],
                       first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Canonical source-A contracts from the kept (earliest) sheet row of every contract id."""
    kept = filter_period(clean_register(kept), first, last)
    classified = with_classification(kept, "description", rulebook)
    sector = F.when(F.col("cpv") != F.lit(C.UNCLASSIFIED_CODE), division("cpv"))
    return canonical(classified.withColumn("source", F.lit(C.SOURCE_REGISTER)).withColumn("sector", sector))


def prepare_feed(feed_records: DataFrame, start: str = C.FEED_START, end: str = C.FEED_END) -> DataFrame:
    """Canonical minor-contract rows of source B; repeated records are kept."""
    return canonical(filter_eligible(clean_feed(feed_records), start, end))


def recover_feed_awards(feed_records: DataFrame, start: str = C.FEED_START, end: str = C.FEED_END) -> DataFrame:
    """The eligible awards that `prepare_feed` loses because their date is written day first; none is in both."""
    return canonical(filter_eligible(clean_feed(feed_records, day_first_full_year), start, end))
