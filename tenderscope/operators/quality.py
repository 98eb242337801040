"""Data-quality reports of the register load: row counts, quarantined cells and a field profile.

All three read the landed sheet rows once and aggregate with map-side combining; none holds a batch
or a field in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.dates import day_first_date
from tenderscope.functions.money import european_amount
from tenderscope.functions.text import clean_text
from tenderscope.operators.cleaning import dedupe_first


def load_audit(register_raw: DataFrame, batches: DataFrame,
               first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Per batch and in total: rows read, rows surviving deduplication, rows removed, rows in period."""
    keyed = register_raw.select("batch", "batch_rank", "fila", clean_text("contract_id").alias("contract_id"),
                                "award_text")
    kept = dedupe_first(keyed)
    in_period = F.year(day_first_date("award_text")).between(first, last)
    counts = (
        keyed.select("batch", F.lit(1).alias("r"), F.lit(0).alias("k"), F.lit(0).alias("p"))
        .unionByName(kept.select("batch", F.lit(0).alias("r"), F.lit(1).alias("k"),
                                 F.coalesce(in_period, F.lit(False)).cast("int").alias("p")))
        .unionByName(batches.select("batch", F.lit(0).alias("r"), F.lit(0).alias("k"), F.lit(0).alias("p")))
    )
    rolled = counts.rollup("batch").agg(
        F.sum("r").cast("bigint").alias("n_read"), F.sum("k").cast("bigint").alias("n_after_dedupe"),
        F.sum("p").cast("bigint").alias("n_in_period"))
    return rolled.select("batch", "n_read", "n_after_dedupe",
                         (F.col("n_read") - F.col("n_after_dedupe")).alias("n_removed"), "n_in_period")


def quarantine_register_rows(register_raw: DataFrame) -> DataFrame:
    """Sheet rows whose award amount or award date is present but cannot be read, with the raw text."""
    base = register_raw.select("batch", "fila", clean_text("contract_id").alias("contract_id"),
                               "gross_text", "award_text")
    bad_gross = base.where(clean_text("gross_text").isNotNull() & european_amount("gross_text").isNull())
    bad_date = base.where(clean_text("award_text").isNotNull() & day_first_date("award_text").isNull())
    return (
        bad_gross.select("batch", "fila", "contract_id", F.lit("gross").alias("field"), F.col("gross_text").alias("raw"))
        .unionByName(bad_date.select("batch", "fila", "contract_id", F.lit("award_date").alias("field"),
                                     F.col("award_text").alias("raw")))
    )


# Profiled fields: (field, raw cell, parser or None for plain text).
PROFILE_FIELDS = (
    ("contract_id", "contract_id", None),
    ("supplier_id", "supplier_id", None),
    ("buyer", "buyer", None),
    ("contract_type", "contract_type", None),
    ("description", "description", None),
    ("gross", "gross_text", european_amount),
    ("tender_gross", "tender_text", european_amount),
    ("award_date", "award_text", day_first_date),
    ("registered_date", "registered_text", day_first_date),
)


def register_value_profile(register_raw: DataFrame) -> DataFrame:
    """Per batch and field: rows, null cells, blank cells, and present cells that fail to parse.

    One aggregate per batch with three conditional counts per field; only its few result rows are
    unpivoted to one row per field."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (_, raw, parse) in enumerate(PROFILE_FIELDS):
        c = F.col(raw)
        present = clean_text(c).isNotNull()
        bad = (present & parse(c).isNull()) if parse else F.lit(False)
        aggs += [F.count_if(c.isNull()).alias(f"_null_{i}"), F.count_if(c.isNotNull() & ~present).alias(f"_blank_{i}"),
                 F.count_if(bad).alias(f"_bad_{i}")]
    per_batch = register_raw.groupBy("batch").agg(*aggs)
    fields = [F.struct(F.lit(field).alias("field"), F.col(f"_null_{i}").alias("n_null"),
                       F.col(f"_blank_{i}").alias("n_blank"), F.col(f"_bad_{i}").alias("n_unreadable"))
              for i, (field, _, _) in enumerate(PROFILE_FIELDS)]
    return per_batch.select("batch", "n_rows", F.explode(F.array(*fields)).alias("f")).select(
        "batch", "f.field", "n_rows", "f.n_null", "f.n_blank", "f.n_unreadable")
