"""Cleaning steps of the two sources, each a projection or filter that Spark fuses into one stage,
plus the one shuffle of the register load: keeping the earliest row per contract id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.codes import division, legal_limit, net_amount
from tenderscope.functions.dates import day_first_date, iso_date
from tenderscope.functions.money import (european_amount, lenient_float, lenient_int, plain_decimal,
                                         whole_number)
from tenderscope.functions.text import clean_text, strip_space

CONFORMED_COLUMNS = (
    "source", "seq_a", "seq_b", "contract_id", "file_ref", "buyer", "description", "contract_type",
    "supplier_id", "supplier_name", "gross_text", "net_text", "award_text", "cpv", "procedure", "result",
)


def register_seq(batch_rank="batch_rank", fila="fila") -> F.Column:
    """Ingest order of a register row: batch rank first, then sheet row."""
    return F.col(batch_rank).cast("bigint") * F.lit(C.REGISTER_SEQ_BASE) + F.col(fila)


def feed_seq(page_id="page_id", pos="pos") -> F.Column:
    """Ingest order of a feed record: page first, then position in the page."""
    return F.col(page_id) * F.lit(C.FEED_SEQ_BASE) + F.col(pos)


def conform_register(raw: DataFrame) -> DataFrame:
    """Register sheet rows under the shared raw-text names (source A)."""
    null = F.lit(None).cast("string")
    return raw.select(
        F.lit(C.SOURCE_REGISTER).alias("source"), register_seq().alias("seq_a"), F.lit(0).alias("seq_b"),
        "contract_id", "file_ref", "buyer", "description", "contract_type", "supplier_id", "supplier_name",
        "gross_text", null.alias("net_text"), "award_text", null.alias("cpv"), null.alias("procedure"),
        null.alias("result"),
    )


def conform_feed(records: DataFrame) -> DataFrame:
    """Feed records under the shared raw-text names (source B)."""
    return records.select(
        F.lit(C.SOURCE_FEED).alias("source"), F.col("page_id").alias("seq_a"), F.col("pos").alias("seq_b"),
        F.col("codi_expedient").alias("contract_id"), F.col("codi_expedient").alias("file_ref"),
        F.col("nom_organ").alias("buyer"), F.col("objecte_contracte").alias("description"),
        F.col("tipus_contracte").alias("contract_type"),
        F.col("identificacio_adjudicatari").alias("supplier_id"),
        F.col("denominacio_adjudicatari").alias("supplier_name"),
        F.col("import_adjudicacio_amb_iva").alias("gross_text"),
        F.col("import_adjudicacio_sense_iva").alias("net_text"),
        F.col("data_adjudicacio_contracte").alias("award_text"), F.col("codi_cpv").alias("cpv"),
        F.col("procediment").alias("procedure"), F.col("resultat").alias("result"),
    )


def conform_columns(register_raw: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Both sources under shared names, appended by name; absent fields are typed nulls."""
    return conform_register(register_raw).unionByName(conform_feed(feed_records))


def clean_amounts(raw: DataFrame) -> DataFrame:
    return raw.select("batch", "fila", european_amount("gross_text").alias("gross"),
                      european_amount("tender_text").alias("tender_gross"))


def net_of_vat(raw: DataFrame) -> DataFrame:
    gross = european_amount("gross_text")
    return raw.select("batch", "fila", gross.alias("gross"),
                      net_amount(gross, strip_space("contract_type")).alias("net"))


def coerce_numbers(records: DataFrame) -> DataFrame:
    return records.select(
        "page_id", "pos", plain_decimal("import_adjudicacio_amb_iva").alias("gross"),
        plain_decimal("import_adjudicacio_sense_iva").alias("net"),
        whole_number("ofertes_rebudes").alias("n_offers"),
    )


def coerce_with_default(raw: DataFrame) -> DataFrame:
    """Lenient reading of report figures: bad or missing numbers become 0."""
    return raw.select("batch", "fila", lenient_int("n_invited").alias("n_invited"),
                      lenient_int("n_bidders").alias("n_bidders"),
                      lenient_float("gross_text").alias("gross_value"))


def parse_dates(register_raw: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Award and registration dates of both sources, with the award year."""
    a = register_raw.select(
        F.lit(C.SOURCE_REGISTER).alias("source"), register_seq().alias("seq_a"), F.lit(0).alias("seq_b"),
        day_first_date("award_text").alias("award_date"),
        day_first_date("registered_text").alias("registered_date"))
    b = feed_records.select(
        F.lit(C.SOURCE_FEED).alias("source"), F.col("page_id").alias("seq_a"), F.col("pos").alias("seq_b"),
        iso_date("data_adjudicacio_contracte").alias("award_date"),
        F.lit(None).cast("date").alias("registered_date"))
    return a.unionByName(b).withColumn("year", F.year("award_date"))


def clean_register(raw: DataFrame) -> DataFrame:
    """Typed register rows: trimmed keys and names, amounts, net of VAT, dates and ingest order."""
    contract_type = clean_text("contract_type")
    gross = european_amount("gross_text")
    award = day_first_date("award_text")
    return raw.select(
        "batch", "batch_rank", "fila",
        clean_text("contract_id").alias("contract_id"),
        register_seq().alias("ingest_seq"),
        clean_text("buyer").alias("buyer"),
        clean_text("supplier_id").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        contract_type.alias("contract_type"),
        F.col("description"),
        european_amount("tender_text").alias("tender_gross"),
        gross.alias("gross"),
        net_amount(gross, contract_type).alias("net"),
        award.alias("award_date"),
        F.year(award).alias("year"),
    )


def dedupe_first(df: DataFrame, key: str = "contract_id", order: tuple[str, ...] = ("batch_rank", "fila"),
                 count_col: str | None = None) -> DataFrame:
    """Keep the earliest row per key (all null keys form one key).

    An aggregate rather than a window: `min_by` is combined map-side before the shuffle, so a key
    repeated across many rows, including the null key, costs one row per task, not one task.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.min_by(F.struct(*others), F.struct(*order)).alias("_kept")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(key).agg(*aggs).select(key, "_kept.*", *([count_col] if count_col else []))
    return out


def filter_period(df: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR,
                  year: str = "year") -> DataFrame:
    """Rows whose award year lies in [first, last]; null years drop out."""
    return df.where(F.col(year).between(first, last))


def filter_eligible(records: DataFrame, start: str = C.FEED_START, end: str = C.FEED_END,
                    procedure: str = C.MINOR_PROCEDURE, excluded: str = C.ANNULLED_RESULT) -> DataFrame:
    """Non-annulled minor-procedure awards dated in [start, end). Null procedures, results or dates drop."""
    award = F.col("award_date") if "award_date" in records.columns else iso_date("data_adjudicacio_contracte")
    return records.where(
        (F.col("procediment") == F.lit(procedure))
        & (award >= F.lit(start).cast("date")) & (award < F.lit(end).cast("date"))
        & F.col("resultat").isNotNull() & (F.col("resultat") != F.lit(excluded))
    )


def fill_fallbacks(contracts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report fallbacks: gross, else tender, else 0; a placeholder buyer; 'Servicios' for no type.
    Columns named in `keep` are carried along unchanged."""
    return contracts.select(
        "source", "ingest_seq",
        clean_text("supplier_id").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_text("description").alias("description"),
        F.coalesce("gross", "tender_gross", F.lit(0).cast(C.MONEY)).cast(C.MONEY).alias("amount"),
        F.coalesce(clean_text("buyer"), F.lit(C.NO_BUYER)).alias("buyer_name"),
        F.coalesce(clean_text("contract_type"), F.lit(C.DEFAULT_TYPE)).alias("type_name"),
        *keep,
    )


def assign_threshold(contracts: DataFrame) -> DataFrame:
    """Net legal limit under both readings of 'works': type contains 'obra', or equals 'Obras'."""
    return contracts.select(
        "source", "ingest_seq", "contract_type",
        legal_limit("contract_type", "contains").alias("threshold_contains"),
        legal_limit("contract_type", "exact").alias("threshold_exact"),
    )


def clean_feed(records: DataFrame, read_date: Callable[[str], F.Column] = iso_date) -> DataFrame:
    """Typed feed records of source B; no VAT is derived, both amounts are read as landed."""
    cpv = clean_text("codi_cpv")
    award = read_date("data_adjudicacio_contracte")
    return records.select(
        F.lit(C.SOURCE_FEED).alias("source"),
        clean_text("codi_expedient").alias("contract_id"),
        feed_seq().alias("ingest_seq"),
        clean_text("nom_organ").alias("buyer"),
        clean_text("identificacio_adjudicatari").alias("supplier_id"),
        clean_text("denominacio_adjudicatari").alias("supplier_name"),
        clean_text("tipus_contracte").alias("contract_type"),
        clean_text("objecte_contracte").alias("description"),
        F.lit(None).cast(C.MONEY).alias("tender_gross"),
        plain_decimal("import_adjudicacio_amb_iva").alias("gross"),
        plain_decimal("import_adjudicacio_sense_iva").alias("net"),
        award.alias("award_date"),
        F.year(award).alias("year"),
        cpv.alias("cpv"),
        F.lit(None).cast("string").alias("cpv_label"),
        division(cpv).alias("sector"),
        "procediment", "resultat",
    )
