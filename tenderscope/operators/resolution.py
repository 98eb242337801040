"""Resolving respelled supplier ids and names into one entity per supplier.

An id differs only in case, padding or punctuation between registers, so the entity key is the
normalised id, or the normalised name where there is no id. Names are compared after upper-casing, dropping punctuation and spacing differences and
removing the legal-form suffix. Two aggregates: per (entity, raw id, name), then per entity; list sizes
are bounded by a supplier's spellings, not by its contracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.text import clean_text, col_of

# Legal-form endings removed from normalised names (after punctuation is dropped), longest first.
LEGAL_FORMS = (
    "SOCIEDAD LIMITADA UNIPERSONAL", "SOCIEDAD LIMITADA LABORAL", "SOCIEDAD LIMITADA", "SOCIEDAD ANONIMA",
    "SOCIEDAD COOPERATIVA", "S COOP", "SCOOP", "SLU", "SLL", "SL", "SA", "SAU", "SC",
)


def normalised_id(c: Column | str) -> Column:
    return F.nullif(F.regexp_replace(F.upper(clean_text(c)), r"[^0-9A-Z]", ""), F.lit(""))


def normalised_name(c: Column | str) -> Column:
    t = F.upper(clean_text(col_of(c)))
    t = F.translate(t, "ÁÉÍÓÚÜÀÈÌÒÙ", "AEIOUUAEIOU")
    t = F.regexp_replace(t, r"\.", "")
    t = F.regexp_replace(t, r"[^0-9A-ZÑÇ ]+", " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    suffix = "(?: (?:" + "|".join(LEGAL_FORMS) + "))+$"
    t = F.trim(F.regexp_replace(t, suffix, ""))
    return F.nullif(t, F.lit(""))


def supplier_entities(contracts: DataFrame, left: str = C.SOURCE_REGISTER, right: str = C.SOURCE_FEED) -> DataFrame:
    """One row per resolved supplier: its id spellings, name spellings, a canonical name and contract
    counts per source.

    Contracts without an id belong to the one entity that has their normalised name; if none or several have
    it, they form an entity of their own, `name:` and the name. Only contracts with neither are left out.
    """
    rows = contracts.select(
        normalised_id("supplier_id").alias("entity_id"), clean_text("supplier_id").alias("raw_id"),
        clean_text("supplier_name").alias("raw_name"), normalised_name("supplier_name").alias("name_key"), "source",
    ).where(F.col("entity_id").isNotNull() | F.col("name_key").isNotNull())
    per_spelling = rows.groupBy("entity_id", "raw_id", "raw_name", "name_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("source") == left).alias("_a"),
        F.count_if(F.col("source") == right).alias("_b"))
    owners = per_spelling.where(F.col("entity_id").isNotNull() & F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.min("entity_id").alias("_owner"), F.max("entity_id").alias("_last")).where("_owner = _last").drop("_last")
    per_spelling = per_spelling.join(owners, "name_key", "left").withColumn(
        "entity_id", F.coalesce("entity_id", "_owner", F.concat(F.lit("name:"), "name_key"))).drop("_owner")
    per_name = per_spelling.groupBy("entity_id", "name_key").agg(F.sum("_n").alias("_n"))
    canonical = per_name.where(F.col("name_key").isNotNull()).groupBy("entity_id").agg(
        F.min_by("name_key", F.struct(-F.col("_n"), F.col("name_key"))).alias("canonical_name"),
        F.count(F.lit(1)).alias("n_name_keys"))
    entities = per_spelling.groupBy("entity_id").agg(
        F.array_sort(F.collect_set("raw_id")).alias("ids"),
        F.array_sort(F.collect_set("raw_name")).alias("names"),
        F.sum("_a").alias("n_contracts_a"), F.sum("_b").alias("n_contracts_b"))
    out = entities.join(canonical, "entity_id", "left")
    return out.select("entity_id", "canonical_name", F.size("ids").cast("bigint").alias("n_ids"), "ids",
                      F.size("names").cast("bigint").alias("n_names"),
                      F.coalesce("n_name_keys", F.lit(0)).alias("n_name_keys"), "names",
                      "n_contracts_a", "n_contracts_b")
