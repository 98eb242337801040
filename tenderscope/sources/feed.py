"""API pages: landed responses of the open-data contracts feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of one feed record, in response order; every field is text.
RECORD_FIELDS = (
    "codi_expedient", "nom_organ", "nom_ambit", "nom_departament_ens", "tipus_contracte",
    "procediment", "objecte_contracte", "codi_cpv", "identificacio_adjudicatari",
    "denominacio_adjudicatari", "import_adjudicacio_amb_iva", "import_adjudicacio_sense_iva",
    "durada_contracte", "data_adjudicacio_contracte", "ofertes_rebudes", "resultat",
)

PAGE_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, success boolean, error string, records array<struct<"
    + ", ".join(f"{f}: string" for f in RECORD_FIELDS) + ">>"
)


def page_succeeded() -> F.Column:
    return F.coalesce(F.col("success"), F.lit(False))


def read_api_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per record of a successful page, with page_id and 0-based position; fields as landed.

    Each page is exploded where it lies, so the scan is never shuffled; a page holds at most one API
    response worth of records.
    """
    ok = feed_pages.where(page_succeeded())
    exploded = ok.select("page_id", F.posexplode("records").alias("pos", "rec"))
    return exploded.select("page_id", "pos", *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS])


def failed_pages(feed_pages: DataFrame) -> DataFrame:
    """Pages whose response failed (success false or null), with the error text; they add no rows."""
    return feed_pages.where(~page_succeeded()).select("page_id", "fetched_at", "success", "error")


RESPONSE_SCHEMA = (
    "success boolean, error string, result struct<records: array<struct<"
    + ", ".join(f"{f}: string" for f in RECORD_FIELDS) + ">>>"
)


def read_api_responses(spark, path: str, page_pattern: str = r"(\d+)\.json$") -> DataFrame:
    """Landed API responses, one JSON document per file, as `feed_pages` rows.

    The page id is the number at the end of the file name and the fetch time is the file's modification
    time; records keep their array order. A failed response keeps its error text and has no records.
    """
    docs = spark.read.schema(RESPONSE_SCHEMA).option("multiLine", "true").json(path)
    meta = F.col("_metadata")
    return docs.select(
        F.regexp_extract(meta["file_path"], page_pattern, 1).cast("bigint").alias("page_id"),
        meta["file_modification_time"].cast("timestamp_ntz").alias("fetched_at"),
        "success", "error", F.col("result.records").alias("records"),
    )
