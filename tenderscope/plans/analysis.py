"""The indicator run, the headline row, and the report and CSV exports.

Every result is a lazy plan over the one staged contracts table; the exports write one dataset per
table or report section into fresh folders and return a manifest (name, path, rows) as a DataFrame.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.operators import concentration, reviews, splitting, suppliers
from tenderscope.sources.tables import literal_rows

MANIFEST_SCHEMA = "name string, path string, format string, n_rows bigint"


def headline_stats(contracts: DataFrame, buyer_hhi: DataFrame, alerts: DataFrame,
                   main: str = C.SOURCE_REGISTER, other: str = C.SOURCE_FEED) -> DataFrame:
    """One row of headline figures from a single aggregate over tagged rows (no joins)."""
    null = F.lit(None)
    c = contracts.select(F.lit("c").alias("kind"), "source", "gross", "cpv", null.cast("double").alias("hhi"),
                         null.cast("string").alias("supplier_id"), null.cast("int").alias("year"),
                         null.cast("bigint").alias("n"))
    h = buyer_hhi.select(F.lit("h").alias("kind"), "source", null.cast(C.MONEY).alias("gross"),
                         null.cast("string").alias("cpv"), "hhi", null.cast("string").alias("supplier_id"),
                         null.cast("int").alias("year"), null.cast("bigint").alias("n"))
    a = alerts.select(F.lit("a").alias("kind"), "source", null.cast(C.MONEY).alias("gross"),
                      null.cast("string").alias("cpv"), null.cast("double").alias("hhi"), "supplier_id",
                      null.cast("int").alias("year"), null.cast("bigint").alias("n"))
    y = (contracts.where(F.col("source") == main).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
         .select(F.lit("y").alias("kind"), F.lit(main).alias("source"), null.cast(C.MONEY).alias("gross"),
                 null.cast("string").alias("cpv"), null.cast("double").alias("hhi"),
                 null.cast("string").alias("supplier_id"), "year", "n"))
    tagged = c.unionByName(h).unionByName(a).unionByName(y)
    kind, src = F.col("kind"), F.col("source")
    zero = F.lit(0).cast(C.MONEY)
    row = tagged.agg(
        F.count_if((kind == "c") & (src == main)).alias("n_a"),
        F.count_if((kind == "c") & (src == other)).alias("n_b"),
        F.coalesce(F.sum(F.when((kind == "c") & (src == main), F.col("gross"))), zero).cast(C.MONEY).alias("gross_a"),
        F.coalesce(F.sum(F.when((kind == "c") & (src == other), F.col("gross"))), zero).cast(C.MONEY).alias("gross_b"),
        F.median(F.when((kind == "h") & (src == main), F.col("hhi"))).alias("median_hhi_a"),
        F.median(F.when((kind == "h") & (src == other), F.col("hhi"))).alias("median_hhi_b"),
        F.count_if((kind == "a") & (src == main)).alias("n_alerts"),
        F.count_distinct(F.when((kind == "a") & (src == main), F.col("supplier_id"))).alias("n_alert_suppliers"),
        F.count_if((kind == "c") & (src == main) & (F.col("cpv") != C.UNCLASSIFIED_CODE)).alias("_classified"),
        F.map_from_entries(F.collect_list(F.when(kind == "y", F.struct("year", "n")))).alias("contracts_by_year"),
    )
    ratio = F.when(F.col("median_hhi_b") != 0, F.round(F.col("median_hhi_a") / F.col("median_hhi_b"), 1))
    coverage = F.when(F.col("n_a") > 0, F.round(F.col("_classified") * 100.0 / F.col("n_a"), 1))
    return row.select("n_a", "n_b", "gross_a", "gross_b", "median_hhi_a", "median_hhi_b", ratio.alias("hhi_ratio"),
                      "n_alerts", "n_alert_suppliers", coverage.alias("coverage_pct"), "contracts_by_year")


def base_tables(contracts: DataFrame, watchlist: DataFrame) -> dict[str, DataFrame]:
    """The tables that need only the staged contracts; a run writes them first, and others are made from them."""
    return {
        "split_alerts": splitting.split_alerts(contracts),
        "alert_episodes": splitting.alert_episodes(contracts, splitting.split_alerts(contracts, with_end=True)),
        "hhi_by_buyer": concentration.hhi_by_buyer(contracts),
        "hhi_by_sector": concentration.hhi_by_sector(contracts),
        "supplier_year_stats": suppliers.supplier_year_stats(contracts),
        "watchlist_contracts": suppliers.watchlist_contracts(contracts, watchlist),
        "source_totals": concentration.source_totals(contracts),
        "counts_by_year": concentration.counts_by_year(contracts),
        "classification_coverage": concentration.classification_coverage(contracts),
        "hhi_by_buyer_year": concentration.hhi_by_buyer_year(contracts),
        "threshold_breaches": splitting.threshold_breaches(contracts),
        "first_last_growth": suppliers.first_last_growth(contracts),
        "supplier_profile": suppliers.supplier_profile(contracts),
        "supplier_buyer_rollup": suppliers.supplier_buyer_rollup(contracts),
        "supplier_name_variants": suppliers.supplier_name_variants(contracts),
        "cross_source_suppliers": suppliers.cross_source_suppliers(contracts),
        "watchlist_dossier": reviews.watchlist_dossier(contracts, watchlist),
    }


def member_tables(contracts: DataFrame, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The members of the saved alerts: the largest table of a run, so it is made once and then read."""
    return {"alert_members": splitting.alert_members(contracts, base["split_alerts"])}


def derived_tables(contracts: DataFrame, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every other indicator table, from the staged contracts and the tables saved before."""
    buyer_hhi, sector_hhi, watched = base["hhi_by_buyer"], base["hhi_by_sector"], base["watchlist_contracts"]
    alerts, comparison = base["split_alerts"], concentration.compare_sectors(sector_hhi, contracts)
    return {
        "buyer_scorecard": reviews.buyer_scorecard(contracts, buyer_hhi, base["alert_members"]),
        "rank_alerts": splitting.rank_alerts(alerts, contracts),
        "headline_stats": headline_stats(contracts, buyer_hhi, alerts),
        "top_suppliers_by_buyer": concentration.top_suppliers_by_buyer(contracts, buyer_hhi),
        "hhi_bands": concentration.hhi_bands(buyer_hhi),
        "concentration_summary": concentration.concentration_summary(buyer_hhi),
        "label_sectors": concentration.label_sectors(sector_hhi, contracts),
        "compare_sectors": comparison,
        "rank_buyers": concentration.rank_buyers(buyer_hhi),
        "rank_sectors": concentration.rank_sectors(comparison),
        "alert_summary": splitting.alert_summary(alerts),
        "price_escalation": suppliers.price_escalation(base["supplier_year_stats"]),
        "supplier_timeline": suppliers.supplier_timeline(watched),
        "threshold_timeline": suppliers.threshold_timeline(watched),
        "type_timeline": suppliers.type_timeline(watched),
        "watched_profile": suppliers.supplier_profile(watched),
        "watched_rollup": suppliers.supplier_buyer_rollup(watched),
    }


#: Sections of the report and the tables of the run that they publish.
REPORT_SECTIONS = {
    "headline": "headline_stats", "buyer_ranking": "rank_buyers", "buyers": "hhi_by_buyer", "sector_ranking": "rank_sectors",
    "alert_ranking": "rank_alerts", "alerts": "split_alerts", "alert_members": "alert_members", "price_escalation": "price_escalation",
    "supplier_totals": "watched_profile", "supplier_buyer_rollup": "watched_rollup", "supplier_timeline": "supplier_timeline",
    "threshold_timeline": "threshold_timeline", "type_timeline": "type_timeline", "buyer_scorecard": "buyer_scorecard",
    "watchlist_dossier": "watchlist_dossier",
}


def _fresh(base: str) -> str:
    return posixpath.join(base, datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12])


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], run: str, fmt: str,
                 options: dict[str, str] | None = None, parallelism: int = 2) -> DataFrame:
    """Write every table to its own folder under `run`, counting rows while writing; returns the manifest.

    The writes are independent Spark jobs, and `parallelism` of them overlap. Each one under way takes memory on
    Spark's driver for its plan, generated code, broadcasts and threads, so few are, however many tables there are.
    """
    from concurrent.futures import ThreadPoolExecutor
    from pyspark.sql import Observation

    def write_one(item):
        name, df = item
        path = posixpath.join(run, name)
        seen = Observation(f"rows_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").options(**(options or {})) \
            .format(fmt).save(path)
        return name, path, fmt, seen.get["n"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(write_one, tables.items()))
    return literal_rows(spark, rows, MANIFEST_SCHEMA)


def saved_tables(spark: SparkSession, manifest: DataFrame) -> dict[str, DataFrame]:
    """The tables of a run, read back."""
    return {r.name: spark.read.parquet(r.path) for r in manifest.collect()}


def run_analysis(spark: SparkSession, contracts: DataFrame, watchlist: DataFrame, base: str) -> DataFrame:
    """Write every indicator table as Parquet under a fresh folder and return the manifest with row counts."""
    run, saved, manifests = _fresh(base), {}, []

    def save(tables: dict[str, DataFrame]) -> None:
        manifests.append(write_tables(spark, tables, run, "parquet"))
        # Their schemas are known, so no job has to look into the files.
        saved.update({r.name: spark.read.schema(tables[r.name].schema).parquet(r.path) for r in manifests[-1].collect()})

    save(base_tables(contracts, watchlist))
    save(member_tables(contracts, saved))
    save(derived_tables(contracts, saved))
    return reduce(DataFrame.unionByName, manifests)


def json_ready(df: DataFrame) -> DataFrame:
    """Map columns get text keys, which the JSON writer requires."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "map":
            cols.append(F.transform_keys(field.name, lambda k, v: k.cast("string")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_report_sections(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each report section of a run as its own JSON dataset with nulls written out; returns the manifest."""
    sections = {name: json_ready(tables[table]) for name, table in REPORT_SECTIONS.items()}
    return write_tables(spark, sections, _fresh(base), "json", {"ignoreNullFields": "false"})


# CSV options that keep text exact: no whitespace trimming, and \\N for null, so that empty text stays empty. Files
# with line breaks inside cells are read whole, so their rows are bounded.
CSV_WRITE = {"header": "true", "nullValue": "\\N", "maxRecordsPerFile": "1000000", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
CSV_READ = {"header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "mode": "FAILFAST"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) become JSON text, so every table fits a CSV cell."""
    cols = []
    for field in df.schema.fields:
        simple = field.dataType.typeName() not in ("array", "map", "struct")
        cols.append(F.col(field.name) if simple else F.to_json(field.name).alias(field.name))
    return df.select(*cols)


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Write tables as headed UTF-8 CSV; returns the manifest."""
    return write_tables(spark, {n: csv_ready(df) for n, df in tables.items()}, _fresh(base), "csv", CSV_WRITE)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV export back with a declared schema: codes stay text, dates and years are typed."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)
