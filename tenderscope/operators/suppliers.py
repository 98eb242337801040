"""Supplier-level tables: yearly series, price escalation, growth, profiles, roll-ups and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.functions.codes import legal_limit
from tenderscope.functions.text import clean_text, matches_ignoring_case
from tenderscope.operators.cleaning import fill_fallbacks
from tenderscope.operators.ranking import sequence_within

SERIES_KEY = ["source", "supplier_id", "contract_type", "supplier_name"]


def supplier_year_stats(contracts: DataFrame) -> DataFrame:
    """Count, net total (a missing net counts as 0) and mean net per supplier series and year.

    A series is (source, supplier id, type, name), so a respelled name starts a new series.
    """
    rows = contracts.select(
        "source", clean_text("supplier_id").alias("supplier_id"), clean_text("contract_type").alias("contract_type"),
        "supplier_name", "year", "net",
    ).where(F.col("supplier_id").isNotNull() & F.col("contract_type").isNotNull() & F.col("year").isNotNull())
    stats = rows.groupBy(*SERIES_KEY, "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("net", F.lit(0).cast(C.MONEY))).cast(C.MONEY).alias("total"),
    )
    return stats.select(*SERIES_KEY, "year", "n", "total",
                        F.round(F.col("total") / F.col("n"), 2).cast(C.MONEY).alias("avg"))


def price_escalation(year_stats: DataFrame, min_avg=C.ESCALATION_MIN_AVG, min_rise=C.ESCALATION_MIN_RISE) -> DataFrame:
    """Rises of the mean net above 20% between adjacent observed years of a series, both means >= 5,000.

    Years are paired before any filter, so a low middle year is compared, not skipped. The tests use
    exact decimal cross-products of totals and counts; the shown change uses unrounded means.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("year")
    paired = year_stats.select(
        *SERIES_KEY, F.lag("year").over(series).alias("base_year"), "year",
        F.lag("n").over(series).alias("base_n"), "n",
        F.lag("total").over(series).alias("base_total"), "total",
        F.lag("avg").over(series).alias("base_avg"), "avg",
    ).where(F.col("base_year").isNotNull())
    n, bn = F.col("n").cast("decimal(20,0)"), F.col("base_n").cast("decimal(20,0)")
    t, bt = F.col("total"), F.col("base_total")
    floor = F.lit(min_avg)
    kept = paired.where((bt >= floor * bn) & (t >= floor * n) & (t * bn > F.lit(min_rise) * bt * n))
    change = (F.col("total").cast("double") / F.col("n")) / (F.col("base_total").cast("double") / F.col("base_n"))
    return kept.select("source", "supplier_id", "supplier_name", "contract_type", "base_year", "year", "base_n", "n",
                       "base_total", "total", "base_avg", "avg", F.round((change - 1) * 100, 1).alias("change_pct"))


def _date_order() -> F.Column:
    """Order of a supplier's contracts: award date (missing dates last), then ingest order."""
    return F.struct(F.col("award_date").isNull(), "award_date", "ingest_seq")


def first_last_growth(contracts: DataFrame, pattern: str = C.BUYER_PATTERN) -> DataFrame:
    """Growth from the first to the last gross among a supplier's contracts with matching buyers."""
    rows = contracts.select("source", clean_text("supplier_id").alias("supplier_id"), "buyer", "gross",
                            "award_date", "ingest_seq").where(F.col("supplier_id").isNotNull())
    matched = rows.where(matches_ignoring_case("buyer", pattern))
    g = matched.groupBy("source", "supplier_id").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.min_by("gross", _date_order()).alias("first_gross"),
        F.max_by("gross", _date_order()).alias("last_gross"),
    )
    return g.select("source", "supplier_id", "n_matched", "first_gross", "last_gross",
                    growth_pct("n_matched", "first_gross", "last_gross").alias("growth_pct"))


def growth_pct(n: str, first: str, last: str) -> F.Column:
    ok = (F.col(n) >= 2) & (F.col(first) != 0)
    return F.when(ok, F.round((F.col(last).cast("double") / F.col(first).cast("double") - 1) * 100, 1))


def supplier_profile(contracts: DataFrame, pattern: str = C.BUYER_PATTERN) -> DataFrame:
    """Per supplier: contracts, gross, gross with matching buyers, largest net, buyers (first-seen order),
    years and first-to-last growth.

    Two aggregates: per (supplier, buyer), then per supplier. List sizes are bounded by a supplier's
    distinct buyers and years, never by its number of contracts.
    """
    rows = contracts.select("source", clean_text("supplier_id").alias("supplier_id"), "buyer", "gross", "net",
                            "year", "award_date", "ingest_seq").where(F.col("supplier_id").isNotNull())
    is_match = F.coalesce(matches_ignoring_case("buyer", pattern), F.lit(False))
    order_with_gross = F.struct(F.col("award_date").isNull().alias("a"), F.col("award_date").alias("b"),
                                F.col("ingest_seq").alias("c"), F.col("gross").alias("g"))
    per_buyer = rows.groupBy("source", "supplier_id", "buyer").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("gross").alias("_total"),
        F.sum(F.when(is_match, F.col("gross"))).alias("_matched"),
        F.count_if(is_match).alias("_n_matched"),
        F.max("net").alias("_max_net"),
        F.min(F.struct(F.col("award_date").isNull().alias("a"), F.col("award_date").alias("b"),
                       F.col("ingest_seq").alias("c"))).alias("_first_seen"),
        F.min(F.when(is_match, order_with_gross)).alias("_first_match"),
        F.max(F.when(is_match, order_with_gross)).alias("_last_match"),
        F.collect_set("year").alias("_years"),
    )
    seen = F.when(F.col("buyer").isNotNull(), F.struct(F.col("_first_seen").alias("o"), F.col("buyer").alias("b")))
    prof = per_buyer.groupBy("source", "supplier_id").agg(
        F.sum("_n").alias("n_contracts"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast(C.MONEY).alias("total"),
        F.coalesce(F.sum("_matched"), F.lit(0)).cast(C.MONEY).alias("matched_total"),
        F.sum("_n_matched").alias("_n_matched"),
        F.max("_max_net").alias("max_net"),
        F.count("buyer").alias("n_buyers"),
        F.sort_array(F.collect_list(seen)).alias("_buyers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_years")))).alias("years"),
        F.min("_first_match").alias("_first"),
        F.max("_last_match").alias("_last"),
    )
    growth = growth_pct("_n_matched", "_first.g", "_last.g")
    return prof.select("source", "supplier_id", "n_contracts", "total", "matched_total", "max_net", "n_buyers",
                       F.transform("_buyers", lambda s: s["b"]).alias("buyers"), "years",
                       growth.alias("growth_pct"))


def strip_prefixes(buyers: DataFrame, column: str = "buyer", prefixes=C.DISTRICT_PREFIXES) -> F.Column:
    """District of a buyer name: the name without the first matching prefix (ignoring case)."""
    c = F.col(column)
    expr = None
    for p in prefixes:
        hit = F.upper(c).startswith(p)
        rest = F.substring(c, len(p) + 1, 1 << 30)
        expr = F.when(hit, rest) if expr is None else expr.when(hit, rest)
    return expr.otherwise(c) if expr is not None else c


def districts(contracts: DataFrame) -> DataFrame:
    """Each distinct trimmed buyer with its district name."""
    buyers = contracts.select(clean_text("buyer").alias("buyer")).where(F.col("buyer").isNotNull()).distinct()
    return buyers.select("buyer", strip_prefixes(buyers).alias("district"))


def supplier_buyer_rollup(contracts: DataFrame) -> DataFrame:
    """Contract count and amount (gross, else tender, else 0) per supplier and buyer, with district."""
    filled = fill_fallbacks(contracts).where(F.col("supplier_id").isNotNull())
    g = filled.groupBy("source", "supplier_id", F.col("buyer_name").alias("buyer")).agg(
        F.count(F.lit(1)).alias("n_contracts"), F.sum("amount").cast(C.MONEY).alias("total"))
    return g.select("source", "supplier_id", "buyer", strip_prefixes(g).alias("district"), "n_contracts", "total")


def watchlist_ids(watchlist: DataFrame) -> DataFrame:
    """Distinct trimmed ids of the watchlist (case kept)."""
    return watchlist.select(clean_text("supplier_id").alias("supplier_id")).where(
        F.col("supplier_id").isNotNull()).distinct()


def watchlist_contracts(contracts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Staged contracts of watchlisted suppliers."""
    ids = watchlist_ids(watchlist)
    keyed = contracts.withColumn("_sid", clean_text("supplier_id"))
    hits = keyed.join(ids.withColumnRenamed("supplier_id", "_sid"), "_sid", "left_semi")
    return hits.drop("_sid").withColumn("supplier_id", clean_text("supplier_id"))


def supplier_timeline(watched: DataFrame) -> DataFrame:
    """Dated contracts with positive amount (after fallbacks), oldest first, amounts in whole euros."""
    filled = fill_fallbacks(watched, keep=("award_date", "year"))
    rows = filled.where(F.col("award_date").isNotNull() & (F.col("amount") > 0))
    seq = sequence_within(rows, ["supplier_id"], "award_date", "ingest_seq")
    return seq.select("supplier_id", "seq", "award_date", F.bround("amount", 0).cast(C.WHOLE_EUROS).alias("gross"),
                      F.col("buyer_name").alias("buyer"), "year",
                      F.substring("description", 1, 120).alias("description"))


def threshold_timeline(watched: DataFrame) -> DataFrame:
    """Dated contracts with positive net, oldest first, with the limit of their type and an over flag."""
    rows = watched.where(F.col("award_date").isNotNull() & (F.col("net") > 0)).select(
        "supplier_id", "award_date", "ingest_seq", "net",
        F.coalesce(clean_text("contract_type"), F.lit(C.DEFAULT_TYPE)).alias("contract_type"),
        clean_text("description").alias("description"))
    limit = legal_limit("contract_type", "exact")
    seq = sequence_within(rows, ["supplier_id"], "award_date", "ingest_seq")
    return seq.select("supplier_id", "seq", "award_date", "net", "contract_type", limit.alias("threshold"),
                      F.substring("description", 1, 80).alias("description"),
                      (F.col("net") > limit).alias("over_threshold"))


def type_timeline(watched: DataFrame, contract_type: str = C.WORKS_TYPE) -> DataFrame:
    """Dated contracts of one exact type with positive net, oldest first, with net, gross and limit."""
    rows = watched.withColumn("_type", clean_text("contract_type")).where(
        (F.col("_type") == F.lit(contract_type)) & F.col("award_date").isNotNull() & (F.col("net") > 0))
    seq = sequence_within(rows, ["supplier_id"], "award_date", "ingest_seq")
    return seq.select("supplier_id", "seq", "award_date", "net", "gross", F.col("_type").alias("contract_type"),
                      legal_limit("_type", "exact").alias("threshold"),
                      F.substring(clean_text("buyer"), 1, 60).alias("buyer"),
                      F.substring(clean_text("description"), 1, 80).alias("description"))


def supplier_name_variants(contracts: DataFrame) -> DataFrame:
    """Supplier ids seen under two or more trimmed names; such ids split their escalation series."""
    rows = contracts.select("source", clean_text("supplier_id").alias("supplier_id"),
                            clean_text("supplier_name").alias("supplier_name")).where(F.col("supplier_id").isNotNull())
    per_name = rows.groupBy("source", "supplier_id", "supplier_name").agg(F.count(F.lit(1)).alias("_n"))
    g = per_name.groupBy("source", "supplier_id").agg(
        F.count("supplier_name").alias("n_names"),
        F.sort_array(F.collect_list("supplier_name")).alias("names"),
        F.sum("_n").alias("n_contracts"))
    return g.where(F.col("n_names") >= 2)


def cross_source_suppliers(contracts: DataFrame, left: str = C.SOURCE_REGISTER, right: str = C.SOURCE_FEED) -> DataFrame:
    """Suppliers with contracts in both sources, with count and gross in each (one aggregate, no join)."""
    rows = contracts.select("source", clean_text("supplier_id").alias("supplier_id"), "gross").where(
        F.col("supplier_id").isNotNull())
    in_a, in_b = F.col("source") == left, F.col("source") == right
    zero = F.lit(0).cast(C.MONEY)
    g = rows.groupBy("supplier_id").agg(
        F.count_if(in_a).alias("n_a"), F.coalesce(F.sum(F.when(in_a, F.col("gross"))), zero).cast(C.MONEY).alias("total_a"),
        F.count_if(in_b).alias("n_b"), F.coalesce(F.sum(F.when(in_b, F.col("gross"))), zero).cast(C.MONEY).alias("total_b"))
    return g.where((F.col("n_a") > 0) & (F.col("n_b") > 0))
