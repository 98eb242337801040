"""Supplier concentration: the Herfindahl-Hirschman index (HHI) and what is built on it.

HHI of a group = sum over suppliers of (supplier total / group total)^2, computed as two aggregates
(per supplier, then per group) with no join back to the totals. Both aggregates combine map-side, so
a dominant supplier or buyer is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope import config as C
from tenderscope.operators.ranking import top_k_per_group


def hhi(df: DataFrame, by: list[str], supplier: str = "supplier_id", amount: str = "gross",
        min_rows: int = C.BUYER_MIN_ROWS, min_amount=C.BUYER_MIN_TOTAL) -> DataFrame:
    """HHI per group with row count, total and distinct suppliers, for groups meeting both minimums.

    Rows with a null group key are dropped. Null amounts count as rows but add nothing; a null
    supplier's money is in the total but adds no share; the index is rounded to 6 places and is null
    when the total is 0.
    """
    keyed = df
    for key in by:
        keyed = keyed.where(F.col(key).isNotNull())
    per_supplier = keyed.groupBy(*by, supplier).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_s"))
    groups = per_supplier.groupBy(*by).agg(
        F.sum("_n").alias("n_contracts"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(C.MONEY).alias("total"),
        F.count(supplier).alias("n_suppliers"),
        F.sum(F.when(F.col(supplier).isNotNull(), F.pow(F.col("_s").cast("double"), 2))).alias("_sq"),
    )
    index = F.when(F.col("total") != 0,
                   F.round(F.coalesce(F.col("_sq"), F.lit(0.0)) / F.pow(F.col("total").cast("double"), 2), 6))
    return (
        groups.where((F.col("n_contracts") >= min_rows) & (F.col("total") >= F.lit(min_amount)))
        .select(*by, index.alias("hhi"), "n_contracts", "total", "n_suppliers")
    )


def hhi_by_buyer(contracts: DataFrame) -> DataFrame:
    return hhi(contracts, ["source", "buyer"], min_rows=C.BUYER_MIN_ROWS, min_amount=C.BUYER_MIN_TOTAL)


def hhi_by_buyer_year(contracts: DataFrame) -> DataFrame:
    return hhi(contracts, ["source", "buyer", "year"], min_rows=C.BUYER_MIN_ROWS, min_amount=C.BUYER_MIN_TOTAL)


def sector_rows(contracts: DataFrame) -> DataFrame:
    return contracts.where((F.col("cpv") != F.lit(C.UNCLASSIFIED_CODE)) & F.col("sector").isNotNull())


def hhi_by_sector(contracts: DataFrame) -> DataFrame:
    return hhi(sector_rows(contracts), ["source", "sector"],
               min_rows=C.SECTOR_MIN_ROWS, min_amount=C.SECTOR_MIN_TOTAL)


def hhi_band(hhi_col: str = "hhi") -> F.Column:
    h = F.col(hhi_col)
    return (F.when(h < C.HHI_LOW, "low").when(h <= C.HHI_HIGH, "moderate").when(h > C.HHI_HIGH, "high"))


def hhi_bands(buyer_hhi: DataFrame) -> DataFrame:
    """Buyers per source in the low (< 0.15), moderate (0.15-0.25) and high (> 0.25) bands."""
    return (buyer_hhi.where(F.col("hhi").isNotNull()).groupBy("source", hhi_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("n_buyers")))


def concentration_summary(buyer_hhi: DataFrame, baseline_source: str = C.SOURCE_FEED,
                          high: float = C.HHI_HIGH) -> DataFrame:
    """Per source: qualified buyers, exact median and mean HHI, buyers above `high`, and the ratio of
    the source's median to the baseline source's median (1 place)."""
    per_source = buyer_hhi.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.median("hhi").alias("median_hhi"),
        F.avg("hhi").alias("mean_hhi"),
        F.count_if(F.col("hhi") > high).alias("n_high"),
    )
    # One row per source: the window below spans a handful of rows, never contracts.
    everything = Window.partitionBy()
    ref_median = F.max(F.when(F.col("source") == baseline_source, F.col("median_hhi"))).over(everything)
    ratio = F.when(ref_median != 0, F.round(F.col("median_hhi") / ref_median, 1))
    return per_source.select("source", "n_buyers", "median_hhi", "mean_hhi", "n_high",
                             ratio.alias("median_ratio"))


def sector_labels(contracts: DataFrame, source: str = C.SOURCE_REGISTER) -> DataFrame:
    """Label of each division: the category label of its first contract in ingest order."""
    rows = sector_rows(contracts).where(F.col("source") == source)
    return rows.groupBy("sector").agg(F.min_by("cpv_label", "ingest_seq").alias("label"))


def label_sectors(sector_hhi: DataFrame, contracts: DataFrame, source: str = C.SOURCE_REGISTER) -> DataFrame:
    """Source-A sector HHI rows with their first-seen label. Labels are one row per division."""
    mine = sector_hhi.where(F.col("source") == source).drop("source")
    labelled = mine.join(sector_labels(contracts, source), "sector", "left")
    return labelled.select("sector", "label", "hhi", "n_contracts", "total", "n_suppliers")


def compare_sectors(sector_hhi: DataFrame, contracts: DataFrame, left: str = C.SOURCE_REGISTER,
                    right: str = C.SOURCE_FEED) -> DataFrame:
    """Each left-source division against the right source's same division; sectors only on the right
    vanish. ratio = hhi / hhi_other to 2 places, null when the other is missing or 0."""
    labelled = label_sectors(sector_hhi, contracts, left)
    other = sector_hhi.where(F.col("source") == right).select(
        "sector", F.col("hhi").alias("hhi_other"), F.col("n_contracts").alias("n_contracts_other"),
        F.col("n_suppliers").alias("n_suppliers_other"))
    joined = labelled.join(other, "sector", "left")
    ratio = F.when(F.col("hhi_other") != 0, F.round(F.col("hhi") / F.col("hhi_other"), 2))
    return joined.select("sector", "hhi", "n_contracts", "total", "n_suppliers", "label", "hhi_other",
                         "n_contracts_other", "n_suppliers_other", ratio.alias("ratio"))


def rank_buyers(buyer_hhi: DataFrame, k: int = 20) -> DataFrame:
    """Top k buyers per source by HHI (then buyer name); HHI shown to 4 places, totals in whole euros."""
    ranked = top_k_per_group(buyer_hhi.where(F.col("hhi").isNotNull()), ["source"],
                             [F.desc("hhi"), F.asc("buyer")], k)
    return ranked.select(
        "source", "rank", "buyer", F.round(F.col("hhi").cast("decimal(20,6)"), 4).cast("double").alias("hhi"),
        "n_contracts", F.bround("total", 0).cast(C.WHOLE_EUROS).alias("total"), "n_suppliers")


def rank_sectors(comparison: DataFrame) -> DataFrame:
    """Divisions by how much more concentrated the left source is, ratio descending then sector.

    The input is one row per two-digit division (at most 100 rows), so one ordered window is cheap.
    """
    kept = comparison.where(F.col("ratio").isNotNull() & (F.col("ratio") > 0))
    order = Window.orderBy(F.desc("ratio"), F.asc("sector"))
    return kept.select(
        F.row_number().over(order).alias("rank"), "sector", "label",
        F.round(F.col("hhi").cast("decimal(20,6)"), 4).cast("double").alias("hhi"),
        F.round(F.col("hhi_other").cast("decimal(20,6)"), 4).cast("double").alias("hhi_other"),
        "ratio")


def top_suppliers_by_buyer(contracts: DataFrame, buyer_hhi: DataFrame, k: int = 3) -> DataFrame:
    """The k largest suppliers by gross of each qualified buyer, with their share of its total."""
    per_supplier = (contracts.where(F.col("supplier_id").isNotNull() & F.col("buyer").isNotNull())
                    .groupBy("source", "buyer", "supplier_id")
                    .agg(F.coalesce(F.sum("gross"), F.lit(0)).cast(C.MONEY).alias("total")))
    groups = buyer_hhi.select("source", "buyer", F.col("total").alias("_group_total"))
    joined = per_supplier.join(groups, ["source", "buyer"])
    share = F.when(F.col("_group_total") != 0,
                   F.round(F.col("total").cast("double") / F.col("_group_total").cast("double"), 6))
    ranked = top_k_per_group(joined.withColumn("share", share), ["source", "buyer"],
                             [F.desc("total"), F.asc("supplier_id")], k)
    return ranked.select("source", "buyer", "rank", "supplier_id", "total", "share")


def source_totals(contracts: DataFrame) -> DataFrame:
    """Contracts and gross per source."""
    return contracts.groupBy("source").agg(F.count(F.lit(1)).alias("n_contracts"),
                                   F.coalesce(F.sum("gross"), F.lit(0)).cast(C.MONEY).alias("total"))


def counts_by_year(contracts: DataFrame) -> DataFrame:
    """Contracts per source and award year."""
    return contracts.groupBy("source", "year").agg(F.count(F.lit(1)).alias("n_contracts"))


def classification_coverage(contracts: DataFrame) -> DataFrame:
    """Share of the register's contracts that a rule classified."""
    a = contracts.where(F.col("source") == C.SOURCE_REGISTER)
    g = a.agg(F.count_if(F.col("cpv") != C.UNCLASSIFIED_CODE).alias("n_classified"),
              F.count(F.lit(1)).alias("n_total"))
    pct = F.when(F.col("n_total") > 0, F.round(F.col("n_classified") * 100.0 / F.col("n_total"), 1))
    return g.select("n_classified", "n_total", pct.alias("pct"))
