"""Expected results of the concentration jobs as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.plans.loaders_sql import over_staged


def hhi_ctes(name: str, by: tuple[str, ...], where: str, min_rows: int, min_total: int) -> str:
    keys = ", ".join(by)
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in by)
    return f"""
{name}_ps AS (
  SELECT {keys}, supplier_id, count(*) AS n, sum(gross) AS s FROM staged
  WHERE {keyed} {where} GROUP BY {keys}, supplier_id
),
{name}_g AS (
  SELECT {keys}, sum(n) AS n_contracts, coalesce(sum(s), 0) AS total, count(supplier_id) AS n_suppliers,
         sum(CASE WHEN supplier_id IS NOT NULL THEN CAST(s AS DOUBLE) * CAST(s AS DOUBLE) END) AS sq
  FROM {name}_ps GROUP BY {keys}
),
{name} AS (
  SELECT {keys},
         CASE WHEN total <> 0 THEN round(coalesce(sq, 0) / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)), 6) END AS hhi,
         CAST(n_contracts AS BIGINT) AS n_contracts, CAST(total AS DECIMAL(18,2)) AS total,
         CAST(n_suppliers AS BIGINT) AS n_suppliers
  FROM {name}_g WHERE n_contracts >= {min_rows} AND total >= {min_total}
)"""


BUYER_HHI = hhi_ctes("buyer_hhi", ("source", "buyer"), "", 5, 50000)
BUYER_YEAR_HHI = hhi_ctes("buyer_year_hhi", ("source", "buyer", "year"), "", 5, 50000)
SECTOR_HHI = hhi_ctes("sector_hhi", ("source", "sector"), "AND cpv <> '99999999'", 10, 20000)

HHI_BY_BUYER_SQL = over_staged("SELECT * FROM buyer_hhi", BUYER_HHI)
REGISTER_HHI_BY_BUYER_SQL = over_staged("SELECT * FROM buyer_hhi WHERE source = 'A'", BUYER_HHI)
HHI_BY_BUYER_YEAR_SQL = over_staged("SELECT * FROM buyer_year_hhi", BUYER_YEAR_HHI)
HHI_BY_SECTOR_SQL = over_staged("SELECT * FROM sector_hhi", SECTOR_HHI)

HHI_BANDS_SQL = over_staged("""
SELECT source, band, count(*) AS n_buyers FROM (
  SELECT source, CASE WHEN hhi < 0.15 THEN 'low' WHEN hhi <= 0.25 THEN 'moderate' ELSE 'high' END AS band
  FROM buyer_hhi WHERE hhi IS NOT NULL) GROUP BY source, band""", BUYER_HHI)

CONCENTRATION_SUMMARY_SQL = over_staged("""
SELECT s.source, s.n_buyers, s.median_hhi, s.mean_hhi, s.n_high,
       CASE WHEN b.m <> 0 THEN round(s.median_hhi / b.m, 1) END AS median_ratio
FROM per_source s LEFT JOIN (SELECT median_hhi AS m FROM per_source WHERE source = 'B') b ON true""", BUYER_HHI, """
per_source AS (
  SELECT source, count(*) AS n_buyers, median(hhi) AS median_hhi, avg(hhi) AS mean_hhi,
         count(*) FILTER (WHERE hhi > 0.25) AS n_high
  FROM buyer_hhi GROUP BY source
)""")

LABELS = """
labels AS (
  SELECT sector, arg_min_null(cpv_label, ingest_seq) AS label FROM staged
  WHERE source = 'A' AND cpv <> '99999999' AND sector IS NOT NULL GROUP BY sector
),
labelled AS (
  SELECT h.sector, l.label, h.hhi, h.n_contracts, h.total, h.n_suppliers
  FROM sector_hhi h LEFT JOIN labels l ON l.sector = h.sector WHERE h.source = 'A'
)"""

COMPARISON = LABELS + """,
comparison AS (
  SELECT a.sector, a.hhi, a.n_contracts, a.total, a.n_suppliers, a.label, b.hhi AS hhi_other,
         b.n_contracts AS n_contracts_other, b.n_suppliers AS n_suppliers_other,
         CASE WHEN b.hhi <> 0 THEN round(a.hhi / b.hhi, 2) END AS ratio
  FROM labelled a LEFT JOIN (SELECT * FROM sector_hhi WHERE source = 'B') b ON b.sector = a.sector
)"""

LABEL_SECTORS_SQL = over_staged("SELECT * FROM labelled", SECTOR_HHI, LABELS)
COMPARE_SECTORS_SQL = over_staged("SELECT * FROM comparison", SECTOR_HHI, COMPARISON)

RANK_SECTORS_SQL = over_staged("""
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, sector) AS INTEGER) AS rank, sector, label,
       CAST(round(CAST(hhi AS DECIMAL(20,6)), 4) AS DOUBLE) AS hhi,
       CAST(round(CAST(hhi_other AS DECIMAL(20,6)), 4) AS DOUBLE) AS hhi_other, ratio
FROM comparison WHERE ratio IS NOT NULL AND ratio > 0""", SECTOR_HHI, COMPARISON)

RANK_BUYERS_SQL = over_staged("""
SELECT source, CAST(rank AS INTEGER) AS rank, buyer, CAST(round(CAST(hhi AS DECIMAL(20,6)), 4) AS DOUBLE) AS hhi,
       n_contracts, CAST(round_even(total, 0) AS DECIMAL(18,0)) AS total, n_suppliers
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY hhi DESC, buyer) AS rank
      FROM buyer_hhi WHERE hhi IS NOT NULL) WHERE rank <= 20""", BUYER_HHI)

TOP_SUPPLIERS_BY_BUYER_SQL = over_staged("""
SELECT source, buyer, CAST(rank AS INTEGER) AS rank, supplier_id, total, share FROM (
  SELECT p.source, p.buyer, p.supplier_id, p.total,
         CASE WHEN h.total <> 0 THEN round(CAST(p.total AS DOUBLE) / CAST(h.total AS DOUBLE), 6) END AS share,
         row_number() OVER (PARTITION BY p.source, p.buyer ORDER BY p.total DESC, p.supplier_id) AS rank
  FROM per_supplier p JOIN buyer_hhi h ON h.source = p.source AND h.buyer = p.buyer
) WHERE rank <= 3""", BUYER_HHI, """
per_supplier AS (
  SELECT source, buyer, supplier_id, CAST(coalesce(sum(gross), 0) AS DECIMAL(18,2)) AS total FROM staged
  WHERE supplier_id IS NOT NULL AND buyer IS NOT NULL GROUP BY source, buyer, supplier_id
)""")
