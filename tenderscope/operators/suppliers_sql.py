"""Expected results of the supplier jobs as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.functions import sql_text as q
from tenderscope.operators.cleaning_sql import district_sql
from tenderscope.plans.loaders_sql import over_staged

YEAR_STATS = f"""
ys AS (
  SELECT source, {q.clean('supplier_id')} AS supplier_id, {q.clean('contract_type')} AS contract_type, supplier_name,
         year, count(*) AS n, CAST(sum(coalesce(net, 0)) AS DECIMAL(18,2)) AS total
  FROM staged
  WHERE {q.clean('supplier_id')} IS NOT NULL AND {q.clean('contract_type')} IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL
),
year_stats AS (
  SELECT source, supplier_id, contract_type, supplier_name, year, n, total,
         CAST({q.round_half_up_div('total', 'n')} AS DECIMAL(18,2)) AS avg
  FROM ys
)"""

SUPPLIER_YEAR_STATS_SQL = over_staged("SELECT * FROM year_stats", YEAR_STATS)


def _cents(x: str) -> str:
    return f"CAST({x} * 100 AS HUGEINT)"


PRICE_ESCALATION_SQL = over_staged(f"""
SELECT source, supplier_id, supplier_name, contract_type, base_year, year, base_n, n, base_total, total, base_avg, avg,
       round(((CAST(total AS DOUBLE) / n) / (CAST(base_total AS DOUBLE) / base_n) - 1) * 100, 1) AS change_pct
FROM paired
WHERE base_year IS NOT NULL
  AND {_cents('base_total')} >= 500000 * base_n AND {_cents('total')} >= 500000 * n
  AND {_cents('total')} * base_n * 10 > 12 * {_cents('base_total')} * n""", YEAR_STATS, """
paired AS (
  SELECT *, lag(year) OVER w AS base_year, lag(n) OVER w AS base_n, lag(total) OVER w AS base_total,
         lag(avg) OVER w AS base_avg
  FROM year_stats
  WINDOW w AS (PARTITION BY source, supplier_id, contract_type, supplier_name ORDER BY year)
)""")

GROWTH = f"""
matched AS (
  SELECT source, {q.clean('supplier_id')} AS supplier_id, gross, award_date, ingest_seq,
         row_number() OVER (PARTITION BY source, {q.clean('supplier_id')}
                            ORDER BY award_date NULLS LAST, ingest_seq) AS a,
         row_number() OVER (PARTITION BY source, {q.clean('supplier_id')}
                            ORDER BY award_date DESC NULLS FIRST, ingest_seq DESC) AS z
  FROM staged
  WHERE {q.clean('supplier_id')} IS NOT NULL AND regexp_matches(buyer, 'alcaldía', 'i')
),
growth AS (
  SELECT source, supplier_id, count(*) AS n_matched, max(CASE WHEN a = 1 THEN gross END) AS first_gross,
         max(CASE WHEN z = 1 THEN gross END) AS last_gross
  FROM matched GROUP BY source, supplier_id
),
growth_pct AS (
  SELECT *, CASE WHEN n_matched >= 2 AND first_gross <> 0
                 THEN round((CAST(last_gross AS DOUBLE) / CAST(first_gross AS DOUBLE) - 1) * 100, 1) END AS growth_pct
  FROM growth
)"""

FIRST_LAST_GROWTH_SQL = over_staged("SELECT * FROM growth_pct", GROWTH)

SUPPLIER_PROFILE_SQL = over_staged("""
SELECT a.source, a.supplier_id, a.n_contracts, a.total, a.matched_total, a.max_net, a.n_buyers,
       coalesce(b.buyers, []) AS buyers, a.years, g.growth_pct
FROM agg a
LEFT JOIN buyer_lists b ON b.source = a.source AND b.supplier_id = a.supplier_id
LEFT JOIN growth_pct g ON g.source = a.source AND g.supplier_id = a.supplier_id""", GROWTH, f"""
c AS (
  SELECT *, {q.clean('supplier_id')} AS sid, coalesce(regexp_matches(buyer, 'alcaldía', 'i'), false) AS mt
  FROM staged WHERE {q.clean('supplier_id')} IS NOT NULL
),
agg AS (
  SELECT source, sid AS supplier_id, count(*) AS n_contracts, CAST(coalesce(sum(gross), 0) AS DECIMAL(18,2)) AS total,
         CAST(coalesce(sum(CASE WHEN mt THEN gross END), 0) AS DECIMAL(18,2)) AS matched_total,
         max(net) AS max_net, count(DISTINCT buyer) AS n_buyers, list_sort(list_distinct(list(year))) AS years
  FROM c GROUP BY source, sid
),
first_seen AS (
  SELECT source, sid, buyer, award_date, ingest_seq,
         row_number() OVER (PARTITION BY source, sid, buyer ORDER BY award_date NULLS LAST, ingest_seq) AS rn
  FROM c WHERE buyer IS NOT NULL
),
buyer_lists AS (
  SELECT source, sid AS supplier_id, list(buyer ORDER BY award_date NULLS LAST, ingest_seq) AS buyers
  FROM first_seen WHERE rn = 1 GROUP BY source, sid
)""")

FALLBACKS = f"""
filled AS (
  SELECT source, ingest_seq, {q.clean('supplier_id')} AS supplier_id, {q.clean('supplier_name')} AS supplier_name,
         {q.clean('description')} AS description, CAST(coalesce(gross, tender_gross, 0) AS DECIMAL(18,2)) AS amount,
         coalesce({q.clean('buyer')}, 'Sin órgano') AS buyer_name,
         coalesce({q.clean('contract_type')}, 'Servicios') AS type_name, award_date, year
  FROM staged
)"""

SUPPLIER_BUYER_ROLLUP_SQL = over_staged(f"""
SELECT source, supplier_id, buyer_name AS buyer, {district_sql('buyer_name')} AS district, count(*) AS n_contracts,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM filled WHERE supplier_id IS NOT NULL GROUP BY source, supplier_id, buyer_name""", FALLBACKS)

WATCHED = f"""
watch_ids AS (SELECT DISTINCT {q.clean('supplier_id')} AS supplier_id FROM watchlist),
watched AS (
  SELECT s.* REPLACE ({q.clean('s.supplier_id')} AS supplier_id) FROM staged s
  WHERE {q.clean('s.supplier_id')} IN (SELECT supplier_id FROM watch_ids WHERE supplier_id IS NOT NULL)
)"""

WATCHLIST_CONTRACTS_SQL = over_staged(
    "SELECT source, ingest_seq, supplier_id, contract_id, award_date, gross, net FROM watched", WATCHED)

SUPPLIER_TIMELINE_SQL = over_staged(f"""
SELECT f.supplier_id,
       CAST(row_number() OVER (PARTITION BY f.supplier_id ORDER BY f.award_date, f.ingest_seq) AS INTEGER) AS seq,
       f.award_date, {q.euros('f.amount')} AS gross, f.buyer_name AS buyer, f.year,
       substr(f.description, 1, 120) AS description
FROM filled f JOIN watched w ON w.source = f.source AND w.ingest_seq = f.ingest_seq
WHERE f.award_date IS NOT NULL AND f.amount > 0""", WATCHED, FALLBACKS)

THRESHOLD_TIMELINE_SQL = over_staged(f"""
SELECT supplier_id, CAST(row_number() OVER (PARTITION BY supplier_id ORDER BY award_date, ingest_seq) AS INTEGER) AS seq,
       award_date, net, t AS contract_type, {q.limit('t', exact=True)} AS threshold,
       substr({q.clean('description')}, 1, 80) AS description, net > {q.limit('t', exact=True)} AS over_threshold
FROM (SELECT *, coalesce({q.clean('contract_type')}, 'Servicios') AS t FROM watched)
WHERE award_date IS NOT NULL AND net > 0""", WATCHED)

TYPE_TIMELINE_SQL = over_staged(f"""
SELECT supplier_id, CAST(row_number() OVER (PARTITION BY supplier_id ORDER BY award_date, ingest_seq) AS INTEGER) AS seq,
       award_date, net, gross, t AS contract_type, CAST(40000 AS DECIMAL(18,2)) AS threshold,
       substr({q.clean('buyer')}, 1, 60) AS buyer, substr({q.clean('description')}, 1, 80) AS description
FROM (SELECT *, {q.clean('contract_type')} AS t FROM watched)
WHERE t = 'Obras' AND award_date IS NOT NULL AND net > 0""", WATCHED)

SUPPLIER_NAME_VARIANTS_SQL = over_staged(f"""
SELECT source, supplier_id, count(DISTINCT supplier_name) AS n_names,
       list_sort(list(DISTINCT supplier_name) FILTER (WHERE supplier_name IS NOT NULL)) AS names,
       count(*) AS n_contracts
FROM (SELECT source, {q.clean('supplier_id')} AS supplier_id, {q.clean('supplier_name')} AS supplier_name FROM staged)
WHERE supplier_id IS NOT NULL GROUP BY source, supplier_id HAVING count(DISTINCT supplier_name) >= 2""")

CROSS_SOURCE_SUPPLIERS_SQL = over_staged(f"""
SELECT supplier_id, count(*) FILTER (WHERE source = 'A') AS n_a,
       CAST(coalesce(sum(gross) FILTER (WHERE source = 'A'), 0) AS DECIMAL(18,2)) AS total_a,
       count(*) FILTER (WHERE source = 'B') AS n_b,
       CAST(coalesce(sum(gross) FILTER (WHERE source = 'B'), 0) AS DECIMAL(18,2)) AS total_b
FROM (SELECT source, {q.clean('supplier_id')} AS supplier_id, gross FROM staged) WHERE supplier_id IS NOT NULL
GROUP BY supplier_id HAVING count(*) FILTER (WHERE source = 'A') > 0 AND count(*) FILTER (WHERE source = 'B') > 0""")
