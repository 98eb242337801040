"""Expected results of the small total jobs as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.plans.loaders_sql import over_staged

SOURCE_TOTALS_SQL = over_staged("""
SELECT source, count(*) AS n_contracts, CAST(coalesce(sum(gross), 0) AS DECIMAL(18,2)) AS total
FROM staged GROUP BY source""")

COUNTS_BY_YEAR_SQL = over_staged("SELECT source, year, count(*) AS n_contracts FROM staged GROUP BY source, year")

CLASSIFICATION_COVERAGE_SQL = over_staged("""
SELECT n_classified, n_total, CASE WHEN n_total > 0 THEN round(n_classified * 100.0 / n_total, 1) END AS pct
FROM (SELECT count(*) FILTER (WHERE cpv <> '99999999') AS n_classified, count(*) AS n_total
      FROM staged WHERE source = 'A')""")

FAILED_FEED_PAGES_SQL = "SELECT page_id, fetched_at, success, error FROM feed_pages WHERE success IS NOT TRUE"
