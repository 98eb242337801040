"""Expected result of the headline row as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.operators.concentration_sql import BUYER_HHI
from tenderscope.operators.splitting_sql import ALERTS
from tenderscope.plans.loaders_sql import over_staged

HEADLINE_STATS_SQL = over_staged("""
SELECT c.n_a, c.n_b, c.gross_a, c.gross_b, h.median_hhi_a, h.median_hhi_b,
       CASE WHEN h.median_hhi_b <> 0 THEN round(h.median_hhi_a / h.median_hhi_b, 1) END AS hhi_ratio,
       a.n_alerts, a.n_alert_suppliers,
       CASE WHEN c.n_a > 0 THEN round(c.n_classified * 100.0 / c.n_a, 1) END AS coverage_pct,
       coalesce(y.m, MAP {}) AS contracts_by_year
FROM (SELECT count(*) FILTER (WHERE source = 'A') AS n_a, count(*) FILTER (WHERE source = 'B') AS n_b,
             CAST(coalesce(sum(gross) FILTER (WHERE source = 'A'), 0) AS DECIMAL(18,2)) AS gross_a,
             CAST(coalesce(sum(gross) FILTER (WHERE source = 'B'), 0) AS DECIMAL(18,2)) AS gross_b,
             count(*) FILTER (WHERE source = 'A' AND cpv <> '99999999') AS n_classified
      FROM staged) c,
     (SELECT median(hhi) FILTER (WHERE source = 'A') AS median_hhi_a,
             median(hhi) FILTER (WHERE source = 'B') AS median_hhi_b FROM buyer_hhi) h,
     (SELECT count(*) FILTER (WHERE source = 'A') AS n_alerts,
             count(DISTINCT supplier_id) FILTER (WHERE source = 'A') AS n_alert_suppliers FROM alerts) a,
     (SELECT map(list(year), list(n)) AS m FROM (SELECT year, count(*) AS n FROM staged WHERE source = 'A'
                                                 GROUP BY year)) y""", BUYER_HHI, ALERTS)
