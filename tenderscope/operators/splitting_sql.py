"""Expected results of the split-detection jobs as DuckDB SQL, written as a range self-join (a
different formulation from the Spark jobs' per-day range window)."""

from __future__ import annotations

from tenderscope.functions import sql_text as q
from tenderscope.plans.loaders_sql import over_staged

ALERTS = f"""
cand AS (
  SELECT source, {q.clean('supplier_id')} AS supplier_id, {q.clean('contract_type')} AS contract_type, award_date,
         net, ingest_seq, supplier_name, buyer, contract_id
  FROM staged
),
cand_ok AS (
  SELECT * FROM cand WHERE source IS NOT NULL AND supplier_id IS NOT NULL AND contract_type IS NOT NULL
    AND award_date IS NOT NULL
),
anchors AS (
  SELECT source, supplier_id, contract_type, award_date AS window_start,
         arg_min({{'n': supplier_name, 'b': buyer}}, ingest_seq) AS first_row
  FROM cand_ok GROUP BY source, supplier_id, contract_type, award_date
),
windows AS (
  SELECT a.source, a.supplier_id, a.contract_type, a.window_start, a.first_row, count(*) AS n_contracts,
         CAST(sum(c.net) AS DECIMAL(18,2)) AS window_net, max(c.award_date) AS window_end,
         list(c.contract_id ORDER BY c.contract_id NULLS FIRST) AS contract_ids
  FROM anchors a JOIN cand_ok c
    ON c.source = a.source AND c.supplier_id = a.supplier_id AND c.contract_type = a.contract_type
   AND c.award_date BETWEEN a.window_start AND a.window_start + INTERVAL 30 DAY
  GROUP BY a.source, a.supplier_id, a.contract_type, a.window_start, a.first_row
),
alerts AS (
  SELECT source, supplier_id, first_row.n AS supplier_name, contract_type, first_row.b AS buyer, window_start,
         n_contracts, window_net, {q.limit('contract_type')} AS threshold,
         CAST(window_net - {q.limit('contract_type')} AS DECIMAL(18,2)) AS excess, window_end, contract_ids
  FROM windows WHERE n_contracts >= 2 AND window_net > {q.limit('contract_type')}
)"""

ALERT_COLUMNS = ("source, supplier_id, supplier_name, contract_type, buyer, window_start, n_contracts, "
                 "window_net, threshold, excess")

SPLIT_ALERTS_SQL = over_staged(f"SELECT {ALERT_COLUMNS} FROM alerts", ALERTS)
REGISTER_SPLIT_ALERTS_SQL = over_staged(f"SELECT {ALERT_COLUMNS} FROM alerts WHERE source = 'A'", ALERTS)

ALERT_EVIDENCE_SQL = over_staged("""
SELECT source, supplier_id, contract_type, window_start, window_end, CAST(len(contract_ids) AS BIGINT) AS n_members,
       contract_ids FROM alerts""", ALERTS)

ALERT_SUMMARY_SQL = over_staged("""
SELECT s.source, s.n_alerts, s.n_suppliers, s.max_excess, t.supplier_name AS top_supplier_name,
       t.contract_type AS top_type, substr(t.buyer, 1, 50) AS top_buyer
FROM (SELECT source, count(*) AS n_alerts, count(DISTINCT supplier_id) AS n_suppliers, max(excess) AS max_excess
      FROM alerts GROUP BY source) s
JOIN (SELECT *, row_number() OVER (PARTITION BY source ORDER BY excess DESC, supplier_id, contract_type,
                                   window_start) AS rn FROM alerts) t
  ON t.source = s.source AND t.rn = 1""", ALERTS)

RANK_ALERTS_SQL = over_staged(f"""
SELECT source, CAST(rank AS INTEGER) AS rank, supplier_id, supplier_name, contract_type, buyer, window_start,
       window_end, n_contracts, {q.euros('window_net')} AS window_net, {q.euros('threshold')} AS threshold,
       {q.euros('excess')} AS excess, contract_ids
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY excess DESC, supplier_id, contract_type,
                                   window_start) AS rank FROM alerts) WHERE rank <= 30""", ALERTS)

THRESHOLD_BREACHES_SQL = over_staged(f"""
SELECT source, CASE WHEN {q.works_exact('contract_type')} THEN 'works' ELSE 'other' END AS "group",
       count(*) AS n_contracts, count(*) FILTER (WHERE net > {q.limit('contract_type', exact=True)}) AS n_breaches
FROM staged GROUP BY ALL""")

ALERT_EPISODES_SQL = over_staged("""
SELECT e.source, e.supplier_id, e.contract_type, e.episode_start, e.episode_end, e.n_alerts,
       count(c.ingest_seq) AS n_contracts, CAST(sum(c.net) AS DECIMAL(18,2)) AS episode_net
FROM episodes e LEFT JOIN cand_ok c
  ON c.source = e.source AND c.supplier_id = e.supplier_id AND c.contract_type = e.contract_type
 AND c.award_date BETWEEN e.episode_start AND e.episode_end
GROUP BY ALL""", ALERTS, """
marked AS (
  SELECT *, CASE WHEN prev_end IS NULL OR window_start > prev_end THEN 1 ELSE 0 END AS is_new FROM (
    SELECT source, supplier_id, contract_type, window_start, window_end,
           max(window_end) OVER (PARTITION BY source, supplier_id, contract_type ORDER BY window_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM alerts)
),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY source, supplier_id, contract_type ORDER BY window_start
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM marked
),
episodes AS (
  SELECT source, supplier_id, contract_type, min(window_start) AS episode_start, max(window_end) AS episode_end,
         count(*) AS n_alerts
  FROM numbered GROUP BY source, supplier_id, contract_type, episode
)""")

ALERT_MEMBERS_SQL = over_staged("""
SELECT a.source, a.supplier_id, a.contract_type, a.window_start, c.ingest_seq, c.contract_id, c.award_date, c.net
FROM alerts a JOIN cand_ok c
  ON c.source = a.source AND c.supplier_id = a.supplier_id AND c.contract_type = a.contract_type
 AND c.award_date BETWEEN a.window_start AND a.window_start + INTERVAL 30 DAY""", ALERTS)
