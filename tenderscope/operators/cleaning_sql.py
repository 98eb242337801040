"""Expected results of the cleaning steps as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.functions import sql_text as q
from tenderscope.plans.loaders_sql import FEED_RECORDS_CTE, REGISTER_CTES, REGISTER_RAW_CTE, over_staged
from tenderscope.sources.feed import RECORD_FIELDS
from tenderscope.sources.register import REGISTER_CELLS

READ_REGISTER_BATCHES_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, batch_rank, fila, {", ".join(name for _, name in REGISTER_CELLS)} FROM reg_raw"""

UNION_BATCHES_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, batch_rank, fila, contract_id FROM reg_raw"""

READ_API_PAGES_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT page_id, CAST(pos AS INTEGER) AS pos, {", ".join(RECORD_FIELDS)} FROM feed_rec"""

CONFORM_COLUMNS_SQL = f"""WITH {REGISTER_RAW_CTE}, {FEED_RECORDS_CTE}
SELECT 'A' AS source, CAST(batch_rank AS BIGINT) * 1000000000000 + fila AS seq_a, 0 AS seq_b, contract_id,
       file_ref, buyer, description, contract_type, supplier_id, supplier_name, gross_text,
       CAST(NULL AS VARCHAR) AS net_text, award_text, CAST(NULL AS VARCHAR) AS cpv,
       CAST(NULL AS VARCHAR) AS procedure, CAST(NULL AS VARCHAR) AS result
FROM reg_raw
UNION ALL
SELECT 'B', page_id, CAST(pos AS INTEGER), codi_expedient, codi_expedient, nom_organ, objecte_contracte,
       tipus_contracte, identificacio_adjudicatari, denominacio_adjudicatari, import_adjudicacio_amb_iva,
       import_adjudicacio_sense_iva, data_adjudicacio_contracte, codi_cpv, procediment, resultat
FROM feed_rec"""

CLEAN_AMOUNTS_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, fila, {q.euro('gross_text')} AS gross, {q.euro('tender_text')} AS tender_gross FROM reg_raw"""

NET_OF_VAT_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, fila, {q.euro('gross_text')} AS gross,
       {q.net(q.euro('gross_text'), q.trim('contract_type'))} AS net FROM reg_raw"""

COERCE_NUMBERS_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT page_id, CAST(pos AS INTEGER) AS pos, {q.plain('import_adjudicacio_amb_iva')} AS gross,
       {q.plain('import_adjudicacio_sense_iva')} AS net, {q.whole('ofertes_rebudes')} AS n_offers
FROM feed_rec"""


def _lenient_float(x: str) -> str:
    d = f"TRY_CAST(replace({q.trim(x)}, ',', '.') AS DOUBLE)"
    return f"(CASE WHEN {d} IS NULL OR isnan({d}) THEN 0.0 ELSE {d} END)"


def _lenient_int(x: str) -> str:
    d = f"TRY_CAST({q.trim(x)} AS DOUBLE)"
    return f"coalesce(CASE WHEN NOT isnan({d}) THEN TRY_CAST(trunc({d}) AS INTEGER) END, 0)"


COERCE_WITH_DEFAULT_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, fila, {_lenient_int('n_invited')} AS n_invited, {_lenient_int('n_bidders')} AS n_bidders,
       {_lenient_float('gross_text')} AS gross_value FROM reg_raw"""

PARSE_DATES_SQL = f"""WITH {REGISTER_RAW_CTE}, {FEED_RECORDS_CTE},
d AS (
  SELECT 'A' AS source, CAST(batch_rank AS BIGINT) * 1000000000000 + fila AS seq_a, 0 AS seq_b,
         {q.day_first('award_text')} AS award_date, {q.day_first('registered_text')} AS registered_date
  FROM reg_raw
  UNION ALL
  SELECT 'B', page_id, CAST(pos AS INTEGER), {q.iso('data_adjudicacio_contracte')}, CAST(NULL AS DATE) FROM feed_rec
)
SELECT source, seq_a, seq_b, award_date, registered_date, CAST(year(award_date) AS INTEGER) AS year FROM d"""

FILTER_PERIOD_SQL = f"""WITH {REGISTER_RAW_CTE},
d AS (SELECT batch, fila, contract_id, {q.day_first('award_text')} AS award_date FROM reg_raw)
SELECT batch, fila, contract_id, award_date, CAST(year(award_date) AS INTEGER) AS year FROM d
WHERE year(award_date) BETWEEN 2023 AND 2025"""

FILTER_ELIGIBLE_SQL = f"""WITH {FEED_RECORDS_CTE},
d AS (SELECT *, {q.iso('data_adjudicacio_contracte')} AS award_date FROM feed_rec)
SELECT page_id, CAST(pos AS INTEGER) AS pos, codi_expedient, award_date, resultat FROM d
WHERE procediment = 'Contracte menor' AND award_date >= DATE '2023-01-01' AND award_date < DATE '2026-01-01'
  AND resultat IS NOT NULL AND resultat <> 'Anul·lat'"""

DEDUPE_FIRST_SQL = f"""WITH {REGISTER_CTES}
SELECT contract_id, batch, fila, n_copies FROM reg_ranked WHERE copy_no = 1"""

CLASSIFY_BY_RULES_SQL = f"""WITH {REGISTER_RAW_CTE},
t AS (SELECT batch, fila, lower({q.trim('description')}) AS text FROM reg_raw),
h AS (SELECT t.batch, t.fila, min(ru.rule_no) AS rule_no FROM t JOIN rules ru
      ON t.text <> '' AND regexp_matches(t.text, ru.pattern) GROUP BY t.batch, t.fila)
SELECT t.batch, t.fila, h.rule_no, coalesce(ru.code, '99999999') AS code, coalesce(ru.label, 'Sin clasificar') AS label
FROM t LEFT JOIN h ON h.batch = t.batch AND h.fila = t.fila LEFT JOIN rules ru ON ru.rule_no = h.rule_no"""

FILL_FALLBACKS_SQL = over_staged(f"""
SELECT source, ingest_seq, {q.clean('supplier_id')} AS supplier_id, {q.clean('supplier_name')} AS supplier_name,
       {q.clean('description')} AS description, CAST(coalesce(gross, tender_gross, 0) AS DECIMAL(18,2)) AS amount,
       coalesce({q.clean('buyer')}, 'Sin órgano') AS buyer_name,
       coalesce({q.clean('contract_type')}, 'Servicios') AS type_name
FROM staged""")

ASSIGN_THRESHOLD_SQL = over_staged(f"""
SELECT source, ingest_seq, contract_type, {q.limit('contract_type')} AS threshold_contains,
       {q.limit('contract_type', exact=True)} AS threshold_exact
FROM staged""")

CODE_DIVISION_SQL = over_staged(f"""
SELECT source, ingest_seq, cpv, {q.division('cpv')} AS sector FROM staged
WHERE cpv IS DISTINCT FROM '99999999'""")


def district_sql(x: str) -> str:
    from tenderscope.config import DISTRICT_PREFIXES
    branches = " ".join(
        f"WHEN starts_with(upper({x}), '{p}') THEN substr({x}, {len(p) + 1})" for p in DISTRICT_PREFIXES)
    return f"(CASE {branches} ELSE {x} END)"


STRIP_PREFIXES_SQL = over_staged(f"""
SELECT buyer, {district_sql('buyer')} AS district
FROM (SELECT DISTINCT {q.clean('buyer')} AS buyer FROM staged) b WHERE buyer IS NOT NULL""")
