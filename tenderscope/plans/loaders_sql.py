"""Expected results of the loaders as DuckDB SQL over the landed tables (register_rows, batches, rules,
feed_pages, watchlist). `STAGED_CONTRACTS_CTES` defines the CTE `staged`, the union of both sources,
that the statements of the indicator jobs start from."""

from __future__ import annotations

from tenderscope.functions import sql_text as q
from tenderscope.sources.feed import RECORD_FIELDS
from tenderscope.sources.register import REGISTER_CELLS

_cells = ", ".join(f"r.{raw} AS {name}" for raw, name in REGISTER_CELLS)
_fields = ", ".join(f"rec.{f} AS {f}" for f in RECORD_FIELDS)

REGISTER_RAW_CTE = f"""
reg_raw AS (
  SELECT b.batch, b.batch_rank, r.fila, {_cells}
  FROM register_rows r JOIN batches b ON r.lote = b.batch
  WHERE r.fila > b.skip_rows
)"""

FEED_RECORDS_CTE = f"""
feed_rec AS (
  SELECT page_id, pos, {_fields}
  FROM (SELECT page_id, unnest(records) AS rec, generate_subscripts(records, 1) - 1 AS pos
        FROM feed_pages WHERE success)
)"""

REGISTER_CTES = REGISTER_RAW_CTE + f""",
reg_typed AS (
  SELECT batch, batch_rank, fila, {q.clean('contract_id')} AS contract_id,
         CAST(batch_rank AS BIGINT) * 1000000000000 + fila AS ingest_seq,
         {q.clean('buyer')} AS buyer, {q.clean('supplier_id')} AS supplier_id,
         {q.clean('supplier_name')} AS supplier_name, {q.clean('contract_type')} AS contract_type,
         description, {q.euro('tender_text')} AS tender_gross, {q.euro('gross_text')} AS gross,
         {q.day_first('award_text')} AS award_date, {q.day_first('registered_text')} AS registered_date
  FROM reg_raw
),
reg_net AS (
  SELECT *, {q.net('gross', 'contract_type')} AS net, CAST(year(award_date) AS INTEGER) AS year FROM reg_typed
),
reg_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY batch_rank, fila) AS copy_no,
         count(*) OVER (PARTITION BY contract_id) AS n_copies
  FROM reg_net
),
reg_kept AS (SELECT * FROM reg_ranked WHERE copy_no = 1 AND year BETWEEN 2023 AND 2025),
reg_hits AS (
  SELECT k.ingest_seq, min(ru.rule_no) AS rule_no
  FROM reg_kept k JOIN rules ru
    ON lower({q.trim('k.description')}) <> '' AND regexp_matches(lower({q.trim('k.description')}), ru.pattern)
  GROUP BY k.ingest_seq
),
reg_final AS (
  SELECT 'A' AS source, k.contract_id, k.ingest_seq, k.buyer, k.supplier_id, k.supplier_name, k.contract_type,
         k.description, k.tender_gross, k.gross, k.net, k.award_date, k.year,
         coalesce(ru.code, '99999999') AS cpv, coalesce(ru.label, 'Sin clasificar') AS cpv_label,
         CASE WHEN ru.code IS NOT NULL AND ru.code <> '99999999' THEN {q.division('ru.code')} END AS sector
  FROM reg_kept k LEFT JOIN reg_hits h ON h.ingest_seq = k.ingest_seq LEFT JOIN rules ru ON ru.rule_no = h.rule_no
)"""

FEED_CTES = FEED_RECORDS_CTE + f""",
feed_typed AS (
  SELECT 'B' AS source, {q.clean('codi_expedient')} AS contract_id, page_id * 1000000 + pos AS ingest_seq,
         {q.clean('nom_organ')} AS buyer, {q.clean('identificacio_adjudicatari')} AS supplier_id,
         {q.clean('denominacio_adjudicatari')} AS supplier_name, {q.clean('tipus_contracte')} AS contract_type,
         {q.clean('objecte_contracte')} AS description, CAST(NULL AS DECIMAL(18,2)) AS tender_gross,
         {q.plain('import_adjudicacio_amb_iva')} AS gross, {q.plain('import_adjudicacio_sense_iva')} AS net,
         {q.iso('data_adjudicacio_contracte')} AS award_date, {q.clean('codi_cpv')} AS cpv,
         procediment, resultat
  FROM feed_rec
),
feed_final AS (
  SELECT source, contract_id, ingest_seq, buyer, supplier_id, supplier_name, contract_type, description,
         tender_gross, gross, net, award_date, CAST(year(award_date) AS INTEGER) AS year, cpv,
         CAST(NULL AS VARCHAR) AS cpv_label, {q.division('cpv')} AS sector
  FROM feed_typed
  WHERE procediment = 'Contracte menor' AND award_date >= DATE '2023-01-01' AND award_date < DATE '2026-01-01'
    AND resultat IS NOT NULL AND resultat <> 'Anul·lat'
)"""

STAGED_CONTRACTS_CTES = REGISTER_CTES + "," + FEED_CTES + """,
staged AS (SELECT * FROM reg_final UNION ALL SELECT * FROM feed_final)"""


def over_staged(select: str, *more_ctes: str) -> str:
    """A full statement: the staged CTEs, any further CTEs, then `select`."""
    extra = "".join("," + c for c in more_ctes)
    return f"WITH {STAGED_CONTRACTS_CTES}{extra}\n{select}"


CONTRACT_LIST = ("source, contract_id, ingest_seq, buyer, supplier_id, supplier_name, contract_type, "
                 "description, tender_gross, gross, net, award_date, year, cpv, cpv_label, sector")

PREPARE_REGISTER_SQL = over_staged(f"SELECT {CONTRACT_LIST} FROM reg_final")
PREPARE_FEED_SQL = over_staged(f"SELECT {CONTRACT_LIST} FROM feed_final")
STAGE_CONTRACTS_SQL = over_staged(f"SELECT {CONTRACT_LIST} FROM staged")
