"""Expected results of the data-quality reports as DuckDB SQL over the landed tables."""

from __future__ import annotations

from tenderscope.functions import sql_text as q
from tenderscope.plans.loaders_sql import REGISTER_CTES, REGISTER_RAW_CTE
from tenderscope.operators.quality import PROFILE_FIELDS

LOAD_AUDIT_SQL = f"""WITH {REGISTER_CTES},
per AS (
  SELECT b.batch, count(r.fila) AS n_read, count(r.fila) FILTER (WHERE r.copy_no = 1) AS n_after_dedupe,
         count(r.fila) FILTER (WHERE r.copy_no = 1 AND r.year BETWEEN 2023 AND 2025) AS n_in_period
  FROM batches b LEFT JOIN reg_ranked r ON r.batch = b.batch GROUP BY b.batch
)
SELECT batch, n_read, n_after_dedupe, n_read - n_after_dedupe AS n_removed, n_in_period FROM per
UNION ALL
SELECT NULL, sum(n_read), sum(n_after_dedupe), sum(n_read - n_after_dedupe), sum(n_in_period) FROM per"""

QUARANTINE_REGISTER_ROWS_SQL = f"""WITH {REGISTER_RAW_CTE}
SELECT batch, fila, {q.clean('contract_id')} AS contract_id, 'gross' AS field, gross_text AS raw FROM reg_raw
WHERE {q.clean('gross_text')} IS NOT NULL AND {q.euro('gross_text')} IS NULL
UNION ALL
SELECT batch, fila, {q.clean('contract_id')}, 'award_date', award_text FROM reg_raw
WHERE {q.clean('award_text')} IS NOT NULL AND {q.day_first('award_text')} IS NULL"""

_PARSERS = {"gross": q.euro, "tender_gross": q.euro, "award_date": q.day_first, "registered_date": q.day_first}


def _profile_branch(field: str, raw: str) -> str:
    parse = _PARSERS.get(field)
    bad = f"count(*) FILTER (WHERE {q.clean(raw)} IS NOT NULL AND {parse(raw)} IS NULL)" if parse else "0"
    return (f"SELECT batch, '{field}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {raw} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {raw} IS NOT NULL AND {q.clean(raw)} IS NULL) AS n_blank, "
            f"CAST({bad} AS BIGINT) AS n_unreadable FROM reg_raw GROUP BY batch")


REGISTER_VALUE_PROFILE_SQL = f"WITH {REGISTER_RAW_CTE}\n" + "\nUNION ALL\n".join(
    _profile_branch(field, raw) for field, raw, _ in PROFILE_FIELDS)
