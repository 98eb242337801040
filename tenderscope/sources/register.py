"""Register sheets: landed sheet rows of each workbook batch, as raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Landed sheet cells of the register and the shared names they are read under, in sheet order.
REGISTER_CELLS = (
    ("n_registro_contrato", "contract_id"),
    ("n_expediente", "file_ref"),
    ("centro_seccion", "unit"),
    ("organo_contratacion", "buyer"),
    ("objeto_contrato", "description"),
    ("tipo_contrato", "contract_type"),
    ("n_invitaciones", "n_invited"),
    ("invitados", "invitees"),
    ("importe_licitacion", "tender_text"),
    ("n_licitadores", "n_bidders"),
    ("nif_adjudicatario", "supplier_id"),
    ("razon_social_adjudicatario", "supplier_name"),
    ("pyme", "sme"),
    ("importe_adjudicacion", "gross_text"),
    ("fecha_adjudicacion", "award_text"),
    ("plazo", "duration"),
    ("fecha_inscripcion", "registered_text"),
    ("organismo_contratante", "contracting_entity"),
    ("organismo_promotor", "promoting_entity"),
)


def read_register_batches(register_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Sheet rows of every batch below its title rows, with batch rank, cells untouched.

    The unnamed leading column is dropped. The batches table is one row per landed workbook, which the
    planner broadcasts, so the rows are not shuffled here.
    """
    b = batches.select("batch", "batch_rank", "skip_rows")
    rows = register_rows.join(b, register_rows["lote"] == b["batch"])
    return rows.where(F.col("fila") > F.col("skip_rows")).select(
        "batch", "batch_rank", "fila", *[F.col(raw).alias(name) for raw, name in REGISTER_CELLS]
    )


def union_batches(register_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """All batches appended by column name, tagged with their batch; repeated contracts stay."""
    return read_register_batches(register_rows, batches).select("batch", "batch_rank", "fila", "contract_id")
