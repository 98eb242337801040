"""Procurement-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderscope.config import LIMIT_OTHER, LIMIT_WORKS, MONEY, VAT_OTHER, VAT_WORKS, WORKS_TYPE
from tenderscope.functions.text import clean_text, col_of


def division(code: Column | str) -> Column:
    """Two-digit division of a code: its first two characters followed by 000000; null code stays null."""
    t = clean_text(code)
    return F.when(t.isNotNull(), F.concat(F.substring(t, 1, 2), F.lit("000000")))


def is_works(contract_type: Column | str, match: str = "contains") -> Column:
    """Works test of a contract type: 'contains' looks for 'obra' in the lower-cased type,
    'exact' wants the type 'Obras'. A null type is never works."""
    t = col_of(contract_type)
    if match == "contains":
        test = F.lower(t).contains("obra")
    elif match == "exact":
        test = t == F.lit(WORKS_TYPE)
    else:
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    return F.coalesce(test, F.lit(False))


def legal_limit(contract_type: Column | str, match: str = "contains",
                works=LIMIT_WORKS, other=LIMIT_OTHER) -> Column:
    """Net legal limit of a minor contract of this type."""
    return F.when(is_works(contract_type, match), F.lit(works)).otherwise(F.lit(other)).cast(MONEY)


def net_amount(gross: Column | str, contract_type: Column | str,
               works=VAT_WORKS, other=VAT_OTHER) -> Column:
    """Gross divided by the VAT divisor of the type, rounded to cents."""
    divisor = F.when(is_works(contract_type), F.lit(works)).otherwise(F.lit(other))
    return F.round(col_of(gross) / divisor, 2).cast(MONEY)
