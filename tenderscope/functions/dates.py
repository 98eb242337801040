"""Date parsing with explicit formats; bad dates become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderscope.functions.text import strip_space

# Day-first dates: d/M/yyyy or dd/MM/yy, optionally followed by a time of day that is ignored.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:[\s\p{Z}]+\d{1,2}:\d{2}(?::\d{2})?)?$"
# ISO dates: yyyy-MM-dd, optionally followed by THH:mm:ss, which is dropped.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:T\d{2}:\d{2}:\d{2})?$"


def day_first_date(c: Column | str) -> Column:
    """Parse a day-first date; two-digit years are 20yy and impossible days (31/02) are null."""
    t = strip_space(c)
    day = F.regexp_extract(t, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(t, DAY_FIRST_PATTERN, 2)
    year = F.regexp_extract(t, DAY_FIRST_PATTERN, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return F.when(
        t.rlike(DAY_FIRST_PATTERN),
        F.try_to_date(F.concat_ws("-", year4, month, day), "yyyy-M-d"),
    )


def day_first_full_year(c: Column | str) -> Column:
    """Parse a day-first date with a four-digit year; any other form is null."""
    return F.when(strip_space(c).rlike(r"^\d{1,2}/\d{1,2}/\d{4}(?!\d)"), day_first_date(c))


def iso_date(c: Column | str) -> Column:
    """Parse an ISO date with an optional time part; any other form is null."""
    t = strip_space(c)
    return F.when(t.rlike(ISO_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
