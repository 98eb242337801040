"""Reading money and counts from landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderscope.config import MONEY
from tenderscope.functions.text import WHITESPACE_CHARS, remove_chars, strip_space


# Number text: a signed decimal with a point; the lenient readers also take an exponent.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def european_amount(c: Column | str) -> Column:
    """European money text to decimal(18,2): euro signs, dots and spaces go, the comma is the decimal mark.

    '18.149,00 €' reads 18149.00; the text '18149.5' reads 181495.00 because its dot is taken as a
    thousands mark. Unreadable text such as 'n/d' is null.
    """
    stripped = remove_chars(c, "€." + WHITESPACE_CHARS)
    number = F.translate(stripped, ",", ".")
    return F.when(number.rlike(DECIMAL), number.try_cast(MONEY))


def plain_decimal(c: Column | str) -> Column:
    """Plain decimal text with a point ('1234.56'); a comma, 'NaN' or other bad text is null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL), t.try_cast(MONEY))


def whole_number(c: Column | str) -> Column:
    """Integer text; fractional or other text is null."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def lenient_float(c: Column | str) -> Column:
    """Number text where a comma counts as the decimal point; null, blank, 'nan' or bad text is 0.0."""
    t = F.translate(strip_space(c), ",", ".")
    return F.coalesce(F.when(t.rlike(NUMBER), t.try_cast("double")), F.lit(0.0))


def lenient_int(c: Column | str) -> Column:
    """Number text truncated toward zero ('3.9' is 3); a comma, null or bad text is 0."""
    t = strip_space(c)
    return F.coalesce(F.when(t.rlike(NUMBER), t.try_cast("double").try_cast("int")), F.lit(0))
