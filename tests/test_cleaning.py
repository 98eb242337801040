"""Cleaning rules on hand-made values, including the odd ones the landed tables may hold."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tenderscope.functions.codes import division, net_amount
from tenderscope.functions.dates import day_first_date, iso_date
from tenderscope.functions.money import european_amount, lenient_float, lenient_int, plain_decimal, whole_number
from tenderscope.functions.rules import Rule, with_classification
from tenderscope.functions.text import clean_text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_european_amounts(spark):
    values = ["18.149,00 €", "1.234", "-5,5", "", None, "n/d", "18149.5", " 2.376,50 € ", "1,2,3"]
    assert one_col(spark, values, european_amount) == [
        D("18149.00"), D("1234.00"), D("-5.50"), None, None, None, D("181495.00"), D("2376.50"), None]


def test_plain_amounts(spark):
    assert one_col(spark, ["1234.56", " 12 ", "NaN", "", "1.234,56", None], plain_decimal) == [
        D("1234.56"), D("12.00"), None, None, None, None]


def test_whole_numbers(spark):
    assert one_col(spark, ["3", " 4 ", "", "n/d", "3.0", None], whole_number) == [3, 4, None, None, None, None]


def test_lenient_numbers(spark):
    assert one_col(spark, ["3,5", "1.234,5", "nan", "NaN", "", None, "x"], lenient_float) == [
        3.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert one_col(spark, ["3.9", "3,9", "-2.7", None, "nan", "7"], lenient_int) == [3, 0, -2, 0, 0, 7]


def test_day_first_dates(spark):
    values = ["3/4/2024", "03/04/2024", "03/04/2024 00:00:00", "01/01/24", "31/02/2024", "", None, "2024-04-03",
              " 7/7/2023 "]
    assert one_col(spark, values, day_first_date) == [
        dt.date(2024, 4, 3), dt.date(2024, 4, 3), dt.date(2024, 4, 3), dt.date(2024, 1, 1), None, None, None, None,
        dt.date(2023, 7, 7)]


def test_iso_dates(spark):
    values = ["2024-08-11T00:00:00", "2022-09-03", "01/07/2024", None, "2024-02-30"]
    assert one_col(spark, values, iso_date) == [dt.date(2024, 8, 11), dt.date(2022, 9, 3), None, None, None]


def test_trim_handles_no_break_spaces(spark):
    assert one_col(spark, ["  B123  ", "   ", None, " a  b "], clean_text) == ["B123", None, None, "a  b"]


def test_net_of_vat(spark):
    df = spark.createDataFrame([(D("1100"), "Obras"), (D("1210"), "Servicios"), (D("1210"), None),
                                (D("1100"), "obras"), (None, "Obras")], "g decimal(18,2), t string")
    got = [r[0] for r in df.select(net_amount("g", "t")).collect()]
    assert got == [D("1000.00")] * 4 + [None]


def test_division(spark):
    assert one_col(spark, ["03121000-5", None, "", " 3019 "], division) == ["03000000", None, None, "30000000"]


RULES = [
    Rule(1, "^obras? de", "45000000", "Construccion"),
    Rule(2, "limpieza", "90910000", "Limpieza"),
    Rule(6, "ordenador|monitor", "30000000", "Equipo"),
    Rule(11, "monitor deportivo", "92600000", "Deporte"),
    Rule(16, "ascensor", "50750000", "Ascensores"),
    Rule(39, "mantenimiento", "50000000", "Mantenimiento"),
    Rule(40, "curso", "80000000", "Formacion"),
    Rule(41, r"obras?\b", "45000000", "Construccion"),
]


def test_rule_order_and_defaults(spark):
    texts = ["Obras de reforma de piscina", "SERVICIO DE LIMPIEZA", "monitor deportivo", "mantenimiento ascensor",
             "recursos humanos", None, "   ", "xyz", " obra de teatro", "maniobra"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.cpv for r in with_classification(df, "d", RULES).collect()]
    assert got == ["45000000", "90910000", "30000000", "50750000", "80000000", "99999999", "99999999",
                   "99999999", "45000000", "45000000"]


def test_number_and_date_text_is_read_strictly(spark):
    # Made-up cells: Java number suffixes, exponents, hexadecimal, and a no-break space before a time.
    texts = ["12.5", "1e3", "12d", "3f", "0x1p3", "NaN", "-5,5", "+7", ".5", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    read = lambda column: [r[0] if r[0] is None else float(r[0]) for r in rows.select(column).collect()]
    assert read(plain_decimal("t")) == [12.5, None, None, None, None, None, None, 7.0, 0.5, None, None]
    assert read(european_amount("t")) == [125.0, None, None, None, None, None, -5.5, 7.0, 5.0, None, None]
    assert read(lenient_float("t")) == [12.5, 1000.0, 0, 0, 0, 0, -5.5, 7.0, 0.5, 0, 0]
    assert read(lenient_int("t")) == [12, 1000, 0, 0, 0, 0, 0, 7, 0, 0, 0]
    day = spark.createDataFrame([("03/04/2024\u00a000:00:00",), ("3/4/24 9:30",)], "t string").select(day_first_date("t"))
    assert {str(r[0]) for r in day.collect()} == {"2024-04-03"}
