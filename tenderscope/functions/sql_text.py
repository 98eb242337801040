"""The cleaning rules of the jobs written as DuckDB SQL text.

These state the expected results of the jobs in a second engine; the tests run them over the same
landed tables and compare. They are never used by the Spark jobs themselves.
"""

from __future__ import annotations

# The whitespace set of the Spark side, in RE2 syntax.
WS = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
DAY_FIRST = r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:\s+\d{1,2}:\d{2}(?::\d{2})?)?"
ISO = r"\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2})?"
MONEY = "DECIMAL(18,2)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def clean(x: str) -> str:
    return f"nullif({trim(x)}, '')"


def euro(x: str) -> str:
    return f"TRY_CAST(replace(regexp_replace({x}, '[€.{WS}]', '', 'g'), ',', '.') AS {MONEY})"


def plain(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN NOT contains({t}, ',') THEN TRY_CAST({t} AS {MONEY}) END)"


def whole(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS INTEGER) END)"


def day_first(x: str) -> str:
    t = trim(x)
    y = f"regexp_extract({t}, '^{DAY_FIRST}$', 3)"
    m = f"regexp_extract({t}, '^{DAY_FIRST}$', 2)"
    d = f"regexp_extract({t}, '^{DAY_FIRST}$', 1)"
    y4 = f"(CASE WHEN length({y}) = 2 THEN '20' || {y} ELSE {y} END)"
    return (f"(CASE WHEN regexp_full_match({t}, '{DAY_FIRST}') "
            f"THEN CAST(try_strptime({y4} || '-' || {m} || '-' || {d}, '%Y-%m-%d') AS DATE) END)")


def iso(x: str) -> str:
    t = trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{ISO}') "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def works_contains(x: str) -> str:
    return f"coalesce(contains(lower({x}), 'obra'), false)"


def works_exact(x: str) -> str:
    return f"coalesce({x} = 'Obras', false)"


def net(gross: str, contract_type: str) -> str:
    return (f"CAST(round({gross} / (CASE WHEN {works_contains(contract_type)} THEN 1.10 ELSE 1.21 END), 2) "
            f"AS {MONEY})")


def limit(contract_type: str, exact: bool = False) -> str:
    test = works_exact(contract_type) if exact else works_contains(contract_type)
    return f"CAST(CASE WHEN {test} THEN 40000 ELSE 15000 END AS {MONEY})"


def division(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN {c} IS NOT NULL THEN substr({c}, 1, 2) || '000000' END)"


def euros(x: str) -> str:
    return f"CAST(round_even({x}, 0) AS DECIMAL(18,0))"


def round_half_up_div(total: str, n: str) -> str:
    """Exact total / n rounded half away from zero to cents, through integer cents."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return (f"CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100")
