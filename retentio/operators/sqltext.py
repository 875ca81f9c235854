"""SQL spellings of the cleaning rules, for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the raw tables
(``students``, ``enrollments``, ``grades``, ``attendance``); tests run it on
DuckDB and compare it with the Spark result.
"""

from retentio.functions.cleaning import DECIMAL_PATTERN, WHITESPACE_CLASS

_TRIM = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{_TRIM}', '', 'g')"


def parse_decimal_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def cast_id_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS BIGINT) END)"
    )


def lenient_present_sql(expr: str) -> str:
    return f"(CASE WHEN lower({trim_sql(expr)}) IN ('presente', 'justificado') THEN 1 ELSE 0 END)"


def parse_day_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({t} AS DATE) END)"
    )
