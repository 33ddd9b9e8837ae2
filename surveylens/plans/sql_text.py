"""Small builders of standard SQL text used by the cross-check queries.

The cross-check queries restate each job in plain SQL over the landed tables,
for checking the Spark plans against an independent engine. These helpers
keep the code lists in one place: they render them from ``spec``.
"""

from __future__ import annotations


def quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def case_map(expr: str, mapping: dict, otherwise: str = "NULL") -> str:
    """``CASE expr WHEN k THEN v ... ELSE otherwise END``."""
    whens = " ".join(
        f"WHEN {quote(k)} THEN {quote(v) if isinstance(v, str) else v}" for k, v in mapping.items()
    )
    return f"(CASE {expr} {whens} ELSE {otherwise} END)"


def is_nan(expr: str) -> str:
    """NaN test by the value's text; column statistics that leave NaN out cannot fold it away."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


def no_nan(expr: str) -> str:
    """The double value with NaN as NULL."""
    return f"(CASE WHEN {is_nan(expr)} THEN NULL ELSE {expr} END)"


def round_even(expr: str, decimals: int) -> str:
    """Half-to-even rounding of the scaled double, as the Spark jobs do it."""
    if decimals == 0:
        return f"round_even({expr}, 0)"
    scale = f"CAST({10 ** decimals} AS DOUBLE)"
    return f"(round_even({expr} * {scale}, 0) / {scale})"


def whole(expr: str) -> str:
    return f"TRY_CAST(round_even({expr}, 0) AS BIGINT)"


def bmi(weight: str, height: str) -> str:
    return f"(CASE WHEN ({height}) * ({height}) = 0 THEN NULL ELSE ({weight}) / (({height}) * ({height})) END)"


def rank_of(expr: str, order: list[str]) -> str:
    """1-based position in ``order`` as INTEGER; NULL when unlisted."""
    return "CAST(" + case_map(expr, {v: i + 1 for i, v in enumerate(order)}) + " AS INTEGER)"


def in_list(expr: str, values: list[str]) -> str:
    return f"{expr} IN ({', '.join(quote(v) for v in values)})"


def utc_date(ts: str) -> str:
    """UTC calendar date of a timestamp, from its epoch microseconds."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def utc_month(ts: str) -> str:
    return f"CAST(date_trunc('month', {utc_date(ts)}) AS DATE)"
