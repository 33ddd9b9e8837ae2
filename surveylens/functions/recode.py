"""Recoding of categorical answers through literal code lists.

A code list becomes a literal ``map`` expression, so Catalyst folds it once
and the lookup runs inside whole-stage codegen. Matching is exact: case and
surrounding blanks are part of the value.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(codes: dict, c: Column | str) -> Column:
    """Value of ``c`` in ``codes``; null for an unlisted or missing value."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    return F.try_element_at(mapping, _col(c))


def recode_or_null(codes: dict, c: Column | str) -> Column:
    """Recode; values outside the list become null (gender, yes/no, level)."""
    return lookup(codes, c)


def recode_or_keep(codes: dict, c: Column | str) -> Column:
    """Recode; values outside the list are kept as written (frequency, transport in reports)."""
    return F.coalesce(lookup(codes, c), _col(c))


def code_or_zero(codes: dict, c: Column | str) -> Column:
    """Ordinal code; unlisted and missing values become 0 (frequency in the model)."""
    return F.coalesce(lookup(codes, c), F.lit(0)).cast("int")


def clean_double(c: Column | str) -> Column:
    """The double value with NaN turned into null, so that means skip it."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))
