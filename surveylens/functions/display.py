"""Display helpers: severity colour, fixed-point text and category ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveylens import spec


def severity_tag(label: Column) -> Column:
    """Colour of a model label: the first matching substring wins, otherwise green.

    A null label gives a null colour.
    """
    out = None
    for needle, colour in spec.SEVERITY_RULES:
        cond = label.contains(needle)
        out = F.when(cond, F.lit(colour)) if out is None else out.when(cond, F.lit(colour))
    return F.when(label.isNull(), F.lit(None).cast("string")).otherwise(
        out.otherwise(F.lit(spec.SEVERITY_DEFAULT))
    )


def fixed_text(value: Column, decimals: int, suffix: str = "") -> Column:
    """Fixed-point text with ``decimals`` places and no thousands separator.

    ``format_number`` rounds the exact binary value half to even, like Python's
    fixed-point format; its grouping commas are removed. Null stays null.
    """
    text = F.regexp_replace(F.format_number(value, decimals), ",", "")
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit(suffix)))


def category_rank(c: Column, order: list[str]) -> Column:
    """1-based position of ``c`` in ``order``; null for an unlisted value."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), c), F.lit(0)).cast("int")
