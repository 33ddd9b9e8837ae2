"""Rounding and body-mass index.

Rounding is half to even on the double product ``x * 10^d``, as binary
floating point gives it: ``rint`` rounds ties to even, while Spark's
``round`` rounds them up and ``bround`` works on the decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, half to even on the scaled double."""
    if decimals == 0:
        return F.rint(c)
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_to_whole(c: Column) -> Column:
    """Round half to even to a whole number, as BIGINT; null stays null."""
    return F.rint(c).try_cast("bigint")


def body_mass_index(weight: Column, height: Column) -> Column:
    """weight / height^2; null when either is null or the height is 0."""
    return F.try_divide(weight, height * height)


def number_or_null(text: Column) -> Column:
    """The number that ``text`` writes in decimal or scientific notation; null for other text, such as ``25f`` or ``inf``."""
    written = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z")
    return F.when(written, text.try_cast("double"))
