"""Column-to-column building blocks, all built-in Spark expressions (no Python UDFs)."""

from surveylens.functions.recode import (
    lookup, recode_or_null, recode_or_keep, code_or_zero, clean_double,
)
from surveylens.functions.numeric import round_half_even, round_to_whole, body_mass_index
from surveylens.functions.display import severity_tag, fixed_text, category_rank

__all__ = [
    "lookup", "recode_or_null", "recode_or_keep", "code_or_zero", "clean_double",
    "round_half_even", "round_to_whole", "body_mass_index",
    "severity_tag", "fixed_text", "category_rank",
]
