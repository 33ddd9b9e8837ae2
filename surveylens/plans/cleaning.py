"""The two cleaning profiles of the survey: one for reports, one for the model.

They differ on purpose. Reports keep unlisted frequency and transport answers
as written, leave vegetables unrounded and call the lightest level
"Peso Abaixo"; the model codes unlisted frequencies as 0, one-hot encodes
transport against Automobile, rounds vegetables and calls the lightest level
"Peso Insuficiente". Both are one projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions import (
    body_mass_index, clean_double, code_or_zero, lookup, recode_or_keep, recode_or_null,
    round_half_even, round_to_whole,
)

REPORT_COLUMNS = [
    "gender", "age", "height", "weight", "family_history", "high_calorie_food", "vegetables",
    "main_meals", "snacking", "smoker", "water", "tracks_calories", "activity", "screen_time",
    "alcohol", "transport", "weight_level", "bmi", "weight_group",
]


def _rounded_measures() -> dict[str, Column]:
    height = round_half_even(clean_double("Height"), 2)
    weight = round_half_even(clean_double("Weight"), 1)
    return {"height": height, "weight": weight, "bmi": body_mass_index(weight, height)}


def report_columns() -> dict[str, Column]:
    """Expressions of the 19 report columns over the raw export columns."""
    m = _rounded_measures()
    level = recode_or_null(spec.REPORT_LEVEL_LABELS, "Obesity")
    return {
        "gender": recode_or_null(spec.GENDER_LABELS, "Gender"),
        "age": round_to_whole(clean_double("Age")),
        "height": m["height"],
        "weight": m["weight"],
        "family_history": recode_or_null(spec.YES_NO_LABELS, "family_history"),
        "high_calorie_food": recode_or_null(spec.YES_NO_LABELS, "FAVC"),
        "vegetables": clean_double("FCVC"),
        "main_meals": round_to_whole(clean_double("NCP")),
        "snacking": recode_or_keep(spec.FREQUENCY_LABELS, "CAEC"),
        "smoker": recode_or_null(spec.YES_NO_LABELS, "SMOKE"),
        "water": round_to_whole(clean_double("CH2O")),
        "tracks_calories": recode_or_null(spec.YES_NO_LABELS, "SCC"),
        "activity": round_to_whole(clean_double("FAF")),
        "screen_time": round_to_whole(clean_double("TUE")),
        "alcohol": recode_or_keep(spec.FREQUENCY_LABELS, "CALC"),
        "transport": recode_or_keep(spec.TRANSPORT_LABELS, "MTRANS"),
        "weight_level": level,
        "bmi": m["bmi"],
        "weight_group": lookup(spec.LEVEL_GROUPS, level),
    }


def clean_for_reports(raw: DataFrame, carry: list[str] | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Project raw survey rows into the report form; ``carry`` columns pass through first.

    ``columns`` limits the report columns built (all 19 by default), so a job
    that needs three of them never reads the other answers.
    """
    exprs = report_columns()
    wanted = columns or REPORT_COLUMNS
    return raw.select(*[F.col(c) for c in (carry or [])], *[exprs[c].alias(c) for c in wanted])


FEATURE_COLUMNS = spec.FEATURE_ORDER


def feature_columns() -> dict[str, Column]:
    """Expressions of the 20 unscaled model features and the label over the raw export columns."""
    m = _rounded_measures()
    out = {
        "gender": recode_or_null(spec.GENDER_CODES, "Gender").cast("int"),
        "age": round_to_whole(clean_double("Age")),
        "height": m["height"],
        "weight": m["weight"],
        "family_history": recode_or_null(spec.YES_NO_CODES, "family_history").cast("int"),
        "high_calorie_food": recode_or_null(spec.YES_NO_CODES, "FAVC").cast("int"),
        "vegetables": round_to_whole(clean_double("FCVC")),
        "main_meals": round_to_whole(clean_double("NCP")),
        "snacking": code_or_zero(spec.FREQUENCY_CODES, "CAEC"),
        "smoker": recode_or_null(spec.YES_NO_CODES, "SMOKE").cast("int"),
        "water": round_to_whole(clean_double("CH2O")),
        "tracks_calories": recode_or_null(spec.YES_NO_CODES, "SCC").cast("int"),
        "activity": round_to_whole(clean_double("FAF")),
        "screen_time": round_to_whole(clean_double("TUE")),
        "alcohol": code_or_zero(spec.FREQUENCY_CODES, "CALC"),
        "bmi": m["bmi"],
    }
    for name, value in spec.TRANSPORT_DUMMIES:
        out[name] = F.col("MTRANS").eqNullSafe(F.lit(value)).cast("int")
    out["label"] = recode_or_null(spec.MODEL_LEVEL_LABELS, "Obesity")
    return out


def clean_for_model(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Project raw survey rows into the 20 features (fixed order) and the label."""
    exprs = feature_columns()
    return raw.select(*[F.col(c) for c in (carry or [])],
                      *[exprs[c].alias(c) for c in FEATURE_COLUMNS + ["label"]])
