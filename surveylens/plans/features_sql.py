"""Cross-check SQL of the feature jobs, over the landed tables as views."""

from __future__ import annotations

from surveylens import spec
from surveylens.operators.split import hash_threshold
from surveylens.plans.sql_text import bmi, case_map, no_nan, quote, round_even, whole

_HEIGHT = round_even(no_nan("Height"), 2)
_WEIGHT = round_even(no_nan("Weight"), 1)


def _code_or_zero(c: str) -> str:
    return f"CAST(COALESCE({case_map(c, spec.FREQUENCY_CODES)}, 0) AS INTEGER)"


def _flag(c: str, codes: dict) -> str:
    return f"CAST({case_map(c, codes)} AS INTEGER)"


_DUMMIES = ",\n  ".join(
    f"CAST(COALESCE(MTRANS = {quote(v)}, false) AS INTEGER) AS {name}" for name, v in spec.TRANSPORT_DUMMIES)

FEATURE_TABLE_SQL = f"""
SELECT response_id, revision,
  {_flag('Gender', spec.GENDER_CODES)} AS gender,
  {whole(no_nan('Age'))} AS age,
  {_HEIGHT} AS height,
  {_WEIGHT} AS weight,
  {_flag('family_history', spec.YES_NO_CODES)} AS family_history,
  {_flag('FAVC', spec.YES_NO_CODES)} AS high_calorie_food,
  {whole(no_nan('FCVC'))} AS vegetables,
  {whole(no_nan('NCP'))} AS main_meals,
  {_code_or_zero('CAEC')} AS snacking,
  {_flag('SMOKE', spec.YES_NO_CODES)} AS smoker,
  {whole(no_nan('CH2O'))} AS water,
  {_flag('SCC', spec.YES_NO_CODES)} AS tracks_calories,
  {whole(no_nan('FAF'))} AS activity,
  {whole(no_nan('TUE'))} AS screen_time,
  {_code_or_zero('CALC')} AS alcohol,
  {bmi(_WEIGHT, _HEIGHT)} AS bmi,
  {_DUMMIES},
  {case_map('Obesity', spec.MODEL_LEVEL_LABELS)} AS label
FROM survey_responses
"""

_TEST = (f"substr(md5('{spec.SPLIT_SEED}:' || CAST(response_id AS VARCHAR) || ':' || CAST(revision AS VARCHAR)), 1, 8)"
         f" < '{hash_threshold(spec.TEST_FRACTION)}'")

LABELLED_SQL = f"""
SELECT *, {_TEST} AS is_test FROM ({FEATURE_TABLE_SQL}) f WHERE label IS NOT NULL
"""

HOLDOUT_ASSIGNMENT_SQL = f"SELECT response_id, revision, is_test FROM ({LABELLED_SQL}) h"

_STATS_UNION = "\n  UNION ALL\n  ".join(
    f"SELECT {quote(f)} AS feature, {i + 1} AS position, count({f}) AS n_values, avg({f}) AS mean, "
    f"stddev_pop({f}) AS sd FROM t"
    for i, f in enumerate(spec.STANDARDIZED_FEATURES))

SCALER_STATISTICS_SQL = f"""
WITH t AS (SELECT * FROM ({LABELLED_SQL}) h WHERE NOT is_test), s AS (
  {_STATS_UNION})
SELECT feature, CAST(position AS INTEGER) AS position, n_values, mean,
  CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END AS scale
FROM s
"""

_SCALED = ",\n  ".join(
    (f"COALESCE((CAST({f} AS DOUBLE) - (SELECT COALESCE(mean, 0) FROM st WHERE feature = {quote(f)})) / "
     f"(SELECT scale FROM st WHERE feature = {quote(f)}), 0.0) AS {f}")
    if f in spec.STANDARDIZED_FEATURES else f"COALESCE(CAST({f} AS DOUBLE), 0.0) AS {f}"
    for f in spec.FEATURE_ORDER)

SCALED_FEATURES_SQL = f"""
WITH l AS ({LABELLED_SQL}), st AS ({SCALER_STATISTICS_SQL})
SELECT response_id, revision, is_test,
  {_SCALED},
  label
FROM l
"""

SPLIT_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT label, is_test, count(*) AS n_rows FROM ({LABELLED_SQL}) l GROUP BY label, is_test)
SELECT label, is_test, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY label) AS share_of_label FROM c
"""

UNLABELLED_ROWS_SQL = f"""
SELECT Obesity AS raw_level, count(*) AS n_rows FROM survey_responses
WHERE {case_map('Obesity', spec.MODEL_LEVEL_LABELS)} IS NULL GROUP BY Obesity
"""

TRANSPORT_VOCABULARY_SQL = """
WITH c AS (SELECT MTRANS AS category, count(*) AS n_rows FROM survey_responses
           WHERE MTRANS IS NOT NULL GROUP BY MTRANS),
r AS (SELECT category, CAST(row_number() OVER (ORDER BY encode(category)) AS INTEGER) AS position,
      n_rows FROM c)
SELECT category, position, position = 1 AS is_baseline, n_rows FROM r
"""
