"""Cross-check SQL of the report jobs, over the landed tables as views.

Each constant is one standalone query whose result equals the Spark job of
the same name; the tests run both and compare.
"""

from __future__ import annotations

from surveylens import spec
from surveylens.plans.sql_text import (
    bmi, case_map, no_nan, quote, rank_of, round_even, utc_month, whole,
)

_HEIGHT = round_even(no_nan("Height"), 2)
_WEIGHT = round_even(no_nan("Weight"), 1)
_LEVEL = case_map("Obesity", spec.REPORT_LEVEL_LABELS)

REPORT_ROWS_SQL = f"""
SELECT response_id, revision, respondent_id, campaign_id, submitted_at, received_at,
  {case_map('Gender', spec.GENDER_LABELS)} AS gender,
  {whole(no_nan('Age'))} AS age,
  {_HEIGHT} AS height,
  {_WEIGHT} AS weight,
  {case_map('family_history', spec.YES_NO_LABELS)} AS family_history,
  {case_map('FAVC', spec.YES_NO_LABELS)} AS high_calorie_food,
  {no_nan('FCVC')} AS vegetables,
  {whole(no_nan('NCP'))} AS main_meals,
  {case_map('CAEC', spec.FREQUENCY_LABELS, 'CAEC')} AS snacking,
  {case_map('SMOKE', spec.YES_NO_LABELS)} AS smoker,
  {whole(no_nan('CH2O'))} AS water,
  {case_map('SCC', spec.YES_NO_LABELS)} AS tracks_calories,
  {whole(no_nan('FAF'))} AS activity,
  {whole(no_nan('TUE'))} AS screen_time,
  {case_map('CALC', spec.FREQUENCY_LABELS, 'CALC')} AS alcohol,
  {case_map('MTRANS', spec.TRANSPORT_LABELS, 'MTRANS')} AS transport,
  {_LEVEL} AS weight_level,
  {bmi(_WEIGHT, _HEIGHT)} AS bmi,
  {case_map(_LEVEL, spec.LEVEL_GROUPS)} AS weight_group
FROM survey_responses
"""

_LEVEL_RANK = rank_of("weight_level", spec.REPORT_LEVEL_ORDER)
_GROUP_RANK = rank_of("weight_group", spec.GROUP_ORDER)
_GENDER_RANK = rank_of("segment", spec.GENDER_SEGMENTS)

REPORT_TABLE_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT response_id, revision, gender, age, height, weight, family_history, high_calorie_food,
  vegetables, main_meals, snacking, smoker, water, tracks_calories, activity, screen_time,
  alcohol, transport, weight_level, bmi, weight_group
FROM r
"""


def _share_sql(group: list[str], part: str, rank: str | None, extra: str = "") -> str:
    keys = ", ".join(group + [part])
    gkeys = ", ".join(group)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in group + [part])
    rank_col = f", {rank} AS sort_rank" if rank else ""
    return f"""
WITH r AS ({REPORT_ROWS_SQL}), c AS (
  SELECT {keys}, count(*) AS n_rows FROM r WHERE {not_null} {extra} GROUP BY {keys})
SELECT {keys}, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY {gkeys}) AS share{rank_col}
FROM c
"""


GENDER_SHARE_BY_LEVEL_SQL = _share_sql(["weight_level"], "gender", _LEVEL_RANK)
HISTORY_SHARE_BY_GROUP_SQL = _share_sql(["weight_group"], "family_history", _GROUP_RANK)
LEVEL_BY_TRANSPORT_COUNTS_SQL = _share_sql(["weight_level"], "transport", _LEVEL_RANK)
TRANSPORT_SHARE_BY_GENDER_SQL = _share_sql(["gender"], "transport", None)
CAMPAIGN_GENDER_SHARE_BY_LEVEL_SQL = _share_sql(["campaign_id", "weight_level"], "gender", _LEVEL_RANK)

ACTIVITY_BY_GROUP_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT weight_group, count(*) AS n_rows, avg(activity) AS mean_activity, {_GROUP_RANK} AS sort_rank
FROM r WHERE weight_group IS NOT NULL GROUP BY weight_group
"""

_MEANS = "avg(age) AS mean_age, avg(height) AS mean_height, avg(weight) AS mean_weight, avg(bmi) AS mean_bmi"

OVERALL_MEANS_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT count(*) AS n_rows, {_MEANS} FROM r
"""

MEANS_BY_GENDER_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT gender, count(*) AS n_rows, {_MEANS} FROM r WHERE gender IS NOT NULL GROUP BY gender
"""

SEGMENT_PRESENCE_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), s AS (
  SELECT * FROM (VALUES ({quote(spec.GENDER_SEGMENTS[0])}), ({quote(spec.GENDER_SEGMENTS[1])})) t(segment))
SELECT s.segment, CAST(count(r.gender) AS BIGINT) AS n_rows, count(r.gender) = 0 AS is_empty
FROM s LEFT JOIN r ON r.gender = s.segment GROUP BY s.segment
"""

_SEGMENT_MEANS = f"""
  SELECT 'all' AS segment, count(*) AS n_rows, {_MEANS} FROM r
  UNION ALL
  SELECT gender AS segment, count(*) AS n_rows, {_MEANS} FROM r WHERE gender IS NOT NULL GROUP BY gender
"""


def _fixed(expr: str, decimals: int, suffix: str = "") -> str:
    text = f"format('{{:.{decimals}f}}', {expr})"
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE {text} || {quote(suffix)} END)"


SUMMARY_CARDS_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), m AS ({_SEGMENT_MEANS})
SELECT segment, {_fixed('mean_age', 0, ' anos')} AS age_text, {_fixed('mean_height', 2, ' m')} AS height_text,
  {_fixed('mean_weight', 1, ' kg')} AS weight_text, {_fixed('mean_bmi', 1)} AS bmi_text
FROM m
"""

_MODEL_LABEL = case_map("Obesity", spec.MODEL_LEVEL_LABELS)

LABEL_SEVERITY_SQL = f"""
WITH l AS (SELECT response_id, revision, {_MODEL_LABEL} AS label FROM survey_responses)
SELECT response_id, revision, label,
  CASE WHEN label IS NULL THEN NULL
    {' '.join(f"WHEN contains(label, {quote(n)}) THEN {quote(c)}" for n, c in spec.SEVERITY_RULES)}
    ELSE {quote(spec.SEVERITY_DEFAULT)} END AS severity
FROM l
"""

_LEVEL_MEASURES = ["age", "height", "weight", "bmi", "vegetables", "main_meals", "water", "activity", "screen_time"]

MEANS_BY_LEVEL_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT weight_level, count(*) AS n_rows, {', '.join(f'avg({m}) AS mean_{m}' for m in _LEVEL_MEASURES)},
  {_LEVEL_RANK} AS sort_rank
FROM r WHERE weight_level IS NOT NULL GROUP BY weight_level
"""

_HABITS = ["high_calorie_food", "snacking", "smoker", "tracks_calories", "alcohol", "transport", "family_history"]

HABIT_SHARE_BY_GROUP_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), l AS (
  {' UNION ALL '.join(f"SELECT {quote(q)} AS question, weight_group, {q} AS answer FROM r" for q in _HABITS)}
), c AS (
  SELECT question, weight_group, answer, count(*) AS n_rows FROM l
  WHERE weight_group IS NOT NULL AND answer IS NOT NULL GROUP BY question, weight_group, answer)
SELECT question, weight_group, answer, n_rows,
  n_rows / sum(n_rows) OVER (PARTITION BY question, weight_group) AS share
FROM c
"""

MONTHLY_LEVEL_SHARE_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), m AS (
  SELECT {utc_month('submitted_at')} AS month, weight_level FROM r), c AS (
  SELECT month, weight_level, count(*) AS n_rows FROM m
  WHERE month IS NOT NULL AND weight_level IS NOT NULL GROUP BY month, weight_level)
SELECT month, weight_level, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY month) AS share,
  {_LEVEL_RANK} AS sort_rank
FROM c
"""

CAMPAIGN_OVERALL_MEANS_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT campaign_id, count(*) AS n_rows, {_MEANS} FROM r GROUP BY campaign_id
"""

BMI_RANGE_BY_LEVEL_AND_CAMPAIGN_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT campaign_id, weight_level, count(*) AS n_rows, min(bmi) AS min_bmi, max(bmi) AS max_bmi,
  avg(bmi) AS mean_bmi
FROM r WHERE weight_level IS NOT NULL AND bmi IS NOT NULL GROUP BY campaign_id, weight_level
"""

SURVEY_DASHBOARD_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), m AS ({_SEGMENT_MEANS}),
g AS (SELECT * FROM ({GENDER_SHARE_BY_LEVEL_SQL}) x),
h AS (SELECT * FROM ({HISTORY_SHARE_BY_GROUP_SQL}) x),
a AS (SELECT * FROM ({ACTIVITY_BY_GROUP_SQL}) x)
SELECT CASE WHEN segment = 'all' THEN 'overall' ELSE 'gender' END AS panel, segment, category, n_rows, value,
  CASE WHEN segment = 'all' THEN 1 ELSE {_GENDER_RANK} END AS sort_rank
FROM m UNPIVOT (value FOR category IN
  (mean_age AS 'age', mean_height AS 'height', mean_weight AS 'weight', mean_bmi AS 'bmi'))
UNION ALL
SELECT 'level_gender', weight_level, gender, n_rows, share, sort_rank FROM g
UNION ALL
SELECT 'group_history', weight_group, family_history, n_rows, share, sort_rank FROM h
UNION ALL
SELECT 'group_activity', weight_group, 'activity', n_rows, mean_activity, sort_rank FROM a
"""

CAMPAIGN_REPORT_TABLES_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL})
SELECT campaign_id, {utc_month('submitted_at')} AS month, response_id, revision, gender, age, height,
  weight, bmi, weight_level, weight_group, family_history, activity, transport
FROM r
"""

_QUESTIONS = {
    **{q: q for q in ["family_history", "high_calorie_food", "smoker", "tracks_calories", "main_meals", "water", "activity", "screen_time"]},
    "vegetables": whole("vegetables"),
    "snacking": case_map("raw_snacking", spec.FREQUENCY_LABELS), "alcohol": case_map("raw_alcohol", spec.FREQUENCY_LABELS),
    "transport": case_map("raw_transport", spec.TRANSPORT_LABELS)}
_ANSWERS = " UNION ALL ".join(
    f"SELECT {quote(q)} AS question, CAST({answer} AS VARCHAR) AS answer, weight_group FROM r" for q, answer in _QUESTIONS.items())

HABIT_ASSOCIATION_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL.replace('FROM survey_responses', ', CAEC AS raw_snacking, CALC AS raw_alcohol, MTRANS AS raw_transport FROM survey_responses')}),
a AS (SELECT * FROM ({_ANSWERS}) u WHERE answer IS NOT NULL AND weight_group IS NOT NULL),
n AS (SELECT question, count(*) AS n_rows, least(count(DISTINCT answer), count(DISTINCT weight_group)) AS k FROM a GROUP BY question),
x AS (SELECT question, answer, count(*) AS nx FROM a GROUP BY ALL),
y AS (SELECT question, weight_group, count(*) AS ny FROM a GROUP BY ALL),
o AS (SELECT question, answer, weight_group, count(*) AS observed FROM a GROUP BY ALL),
chi AS (
  SELECT question, any_value(n_rows) AS n_rows, any_value(k) AS k,
    sum(power(coalesce(observed, 0) - nx * ny / n_rows, 2) / (nx * ny / n_rows)) AS chi_square
  FROM x JOIN y USING (question) JOIN n USING (question) LEFT JOIN o USING (question, answer, weight_group) GROUP BY question),
v AS (SELECT question, n_rows, CASE WHEN k > 1 THEN sqrt(chi_square / (n_rows * (k - 1))) END AS cramers_v FROM chi)
SELECT *, CAST(row_number() OVER (ORDER BY cramers_v DESC NULLS LAST, question) AS INTEGER) AS strength_rank FROM v
"""
