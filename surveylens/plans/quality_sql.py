"""Cross-check SQL of the data-quality and revision jobs, over the landed tables as views."""

from __future__ import annotations

from surveylens import spec
from surveylens.plans.reports_sql import REPORT_ROWS_SQL, _LEVEL_RANK
from surveylens.plans.sql_text import in_list, is_nan, quote

UNLISTED_CATEGORY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {quote(c)} AS column_name, {c} AS raw_value, count(*) AS n_rows FROM survey_responses "
    f"WHERE {c} IS NOT NULL AND NOT ({in_list(c, values)}) GROUP BY {c}"
    for c, values in spec.CATEGORY_CODE_LISTS)

_DOUBLES = set(spec.SURVEY_NUMERIC_COLUMNS)
_ALL = spec.SURVEY_META_COLUMNS + spec.SURVEY_ANSWER_COLUMNS

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {quote(c)} AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {is_nan(c)}) AS n_nan, " if c in _DOUBLES else "CAST(0 AS BIGINT) AS n_nan, ")
    + f"(count(*) FILTER (WHERE {c} IS NULL) + "
    + (f"count(*) FILTER (WHERE {is_nan(c)})" if c in _DOUBLES else "0")
    + ") / count(*) AS missing_share FROM survey_responses"
    for c in _ALL)

REPEATED_RESPONSE_ROWS_SQL = f"""
SELECT response_id, CAST(sum(n) AS BIGINT) AS n_rows, count(DISTINCT revision) AS n_versions,
  CAST(sum(n) - count(*) AS BIGINT) AS n_exact_repeats, max(revision) AS latest_revision
FROM (SELECT {', '.join(_ALL)}, count(*) AS n FROM survey_responses GROUP BY ALL) d
GROUP BY response_id HAVING sum(n) > 1
"""

_OUT_OF_RANGE = ", ".join(
    f"CASE WHEN {n} IS NOT NULL AND ({n} < {lo} OR {n} > {hi}) THEN {quote(n)} END" for n, lo, hi in spec.FORM_LIMITS)

OUT_OF_FORM_RANGE_RESPONSES_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), f AS (
  SELECT response_id, revision, list_filter([{_OUT_OF_RANGE}], lambda x: x IS NOT NULL) AS failing_fields FROM r)
SELECT * FROM f WHERE len(failing_fields) > 0
"""

_CURRENT = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY revision DESC) AS _rn FROM survey_responses) c
WHERE _rn = 1
"""

MERGE_SURVEY_REVISIONS_SQL = f"SELECT {', '.join(_ALL)} FROM ({_CURRENT}) m"

CURRENT_GENDER_SHARE_BY_LEVEL_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL.replace('FROM survey_responses', f'FROM ({_CURRENT}) cur')}), c AS (
  SELECT weight_level, gender, count(*) AS n_rows FROM r
  WHERE weight_level IS NOT NULL AND gender IS NOT NULL GROUP BY weight_level, gender)
SELECT weight_level, gender, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY weight_level) AS share,
  {_LEVEL_RANK} AS sort_rank
FROM c
"""

RESPONDENT_REPEAT_COUNTS_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL.replace('FROM survey_responses', f'FROM ({_CURRENT}) cur')}),
k AS (SELECT respondent_id, weight_level,
        row_number() OVER (PARTITION BY respondent_id ORDER BY submitted_at ASC NULLS LAST, response_id ASC) AS a,
        row_number() OVER (PARTITION BY respondent_id ORDER BY submitted_at DESC NULLS FIRST, response_id DESC) AS b,
        count(*) OVER (PARTITION BY respondent_id) AS n
      FROM r WHERE respondent_id IS NOT NULL)
SELECT respondent_id, max(n) AS n_responses, max(weight_level) FILTER (WHERE a = 1) AS first_level,
  max(weight_level) FILTER (WHERE b = 1) AS last_level
FROM k WHERE n >= 2 GROUP BY respondent_id
"""

_BAND = ("CASE WHEN bmi < 18.5 THEN 'Peso Abaixo' WHEN bmi < 25.0 THEN 'Peso Normal' WHEN bmi < 30.0 THEN 'Sobrepeso' "
         "WHEN bmi < 35.0 THEN 'Obesidade I' WHEN bmi < 40.0 THEN 'Obesidade II' ELSE 'Obesidade III' END")

LABEL_BMI_DISAGREEMENT_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}), c AS (
  SELECT campaign_id,
    (CASE WHEN weight_group = 'Obesidade' THEN weight_level ELSE weight_group END) <> {_BAND} AS disagrees
  FROM r WHERE weight_level IS NOT NULL AND bmi IS NOT NULL)
SELECT campaign_id, count(*) AS n_rows, count(*) FILTER (WHERE disagrees) AS n_disagree,
  count(*) FILTER (WHERE disagrees) / count(*) AS disagree_share
FROM c GROUP BY campaign_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (SELECT campaign_id, (epoch_us(received_at) - epoch_us(submitted_at)) / 86400000000.0 AS delay_days
           FROM survey_responses)
SELECT campaign_id, count(*) AS n_rows, count(delay_days) AS n_submitted,
  count(*) FILTER (WHERE delay_days > 1) AS n_after_1_day, count(*) FILTER (WHERE delay_days > 7) AS n_after_7_days,
  count(*) FILTER (WHERE delay_days > 30) AS n_after_30_days, max(delay_days) AS max_delay_days
FROM d GROUP BY campaign_id
"""

LEVEL_TRANSITIONS_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL.replace('FROM survey_responses', f'FROM ({_CURRENT}) cur')}),
s AS (SELECT weight_level AS from_level,
        lead(weight_level) OVER (PARTITION BY respondent_id ORDER BY submitted_at, response_id) AS to_level
      FROM r WHERE respondent_id IS NOT NULL AND submitted_at IS NOT NULL AND weight_level IS NOT NULL),
c AS (SELECT from_level, to_level, count(*) AS n_steps FROM s WHERE to_level IS NOT NULL GROUP BY ALL)
SELECT *, n_steps / sum(n_steps) OVER (PARTITION BY from_level) AS share,
  {_LEVEL_RANK.replace('weight_level', 'from_level')} AS from_rank, {_LEVEL_RANK.replace('weight_level', 'to_level')} AS to_rank
FROM c
"""
