"""Cross-check SQL of the request jobs, over the landed tables as views."""

from __future__ import annotations

from surveylens import spec
from surveylens.plans.features_sql import FEATURE_TABLE_SQL
from surveylens.plans.sql_text import case_map, in_list, is_nan, quote, utc_date
from surveylens.sources.tables import REQUEST_COLUMNS

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["received_at", "requested_at"] +
                   [c for c in REQUEST_COLUMNS if c not in ("request_id", "received_at", "requested_at")])


def _bad(name: str, rule: tuple) -> str:
    if rule[0] == "options":
        return f"({name} IS NULL OR NOT ({in_list(name, rule[1])}))"
    _, low, high, whole = rule
    x = f"CAST({name} AS DOUBLE)"
    cond = f"{x} IS NULL OR {is_nan(x)} OR {x} < {low} OR {x} > {high}"
    if whole:
        cond += f" OR {x} <> floor({x})"
    return f"COALESCE({cond}, true)"


_FAILING = "list_filter([" + ", ".join(
    f"CASE WHEN {_bad(n, r)} THEN {quote(n)} END" for n, r in spec.REQUEST_FIELDS) + "], lambda x: x IS NOT NULL)"

JUDGED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER}) AS _rn FROM score_requests) j
WHERE _rn = 1
"""

VALIDATED_SQL = f"""
SELECT *, len(failing_fields) = 0 AS is_valid FROM (
  SELECT *, {_FAILING} AS failing_fields FROM ({JUDGED_SQL}) j) v
"""

VALIDATE_REQUESTS_SQL = f"SELECT request_id, is_valid, failing_fields FROM ({VALIDATED_SQL}) v"


def _flag(c: str, codes: dict) -> str:
    return f"CAST({case_map(c, codes)} AS INTEGER)"


_DUMMIES = ",\n  ".join(
    f"CAST(transport = {quote(v)} AS INTEGER) AS {name}" for name, v in spec.FORM_TRANSPORT_DUMMIES)

REQUEST_FEATURES_SQL = f"""
SELECT request_id,
  {_flag('gender', spec.FORM_GENDER_CODES)} AS gender, age, height, weight,
  {_flag('family_history', spec.FORM_YES_NO_CODES)} AS family_history,
  {_flag('high_calorie_food', spec.FORM_YES_NO_CODES)} AS high_calorie_food,
  vegetables, main_meals,
  {_flag('snacking', spec.FORM_FREQUENCY_CODES)} AS snacking,
  {_flag('smoker', spec.FORM_YES_NO_CODES)} AS smoker,
  water,
  {_flag('tracks_calories', spec.FORM_YES_NO_CODES)} AS tracks_calories,
  activity, screen_time,
  {_flag('alcohol', spec.FORM_FREQUENCY_CODES)} AS alcohol,
  CASE WHEN height * height = 0 THEN NULL ELSE weight / (height * height) END AS bmi,
  {_DUMMIES}
FROM ({VALIDATED_SQL}) v WHERE is_valid
"""

_MEANS = "count(*) AS n_requests, avg(age) AS mean_age, avg(height) AS mean_height, " \
         "avg(weight) AS mean_weight, avg(bmi) AS mean_bmi"

REQUEST_MEANS_SQL = f"""
WITH f AS ({REQUEST_FEATURES_SQL})
SELECT 'all' AS segment, {_MEANS} FROM f
UNION ALL
SELECT CASE gender WHEN 1 THEN 'Masculino' ELSE 'Feminino' END AS segment, {_MEANS}
FROM f WHERE gender IS NOT NULL GROUP BY gender
"""

REQUEST_DAILY_VOLUME_SQL = f"""
WITH v AS ({VALIDATED_SQL}), r AS (SELECT request_id, count(*) AS n FROM score_requests GROUP BY request_id)
SELECT {utc_date('v.requested_at')} AS day, v.channel, count(*) AS n_requests,
  count(*) FILTER (WHERE v.is_valid) AS n_valid, CAST(sum(r.n) AS BIGINT) AS n_rows
FROM v JOIN r USING (request_id)
GROUP BY ALL
"""

REQUEST_VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATED_SQL}),
t AS (SELECT channel, count(*) AS n_requests FROM v GROUP BY channel),
f AS (SELECT channel, field_name, count(*) AS n_failing
      FROM (SELECT channel, unnest(failing_fields) AS field_name FROM v) u GROUP BY channel, field_name)
SELECT f.channel, f.field_name, f.n_failing, t.n_requests, f.n_failing / t.n_requests AS fail_share
FROM f JOIN t ON f.channel IS NOT DISTINCT FROM t.channel
"""

REQUEST_DRIFT_SQL = f"""
WITH s AS (SELECT * FROM ({FEATURE_TABLE_SQL}) f WHERE label IS NOT NULL), q AS ({REQUEST_FEATURES_SQL})
""" + " UNION ALL ".join(f"""
SELECT {quote(f)} AS feature, {i + 1} AS position, n_survey, n_requests, survey_mean, request_mean, survey_scale,
  CASE WHEN survey_scale > 0 THEN (request_mean - survey_mean) / survey_scale END AS drift
FROM (SELECT count({f}) AS n_survey, avg({f}) AS survey_mean,
        CASE WHEN min({f}) = max({f}) THEN 0.0 ELSE stddev_pop({f}) END AS survey_scale FROM s) a,
  (SELECT count({f}) AS n_requests, avg({f}) AS request_mean FROM q) b""" for i, f in enumerate(spec.FEATURE_ORDER))
