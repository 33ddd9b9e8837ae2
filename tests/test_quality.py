"""Quality, revision and approximate jobs: cross-check SQL where exact, brute force where approximate."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from surveylens.plans import approx, quality


def _exact_rank_ok(values, value, p, n, tol):
    below = sum(1 for v in values if v < value)
    upto = sum(1 for v in values if v <= value)
    target = p * n
    return value in values and below - tol <= target <= upto + tol


def test_quartiles_within_rank_error(spark, sf01):
    from surveylens.plans.cleaning import clean_for_reports
    from surveylens.sources import survey_responses

    got = approx.approx_bmi_quartiles_by_group(spark, sf01).collect()
    report = clean_for_reports(survey_responses(spark, sf01), columns=["weight_group", "bmi"])
    for row in got:
        values = sorted(r["bmi"] for r in report.where(
            (F.col("weight_group") == row["weight_group"]) & F.col("bmi").isNotNull()).collect())
        assert len(values) == row["n_rows"]
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _exact_rank_ok(values, row[name], p, len(values), 0.01 * len(values))


def test_distinct_respondents_within_five_percent(spark, sf01):
    got = {r["campaign_id"]: r for r in approx.approx_distinct_respondents_by_campaign(spark, sf01).collect()}
    exact = (spark.read.parquet(os.path.join(sf01, "survey_responses.parquet")).groupBy("campaign_id")
             .agg(F.count_distinct("respondent_id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    for r in exact:
        assert got[r["campaign_id"]]["n_rows"] == r["n"]
        assert abs(got[r["campaign_id"]]["approx_respondents"] - r["d"]) <= 0.05 * r["d"]


def test_frequent_unlisted_bounds_against_exact(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(data_dir, "survey_responses.parquet"))
    n = raw.count()
    # A small counter budget forces many Misra-Gries reductions on purpose.
    got = {(r["column_name"], r["raw_value"]): r["approx_rows"]
           for r in approx.frequent_unlisted(raw.repartition(5), counters=50, error_share=0.0005).collect()}
    exact = {(r["column_name"], r["raw_value"]): r["n_rows"]
             for r in quality.unlisted_category_counts(spark, data_dir).collect()}
    slack = 5 * n / 51
    for key, count in exact.items():
        if count >= 0.0005 * n + slack:
            assert key in got
    for key, est in got.items():
        assert exact[key] - slack <= est <= exact[key]


def test_sampled_share_close_to_full(spark, sf01):
    full = {(r["weight_level"], r["gender"]): r["share"]
            for r in approx.sampled_gender_share_by_level(spark, sf01, fraction=1.0).collect()}
    got = approx.sampled_gender_share_by_level(spark, sf01).collect()
    again = approx.sampled_gender_share_by_level(spark, sf01).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    per_level = {}
    for r in got:
        per_level[r["weight_level"]] = per_level.get(r["weight_level"], 0) + r["n_sampled"]
    for r in got:
        m = per_level[r["weight_level"]]
        assert abs(r["share"] - full[(r["weight_level"], r["gender"])]) <= 4 * math.sqrt(0.25 / m)
