"""Margins of error, trailing reach, restated months, habit combinations and requests beside the survey, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from surveylens.plans import habits, reach, reports, representation, uncertainty
from surveylens.plans.cleaning import clean_for_reports
from surveylens.plans.features import feature_table


@pytest.fixture(scope="module")
def rows(spark, sf001):
    carry = ["response_id", "revision", "respondent_id", "campaign_id", "submitted_at", "received_at"]
    return clean_for_reports(spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")), carry=carry).collect()


def test_margins_equal_their_definition(spark, sf001, rows):
    def values(panel, segment, category):
        if panel in ("overall", "gender", "group_activity"):
            key = {"gender": "gender", "group_activity": "weight_group"}.get(panel)
            return [(r, r[category]) for r in rows if (key is None or r[key] == segment) and r[category] is not None]
        group, part = ("weight_level", "gender") if panel == "level_gender" else ("weight_group", "family_history")
        return [(r, float(r[part] == category)) for r in rows if r[group] == segment and r[part] is not None]

    got = uncertainty.dashboard_margins_of_error(spark, sf001).collect()
    assert len(got) == reports.survey_dashboard(spark, sf001).count()
    for g in got:
        people, x = defaultdict(float), values(g["panel"], g["segment"], g["category"])
        mean = sum(v for _, v in x) / len(x)
        for r, v in x:
            people[r["respondent_id"] or ("sheet", r["response_id"])] += v - mean
        margin = 1.96 * math.sqrt(sum(d * d for d in people.values())) / len(x)
        assert (g["n_values"], g["n_people"]) == (len(x), len(people))
        assert g["value"] == pytest.approx(mean) and g["margin"] == pytest.approx(margin) and g["high"] == pytest.approx(mean + margin)


def test_rows_delivered_twice_change_no_margin(spark, sf001):
    raw = clean_for_reports(spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")), carry=["respondent_id"])
    once, twice = ({(r["panel"], r["segment"], r["category"]): r["margin"] for r in uncertainty.panel_margins(t, F.col("respondent_id")).collect()}
                   for t in (raw, raw.unionByName(raw)))
    assert once.keys() == twice.keys() and all(twice[k] == pytest.approx(m) for k, m in once.items())


def test_more_rows_are_spread_over_more_tasks(spark, sf001, monkeypatch, capsys):
    monkeypatch.setattr(uncertainty, "ROWS_PER_TASK", 50)
    n = -(-spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")).count() // 50)
    uncertainty.dashboard_margins_of_error(spark, sf001).explain()
    assert n > 8 and f", {n}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_trailing_reach_stays_within_its_error(spark, sf001, rows):
    by_day = defaultdict(list)
    for r in rows:
        if r["submitted_at"]:
            by_day[r["campaign_id"], r["submitted_at"].date()].append(r)
    got = reach.campaign_trailing_reach(spark, sf001).collect()
    assert {(g["campaign_id"], g["day"]) for g in got} == set(by_day)
    for g in got:
        period = [r for back in range(28) for r in by_day.get((g["campaign_id"], g["day"] - dt.timedelta(back)), [])]
        people = len({r["respondent_id"] for r in period} - {None})
        assert g["n_rows"] == len(period) and abs(g["approx_people"] - people) <= max(2, 0.1 * people)
        bmi = sorted(r["bmi"] for r in period if r["bmi"] is not None)
        if bmi:
            places = [i for i, b in enumerate(bmi, 1) if b == g["approx_median_bmi"]]
            assert min(abs(p - len(bmi) / 2) for p in places) <= 1 + 0.02 * len(bmi)
        else:
            assert g["approx_median_bmi"] is None


def test_combinations_beat_all_their_parts(spark, sf001):
    answers, questions = reports.habit_answers(spark.read.parquet(os.path.join(sf001, "survey_responses.parquet")))
    held = [({f"{q}={r[q]}" for q in questions if r[q] is not None}, r["weight_group"] == "Obesidade") for r in answers.collect() if r["weight_group"]]
    tally = defaultdict(lambda: [0, 0])
    for items, obese in held:
        for size in (1, 2, 3):
            for s in combinations(sorted(items), size):
                tally[s][0] += 1
                tally[s][1] += obese
    share = {s: hit / n for s, (n, hit) in tally.items() if n * 100 >= len(held)}
    want = {"; ".join(s): (len(s), tally[s][0], v) for s, v in share.items() if len(s) > 1 and all(v > share[p] for k in range(1, len(s)) for p in combinations(s, k))}
    got = {r["combination"]: (r["n_answers"], r["n_rows"], r["obesity_share"]) for r in habits.obesity_habit_combinations(spark, sf001).collect()}
    assert got == want and len(want) > 50


def test_a_constant_measure_leaves_no_distance(spark):
    table = spark.createDataFrame([(float(i), float(i * i), 1.0) for i in range(9)], "a double, b double, c double")
    assert representation.mahalanobis(table, ["a", "b"]) is not None
    assert representation.mahalanobis(table, ["a", "c"]) is None and representation.mahalanobis(table.limit(0), ["a"]) is None


def test_kth_largest(spark):
    values = [1.0] * 3000 + [float(i % 977) ** 3 for i in range(20_000)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 20, 5000, len(values)):
        assert representation.kth_largest(table, "x", k) == sorted(values, reverse=True)[k - 1]
