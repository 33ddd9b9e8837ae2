"""Jobs that start from CSV exports: dashboard, model and file audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.plans import exports, ingest, reports
from surveylens.plans.cleaning import clean_for_reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_shows_the_numbers_of_the_loaded_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = {(r["panel"], r["segment"], r["category"]): r for r in exports.dashboard_from_exports(spark, data_dir).collect()}
    loaded = clean_for_reports(ingest.ingest_survey_exports(spark, data_dir))
    overall = reports.overall(loaded).first()
    assert rows["overall", "all", "age"]["n_rows"] == overall["n_rows"]
    assert rows["overall", "all", "weight"]["value"] == pytest.approx(overall["mean_weight"])
    assert rows["overall", "all", "weight"]["display"] == f"{overall['mean_weight']:.1f} kg"
    shares = reports.level_gender_share(loaded).collect()
    assert {k[1:] for k in rows if k[0] == "level_gender"} == {(r["weight_level"], r["gender"]) for r in shares}
    for r in shares:
        shown = rows["level_gender", r["weight_level"], r["gender"]]
        assert (shown["n_rows"], shown["sort_rank"]) == (r["n_rows"], r["sort_rank"]) and shown["display"] == f"{r['share'] * 100:.1f}%"
    for r in reports.group_activity(loaded).collect():
        assert rows["group_activity", r["weight_group"], "activity"]["display"] == f"{r['mean_activity']:.2f}"


def test_equal_answers_share_a_side(spark, sf001):
    # Copies under another file name, made up for the test; -0.0 equals 0.0.
    survey = ingest.ingest_survey_exports(spark, sf001)
    copies = survey.withColumn("export_file", F.lit("copy")).withColumn("FAF", F.when(F.col("FAF") == 0, F.lit(-0.0)).otherwise(F.col("FAF")))
    sides = exports.split_by_answers(survey.unionByName(copies)).groupBy(*spec.SURVEY_ANSWER_COLUMNS).agg(F.countDistinct("is_test").alias("n"))
    assert sides.where("n <> 1").count() == 0


def test_train_from_exports(spark, sf001):
    row = exports.train_from_exports(spark, sf001).first()
    assert row["n_rows"] == ingest.ingest_survey_exports(spark, sf001).count()
    assert row["n_train"] + row["n_test"] + row["n_unlabelled"] == row["n_rows"]
    assert row["n_trees"] == 100 and row["n_features"] == 20 and row["accuracy"] > 0.6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_accounts_for_every_file(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    audit = exports.export_load_audit(spark, data_dir).collect()
    assert len({r["export_file"] for r in audit}) == len(audit)
    assert all(r["n_not_loaded"] >= 0 for r in audit)
    assert sum(r["n_loaded"] for r in audit) == ingest.ingest_survey_exports(spark, data_dir).count()
    missing = {r["export_file"] for r in ingest.missing_exports(spark, data_dir).collect()}
    assert {r["export_file"] for r in audit if r["announced"] and not r["arrived"]} == missing
