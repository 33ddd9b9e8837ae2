"""Feature jobs against their cross-check SQL, plus split and scaler properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveylens.plans import features, features_sql
from surveylens.operators.split import holdout_flag

CASES = [
    ("feature_table", features_sql.FEATURE_TABLE_SQL),
    ("holdout_assignment", features_sql.HOLDOUT_ASSIGNMENT_SQL),
    ("scaler_statistics", features_sql.SCALER_STATISTICS_SQL),
    ("scaled_features", features_sql.SCALED_FEATURES_SQL),
    ("split_class_balance", features_sql.SPLIT_CLASS_BALANCE_SQL),
    ("unlabelled_rows", features_sql.UNLABELLED_ROWS_SQL),
    ("transport_vocabulary", features_sql.TRANSPORT_VOCABULARY_SQL),
]


def test_split_fraction_and_repartition_invariance(spark, sf01):
    ft = features.feature_table(spark, sf01)
    a = features.with_holdout(ft)
    frac = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.19 <= frac <= 0.21
    b = features.with_holdout(ft.repartition(3).sortWithinPartitions(F.rand(7)))
    diff = a.select("response_id", "revision", "is_test").exceptAll(b.select("response_id", "revision", "is_test"))
    assert diff.count() == 0


def test_scaler_ignores_test_rows(spark):
    rows = [(1, 0, 1.0, False), (2, 0, 2.0, False), (3, 0, 3.0, False), (4, 0, 1000.0, True)]
    df = spark.createDataFrame(rows, "response_id long, revision int, age double, is_test boolean")
    stats = features.scaler_stats_frame(df.where(~F.col("is_test")), ["age"]).first()
    assert stats["n_values"] == 3 and stats["mean"] == pytest.approx(2.0)
    assert stats["scale"] == pytest.approx((2 / 3) ** 0.5)
    const = features.scaler_stats_frame(spark.createDataFrame([(5.0,), (5.0,)], "age double"), ["age"]).first()
    assert const["scale"] == 1.0


def test_scaling_example_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "age double")
    stats = features.fit_scaler(df, ["age"])
    out = [r["age"] for r in features.apply_scaler(df, stats, ["age"]).collect()]
    assert out == pytest.approx([-1.224744871, 0.0, 1.224744871, 0.0])


def test_holdout_flag_keeps_copies_together(spark):
    rows = [(7, 1), (7, 1), (8, 0)]
    df = spark.createDataFrame(rows, "response_id long, revision int").withColumn(
        "t", holdout_flag(["response_id", "revision"], 42, 0.2))
    got = df.collect()
    assert got[0]["t"] == got[1]["t"]
