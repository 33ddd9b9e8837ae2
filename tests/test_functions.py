"""Column functions: UTC buckets under any session time zone, display text, severity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveylens.functions import fixed_text, severity_tag
from surveylens.plans import reports


@pytest.fixture()
def sao_paulo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_monthly_share_same_in_any_zone(spark, sf001):
    utc = sorted(map(tuple, reports.monthly_level_share(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = sorted(map(tuple, reports.monthly_level_share(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo


def test_fixed_text_rounds_binary_value_half_even(spark):
    df = spark.createDataFrame([(24.5,), (25.5,), (99.05,), (1234.5,), (None,)], "x double")
    got = [r[0] for r in df.select(fixed_text(F.col("x"), 0, " anos")).collect()]
    assert got == ["24 anos", "26 anos", "99 anos", "1234 anos", None]
    pct = spark.createDataFrame([(0.9905,)], "x double").select(fixed_text(F.col("x") * 100.0, 2, "%")).first()[0]
    assert pct == f"{0.9905 * 100.0:.2f}%"


def test_severity_first_match_wins(spark):
    labels = ["Obesidade II", "Sobrepeso I", "Peso Insuficiente", "Peso Normal", None]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    assert [r[0] for r in df.select(severity_tag(F.col("label"))).collect()] == [
        "red", "orange", "#555555", "green", None]
