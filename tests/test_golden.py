"""Nine hand-written survey rows with known report results, including rounding ties."""

from __future__ import annotations

import pytest

from surveylens.plans import reports
from surveylens.plans.cleaning import clean_for_model, clean_for_reports

# Made-up survey answers for the test; values sit on rounding ties on purpose.
GOLDEN = """\
1,Female,20.5,1.70,50.0,no,no,2.5,3.0,Frequently,no,2.0,yes,2.5,0.5,no,Walking,Insufficient_Weight
2,Female,21.5,1.60,56.25,yes,no,2.0,3.5,Sometimes,no,1.5,no,1.5,1.0,Sometimes,Public_Transportation,Normal_Weight
3,Male,23.0,1.80,72.0,no,yes,3.0,3.0,Always,yes,2.5,no,3.0,1.5,Frequently,Bike,Normal_Weight
4,Male,27.0,1.75,80.0,yes,yes,1.5,1.0,Sometimes,no,2.0,no,1.0,0.0,Always,Motorbike,Overweight_Level_I
5,Female,35.0,1.625,75.0,no,yes,2.0,2.5,no,no,1.0,no,0.5,0.0,Sometimes,Automobile,Overweight_Level_II
6,Male,41.0,1.70,95.75,yes,yes,2.0,3.0,Sometimes,no,3.0,no,1.0,2.0,no,Automobile,Obesity_Type_I
7,Male,30.0,1.80,120.0,yes,yes,1.0,3.0,Sometimes,no,2.0,no,0.0,1.0,Sometimes,Public_Transportation,Obesity_Type_II
8,Female,26.0,1.60,110.0,yes,yes,3.0,3.0,Sometimes,no,2.0,no,0.0,1.0,Sometimes,Public_Transportation,Obesity_Type_III
9,Male,19.0,1.875,80.0,no,no,2.0,4.0,Frequently,no,3.0,yes,2.0,0.0,no,Walking,Normal_Weight
"""

SCHEMA = ("response_id long, Gender string, Age double, Height double, Weight double, family_history string, "
          "FAVC string, FCVC double, NCP double, CAEC string, SMOKE string, CH2O double, SCC string, FAF double, "
          "TUE double, CALC string, MTRANS string, Obesity string")


def _parse(v, typ):
    return float(v) if typ == "double" else int(v) if typ == "long" else v


@pytest.fixture(scope="module")
def golden(spark):
    types = [f.split()[1] for f in SCHEMA.split(", ")]
    rows = [tuple(_parse(v, t) for v, t in zip(line.split(","), types)) for line in GOLDEN.strip().splitlines()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def report(golden):
    return clean_for_reports(golden, carry=["response_id"])


def test_report_rows(report):
    got = {r["response_id"]: r for r in report.collect()}
    expected = {1: (20, 1.70, 50.0, 2, 17.3010, "Peso Abaixo"), 2: (22, 1.60, 56.2, 2, 21.9531, "Peso Normal"),
                5: (35, 1.62, 75.0, 0, 28.5780, "Sobrepeso"), 6: (41, 1.70, 95.8, 1, 33.1488, "Obesidade"),
                9: (19, 1.88, 80.0, 2, 22.6347, "Peso Normal")}
    for rid, (age, height, weight, activity, bmi, group) in expected.items():
        r = got[rid]
        assert (r["age"], r["height"], r["weight"], r["activity"], r["weight_group"]) == (
            age, height, weight, activity, group)
        assert r["bmi"] == pytest.approx(bmi, abs=1e-4)
    assert got[1]["vegetables"] == 2.5 and got[1]["weight_level"] == "Peso Abaixo"


def test_model_profile_differs(golden):
    row = clean_for_model(golden).where("height = 1.7 and weight = 50.0").first()
    assert row["vegetables"] == 2 and row["label"] == "Peso Insuficiente"


def test_means(report):
    all_row = reports.overall(report).first()
    assert (all_row["mean_age"], all_row["mean_height"], all_row["mean_weight"], all_row["mean_bmi"]) == \
        pytest.approx((27.0, 1.7167, 82.1111, 27.9962), abs=1e-4)
    by = {r["gender"]: r for r in reports.by_gender(report).collect()}
    assert (by["Feminino"]["mean_age"], by["Feminino"]["mean_height"], by["Feminino"]["mean_weight"]) == \
        pytest.approx((25.75, 1.63, 72.8), abs=1e-4)
    assert by["Masculino"]["mean_bmi"] == pytest.approx(28.2330, abs=1e-4)


def test_gender_share(report):
    got = [(r["weight_level"], r["gender"], r["n_rows"], round(r["share"], 4))
           for r in reports.level_gender_share(report).collect()]
    assert got == [("Peso Abaixo", "Feminino", 1, 1.0), ("Peso Normal", "Feminino", 1, 0.3333),
                   ("Peso Normal", "Masculino", 2, 0.6667), ("Sobrepeso I", "Masculino", 1, 1.0),
                   ("Sobrepeso II", "Feminino", 1, 1.0), ("Obesidade I", "Masculino", 1, 1.0),
                   ("Obesidade II", "Masculino", 1, 1.0), ("Obesidade III", "Feminino", 1, 1.0)]


def test_history_share_and_activity(report):
    got = [(r["weight_group"], r["family_history"], r["n_rows"], round(r["share"], 4))
           for r in reports.group_history_share(report).collect()]
    assert got == [("Peso Abaixo", "Não", 1, 1.0), ("Peso Normal", "Não", 2, 0.6667),
                   ("Peso Normal", "Sim", 1, 0.3333), ("Sobrepeso", "Não", 1, 0.5),
                   ("Sobrepeso", "Sim", 1, 0.5), ("Obesidade", "Sim", 3, 1.0)]
    act = [(r["weight_group"], round(r["mean_activity"], 4)) for r in reports.group_activity(report).collect()]
    assert act == [("Peso Abaixo", 2.0), ("Peso Normal", 2.3333), ("Sobrepeso", 0.5), ("Obesidade", 0.3333)]


def test_unlisted_values_and_zero_height(spark):
    rows = [(1, "Other", 30.0, 0.0, 70.0, "yes", "no", 2.0, 3.0, "Rarely", "no", 2.0, "no", 1.0, 1.0, "yes",
             "Scooter", "Normal_Weight")]
    df = spark.createDataFrame(rows, SCHEMA)
    r = clean_for_reports(df).first()
    assert r["gender"] is None and r["bmi"] is None and r["snacking"] == "Rarely" and r["transport"] == "Scooter"
    m = clean_for_model(df).first()
    assert m["alcohol"] == 0 and m["snacking"] == 0
    assert [m[c] for c in ("transport_bike", "transport_motorbike", "transport_public_transportation",
                           "transport_walking")] == [0, 0, 0, 0]


def test_summary_text(spark):
    means = spark.createDataFrame([("all", 24.5, 1.625, 72.25, 27.05)],
                                  "segment string, mean_age double, mean_height double, mean_weight double, "
                                  "mean_bmi double")
    r = reports.mean_cards(means).first()
    assert r["age_text"] == "24 anos" and r["height_text"] == "1.62 m" and r["weight_text"] == "72.2 kg"


def test_rounding_ties(spark):
    from pyspark.sql import functions as F
    from surveylens.functions import round_half_even

    df = spark.createDataFrame([(1.015,), (1.245,), (72.35,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:2] == [1.01, 1.25]
