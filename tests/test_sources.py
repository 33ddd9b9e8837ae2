"""The header-bound CSV reader: column order, missing-value tokens, quoting and missing files."""

from __future__ import annotations

import os

import pytest

from surveylens.sources import read_survey_csv
from surveylens.sources.tables import MissingColumnsError

# Made-up survey export for the test: columns reordered, an id column, NA tokens and a quoted comma.
CSV = """\
Obesity,id,Age,Gender,Height,Weight,family_history,FAVC,FCVC,NCP,CAEC,SMOKE,CH2O,SCC,FAF,TUE,CALC,MTRANS
Normal_Weight,1,21,Female,1.62,64.0,yes,no,2,3,Sometimes,no,2,no,0,1,no,Public_Transportation
Obesity_Type_I,2,NA,Male,1.80,NaN,no,yes,3,3,"Some,times",no,2,no,1,0,Sometimes,Automobile
Overweight_Level_I,3,35,N/A,1.75,80.5,yes,yes,2.5,1,#N/A,no,,no,2,1,Always,Walking
"""


def test_binds_by_name_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    rows = {r["id"]: r for r in read_survey_csv(spark, path).collect()}
    assert rows["1"]["Gender"] == "Female" and rows["1"]["Age"] == 21.0 and rows["1"]["Obesity"] == "Normal_Weight"
    assert rows["2"]["Age"] is None and rows["2"]["Weight"] is None and rows["2"]["CAEC"] == "Some,times"
    assert rows["3"]["Gender"] is None and rows["3"]["CAEC"] is None and rows["3"]["CH2O"] is None


def test_missing_file_names_the_path(spark, scratch):
    path = os.path.join(scratch, "absent.csv")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_survey_csv(spark, path)


def test_missing_column_is_reported(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Gender,Age\nMale,20\n")
    with pytest.raises(MissingColumnsError, match="Height"):
        read_survey_csv(spark, path)


def test_path_exists_takes_glob_patterns(spark, sf001):
    from surveylens.session import path_exists

    assert path_exists(spark, f"{sf001}/survey_*.parquet") and path_exists(spark, f"file:{sf001}")
    assert not path_exists(spark, f"{sf001}/nothing_*.parquet") and not path_exists(spark, f"{sf001}/nothing")
