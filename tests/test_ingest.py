"""Export ingest checked against Python's csv module over every line of the test tables."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from surveylens import spec
from surveylens.plans import ingest


def _expected(data_dir):
    lines = pq.read_table(os.path.join(data_dir, "survey_csv_lines.parquet")).to_pylist()
    manifest = pq.read_table(os.path.join(data_dir, "export_manifest.parquet")).to_pylist()
    announced = {m["export_file"] for m in manifest}
    by_file = {}
    for r in lines:
        if r["export_file"] in announced:
            by_file.setdefault(r["export_file"], []).append((r["line_no"], r["line"]))
    rows, bad = {}, {}
    for f, ls in by_file.items():
        ls.sort()
        text = {n: line[:-1] if line.endswith("\r") else line for n, line in ls}
        if 1 not in text:
            continue
        header = next(csv.reader([text[1].lstrip("\ufeff")]))
        ok = all(c in header for c in spec.SURVEY_ANSWER_COLUMNS)
        if not ok:
            bad[(f, 1)] = ("bad_header", len(header))
        for n, line in text.items():
            if n == 1 or line.strip() == "":
                continue
            fields = next(csv.reader([line]))
            if not ok:
                bad[(f, n)] = ("bad_header", len(fields))
                continue
            if len(fields) != len(header):
                bad[(f, n)] = ("too_few_fields" if len(fields) < len(header) else "too_many_fields", len(fields))
                continue
            rec = {}
            for c in spec.SURVEY_ANSWER_COLUMNS:
                v = fields[header.index(c)]
                v = None if v in spec.MISSING_TOKENS else v
                if c in spec.SURVEY_NUMERIC_COLUMNS and v is not None:
                    try:
                        v = float(v)
                        v = None if v != v else v
                    except ValueError:
                        v = None
                rec[c] = v
            rows[(f, n)] = rec
    missing = announced - {r["export_file"] for r in lines}
    return rows, bad, missing


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows, bad, missing = _expected(data_dir)
    result = ingest._parse(spark, data_dir)
    got = {(r["export_file"], r["line_no"]): r.asDict() for r in result.survey.collect()}
    assert set(got) == set(rows)
    for key, rec in rows.items():
        for c, v in rec.items():
            assert got[key][c] == v, (key, c, got[key][c], v)
    got_bad = {(r["export_file"], r["line_no"]): (r["reason"], r["n_fields"]) for r in result.quarantine.collect()}
    assert got_bad == bad
    assert {r["export_file"] for r in result.missing.collect()} == missing


def test_quoted_fields(spark):
    # Made-up export lines for the test.
    df = spark.createDataFrame([('a,"b,c","d""e",,"",NA',), (",,",), ('x',)], "line string")
    got = [r[0] for r in df.select(ingest.fields_of(df["line"])).collect()]
    assert got == [["a", "b,c", 'd"e', "", "", "NA"], ["", "", ""], ["x"]]


def test_odd_export_lines(spark):
    """Made-up exports: a header without all columns, a file without line 1, and values that only look like numbers."""
    header = ",".join(spec.SURVEY_ANSWER_COLUMNS)
    age, transport = (spec.SURVEY_ANSWER_COLUMNS.index(c) for c in ("Age", "MTRANS"))

    def line(number, text):
        values = ["x"] * len(spec.SURVEY_ANSWER_COLUMNS)
        values[age], values[transport] = number, text
        return ",".join(values)

    lines = [("good", 1, header), ("good", 2, line("25f", '"a\u2028b"')), ("good", 3, line("2.5e1", '"a\rb\u0085"')), ("good", 4, line("21", "Walk")),
             ("bad", 1, "Age,Height"), ("bad", 2, "1,2"), ("headless", 2, line("1", "a"))]
    manifest = spark.createDataFrame([(f, 1, None, "v") for f in ("good", "bad", "headless", "gone")],
                                     "export_file string, campaign_id long, exported_at timestamp, exporter_version string")
    result = ingest.parse_exports(manifest, spark.createDataFrame(lines, "export_file string, line_no long, line string"))
    assert {(r["line_no"], r["Age"], r["MTRANS"]) for r in result.survey.collect()} == {
        (2, None, "a\u2028b"), (3, 25.0, "a\rb\u0085"), (4, 21.0, "Walk")}
    assert {(r["export_file"], r["line_no"], r["reason"]) for r in result.quarantine.collect()} == {
        ("bad", 1, "bad_header"), ("bad", 2, "bad_header"), ("headless", 2, "bad_header")}
    assert [r["export_file"] for r in result.missing.collect()] == ["gone"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_transport_uses_the_learned_vocabulary(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    stored = pq.read_table(os.path.join(data_dir, "survey_responses.parquet"), columns=["MTRANS"])["MTRANS"].to_pylist()
    vocabulary = sorted({v for v in stored if v is not None}, key=lambda v: v.encode())
    want = {}
    for key, row in _expected(data_dir)[0].items():
        v = row["MTRANS"]
        want[key] = (v, v in vocabulary, f"Transporte_{v}" if v in vocabulary[1:] else None, len(vocabulary) - 1)
    got = {(r[0], r[1]): tuple(r)[2:] for r in ingest.encode_exported_transport(spark, data_dir).collect()}
    assert got == want
