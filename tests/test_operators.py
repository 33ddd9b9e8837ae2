"""Operators against brute force, with one key holding a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from surveylens.operators import first_received, latest_per_key, share_within
from surveylens.operators.ranking import global_rank


def _rows(n_hot=400, n_other=800, seed=5):
    rng = random.Random(seed)
    rows = [(1, rng.randint(0, 5), rng.choice("abc"), rng.random()) for _ in range(n_hot)]
    rows += [(rng.randint(2, 200), rng.randint(0, 5), rng.choice("abc"), rng.random()) for _ in range(n_other)]
    return rows


def test_latest_per_key_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, rev int, tag string, x double").repartition(7)
    got = {r["k"]: (r["rev"], r["tag"], r["x"]) for r in latest_per_key(df, "k", "rev").collect()}
    want = {}
    for k, rev, tag, x in rows:
        if k not in want or (rev, tag, x) > want[k]:
            want[k] = (rev, tag, x)
    assert got == want


def test_first_received_with_counts(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, rev int, tag string, x double").repartition(5)
    got = {r["k"]: (r["x"], r["n"]) for r in first_received(df, "k", ["x"], count_as="n").collect()}
    for k in {r[0] for r in rows}:
        xs = [r[3] for r in rows if r[0] == k]
        assert got[k] == (min(xs), len(xs))


def test_share_within_drops_null_keys(spark):
    rows = [("a", "x"), ("a", "y"), ("a", None), (None, "x"), ("b", "x")]
    got = {(r["g"], r["p"]): r["share"] for r in share_within(
        spark.createDataFrame(rows, "g string, p string"), ["g"], ["p"]).collect()}
    assert got == {("a", "x"): 0.5, ("a", "y"): 0.5, ("b", "x"): 1.0}


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(11)
    # Made-up category text, including blanks, case variants and accented letters.
    values = list({"".join(rng.choice("aBcÚé _-") for _ in range(rng.randint(1, 12))) for _ in range(500)})
    df = spark.createDataFrame([(v,) for v in values], "category string")
    got = {r["category"]: r["position"] for r in global_rank(df, "category", partitions=6).collect()}
    ordered = sorted(values, key=lambda v: v.encode("utf-8"))
    assert got == {v: i + 1 for i, v in enumerate(ordered)}
    assert df.where(F.col("category").isNull()).count() == 0
