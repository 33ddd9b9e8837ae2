"""Texts that repeat themselves, for the scans that look for places: results against brute force, and bounded work."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from surveylens.llm import decontaminate, licenses


def stand(places):
    """Overlaps resolved one place after the other, by the definition."""
    left, out = list(places), []
    while left:
        free = [p for p in left if not any(q[0] <= p[0] and q[1] >= p[1] and q[1] - q[0] > p[1] - p[0] for q in left)]
        best = min(free, key=lambda p: (p[2], p))
        out.append(best)
        left = [q for q in left if q[1] < best[0] or q[0] > best[1]]
    return sorted(out)


def test_overlapping_notices_equal_brute_force(spark):
    rng = random.Random(6)
    cases = [[(a := rng.randrange(30), a + rng.randrange(6), rank, f"r{rank}") for rank in rng.sample(range(40), rng.randrange(0, 14))] for _ in range(400)]
    # A holds B, an earlier rule C beats A: B stands again.
    cases.append([(0, 5, 7, "A"), (0, 2, 9, "B"), (4, 8, 1, "C")])
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "id int, places array<struct<first:int,last:int,rank:int,label:string>>")
    got = {r["id"]: sorted(tuple(p) for p in r["stand"]) for r in table.select("id", licenses._standing(F.col("places")).alias("stand")).collect()}
    assert got == {i: stand(c) for i, c in enumerate(cases)}
    assert [p[3] for p in got[400]] == ["B", "C"]


def test_very_many_notices_in_one_text(spark):
    text = "this work is licensed under the apache license version 2.0 and cc by, thank you. " * 20_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    row = licenses.scan_licenses(docs).select(F.size("base_places"), F.size("notices"), F.element_at("base_places", -1)["first"]).first()
    assert row[0] == 20_000 and row[1] >= 20_000 and row[2] == 16 * 19_999 + 12
    assert time.monotonic() - begun < 60


def test_all_alignments_of_repeated_words_are_found():
    """Every alignment that shares a seed is met, also in texts with one, two or three words repeated in turn."""
    rng = random.Random(3)
    for _ in range(200):
        def words(n):
            beat = [rng.choice("ab") for _ in range(rng.randrange(1, 4))]
            return np.array([ord(beat[i % len(beat)] if rng.random() < 0.9 else rng.choice("abc")) for i in range(n)], np.uint64)

        item, text = words(rng.randrange(1, 30)), words(rng.randrange(1, 40))
        at, hits = np.arange(len(item)), np.arange(len(text))
        gap = decontaminate._gaps(item, np.zeros(len(item)), at)
        order = np.lexsort((gap, item))
        token, here = decontaminate._meetings(item[order], gap[order], at[order], text, decontaminate._gaps(text, np.zeros(len(text)), hits), hits)
        assert (item[token] == text[here]).all()
        assert set((here - token).tolist()) == {j - i for i in range(len(item)) for j in range(len(text)) if item[i] == text[j]}


def test_number_tables_take_little_time():
    index = decontaminate.SeedIndex.of(["zeros"], pa.array(["0 " * 2000]))
    begun = time.monotonic()
    found = index.leaks(pa.array(["0 " * 50_000, "1 " * 50_000]))
    assert [[x["agreed"] for x in f] for f in found] == [[2000], []]
    assert time.monotonic() - begun < 20
