"""Importance resampling against plain Python counting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from surveylens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, score double, rank int, key string, buckets int"


def buckets(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(text)
    return found, [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def made_up_texts():
    """Made-up texts: prose, copies, odd separators, letters beyond ASCII, null, empty, and a very long one."""
    rng = random.Random(4)
    prose = [" ".join(rng.choice(["The", "cat", "é1", "sat", "on", "Mat", "no"]) + rng.choice(["", ",", "\n", "--"]) for _ in range(rng.randrange(5, 90)))
             for _ in range(60)]
    return prose + [prose[0], None, "", "...", "one", "one two", "İÉ ÉÀ\x00x\x7fy", "a b " * 150_000, " a b"]


def test_features_are_all_runs_of_one_to_three_words():
    texts = made_up_texts()
    for text, got in zip(texts, resampling.features(pa.array(texts)).to_pylist()):
        found, want = buckets(text)
        held = [int.from_bytes(got["buckets"][i:i + 2], "little") for i in range(0, len(got["buckets"]), 2)]
        assert got["n_words"] == len(found) and got["n_features"] == len(want)
        assert Counter(held) == Counter(want)


def test_resample_equals_plain_python(spark):
    texts = made_up_texts()
    target = ["the cat sat on the mat", "THE mat sat", None, ""]
    docs = spark.createDataFrame([(i, t, "w", 0.5, 1, "k", 2) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r["doc_id"]: r for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()}

    corpus, wanted = Counter(b for t in texts for b in buckets(t)[1]), Counter(b for t in target for b in buckets(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in corpus}
    scores = {}
    for i, text in enumerate(texts):
        found, features = buckets(text)
        weight = sum(gain[b] for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[i]["n_features"], got[i]["weight"], got[i]["score"]) == (len(features), weight, score)
        if len(found) >= 20:
            scores[i] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[:20 * len(scores) // 100]
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == {i: n for n, i in enumerate(drawn, 1)}
    assert len(got) == len(texts)


def test_repeated_rows_missing_keys_and_empty_tables(spark):
    text = "w1 w2 w3 " * 10
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    target = spark.createDataFrame([("w1 w2",)], "text string")
    rows = resampling.resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    assert len({r["weight"] for r in rows}) == 1
    assert resampling.resample(docs.limit(0), target.limit(0)).count() == 0
