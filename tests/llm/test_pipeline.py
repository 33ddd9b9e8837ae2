"""Every pipeline stage on odd rows and on an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, key string"


@pytest.fixture(scope="module")
def made_up(spark, data_root):
    """Made-up documents: ordinary, repeated, without id, text or source, empty, very long, and one that holds a benchmark item."""
    rng = random.Random(9)
    prose = [" ".join(f"word{rng.randrange(3000)}" for _ in range(60)) for _ in range(20)]
    item = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").first()["text"]
    rows = [(i, t, "en", f"s{i % 2}", len(t), 0.5, "k") for i, t in enumerate(prose)]
    rows += [rows[0], rows[0], (None, prose[1] + " more", None, None, None, None, None), (None,) * 7, (30, "", "en", None, 0, 0.5, "k"), (31, " \n", "en", "s0", 2, 0.5, "k"),
             (32, "yes", "en", "s1", 3, 0.5, "k"), (33, " ".join(prose * 300), "en", "s1", 9, 0.5, "k"), (34, f"{prose[2]} {item} {prose[3]}", "en", "s0", 9, 0.5, "k")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_odd_rows_and_an_empty_table(spark, sf001, made_up, name, stage):
    kept = stage(spark, made_up, sf001)
    assert kept.columns[:len(made_up.columns)] == made_up.columns
    assert kept.columns[len(made_up.columns):] == (["shard"] if name == "sharding" else [])
    known = {tuple(r) for r in made_up.collect()}
    rows = [tuple(r)[:len(made_up.columns)] for r in kept.collect()]
    assert set(rows) <= known
    ids = [r[0] for r in rows]
    if name == "toxicity":
        assert len(rows) >= 0.9 * made_up.count()
    elif name == "near_duplicates":
        # One of the three equal rows stays, and one of those without words.
        assert ids.count(0) == 1 and sum(not (r[1] or "").strip() for r in rows) == 1
    elif name == "decontamination":
        assert len(rows) == made_up.count() - 1 and 34 not in ids
    elif name == "sharding":
        assert len(rows) == made_up.count() and len({r["shard"] for r in kept.where("doc_id = 0").collect()}) == 1
    assert stage(spark, made_up.limit(0), sf001).count() == 0
