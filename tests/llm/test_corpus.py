"""Corpus operators on small made-up rows, against brute force, exact laws and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from surveylens.llm import (classifiers, components, decontaminate, exact_dedup, languages, licenses, mixing, passages, quality, shards,
                            simhash, toxicity, words)
from surveylens.llm.fuse_filter import FuseFilter
from surveylens.llm.license_rules import BASE_PHRASES, RULES

# Clashing column names stand for whatever else a table may carry.
SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, score double, n int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, sources=None):
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, "en", s, 5, "k", 0.5, 1) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA).repartition(3)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: ordinary, copied, nearly copied, sharing a passage, null, empty, blank, short and very long."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(20, 200)) for _ in range(30)]
    passage = prose(rng, 40)
    texts += [texts[0], texts[0], texts[1] + " end", "lead " + passage, passage + " tail", passage.replace(" ", "\n\t"), None, "", "  \n ", None,
              "one", "one two", "É À", "a " * 500, prose(rng, 20000), texts[2].upper()]
    return texts


def test_words_split_and_hash():
    split = words.split(pa.array(["a  b\x0ba", None, "", " c d "]))
    assert np.diff(split.starts).tolist() == [3, 0, 0, 1]
    assert split.vocabulary.to_pylist() == ["a", "b", "c d"]
    many = pa.array([f"x{i}" for i in range(50000)] + ["y" * 3000, "y" * 3001])
    assert len(np.unique(words.hashes(many))) == len(many)
    assert words.hashes(many.slice(7, 1))[0] == words.hashes(pa.array(["x7"]))[0]


def test_fuse_filter_has_no_false_negatives():
    keys = np.random.default_rng(3).integers(0, 2**63, 60000, dtype=np.uint64)
    for n in (0, 1, 2, 7, 100, 20000):
        held = FuseFilter.build(np.concatenate([keys[:n], keys[:n]]))
        assert held.may_hold(keys[:n]).all()
        assert held.may_hold(keys[20000:]).mean() < 0.01


def test_license_rules_hold_their_gates_and_compile():
    assert len(RULES) > 200
    for label, gate, pattern in RULES:
        re.compile(pattern)
        assert re.search(rf"(?<![a-z0-9]){gate}(?![a-z0-9])", pattern), label


def test_license_scan_places_and_overlaps(spark):
    texts = ["CC-BY! cc  by, x general PUBLIC license", None, "", "all rights, reserved all rights reserved",
             "Licensed under the Apache License, Version 2.0.", "GNU General Public License version 3 or any later version", "xcc by ccc by", "é cc by"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [got[i]["n_words"] for i in range(8)] == [8, 0, 0, 6, 8, 10, 4, 3]
    assert [(p["first"], p["label"]) for p in sorted(got[0]["base_places"])] == [(0, "cc-by"), (2, "cc-by"), (5, "gpl")]
    assert [p["first"] for p in got[3]["base_places"]] == [0, 3]
    assert "apache-2.0" in [p["label"] for p in got[4]["notices"]]
    assert [p["label"] for p in got[5]["notices"]] == ["gpl-3.0-or-later"]
    assert not got[6]["base_places"] and got[7]["base_places"][0]["first"] == 1
    assert got[1]["score"] == 0 and all(0 <= r["score"] <= 1 for r in got.values())
    assert len(BASE_PHRASES) == 3


def test_shards_move_rows_only_into_the_new_one(spark):
    docs = frame(spark, ["t", None, "é"] * 400)
    rows = shards.assign_shards(docs, [1.0] * 6).collect()
    assert len(rows) == 1200
    assert all(r["grown_shard"] in (r["shard"], 6) for r in rows)
    assert 0.05 < sum(r["grown_shard"] == 6 for r in rows) / 1200 < 0.25
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in rows} == {9, 8, 10}
    heavy = Counter(r[0] for r in docs.select(shards.shard_of(F.col("doc_id"), [3.0, 1.0, 0.0])).collect())
    assert heavy[2] == 0 and 2 < heavy[0] / heavy[1] < 4.5


def test_shards_number_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(7, "a")] * 50 + [(None, None)] * 20, "doc_id long, text string").repartition(4)
    slots = defaultdict(list)
    for r in shards.assign_shards(docs, [1.0] * 3).collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == 70 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(1500)] + [None, "", "x"]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = frame(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    total = sum(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = (r["target"], r["source_size"])
    assert sum(t for t, _ in target.values()) == pytest.approx(total)
    assert all(t <= 3 * size + 1e-6 and abs(taken[s] - t) <= 60 for s, (t, size) in target.items())
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    mixed = mixing.take_copies(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_mix_makes_up_for_a_long_document(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(1, 40)) for _ in range(600)] + [prose(rng, 2500)]
    docs = frame(spark, texts, ["a" if i % 3 else "b" for i in range(600)] + ["b"])
    for seed in range(3):
        taken = mixing.mix_sources(docs, seed=seed).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert all(abs(r["taken"] - r["target"]) <= 40 for r in taken)


@pytest.mark.parametrize(("frequent", "most_repeated"), [(exact_dedup.FREQUENT, exact_dedup.MOST_REPEATED), (3, 0)])
def test_exact_dedup_equals_grouping_even_with_a_weak_digest(spark, odd_texts, monkeypatch, frequent, most_repeated):
    monkeypatch.setattr(exact_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(exact_dedup, "MOST_REPEATED", most_repeated)
    docs = frame(spark, odd_texts)
    groups = defaultdict(list)
    for i, t in enumerate(odd_texts):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    for digest in (exact_dedup.sha256, weak):
        rows = exact_dedup.deduplicate(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1"), digest=digest).collect()
        assert len(rows) == len(odd_texts)
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == want


@pytest.mark.parametrize(("most", "frequent", "filter_anchors"), [(0, 1, 1000), (1000000, 1000, 1000000), (1000000, 100, 10)])
def test_repeated_passages_equal_brute_force(spark, odd_texts, monkeypatch, most, frequent, filter_anchors):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    monkeypatch.setattr(passages, "FILTER_ANCHORS", filter_anchors)
    first, split = {}, [SPACED.findall(t or "") for t in odd_texts]
    for i, w in enumerate(split):
        for s in range(len(w) - 12):
            first.setdefault(tuple(w[s:s + 13]), i)
    want = {}
    for i, w in enumerate(split):
        gone = {j for s in range(len(w) - 12) if first[tuple(w[s:s + 13])] < i for j in range(s, s + 13)}
        want[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest())
    rows = passages.remove_repeats(frame(spark, odd_texts), most_anchors=most).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(odd_texts)


def _fingerprint(text):
    w = SPACED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashed = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    prints = [_fingerprint(t) for t in odd_texts]
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = simhash.group_near_duplicates(frame(spark, odd_texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == {i: (prints[i], root[i]) for i in range(len(prints))}


@pytest.mark.parametrize("crowd", [1, 64])
def test_close_links_connect_the_same_groups_in_crowds(spark, crowd):
    rng = random.Random(4)
    centres = [rng.getrandbits(63) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(4))) for c in centres for _ in range(60)})
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long"), 2, crowd)
    got = dict(map(tuple, components.connected_components(links).collect()))
    root = {v: v for v in values}
    for _ in range(12):
        root = {v: min(root[u] for u in values if (u ^ v).bit_count() <= 2) for v in values}
    by_root = lambda named: {frozenset(v for v in values if named(v) == r) for r in {named(v) for v in values}}
    assert by_root(lambda v: got.get(v, v)) == by_root(lambda v: root[v])


def test_leaks_survive_replaced_words_and_leave_others_alone(spark):
    rng = random.Random(5)
    items = [prose(rng, n, 5000) for n in (40, 13, 6, 3)] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[0].split()
    for at in range(5, 40, 9):
        changed[at] = "other"
    texts = [prose(rng, 300, 5000) for _ in range(20)]
    texts[3] += " " + " ".join(changed) + " after"
    texts[5] = items[1].upper().replace(" ", ", ")
    texts[7] = "so " + items[2] + " then"
    texts += [None, "", items[3]]
    rows = decontaminate.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(3, 0), (5, 1), (7, 2), (22, 3)}
    assert next(r["first_word"] for r in rows if r["doc_id"] == 3) == 300
    assert decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_items_without_an_id_are_reported_with_a_null_id(spark):
    item = prose(random.Random(9), 20, 5000)
    benchmark = spark.createDataFrame([(None, item), (1, None)], "item_id long, text string")
    rows = decontaminate.find_leaks(frame(spark, ["so " + item, "other words"]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["agreed_words"]) for r in rows] == [(0, None, 20)]


def test_short_items_are_found_with_every_allowed_replacement():
    for n in range(1, 13):
        item = [f"q{i}" for i in range(n)]
        index = decontaminate.SeedIndex.of(["x"], pa.array([" ".join(item)]))
        for replaced in range(4):
            places = list(combinations(range(n), replaced))
            texts = [" ".join(["so", *("other" if i in at else w for i, w in enumerate(item)), "then"]) for at in places]
            allowed = n - replaced >= 0.8 * n
            assert [[(f["first"], f["last"], f["agreed"]) for f in found] for found in index.leaks(pa.array(texts, pa.string()))] == [
                [(1, n, n - replaced)] if allowed else []] * len(places)


def test_items_without_spaces_are_found_inside_longer_text():
    # Made-up items: one with a replaced character in the text, one of two characters, one in Thai.
    items = ["日本の首都はどこですか", "漢字", "กรุงเทพ"]
    index = decontaminate.SeedIndex.of(["a", "b", "c"], pa.array(items))
    found = index.leaks(pa.array(["問題:日本の首部はどこですか。答え", "この漢字は難しい", "漢の字", "ที่กรุงเทพครับ", None]))
    assert [[f["item"] for f in leaks] for leaks in found] == [["a"], ["b"], [], ["c"], []]
    assert found[0][0]["last"] - found[0][0]["first"] == 10 and found[0][0]["agreed"] == 10


def test_masks_hit_every_pair_of_replaced_words():
    for a in range(13):
        for b in range(a, 13):
            assert any(all(s + m not in (a, b) for m in mask) for mask in decontaminate.MASKS for s in range(13 - max(mask)))


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    syllables = {"x1": ["the", "ing", "ow", "st"], "x2": ["ñor", "que", "ado", "la"], "x3": ["ßen", "sch", "ich", "ü"]}
    make = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, make(lang, 30), lang) for i, lang in enumerate(["x1", "x2", "x3"] * 20)] + [(60, None, "x1"), (61, "words", None)]
    counts = languages.count_grams(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    models = languages.fit(counts)
    tests = [make(lang, 5) for lang in ("x1", "x2", "x3")] + [None, "", "12 !?", "漢字 漢字 漢字 漢字 漢字"]
    found = frame(spark, tests).select("doc_id", languages.language_column(spark, models, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["language"] for r in found][:6] == ["x1", "x2", "x3", "und", "und", "und"]
    assert [r["f"]["reliable"] for r in found] == [True, True, True, False, False, False, False]
    assert models.languages == ["x1", "x2", "x3"] and all(0 <= r["f"]["score"] <= 1 for r in found)
    grams = np.array([r["gram"] for r in counts.select("gram").distinct().collect()]).view(np.uint64)
    mass = np.exp(models.log_probability(grams)).sum() / len(np.unique(grams >> np.uint64(16)))
    assert 0 < mass <= 3.0001
    nothing = languages.fit(languages.count_grams(frame(spark, ["a"]).where("false")))
    assert nothing.judge(pa.array(["a b", None]))[0].as_py()["language"] == "und"


def test_rare_languages_keep_all_n_grams_beside_a_frequent_one(spark):
    rng = random.Random(8)
    # Made-up words: one language with many texts, one with a single text in which every word occurs once.
    rows = [(" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(40)), "much") for _ in range(60)] + [("漢字 仮名 平假 片假 言語 文章", "rare")]
    counts = languages.count_grams(spark.createDataFrame(rows, "text string, lang string")).checkpoint()
    whole, split = languages.fit(counts), languages.fit(counts, range_rows=counts.count() // 5)
    assert len(whole.ranges) == 1 and len(split.ranges) > 5
    assert whole.languages == split.languages == ["much", "rare"]
    grams = np.array([r["gram"] for r in counts.select("gram").distinct().collect()]).view(np.uint64)
    assert np.allclose(whole.log_probability(grams), split.log_probability(grams))
    found = frame(spark, ["仮名 文章", "abcd hgfe"]).select("doc_id", languages.language_column(spark, split, F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r["f"]["language"] for r in found] == ["rare", "much"]


def test_classifiers_learn_from_labels_and_score_every_row(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    for label, module, least in (("quality", quality, 0.95), ("toxic", toxicity, 0.9)):
        sample = classifiers.labelled_features(docs, labels.where(~held_out), label, module.features, 5000)
        model = module.fit(sample)
        score = classifiers.score_column(spark, model, F.col("text"))
        tested = docs.join(labels.where(held_out), "doc_id").select(score.alias("s"), F.col(label).alias("y")).collect()
        assert np.mean([(r["s"] >= 0.5) == (r["y"] == 1) for r in tested]) >= least
        assert all(0 <= s <= 1 for s in model.scores(pa.array([None, "", "word"])))
        assert len(module.fit([]).scores(pa.array(["a"]))) == 1
    assert len(sample) == len(classifiers.labelled_features(docs, labels.where(~held_out), "toxic", toxicity.features, 10**9))


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, ["a"]).where("false")
    assert licenses.scan_licenses(none).count() == 0
    assert shards.assign_shards(none, [1.0, 1.0]).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert exact_dedup.deduplicate(none, none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert simhash.group_near_duplicates(none).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.3 * docs.count(), name
    assert [n for n, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "mixing", "sharding"]
    last = corpus_pipeline.run(spark, folder)
    assert last.where("shard is null or shard < 0 or shard > 23").count() == 0 and last.count() > 0


def test_pipeline_keeps_exactly_one_row_of_each_group(spark, data_root):
    import corpus_pipeline

    rng = random.Random(5)
    a, b, c = (prose(rng, 60) for _ in range(3))
    # Repeated rows, one id with two texts, and rows without an id, made up for the test.
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (4, c), (None, b), (None, "alone " + c[::-1])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, data_root)
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, a), (3, b), (3, c), (None, "alone " + c[::-1])], key=str)
