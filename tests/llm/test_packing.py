"""Packing of tokenized documents: an exact round trip, full sequences and even steps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from surveylens.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Made-up texts: short and long, copied, null, empty, blank, with accents apart from their letters and special strings."""
    rng = random.Random(2)
    texts = [" ".join(f"Word{rng.randrange(900)}" for _ in range(rng.choice([3, 40, 300, 1500]))) for _ in range(80)]
    return texts + [texts[0], None, "", " \n\t", "é ́x  y z\u0085 ΑΣ Σ", "it's <|endoftext|>don't 12 3４", "\x00\x1f", "x" * 5000, "a b\n" * 90_000]


def test_ids_equal_those_of_whole_texts(tokenizer_path, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    coder = packing.WordCoder(tokenizer)
    monkeypatch.setattr(packing, "MOST_WORDS", 1000)
    for texts in (made_up_texts(), ["Word1 word2", None], [], made_up_texts()[::-1]):
        ids, starts = coder.encode(pa.array(texts, pa.string()), 1)
        assert len(starts) == len(texts) + 1
        for text, low, high in zip(texts, starts, starts[1:]):
            assert ids[low:high].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_rebuild_every_document_and_fill_every_sequence(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = made_up_texts()
    # Clashing column names stand for whatever else a table may carry.
    docs = spark.createDataFrame([(i, t, 5, "o") for i, t in enumerate(texts)], "doc_id long, text string, start int, offset string").repartition(3)
    rows = packing.pack_documents(docs, tokenizer_path, end=1, step_tokens=8192).collect()
    by_doc, by_sequence, by_step = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        by_step[r["step"]] += len(r["ids"]) // 4
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in pieces] == np.cumsum([0] + [len(r["ids"]) // 4 for r in pieces])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([len(r["ids"]) // 4 for r in pieces]).tolist()
        assert [r["offset"] for r in pieces] == [0] + ends[:-1]
        assert {r["context"] for r in pieces} == {ends[-1]} and ends[-1] in [1 << i for i in range(12)]
    # Short sequences only close a task.
    assert sum(p[0]["context"] < 256 for p in by_sequence.values()) <= 8 * 3
    assert len({c[0]["context"] for c in by_sequence.values()} & set(packing.CONTEXTS)) > 1


def test_short_documents_fill_the_gaps_of_long_windows():
    pool = packing.Pool(2048)
    for i, size in enumerate([1500, 1400, 500, 400, 200, 96]):
        pool.add(packing.Piece(i, 0, np.zeros(size, "<u4"), size))
    packed = packing.pack(pool, packing.CONTEXTS, last=False)
    assert [[p.key for p in s] for s in packed] == [[0, 2, 1], [1, 3, 4, 5]]
    assert [len(p.ids) for p in packed[0]] == [1500, 500, 48]


def test_steps_are_even():
    sizes = [2048] * 31 + [1024] * 20 + [512] * 8 + [256] * 16
    steps = packing.deal_steps(sizes, 16384)
    loads = np.bincount(steps, sizes)
    assert loads.max() - loads.min() <= 512 and len(loads) == round(sum(sizes) / 16384)


def test_empty_table_and_repeated_rows(spark, tokenizer_path):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id int, text string")
    assert packing.pack_documents(docs.limit(0), tokenizer_path, end=1).count() == 0
    rows = packing.pack_documents(docs.coalesce(1), tokenizer_path, end=1).collect()
    assert sum(len(r["ids"]) // 4 for r in rows) == 9
    with pytest.raises(ValueError):
        packing.pack_documents(docs, tokenizer_path, end=1, contexts=(300,))
