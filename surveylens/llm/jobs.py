"""The corpus jobs: each applies one operator with production parameters to the tables of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import (
    classifiers, decontaminate, exact_dedup, languages, licenses, mixing, packing, passages, quality, resampling, shards, simhash, toxicity,
)

#: Labelled documents that a classifier is fitted on at most (on average; see ``labelled_features``).
TRAINING_ROWS = 6000


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: counts and places of the base phrases, and all labels found."""
    found = licenses.scan_licenses(_documents(spark, data_dir))

    def labels(*places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(p, lambda x: x["label"]) for p in places]))), ",")

    starts = F.transform("base_places", lambda p: p["first"])
    return found.select(
        "doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels("base_places").alias("base_labels"), labels("base_places", "notices").alias("labels"), "score")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 equal shards by their id, with their place in the shard and their shard among 25."""
    return shards.assign_shards(_documents(spark, data_dir), [1.0] * 24)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to source weights 5, 2 and 1 in turn: how many words the mix takes of each."""
    mix = mixing.mix_sources(_documents(spark, data_dir), weights=(5, 2, 1), limit=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _held_out() -> Column:
    """One document in five is never trained on, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality(spark: SparkSession, data_dir: str) -> quality.SubwordModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    return quality.fit(classifiers.labelled_features(_documents(spark, data_dir), labels, "quality", quality.features, TRAINING_ROWS))


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.SparseModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    return toxicity.fit(classifiers.labelled_features(_documents(spark, data_dir), labels, "toxic", toxicity.features, TRAINING_ROWS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled documents outside the held-out fifth."""
    score = classifiers.score_column(spark, fit_quality(spark, data_dir), F.col("text"))
    return (_documents(spark, data_dir).select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled documents outside the held-out fifth."""
    score = classifiers.score_column(spark, fit_toxicity(spark, data_dir), F.col("text"))
    return (_documents(spark, data_dir).select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from all labelled ones but the held-out quarter (CRC-32 of the id, mod 4)."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = languages.fit(languages.count_grams(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language_column(spark, models, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.reliable").alias("reliable"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document (3-word shingles) and its group of near-duplicates (2 bits at most per link)."""
    grouped = simhash.group_near_duplicates(_documents(spark, data_dir), size=3, bits=2)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and where the passage stands."""
    return decontaminate.find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents: half of the ids stand for the stored snapshot, the others arrive."""
    docs = _documents(spark, data_dir)
    stored = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, F.lit(False))
    found = exact_dedup.deduplicate(docs.where(stored), docs.where(~stored))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that a document with a smaller id holds too: counts and a digest."""
    return passages.remove_repeats(_documents(spark, data_dir))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of the five in a hundred drawn."""
    found = resampling.resample(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), percent=5, least_words=20, seed=42)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every tokenized document with its place in sequences of up to 2048 tokens; id 1 closes a document.

    The tokenizer's file lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_documents(spark, data_dir), path, end=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step")
