"""The corpus pipeline: from raw documents to sharded training text.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is written before the next stage reads it. Any column may be
null, a null text counts as an empty one, an empty table gives an empty table, and other
columns than those of documents are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import classifiers, decontaminate, jobs, mixing, shards, simhash
from surveylens.session import work_path

#: Documents this likely to be toxic are dropped.
TOXIC = 0.5
#: A passage drops a document if so many of its words agree with a test item; shorter items, such as "yes", stand in any text.
LEAKED_WORDS = 5
SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones of ``sf_dir``, does not reject.

    Every row is judged by its own text, so repeated rows stay or go together; texts
    without words get the model's score for no evidence.
    """
    score = classifiers.score_column(spark, jobs.fit_toxicity(spark, sf_dir), F.col("text"))
    return docs.where(score < TOXIC)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document: the one with the smallest id, ids that are missing last.

    A row is known by its id and a hash of its text, so rows that share an id but
    not their text are judged apart, and of rows that repeat as a whole one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    named = docs.withColumn("_row", row)
    groups = simhash.group_near_duplicates(named, size=3, bits=2, key="_row").where("_row = component_id")
    first = groups.groupBy(F.col("_row").alias("_first")).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    kept = named.join(first, F.col("_row") == F.col("_first"))
    repeated = kept.where("_copies > 1").dropDuplicates(["_row"])
    return kept.where("_copies = 1").unionByName(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item in which ``LEAKED_WORDS`` words agree.

    Every row is judged by its own text; texts without words hold no passage and stay.
    """
    leaks = decontaminate.leak_column(spark, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    return docs.where(~F.exists(leaks, lambda leak: leak["agreed"] >= LEAKED_WORDS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights.

    Missing sources form a source. Rows of one source that share an id, or have none, are
    taken equally often. Texts without words weigh nothing and get the whole part of their source's copies.
    """
    return mixing.take_copies(docs, mixing.mix_sources(docs, weights=(5, 2, 1), limit=3))


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard their id belongs to; rows with equal ids share a shard, and so do those without one."""
    return docs.withColumn("shard", shards.shard_of(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written to the session's shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name, unique=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
