"""Combinations of habits that go with obesity more often than each habit does by itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.plans.reports import habit_answers
from surveylens.sources import survey_responses

#: A combination counts if at least one row in so many holds it.
ONE_IN = 100


def _sets(items: Column) -> Column:
    """All sets of one, two and three of ``items``, each in the order of ``items``."""
    def after(i: Column) -> Column:
        return F.slice(items, i + 2, F.size(items))

    def pairs(first: Column, rest: Column) -> Column:
        return F.transform(rest, lambda x: F.array(first, x))

    def triples(first: Column, rest: Column) -> Column:
        return F.flatten(F.transform(rest, lambda x, j: F.transform(F.slice(rest, j + 2, F.size(rest)), lambda y: F.array(first, x, y))))

    return F.concat(F.transform(items, lambda x: F.array(x)), F.flatten(F.transform(items, lambda x, i: pairs(x, after(i)))),
                    F.flatten(F.transform(items, lambda x, i: triples(x, after(i)))))


def telling_combinations(answers: DataFrame, questions: list[str], hit: str) -> DataFrame:
    """Combinations of two or three answers whose share of ``hit`` rows is higher than that of every smaller set of them.

    Rows are first counted per distinct set of answers, whose number is bounded by the
    questions, and rare answers are left out before sets are formed.
    """
    items = F.array_compact(F.array(*[F.when(F.col(q).isNotNull(), F.concat(F.lit(f"{q}="), F.col(q))) for q in sorted(questions)]))
    profiles = answers.groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(hit)).alias("hits")).persist()
    try:
        total, hits = profiles.agg(F.sum("n"), F.sum("hits")).first()
        common = profiles.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") * ONE_IN >= (total or 0))
        # A few dozen answers at most.
        kept = F.array(*[F.lit(r["item"]) for r in common.collect()]).cast("array<string>")
        sets = (profiles.select(F.explode(_sets(F.array_intersect("items", kept))).alias("parts"), "n", "hits").groupBy("parts")
                .agg(F.sum("n").alias("n_rows"), F.sum("hits").alias("hits")).where(F.col("n_rows") * ONE_IN >= (total or 0))
                .withColumn("share", F.col("hits") / F.col("n_rows")).checkpoint())
    finally:
        profiles.unpersist()
    smaller = F.filter(_sets(F.col("parts")), lambda s: F.size(s) < F.size("parts"))
    rivals = (sets.where(F.size("parts") > 1).select(F.col("parts").alias("whole"), F.explode(smaller).alias("parts"))
              .join(sets.select("parts", "share"), "parts").groupBy(F.col("whole").alias("parts")).agg(F.max("share").alias("rival")))
    return sets.join(rivals, "parts").where("share > rival").select(
        F.array_join("parts", "; ").alias("combination"), F.size("parts").alias("n_answers"), "n_rows", F.col("share").alias("obesity_share"),
        (F.col("share") / F.lit((hits or 0) / (total or 1))).alias("lift")).orderBy(F.desc("lift"), "combination")


def obesity_habit_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two or three habits together go with obesity more often than any of them alone."""
    answers, questions = habit_answers(survey_responses(spark, data_dir))
    known = answers.where(F.col("weight_group").isNotNull()).withColumn("obese", F.col("weight_group") == "Obesidade")
    return telling_combinations(known, questions, "obese")
