"""Approximate summaries for dashboards over very large surveys.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct respondents use HyperLogLog++ (``approx_count_distinct``), and
frequent unlisted values use a Misra-Gries summary per partition whose
counters are merged with one small shuffle. Each keeps per-task memory
bounded by the sketch size, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions import category_rank
from surveylens.plans.cleaning import clean_for_reports
from surveylens.plans.quality import unlisted_values
from surveylens.plans.reports import level_gender_share
from surveylens.sources import survey_responses

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group's rows


def approx_bmi_quartiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of BMI within each weight group."""
    report = clean_for_reports(survey_responses(spark, data_dir), columns=["weight_group", "bmi"])
    q = F.percentile_approx("bmi", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        report.where(F.col("weight_group").isNotNull() & F.col("bmi").isNotNull())
        .groupBy("weight_group").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("weight_group", "n_rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
        .orderBy(category_rank(F.col("weight_group"), spec.GROUP_ORDER))
    )


def approx_medians_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age, height and weight per weight level."""
    report = clean_for_reports(survey_responses(spark, data_dir), columns=["weight_level", "age", "height", "weight"])
    return (
        report.where(F.col("weight_level").isNotNull())
        .groupBy("weight_level")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             *[F.percentile_approx(F.col(c).cast("double"), 0.5, QUANTILE_ACCURACY).alias(f"median_{c}")
               for c in ["age", "height", "weight"]])
        .withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
        .orderBy("sort_rank")
    )


def approx_distinct_respondents_by_campaign(spark: SparkSession, data_dir: str,
                                            relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct known respondents per campaign."""
    return (
        survey_responses(spark, data_dir).groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.approx_count_distinct("respondent_id", relative_sd).cast("bigint").alias("approx_respondents"))
        .orderBy("campaign_id")
    )


def frequent_unlisted(raw: DataFrame, share: float = 0.001, error_share: float = 0.0005,
                      counters: int = 4000) -> DataFrame:
    """Unlisted raw values whose count is at least ``share`` of the rows, with lower-bound counts.

    Per-partition summaries are summed across partitions; the total shortfall
    of each count is at most rows / (counters + 1). Values are reported when
    their lower bound reaches ``error_share`` of the rows, so every value at or
    above ``share`` is reported when ``share - error_share`` exceeds that shortfall.
    """
    # Defined here so that it ships to the executors by value, with no import of this package there.
    def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
        """Per-partition Misra-Gries summary of (column_name, raw_value) frequencies.

        Keeps at most ``counters`` counters per column; every kept count is a lower
        bound of the partition's exact count, short by at most n / (counters + 1).
        """
        summary: dict[str, pd.Series] = {}
        for batch in batches:
            for column, values in batch.groupby("column_name", sort=False)["raw_value"]:
                merged = values.value_counts()
                if column in summary:
                    merged = merged.add(summary[column], fill_value=0)
                if len(merged) > counters:
                    cut = merged.nlargest(counters + 1).iloc[-1]
                    merged = merged[merged > cut] - cut
                summary[column] = merged
        for column, counts in summary.items():
            yield pd.DataFrame({"column_name": column, "raw_value": counts.index.astype(object),
                                "approx_rows": counts.values.astype("int64")})

    n_rows = raw.count()
    summaries = unlisted_values(raw).mapInPandas(
        lambda it: _misra_gries(it, counters), "column_name string, raw_value string, approx_rows long")
    return (
        summaries.groupBy("column_name", "raw_value").agg(F.sum("approx_rows").alias("approx_rows"))
        .where(F.col("approx_rows") >= F.lit(error_share * n_rows))
        .orderBy("column_name", F.desc("approx_rows"), "raw_value")
    )


def approx_frequent_unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent unlisted categorical values, without an exact count of every value."""
    return frequent_unlisted(survey_responses(spark, data_dir))


def sampled_gender_share(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Gender share within each level over a Bernoulli sample of the rows."""
    sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    shares = level_gender_share(clean_for_reports(sample, columns=["weight_level", "gender"]))
    return shares.withColumnRenamed("n_rows", "n_sampled")


def sampled_gender_share_by_level(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                  seed: int = 42) -> DataFrame:
    """Estimated gender share within each level from a 1% random sample, for a quick dashboard."""
    return sampled_gender_share(survey_responses(spark, data_dir), fraction, seed)
