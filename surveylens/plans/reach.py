"""How many different people campaigns reach, from small stored summaries of each day.

A summary holds a distinct-count sketch and a quantile sketch. Sketches of several days
merge into that of the whole period, so any period is answered without the survey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.functions import utc_date
from surveylens.plans.cleaning import clean_for_reports
from surveylens.session import work_path
from surveylens.sources import survey_responses

PERIOD_DAYS = 28
#: Sketch sizes: counts are off by about 1.6%, ranks by less than 1%.
PEOPLE_LOG2, BMI_SIZE = 12, 800


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One row per campaign and UTC day: rows, and sketches of the people and of their BMI."""
    dated = rows.where(F.col("submitted_at").isNotNull()).withColumn("day", utc_date(F.col("submitted_at")))
    return dated.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("respondent_id", PEOPLE_LOG2).alias("people"), F.kll_sketch_agg_double("bmi", BMI_SIZE).alias("bmi"))


def trailing_reach(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Per campaign and day with rows, what the ``days`` days that end with it come to."""
    ends = summaries.select("campaign_id", F.col("day").alias("last"))
    counted = summaries.withColumn("last", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))).join(ends, ["campaign_id", "last"])
    merged = counted.groupBy("campaign_id", F.col("last").alias("day")).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("people").alias("people"), F.kll_merge_agg_double("bmi").alias("bmi"))
    median = F.when(F.kll_sketch_get_n_double("bmi") > 0, F.kll_sketch_get_quantile_double("bmi", F.lit(0.5)))
    return merged.select("campaign_id", "day", "n_rows", F.hll_sketch_estimate("people").alias("approx_people"), median.alias("approx_median_bmi"))


def campaign_trailing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different people and median BMI of each campaign over the four weeks up to each day; the daily summaries are kept as a table."""
    path = work_path(spark, "tables", "daily_reach", unique=True)
    report = clean_for_reports(survey_responses(spark, data_dir), carry=["campaign_id", "respondent_id", "submitted_at"], columns=["bmi"])
    daily_summaries(report).write.parquet(path)
    return trailing_reach(spark.read.parquet(path))
