"""Data-quality profiles of the landed survey.

Each profile is one pass: categorical columns are unpivoted into
(column, value) rows and counted with partial aggregation; missing values are
counted with one ``count_if`` per column in a single global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from surveylens import spec
from surveylens.plans.cleaning import clean_for_reports
from surveylens.sources import survey_responses


def unlisted_values(raw: DataFrame) -> DataFrame:
    """(column_name, raw_value) rows for every non-null categorical value outside its code list."""
    columns = [c for c, _ in spec.CATEGORY_CODE_LISTS]
    long = raw.select(*columns).unpivot([], columns, "column_name", "raw_value")
    allowed = F.create_map(*[x for c, values in spec.CATEGORY_CODE_LISTS
                             for x in (F.lit(c), F.array(*[F.lit(v) for v in values]))])
    return long.where(F.col("raw_value").isNotNull() &
                      ~F.array_contains(allowed[F.col("column_name")], F.col("raw_value")))


def unlisted_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per categorical column and raw value outside its code list."""
    return (
        unlisted_values(survey_responses(spark, data_dir))
        .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("column_name", F.desc("n_rows"), "raw_value")
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (double columns only) and the missing share."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(field.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_nan{i}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{f.name}', {i + 1}, _null{i}, _nan{i}" for i, f in enumerate(df.schema.fields))
    return (
        wide.selectExpr("_n", f"stack({len(df.columns)}, {stacked}) as (column_name, position, n_null, n_nan)")
        .select("column_name", F.col("_n").alias("n_rows"), F.col("n_null").cast("bigint").alias("n_null"),
                F.col("n_nan").cast("bigint").alias("n_nan"),
                ((F.col("n_null") + F.col("n_nan")) / F.col("_n")).alias("missing_share"), "position")
        .orderBy("position").drop("position")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts of every survey_responses column."""
    return missing_profile(survey_responses(spark, data_dir))


def repeated_responses(raw: DataFrame) -> DataFrame:
    """Response ids with more than one row: rows, versions, exact repeats, latest revision.

    Most answer sheets arrive once, so a count keyed by response_id over that
    one column (combined on the map side) first finds the repeated sheets; only
    their rows, found by a semi-join, go through the wide aggregation that
    counts distinct whole rows exactly over a struct of all columns.
    """
    repeated = raw.groupBy("response_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    rows = raw.join(repeated.select("response_id"), "response_id", "left_semi")
    whole_row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return (
        rows.groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("revision").alias("n_versions"),
             F.count_distinct(whole_row).alias("_distinct"), F.max("revision").alias("latest_revision"))
        .where(F.col("n_rows") > 1)
        .select("response_id", "n_rows", "n_versions", (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"),
                "latest_revision")
    )


def repeated_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer sheets delivered more than once, as exact repeats or revisions."""
    return repeated_responses(survey_responses(spark, data_dir))


def out_of_form_range(report: DataFrame) -> DataFrame:
    """Rows with a non-null cleaned value outside the prediction form's limits, and which ones."""
    flags = [F.when(F.col(n).isNotNull() & ((F.col(n) < F.lit(lo)) | (F.col(n) > F.lit(hi))), F.lit(n))
             for n, lo, hi in spec.FORM_LIMITS]
    return report.select("response_id", "revision", F.array_compact(F.array(*flags)).alias("failing_fields")) \
        .where(F.size("failing_fields") > 0)


def out_of_form_range_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose cleaned measures fall outside the prediction form's limits."""
    report = clean_for_reports(survey_responses(spark, data_dir), carry=spec.SURVEY_KEY_COLUMNS,
                               columns=[n for n, _, _ in spec.FORM_LIMITS])
    return out_of_form_range(report)


# Body-mass bands of the World Health Organization adult classification (kg/m², lower bound
# inclusive), mapped to the dashboard's weight groups: below 18.5 underweight, 18.5 normal,
# 25 overweight, 30 obesity class I, 35 class II, 40 class III.
BMI_BANDS = [(18.5, "Peso Abaixo"), (25.0, "Peso Normal"), (30.0, "Sobrepeso"), (35.0, "Obesidade I"),
             (40.0, "Obesidade II"), (None, "Obesidade III")]


def bmi_band(bmi):
    """Band of a BMI value: the dashboard group for the lighter bands, the obesity level above 30."""
    out = None
    for upper, name in BMI_BANDS:
        cond = bmi < F.lit(upper) if upper is not None else F.lit(True)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return F.when(bmi.isNull(), F.lit(None).cast("string")).otherwise(out)


def recorded_band(level, group):
    """The band a recorded level claims: its group, except that obesity keeps its class."""
    return F.when(group == F.lit("Obesidade"), level).otherwise(group)


def label_bmi_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, rows whose recorded weight level disagrees with the BMI band of their measures.

    A campaign whose labels often disagree with the measured body-mass index
    points at a mislabelled delivery before it reaches training.
    """
    report = clean_for_reports(survey_responses(spark, data_dir), carry=["campaign_id"],
                               columns=["weight_level", "weight_group", "bmi"])
    checked = report.where(F.col("weight_level").isNotNull() & F.col("bmi").isNotNull()).select(
        "campaign_id",
        (recorded_band(F.col("weight_level"), F.col("weight_group")) != bmi_band(F.col("bmi"))).alias("disagrees"))
    return (
        checked.groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("disagrees").alias("n_disagree"))
        .withColumn("disagree_share", F.col("n_disagree") / F.col("n_rows"))
        .orderBy(F.desc("disagree_share"), "campaign_id")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, how many rows arrive more than a day, a week and a month after submission.

    The shares size the watermark of the streaming day counts: rows later than
    the watermark are dropped there.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(86_400_000_000.0)
    rows = survey_responses(spark, data_dir).select("campaign_id", delay.alias("delay_days"))
    return (
        rows.groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("delay_days").alias("n_submitted"),
             F.count_if(F.col("delay_days") > 1).alias("n_after_1_day"),
             F.count_if(F.col("delay_days") > 7).alias("n_after_7_days"),
             F.count_if(F.col("delay_days") > 30).alias("n_after_30_days"),
             F.max("delay_days").alias("max_delay_days"))
        .orderBy("campaign_id")
    )
