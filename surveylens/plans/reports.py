"""Dashboard reports over the cleaned survey.

Every report starts from the report projection of ``survey_responses`` and is
one aggregation: partial aggregates on the map side, one shuffle of aggregated
rows, and, for shares, a window over the few aggregated rows only. Catalyst
prunes the scan to the answer columns a report uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylens import spec
from surveylens.functions import category_rank, clean_double, fixed_text, recode_or_null, round_to_whole, severity_tag, utc_month
from surveylens.operators import count_pairs, share_within
from surveylens.plans.cleaning import clean_for_reports, report_columns
from surveylens.session import partitions_for, work_path
from surveylens.sources import survey_responses

MEASURES = ["age", "height", "weight", "bmi"]
LEVEL_MEASURES = MEASURES + ["vegetables", "main_meals", "water", "activity", "screen_time"]


def _means(measures: list[str] = MEASURES) -> list:
    return [F.avg(m).alias(f"mean_{m}") for m in measures]


# ---------------------------------------------------------------- transforms


def level_gender_share(report: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Gender count and share within each weight level (optionally per extra key)."""
    keys = (extra_keys or []) + ["weight_level"]
    return (
        share_within(report, keys, ["gender"])
        .withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
        .select(*keys, "gender", "n_rows", "share", "sort_rank")
        .orderBy(*(extra_keys or []), "sort_rank", "gender")
    )


def group_history_share(report: DataFrame) -> DataFrame:
    return (
        share_within(report, ["weight_group"], ["family_history"])
        .withColumn("sort_rank", category_rank(F.col("weight_group"), spec.GROUP_ORDER))
        .select("weight_group", "family_history", "n_rows", "share", "sort_rank")
        .orderBy("sort_rank", "family_history")
    )


def group_activity(report: DataFrame) -> DataFrame:
    return (
        report.where(F.col("weight_group").isNotNull())
        .groupBy("weight_group")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("activity").alias("mean_activity"))
        .withColumn("sort_rank", category_rank(F.col("weight_group"), spec.GROUP_ORDER))
        .orderBy("sort_rank")
    )


def overall(report: DataFrame) -> DataFrame:
    return report.agg(F.count(F.lit(1)).alias("n_rows"), *_means())


def by_gender(report: DataFrame) -> DataFrame:
    return (
        report.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("n_rows"), *_means())
        .orderBy(category_rank(F.col("gender"), spec.GENDER_SEGMENTS))
    )


def gender_presence(report: DataFrame, count: str | None = None) -> DataFrame:
    """Row count of each expected gender segment in one pass, empty segments included.

    ``count`` names a column that says how many rows each given row stands for.
    """
    rows = F.col(count) if count else F.lit(1)
    counts = report.agg(*[
        F.coalesce(F.sum(F.when(F.col("gender") == F.lit(s), rows)), F.lit(0)).alias(f"n{i}") for i, s in enumerate(spec.GENDER_SEGMENTS)
    ])
    stacked = ", ".join(f"'{s}', n{i}" for i, s in enumerate(spec.GENDER_SEGMENTS))
    return (
        counts.selectExpr(f"stack({len(spec.GENDER_SEGMENTS)}, {stacked}) as (segment, n_rows)")
        .withColumn("n_rows", F.col("n_rows").cast("bigint"))
        .withColumn("is_empty", F.col("n_rows") == 0)
    )


#: Decimals and unit in which each mean is shown.
MEASURE_TEXT = {"age": (0, " anos"), "height": (2, " m"), "weight": (1, " kg"), "bmi": (1, "")}


def mean_cards(means: DataFrame) -> DataFrame:
    """Display text of the four means of each segment."""
    return means.select("segment", *[
        fixed_text(F.col(f"mean_{m}"), decimals, unit).alias(f"{m}_text") for m, (decimals, unit) in MEASURE_TEXT.items()])


def segment_means(report: DataFrame) -> DataFrame:
    """Means over all rows (segment 'all') and per listed gender, from one aggregation.

    ``rollup`` computes both grouping levels in a single scan and shuffle; the
    per-gender level drops the null-gender group.
    """
    grouped = report.rollup("gender").agg(
        F.count(F.lit(1)).alias("n_rows"), *_means(), F.grouping_id().alias("_gid"))
    return grouped.where((F.col("_gid") == 1) | F.col("gender").isNotNull()).select(
        F.when(F.col("_gid") == 1, F.lit("all")).otherwise(F.col("gender")).alias("segment"),
        "n_rows", *[f"mean_{m}" for m in MEASURES])


# ---------------------------------------------------------------- jobs


def _report(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
            carry: list[str] | None = None) -> DataFrame:
    return clean_for_reports(survey_responses(spark, data_dir), carry=carry, columns=columns)


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey row in the 19-column report form, keyed by response and revision."""
    return _report(spark, data_dir, carry=spec.SURVEY_KEY_COLUMNS)


def gender_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each gender within each weight level, lightest level first."""
    return level_gender_share(_report(spark, data_dir, ["weight_level", "gender"]))


def history_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of family-history answers within each weight group."""
    return group_history_share(_report(spark, data_dir, ["weight_group", "family_history"]))


def activity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rounded physical-activity score per weight group."""
    return group_activity(_report(spark, data_dir, ["weight_group", "activity"]))


def overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, height, weight and BMI over all cleaned rows."""
    return overall(_report(spark, data_dir, MEASURES))


def means_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four means for each listed gender."""
    return by_gender(_report(spark, data_dir, ["gender"] + MEASURES))


def segment_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each expected gender segment and whether it is empty."""
    return gender_presence(_report(spark, data_dir, ["gender"]))


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the means, overall and per gender."""
    return mean_cards(segment_means(_report(spark, data_dir, ["gender"] + MEASURES)))


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text on each bar of the charts: shares with one decimal and a percent sign, mean activity with two decimals."""
    report = _report(spark, data_dir, ["weight_level", "weight_group", "gender", "family_history", "activity"])

    def labels(chart: str, rows: DataFrame, category: str, series: Column, text: Column) -> DataFrame:
        return rows.select(F.lit(chart).alias("chart"), F.col(category).alias("category"), series.alias("series"), text.alias("label"))

    share = fixed_text(F.col("share") * 100, 1, "%")
    return (labels("gender_share", level_gender_share(report), "weight_level", F.col("gender"), share)
            .unionByName(labels("history_share", group_history_share(report), "weight_group", F.col("family_history"), share))
            .unionByName(labels("activity", group_activity(report), "weight_group", F.lit(None).cast("string"),
                                fixed_text(F.col("mean_activity"), 2))))


def label_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display severity colour of each row's model label."""
    raw = survey_responses(spark, data_dir)
    label = recode_or_null(spec.MODEL_LEVEL_LABELS, "Obesity")
    return raw.select("response_id", "revision", label.alias("label")).withColumn(
        "severity", severity_tag(F.col("label")))


def level_by_transport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed (weight level, transport) pair, with share within the level."""
    report = _report(spark, data_dir, ["weight_level", "transport"])
    return (
        share_within(report, ["weight_level"], ["transport"])
        .withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
        .orderBy("sort_rank", "transport")
    )


def transport_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each transport mode within each gender."""
    report = _report(spark, data_dir, ["gender", "transport"])
    return share_within(report, ["gender"], ["transport"]).orderBy("gender", "transport")


def means_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each weight level: means of its cleaned measures and habits."""
    report = _report(spark, data_dir, ["weight_level"] + LEVEL_MEASURES)
    return (
        report.where(F.col("weight_level").isNotNull())
        .groupBy("weight_level")
        .agg(F.count(F.lit(1)).alias("n_rows"), *_means(LEVEL_MEASURES))
        .withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
        .orderBy("sort_rank")
    )


HABIT_QUESTIONS = ["high_calorie_food", "snacking", "smoker", "tracks_calories", "alcohol",
                   "transport", "family_history"]


def habit_share(report: DataFrame) -> DataFrame:
    """Long table of answer shares per habit question within each weight group.

    The questions are unpivoted into (question, answer) rows, so all seven
    share tables come from one aggregation and one small window.
    """
    long = report.unpivot(["weight_group"], HABIT_QUESTIONS, "question", "answer")
    return (
        share_within(long, ["question", "weight_group"], ["answer"])
        .select("question", "weight_group", "answer", "n_rows", "share")
        .orderBy("question", category_rank(F.col("weight_group"), spec.GROUP_ORDER), "answer")
    )


def habit_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each answer to each habit question within each weight group."""
    return habit_share(_report(spark, data_dir, ["weight_group"] + HABIT_QUESTIONS))


def association(long: DataFrame, question: str, answer: str, group: str) -> DataFrame:
    """Cramer's V of ``answer`` against ``group`` for each ``question``, from one count per combination.

    Null when only one answer or one group occurs. Rows with a null answer or group are dropped.
    """
    cells = count_pairs(long, [question, answer, group], "_n")
    by_answer, by_group = Window.partitionBy(question, answer), Window.partitionBy(question, group)
    part = F.col("_n") * F.col("_n") / (F.sum("_n").over(by_answer).cast("double") * F.sum("_n").over(by_group))
    fewest = F.least(F.countDistinct(answer), F.countDistinct(group)) - 1
    found = (cells.withColumn("_part", part).groupBy(question)
             .agg(F.sum("_n").alias("n_rows"), (F.sum("_part") - 1).alias("_excess"), fewest.alias("_fewest")))
    strength = F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide("_excess", "_fewest"))))
    return found.select(question, "n_rows", F.when(F.col("_fewest") > 0, strength).alias("cramers_v"))


def habit_answers(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """The weight group of every row and its answers to the habit and history questions as text, and the questions.

    Text answers outside the code lists are null; vegetables count in whole numbers.
    """
    columns = report_columns() | {
        "vegetables": round_to_whole(clean_double("FCVC")),
        "snacking": recode_or_null(spec.FREQUENCY_LABELS, "CAEC"), "alcohol": recode_or_null(spec.FREQUENCY_LABELS, "CALC"),
        "transport": recode_or_null(spec.TRANSPORT_LABELS, "MTRANS")}
    questions = HABIT_QUESTIONS + ["vegetables", "main_meals", "water", "activity", "screen_time"]
    return raw.select(columns["weight_group"].alias("weight_group"), *[columns[q].cast("string").alias(q) for q in questions]), questions


def habit_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habit and history questions, ranked by how strongly their answers go with the weight group; missing answers are left out."""
    answers, questions = habit_answers(survey_responses(spark, data_dir))
    found = association(answers.unpivot(["weight_group"], questions, "question", "answer"), "question", "answer", "weight_group")
    # One row per question, so the ranking needs no partitions.
    strongest = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("cramers_v"), "question")
    return found.withColumn("strength_rank", F.row_number().over(strongest)).orderBy("strength_rank")


def monthly_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each weight level among rows submitted in each UTC month."""
    report = _report(spark, data_dir, ["weight_level"], carry=["submitted_at"])
    monthly = report.select(utc_month(F.col("submitted_at")).alias("month"), "weight_level")
    return (
        share_within(monthly, ["month"], ["weight_level"])
        .withColumn("sort_rank", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
        .orderBy("month", "sort_rank")
    )


def campaign_gender_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender share within each weight level, per campaign.

    The heavy campaign is pre-aggregated on the map side like any other, so
    its tenth of the rows reaches the shuffle as a handful of partial counts.
    """
    report = _report(spark, data_dir, ["weight_level", "gender"], carry=["campaign_id"])
    return level_gender_share(report, extra_keys=["campaign_id"])


def campaign_overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, height, weight and BMI per campaign."""
    report = _report(spark, data_dir, MEASURES, carry=["campaign_id"])
    return report.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_rows"), *_means()).orderBy("campaign_id")


def bmi_range_by_level_and_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed BMI range and mean of each recorded level per campaign."""
    report = _report(spark, data_dir, ["weight_level", "bmi"], carry=["campaign_id"])
    return (
        report.where(F.col("weight_level").isNotNull() & F.col("bmi").isNotNull())
        .groupBy("campaign_id", "weight_level")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("bmi").alias("min_bmi"),
             F.max("bmi").alias("max_bmi"), F.avg("bmi").alias("mean_bmi"))
        .orderBy("campaign_id", category_rank(F.col("weight_level"), spec.REPORT_LEVEL_ORDER))
    )


PANEL_KEYS = ["gender", "weight_level", "weight_group", "family_history"]


def panel_cells(report: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Rows per combination of the dashboard's categories (and extra keys), with the count and sum of each measure.

    These are a few hundred rows at most, whatever the size of the report, and
    every panel and the segment check follow from them.
    """
    measures = MEASURES + ["activity"]
    return report.groupBy(*(extra_keys or []), *PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(m).alias(f"n_{m}") for m in measures],
        *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in measures])


def dashboard_panels(cells: DataFrame) -> DataFrame:
    """All dashboard panels as one long table (panel, segment, category, n_rows, value, sort_rank), from ``panel_cells``."""

    def means(panel: str, rows: DataFrame, segment: Column, measures: list[str]) -> DataFrame:
        averages = [F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(m) for m in measures]
        return (rows.groupBy(segment.alias("segment")).agg(F.sum("n_rows").alias("n_rows"), *averages)
                .withColumn("panel", F.lit(panel)).unpivot(["panel", "segment", "n_rows"], measures, "category", "value"))

    def shares(panel: str, group: str, part: str) -> DataFrame:
        counts = (cells.where(F.col(group).isNotNull() & F.col(part).isNotNull())
                  .groupBy(F.col(group).alias("segment"), F.col(part).alias("category")).agg(F.sum("n_rows").alias("n_rows")))
        value = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("segment"))
        return counts.select(F.lit(panel).alias("panel"), "segment", "category", "n_rows", value.alias("value"))

    panels = (
        means("overall", cells, F.lit("all"), MEASURES)
        .unionByName(means("gender", cells.where(F.col("gender").isNotNull()), F.col("gender"), MEASURES))
        .unionByName(shares("level_gender", "weight_level", "gender"))
        .unionByName(shares("group_history", "weight_group", "family_history"))
        .unionByName(means("group_activity", cells.where(F.col("weight_group").isNotNull()), F.col("weight_group"), ["activity"]))
    )
    orders = {"overall": ["all"], "gender": spec.GENDER_SEGMENTS, "level_gender": spec.REPORT_LEVEL_ORDER,
              "group_history": spec.GROUP_ORDER, "group_activity": spec.GROUP_ORDER}
    rank = F.coalesce(*[F.when(F.col("panel") == p, category_rank(F.col("segment"), order)) for p, order in orders.items()])
    return panels.select("panel", "segment", "category", "n_rows", "value", rank.alias("sort_rank"))


def panel_text(panels: DataFrame) -> DataFrame:
    """Add ``display``: each value of ``dashboard_panels`` as the page shows it."""
    text = fixed_text(F.col("value") * 100, 1, "%")
    for category, (decimals, unit) in {**MEASURE_TEXT, "activity": (2, "")}.items():
        text = F.when(F.col("category") == category, fixed_text(F.col("value"), decimals, unit)).otherwise(text)
    return panels.select("panel", "segment", "category", "n_rows", "value", text.alias("display"), "sort_rank")


def write_dashboard(report: DataFrame, out_dir: str) -> dict[str, str]:
    """The dashboard job: write the cleaned report, then every panel and the segment check.

    The written report is read once, into the small table of ``panel_cells``; all
    else is computed from that. Empty gender segments are written beside the panels.
    """
    spark = report.sparkSession
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("report", "cells", "panels", "segments")}
    report.write.parquet(paths["report"])
    panel_cells(spark.read.parquet(paths["report"])).write.parquet(paths["cells"])
    cells = spark.read.parquet(paths["cells"])
    gender_presence(cells, count="n_rows").write.parquet(paths["segments"])
    dashboard_panels(cells).write.parquet(paths["panels"])
    return paths


def survey_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard panel's numbers in one long table, from one cleaned and written report."""
    paths = write_dashboard(_report(spark, data_dir, carry=spec.SURVEY_KEY_COLUMNS),
                            work_path(spark, "tables", "dashboard", unique=True))
    return spark.read.parquet(paths["panels"])


CAMPAIGN_REPORT_COLUMNS = ["campaign_id", "month", "response_id", "revision", "gender", "age",
                           "height", "weight", "bmi", "weight_level", "weight_group",
                           "family_history", "activity", "transport"]


def campaign_report_rows(raw: DataFrame) -> DataFrame:
    """Report rows with campaign and UTC submission month, in the per-campaign layout."""
    report = clean_for_reports(raw, carry=["campaign_id", "submitted_at", "response_id", "revision"])
    return report.withColumn("month", utc_month(F.col("submitted_at"))).select(*CAMPAIGN_REPORT_COLUMNS)


def write_campaign_reports(rows: DataFrame, out_path: str, partitions: int | None = None) -> None:
    """Write report rows partitioned by campaign_id and month.

    Rows are range-partitioned on (campaign_id, month, response_id, row id): a
    hot campaign-month is split across several tasks instead of landing in
    one, and each task writes to only a few partition folders.
    """
    n = partitions or partitions_for(rows.sparkSession, rows.count())
    # The row id breaks ties between copies of one answer sheet, so even a sheet delivered
    # many times is split by the range partitioner; it depends only on the input split.
    (rows.withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(n, "campaign_id", "month", "response_id", "_row").drop("_row")
     .write.partitionBy("campaign_id", "month").parquet(out_path))


def read_campaign_reports(spark: SparkSession, out_path: str) -> DataFrame:
    df = spark.read.parquet(out_path)
    return df.select(F.col("campaign_id").cast("bigint"), F.col("month").cast("date"),
                     *[c for c in CAMPAIGN_REPORT_COLUMNS if c not in ("campaign_id", "month")])


def campaign_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written partitioned by campaign and submission month, then read back."""
    out = work_path(spark, "tables", "campaign_reports", unique=True)
    write_campaign_reports(campaign_report_rows(survey_responses(spark, data_dir)), out)
    return read_campaign_reports(spark, out)
